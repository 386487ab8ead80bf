import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlake.llm import bpe

LETTERS = "ab thé'sdréveIm ll 12½٣\n\t \r\x0b\x1c\x85\xa0 　​!?.,$$ 日本語ñ🙂👍́"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts(n=4000):
    rng = random.Random(5)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 30))) for _ in range(n)]
    return texts + ["<|endoftext|>", "a <|endoftext|><|endoftext|> b", "ab" * 3000, " " * 500, "the then the  then"]


def test_ids_and_text_equal_the_reference_library(path):
    own = bpe.ByteBpe(bpe.read_definition(path))
    reference = Tokenizer.from_file(path)
    encoder = bpe.Encoder(own, None)
    texts = random_texts()
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids
        assert b"".join(own.tokens[i] for i in ids).decode() == text


def test_cuts_never_cross_a_word():
    rng = random.Random(11)
    signs = [*map(chr, range(128)), *"''    \n\nsstdll", "é", "ж", "\u0301", "\u00aa", "\u00b2", "\u00d7", "\u0660", "\u2003", "¿"]
    for _ in range(30_000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 12)))
        cut = bpe.stretches(text)
        assert "".join(cut) == text
        assert [word for stretch in cut for word in bpe.words_of(stretch)] == bpe.WORD.findall(text), repr(text)


def test_lexicon_returns_the_ids_of_its_words_only(path, tmp_path):
    own = bpe.ByteBpe(bpe.read_definition(path))
    words = {w.encode() for w in ["the", " the", " then", "hen", "a", " é", "walking", "talking", "king"]}
    ids = {w: np.array(own.merge(w), "<u4").tobytes() for w in words}
    assert own.merge_all(list(ids)) == list(ids.values())
    (tmp_path / "lexicon").write_bytes(bpe.compile_lexicon(ids))
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    assert lexicon.get_all(list(ids)) == list(ids.values())
    assert lexicon.get_all([b"", b"th", b"thenx", b"alking"]) == [None] * 4
    assert (lexicon.arcs & 255).tolist().count(ord("g")) == 1  # walking, talking and king share their endings
    (tmp_path / "empty").write_bytes(bpe.compile_lexicon({}))
    assert bpe.Lexicon(str(tmp_path / "empty")).get_all([b"a", b""]) == [None, None]


def test_round_trip_on_odd_rows(spark, path):
    definition = bpe.read_definition(path)
    texts = random_texts(200) + [None, ""]
    df = spark.createDataFrame([(t, "x") for t in texts * 2], "text string, ids string")
    lexicon = bpe.build_lexicon(df, definition, size=50)
    out = df.select("text", bpe.encode(spark, definition, lexicon, F.col("text")).alias("packed"))
    out = out.select("text", "packed", bpe.decode(spark, definition, F.col("packed")).alias("decoded")).collect()
    assert all(r.decoded == (r.text or "") for r in out)
    reference = Tokenizer.from_file(path)
    assert all(np.frombuffer(r.packed, "<u4").tolist() == reference.encode(r.text or "", add_special_tokens=False).ids for r in out)
    assert bpe.build_lexicon(df.limit(0), definition)
