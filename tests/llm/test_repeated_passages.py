import random
from collections import Counter

import numpy as np

from revlake.llm import repeated_passages as rp


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + rp.LENGTH] for d in data for i in range(len(d) - rp.LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - rp.LENGTH + 1):
            if times[d[i : i + rp.LENGTH]] > 1:
                gone[i : i + rp.LENGTH] = b"\1" * rp.LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus(seed, n=40):
    rng = random.Random(seed)
    text = lambda k: "".join(rng.choice("abcdé \n") for _ in range(k))
    passages = [text(k) for k in (300, 399, 400, 401, 420, 650, 1500)] + ["ab" * 400, "a" * 900]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            start, end = sorted(rng.choices(range(len(passage)), k=2)) if rng.random() < 0.4 else (0, len(passage))
            piece = passage[start:end]
            if piece and rng.random() < 0.3:
                at = rng.randrange(len(piece))
                piece = piece[:at] + "X" + piece[at:]
            parts += [piece, text(rng.choice([0, 0, 5, 60]))]
        texts.append("".join(parts))
    return texts + [None, "", "short", texts[0], texts[1]]


def run(spark, texts):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, start string")
    rows = sorted(rp.cut_repeated_passages(documents).collect())
    return [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows]


def test_equals_brute_force(spark):
    for seed in range(3):
        texts = corpus(seed)
        assert run(spark, texts) == brute_force(texts)


def test_parts_of_a_common_anchor_merge(spark, monkeypatch):
    monkeypatch.setattr(rp, "PART", 2)
    texts = corpus(9)
    assert run(spark, texts) == brute_force(texts)


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(rp, "BLOCK_BYTES", 700)
    texts = ["".join(t or "" for t in corpus(5)), *corpus(6)]
    assert run(spark, texts) == brute_force(texts)


def test_windows_are_sorted_within_their_groups():
    rng = random.Random(3)
    text = bytes(rng.choice(b"ab") for _ in range(30)) * 60 + bytes(rng.choice(b"ab") for _ in range(900)) + b"a" * 900
    at = np.array([rng.randrange(len(text) - rp.LENGTH) for _ in range(3000)])
    group = np.array([rng.randrange(3) for _ in at])
    order, kind = rp.repeated_windows(text, at, group)
    windows = [(group[i], text[at[i] : at[i] + rp.LENGTH]) for i in order]
    assert windows == sorted(windows)
    assert [k > 0 and windows[k] == windows[k - 1] for k in range(len(at))] == [k > 0 and kind[k] == kind[k - 1] for k in range(len(at))]


def test_odd_rows(spark):
    long = "".join(random.Random(1).choices("abc", k=500))
    documents = spark.createDataFrame([(None, long), (None, None), (4, long[:450]), (4, "other")], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in rp.cut_repeated_passages(documents).collect()}
    assert got == {(None, 500): 450, (None, 0): 0, (4, 450): 450, (4, 5): 0}
    assert rp.cut_repeated_passages(documents.limit(0)).count() == 0
