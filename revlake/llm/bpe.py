"""Byte-level BPE encoding and decoding with a compiled word lexicon.

The corpus's most frequent words are encoded once and compiled into a minimal
acyclic transducer: words that end alike share states, and the numbers on the
arcs of a word's path add up to the row of its token ids.  The transducer is
one small file that every Python worker memory-maps.  Words outside it are
merged exactly, so the lexicon changes the speed of encoding, never its ids.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
A null text encodes to no tokens; a text that spells a special token gets that
token's id, as the reference implementation of this tokenizer format does.
"""

from __future__ import annotations

import functools
import heapq
import json
import mmap
import os
import re
import struct
import tempfile
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, functions as F

LEXICON_WORDS = 50_000
LONGEST_LEXICON_WORD = 64
MEMO_ENTRIES = 600_000

#: Texts are encoded together up to this many characters, or one by one if longer.
CHARACTERS_AT_ONCE = 1_000_000
#: Above every pair of ids that is packed in one number.
NO_PAIR = (1 << 63) - 1

#: Unicode white space, as the split pattern of byte-level BPE reads ``\s``.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words: contractions, letters, numbers, other signs, white space.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: What the pattern always leaves whole: Latin letters or digits, after a space or not, if more ASCII or nothing follows.
PLAIN_WORD = r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]++|[0-9]++)(?=[\x00-\x7f]|\Z)"
#: The same for ASCII signs that don't begin a contraction, and for a line break before a word.
PLAIN_SIGNS = r" ?[!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*+(?=[A-Za-z0-9\t-\r ]|\Z)|\n(?=[!-~])"
#: Stretches that split into the same words on their own as within the text: such whole words, or all up to white space.
STRETCH = re.compile(f"{PLAIN_WORD}|{PLAIN_SIGNS}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
WHOLE_WORD = re.compile(f"{PLAIN_WORD}|{PLAIN_SIGNS}")


def stretches(text: str) -> list[str]:
    """Cut a text where no word can cross the cut."""
    return STRETCH.findall(text)


def words_of(stretch: str) -> list[str]:
    return [stretch] if WHOLE_WORD.fullmatch(stretch) else WORD.findall(stretch)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Vocabulary, merge ranks and special tokens of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], "<u4")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        parts = [(raw(a), raw(b)) for a, b in pairs]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(parts)}
        # the same as sorted arrays; a pair without a merge gets the rank after the last
        self.merged = np.array([self.ids[a + b] for a, b in parts] + [0], "<u4")
        known = np.array([a << 32 | b for a, b in self.merges] + [NO_PAIR], np.int64)
        ranks = np.array([rank for rank, _ in self.merges.values()] + [len(parts)], np.int64)
        order = np.argsort(known)
        self.pairs, self.pair_ranks = known[order], ranks[order]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], len(self.merged) - 1)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of many words at once.

        Words of as many ids as each other form the rows of one matrix.  Each row
        merges its pair of lowest rank, leftmost first, and moves on to the matrix
        of words that are one id shorter; a row without such a pair is done.
        """
        out = [b""] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > LONGEST_LEXICON_WORD:
                out[i] = np.array(self.merge(word), "<u4").tobytes()
            else:
                by_size.setdefault(len(word), []).append(i)
        longest = max(by_size, default=0)
        rows, ids, ranks = np.zeros(0, np.int64), np.zeros((0, longest), "<u4"), np.zeros((0, max(longest - 1, 0)), np.int64)
        for size in range(longest, 0, -1):
            if fresh := by_size.get(size):
                letters = np.frombuffer(b"".join([words[i] for i in fresh]), np.uint8).reshape(-1, size)
                ids_of = self.byte_ids[letters]
                rows, ids = np.concatenate([rows, fresh]), np.concatenate([ids, ids_of])
                ranks = np.concatenate([ranks, self.ranks(ids_of[:, :-1], ids_of[:, 1:])])
            if size > 1:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(at)), at]
                going = best < len(self.merged) - 1
            else:
                going = np.zeros(len(rows), bool)
            packed, width = ids[~going].tobytes(), 4 * size
            for k, i in enumerate(rows[~going].tolist()):
                out[i] = packed[k * width : (k + 1) * width]
            if size > 1:
                rows, at, best = rows[going], at[going], best[going]
                n, columns = np.arange(len(at)), np.arange(size)
                ids = ids[going][columns != at[:, None] + 1].reshape(len(at), size - 1)
                ranks = ranks[going][columns[:-1] != at[:, None]].reshape(len(at), size - 2)
                ids[n, at] = self.merged[best]
                for left in (at - 1, at):
                    inside = (left >= 0) & (left < size - 2)
                    row, left = n[inside], left[inside]
                    ranks[row, left] = self.ranks(ids[row, left], ids[row, left + 1])
        return out

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word of any length, with a heap of pairs, in time near its length."""
        ids: list[int | None] = [self.ids[bytes([b])] for b in word]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(ids)
            if right < len(ids) and (found := self.merges.get((ids[left], ids[right]))):
                heapq.heappush(heap, (*found, left, ids[left], ids[right]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            _, merged, left, a, b = heapq.heappop(heap)
            right = after[left]
            if ids[left] != a or right >= len(ids) or ids[right] != b:
                continue
            ids[left], ids[right], after[left] = merged, None, after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            offer(left)
            offer(before[left])
        return [i for i in ids if i is not None]


# -- the lexicon: a minimal acyclic transducer in one file ---------------------


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """The transducer that maps each word to its packed ids, as the bytes of a file.

    Words are added in byte order; once a word's tail can get no more arcs, its
    states are merged with equal states seen before.  Every state knows how many
    words leave it, so an arc carries the count of words sorted before it and
    the sum along a path is the word's rank, the row of its ids.
    """
    register: dict[tuple, int] = {}
    finished: list[tuple[bool, list[tuple[int, int]], int]] = []  # final, arcs, words
    path: list[list] = [[False, []]]  # states of the last word that are still open

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            key = (final, *arcs)
            if key not in register:
                register[key] = len(finished)
                finished.append((final, arcs, final + sum(finished[t][2] for _, t in arcs)))
            if path:
                path[-1][1].append((word[len(path) - 1], register[key]))

    last = b""
    words = sorted(entries)
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1, last)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0, last)
    labelled, targets, skips = [], [], []
    for state, (final, arcs, _) in enumerate(finished):
        skip = int(final)
        for label, target in arcs:
            labelled.append(state << 8 | label)
            targets.append(target)
            skips.append(skip)
            skip += finished[target][2]
    offsets = np.cumsum([0] + [len(entries[w]) for w in words])
    numbers = (labelled, targets, skips, [final for final, _, _ in finished], offsets)
    parts = [*(np.asarray(x, "<i8").tobytes() for x in numbers), b"".join(entries[w] for w in words)]
    return struct.pack("<6q", *map(len, parts)) + b"".join(parts)


class Lexicon:
    """A compiled lexicon, memory-mapped."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = struct.unpack("<6q", self.map[:48])
        at = np.cumsum([48, *sizes]).tolist()
        parts = [np.frombuffer(self.map, "<i8", size // 8, start) for size, start in zip(sizes[:5], at)]
        #: arcs in order, each as its state and its label in one number; where they lead, and the words they skip
        self.arcs, self.targets, self.skips, self.finals, self.offsets = parts
        self.outputs_at = at[5]

    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """Packed ids of each word, or None for a word that isn't in the lexicon; all words take a step at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        states = np.full(len(words), len(self.finals) - 1)  # the first state is closed last
        rows = np.zeros(len(words), np.int64)
        going = np.arange(len(words) if len(self.arcs) else 0)
        step = 0
        while len(going := going[sizes[going] > step]):
            wanted = states[going] << 8 | letters[starts[going] + step]
            arcs = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            led = self.arcs[arcs] == wanted
            rows[going[~led]] = -1
            going, arcs = going[led], arcs[led]
            rows[going] += self.skips[arcs]
            states[going] = self.targets[arcs]
            step += 1
        found = (rows >= 0) & (self.finals[states] == 1)
        rows = np.where(found, rows, 0)
        ends = self.outputs_at + self.offsets[np.minimum(rows + 1, len(self.offsets) - 1)]
        spans = zip(found.tolist(), (self.outputs_at + self.offsets[rows]).tolist(), ends.tolist())
        return [self.map[start:end] if known else None for known, start, end in spans]


# -- encoding in tasks ---------------------------------------------------------


class Encoder:
    """Packed ids of texts: words come from the lexicon or are merged, and stretches seen before from memory."""

    def __init__(self, bpe: ByteBpe, lexicon: Lexicon | None):
        self.bpe, self.lexicon = bpe, lexicon
        self.special = {token: struct.pack("<I", i) for token, i in bpe.special.items()}
        self.known = dict(self.special)

    def cut(self, text: str) -> list[str]:
        """Special tokens and the stretches between them, none of which can spell a special token."""
        if not self.bpe.split_special:
            return stretches(text)
        parts = self.bpe.split_special.split(text)
        return stretches(text) if len(parts) == 1 else [s for k, p in enumerate(parts) for s in ([p] if k % 2 else stretches(p))]

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new stretches."""
        split = list(map(words_of, pieces))
        words = list(set(chain.from_iterable(split)))
        spelled = [word.encode() for word in words]
        ids = self.lexicon.get_all(spelled) if self.lexicon else [None] * len(words)
        unseen = [k for k, found in enumerate(ids) if found is None]
        for k, merged in zip(unseen, self.bpe.merge_all([spelled[k] for k in unseen])):
            ids[k] = merged
        found = dict(zip(words, ids))
        self.known.update((p, found[w[0]] if len(w) == 1 else b"".join([found[x] for x in w])) for p, w in zip(pieces, split))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.known) > MEMO_ENTRIES:
            self.known = dict(self.special)
        cut = [self.cut(text) if text else [] for text in texts]
        self.learn(list(set(chain.from_iterable(cut)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """Packed ids of a column's texts, as many at once as keep their stretches small in memory."""
        some, size = [], 0
        for text in texts:
            some.append(text.as_py())
            size += len(some[-1] or "")
            if size >= CHARACTERS_AT_ONCE:
                yield from self.encode(some)
                some, size = [], 0
        yield from self.encode(some)


@functools.lru_cache(maxsize=2)
def _bpe(definition: str) -> ByteBpe:
    return ByteBpe(definition)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str, lexicon: str | None) -> Encoder:
    return Encoder(_bpe(definition), Lexicon(SparkFiles.get(lexicon)) if lexicon else None)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def stretch_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of what stands between single spaces, up to 64 characters long and with its leading space, over all rows."""
    cut = texts.select(F.posexplode(F.split(F.col(column).cast("string"), " ")).alias("at", "stretch"))
    cut = cut.where(F.char_length("stretch") < LONGEST_LEXICON_WORD)
    return cut.groupBy(F.when(F.col("at") == 0, F.col("stretch")).otherwise(F.concat(F.lit(" "), "stretch")).alias("stretch")).agg(
        F.count("at").alias("n")
    )


def build_lexicon(texts: DataFrame, definition: str, column: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the words of the ``size`` most frequent stretches and hand the file to every executor; returns its name.

    Every task sends its most frequent ones to the driver.  Stretches that make up
    less than one part in ``400 * size`` of the text stay behind, so all tasks
    together can't send more than that many, and in practice send few more than ``size``.
    """
    bpe = _bpe(definition)
    total = texts.agg(F.sum(F.octet_length(F.col(column).cast("string")))).first()[0] or 0
    frequent = stretch_counts(texts, column).where(F.col("n") >= total // (400 * size))
    top = frequent.orderBy(F.desc("n"), "stretch").limit(size).collect()
    words = list({word.encode() for row in top for word in words_of(row.stretch)})
    content = compile_lexicon(dict(zip(words, bpe.merge_all(words))))
    name = f"lexicon-{uuid.uuid4().hex}.fst"  # a name can be handed out once only
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="revlake-lexicon-")), name)
    with open(path, "wb") as f:
        f.write(content)
    texts.sparkSession.sparkContext.addFile(path)
    return name


def encode(spark, definition: str, lexicon: str | None, text: Column) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, lexicon)
        return pa.array(encoder.encode_column(texts), pa.binary())

    return packed_ids(text)


def decode(spark, definition: str, ids: Column) -> Column:
    """The text that packed token ids spell, special tokens included; bytes that aren't UTF-8 are replaced."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        token = _bpe(shared.value).tokens.__getitem__
        spell = lambda p: b"".join(map(token, np.frombuffer(p, "<u4").tolist())).decode("utf-8", "replace")
        return pa.array((None if p is None else spell(p) for p in (x.as_py() for x in packed)), pa.string())

    return texts(ids)
