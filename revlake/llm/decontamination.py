"""Find benchmark passages in documents with an FM-index over each shard of text.

A benchmark item is known by its windows of 13 consecutive words (an item with
fewer words is one window).  A task turns its documents, a few megabytes at a
time, into numbers over the benchmark's vocabulary, leaves out stretches in
which no two neighbouring words are neighbours in any item, and builds an
FM-index of the rest: suffix array, Burrows-Wheeler transform and a wavelet
matrix that counts a word before any position.  All windows are then searched
backwards at once, their occurrences located from sampled suffix positions,
and overlapping occurrences merged into spans to remove.

Words are lower-cased (A-Z only) runs of digits, a-z and non-ASCII characters.
Null and empty texts have no words; benchmark rows without words match nothing.
Windows never cross documents.  The benchmark is broadcast in blocks of a few
megabytes and every shard is searched for one block after the other, so a
benchmark of any size works.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WINDOW = 13
SHARD_BYTES = 8_000_000
SAMPLE_EVERY = 8
#: Benchmark text searched for at once.
BLOCK_BYTES = 4_000_000

IS_WORD = [48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)]
#: Lower case for A-Z, and a space for whatever separates words.
FOLD = bytes(b + 32 if 65 <= b < 91 else b if IS_WORD[b] else 32 for b in range(256))
WORD_SPANS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.int64()),
    }
)


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


# -- the index -----------------------------------------------------------------


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        key = rank * (n + 2)
        key[: n - step] += rank[step:] if step < n else 0
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        step *= 2
        if rank[order[-1]] == n or step >= n:
            return order


class WaveletMatrix:
    """Counts of each symbol before any position, one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int64)))
            self.levels.append((shift, before, len(symbols) - before[-1]))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often ``symbol[i]`` stands before ``position[i]``."""
        start = np.zeros_like(position)
        for shift, before, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            position = np.where(one, zeros + before[position], position - before[position])
            start = np.where(one, zeros + before[start], start - before[start])
        return position - start


class FmIndex:
    """Full-text index of a sequence of small numbers."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        symbols = np.append(symbols, -1) + 1  # 0 ends the text and sorts first
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last, int(n_symbols + 1).bit_length())
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=n_symbols + 1))))
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of all patterns; each row is right-aligned."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = patterns[live, -back] + 1
            low[live] = self.smaller[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text to the nearest sampled one."""
        at, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(away := np.flatnonzero(self.sampled[at] < 0)):
            symbol = self.last[at[away]]
            at[away] = self.smaller[symbol] + self.ranks.rank(symbol, at[away])
            steps[away] += 1
        return self.sampled[at] + steps


# -- the benchmark's windows ---------------------------------------------------


@dataclass
class Windows:
    """Distinct windows of a block of items, as right-aligned rows of word numbers from 1."""

    vocabulary: dict[bytes, int]
    patterns: np.ndarray
    lengths: np.ndarray
    items: list[set[int]]  # by window: the items that hold it
    neighbours: np.ndarray  # hashed flags of word pairs that occur in windows
    alone: np.ndarray  # by word: whether it is a window by itself

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> "Windows":
        vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for item, text in rows:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                windows.setdefault(tuple(ids[i : i + WINDOW]), set()).update([] if item is None else [item])
        lengths = np.array([len(w) for w in windows], np.int64)
        patterns = np.array([(0,) * (WINDOW - len(w)) + w for w in windows], np.int64).reshape(-1, WINDOW)
        neighbours, alone = np.zeros(1 << 22, bool), np.zeros(len(vocabulary) + 1, bool)
        left, right = patterns[:, :-1].ravel(), patterns[:, 1:].ravel()
        neighbours[cls.slot(left, right)[left > 0]] = True
        alone[patterns[lengths == 1, -1]] = True
        return cls(vocabulary, patterns, lengths, list(windows.values()), neighbours, alone)

    @staticmethod
    def slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 0x9E3779B1 + right * 0x85EBCA77) >> 7 & (1 << 22) - 1


def occurrences(windows: Windows, words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in the words of all documents (one place is left free after each), and which."""
    get, none = windows.vocabulary.get, np.zeros(0, np.int64)
    numbers = []
    for own in words:
        numbers += np.fromiter((get(w, 0) for w in own), np.int32, len(own)), np.zeros(1, np.int32)
    text = np.concatenate(numbers).astype(np.int64)
    paired = np.zeros(len(text) + 1, bool)
    paired[1:-1] = (text[:-1] > 0) & (text[1:] > 0) & windows.neighbours[Windows.slot(text[:-1], text[1:])]
    possible = paired[1:] | paired[:-1] | windows.alone[text]
    gaps = np.append(possible[1:], False) & ~possible  # the place before a stretch separates it from the last
    positions = np.flatnonzero(possible | gaps)
    if not possible.any():
        return none, none
    index = FmIndex(np.where(possible, text, 0)[positions], len(windows.vocabulary) + 1)
    low, high = index.search(windows.patterns, windows.lengths)
    times = high - low
    rows = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
    return positions[index.locate(rows)], np.repeat(np.arange(len(times)), times)


def search_shard(blocks: Iterator[Windows], texts: list[str | None]) -> dict[str, list]:
    """Per document: its words, the spans that windows cover, the words in them, and the items found."""
    words = [words_of(t) for t in texts]
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    edges, items = np.zeros(starts[-1] + 1, np.int64), [set() for _ in texts]
    for windows in blocks:
        begin, which = occurrences(windows, words)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + windows.lengths[which], -1)
        pairs = np.unique((np.searchsorted(starts, begin, side="right") - 1) * len(windows.lengths) + which)
        for doc, window in zip(*(x.tolist() for x in np.divmod(pairs, max(1, len(windows.lengths))))):
            items[doc].update(windows.items[window])
    covered = np.cumsum(edges) > 0
    out = {"n_words": [len(w) for w in words], "spans": [], "n_hit": [], "items": [sorted(i) for i in items]}
    for doc, text in enumerate(texts):
        hit = covered[starts[doc] : starts[doc + 1]]  # its last place is the free one
        runs = np.flatnonzero(np.diff(hit, prepend=False)).reshape(-1, 2).tolist()
        at = [m.span() for m in WORD_SPANS.finditer(text)] if runs else []
        out["spans"].append([{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs])
        out["n_hit"].append(int(hit.sum()))
    return out


@functools.lru_cache(maxsize=1)
def _windows(block: Broadcast) -> Windows:
    return Windows.of(block.value)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search ``documents`` (doc_id, text) for the windows of ``benchmark`` (item_id, text).

    Returns per document: doc_id, n_words, spans to remove (code points of the
    text), n_hit (words inside them) and items (distinct non-null ids, ascending).
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    blocks = [
        spark.sparkContext.broadcast([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()])
        for k in range(n_blocks)
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0

        def found() -> pa.RecordBatch:
            out = {"doc_id": ids} | search_shard(map(_windows, blocks), texts)
            return pa.RecordBatch.from_pydict(out, schema=FOUND)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 8
                if size > SHARD_BYTES:
                    yield found()
                    ids, texts, size = [], [], 0
        if ids:
            yield found()

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(search, from_arrow_schema(FOUND))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
