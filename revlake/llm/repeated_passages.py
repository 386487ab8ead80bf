"""Cut every passage of 400 bytes or more that occurs more than once in a corpus.

Suffixes are sorted only where it is in doubt whether a passage repeats.  Each
window of 400 bytes hangs on an anchor: the 16 bytes with the lowest hash among
those that start in its first 128.  The anchor depends on nothing but the
window's bytes, so equal windows have equal anchors, and windows next to each
other mostly share one.  Such a stretch of windows

* has no repeats if the bytes that all windows at its anchor hold occur once,
* repeats as a whole if the whole stretch occurs again,
* and is in doubt otherwise, as happens where a copy begins, ends or was edited.

Stretches in doubt meet by anchor, and the suffixes that start their windows are
merge-sorted, many at once.  Two suffixes are compared by their longest common
extension, found by binary search over prefix polynomial hashes.  Neighbours
that agree in 400 bytes are checked byte by byte.  Where very many stretches share an anchor,
they are sorted in parts and the parts' distinct windows merged by fingerprint.

Texts are read as UTF-8 bytes; a null text is empty.  Rows without a doc_id and
repeated rows are documents of their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .tables import stored

LENGTH = 400
REACH = 128  # a power of two: how far from a window's start its anchor may begin
ANCHOR = 16
BLOCK_BYTES = 500_000  # texts hashed at once
PART = 500  # stretches sorted together
WINDOWS_AT_ONCE = 10_000  # compared byte by byte

U = np.uint64
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = U(26)

STRETCH = pa.schema({"doc": pa.int64(), "text_hash": pa.int64(), "start": pa.int32(), "n": pa.int32(), "core": pa.int64(), "whole": pa.int64()})
SPAN = pa.schema({"doc": pa.int64(), "text_hash": pa.int64(), "start": pa.int32(), "end": pa.int32(), "unsure": pa.binary()})


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.concatenate(([U(1)], np.full(n, b, U))), dtype=U) for b in (BASE, pow(BASE, -1, 1 << 64)))


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Per stretch of windows with one anchor: its text's number, start, windows, core hash and whole hash."""
    lengths, data = np.array([len(t) for t in texts]), np.frombuffer(b"".join(texts), np.uint8).astype(U) + U(1)
    n = len(data)
    powers, inverses = _powers(1 << max(n, BLOCK_BYTES).bit_length())
    sums = np.concatenate(([U(0)], np.cumsum(data * powers[:n], dtype=U)))

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * inverses[start]
        x = (x ^ x >> U(32)) * U(0xD6E8FEB86659FD93)
        return x ^ x >> U(29)

    at = np.arange(n - ANCHOR + 1)
    lowest = hashed(at, at + ANCHOR) >> PLACE_BITS << PLACE_BITS | at.astype(U)
    reach = 1
    while reach < REACH:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), reach * 2
    ends = np.cumsum(lengths)
    windows = np.flatnonzero((np.repeat(ends, lengths) - np.arange(n) >= LENGTH)[: len(lowest)])
    anchor = (lowest[windows] & (U(1) << PLACE_BITS) - U(1)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
    first, last, anchor = windows[new], windows[np.append(new[1:], len(windows)) - 1] if len(new) else new, anchor[new]
    core = hashed(anchor, anchor + LENGTH - REACH + 1)
    whole = hashed(first, last + LENGTH) * U(2 * REACH + 1) + (anchor - first).astype(U)
    text = np.searchsorted(ends, first, side="right")
    return text, first - (ends - lengths)[text], last - first + 1, core.view(np.int64), whole.view(np.int64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts.  A long text is read in pieces; a stretch cut in two by that is in doubt, if it isn't single."""

    def found(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        text, start, n, core, whole = stretches([r[3] for r in rows])
        doc, text_hash, before = (np.array([r[k] for r in rows], np.int64)[text] for k in (0, 1, 2))
        columns = (doc, text_hash, (start + before).astype(np.int32), n.astype(np.int32), core, whole)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=STRETCH)

    rows, size = [], 0
    for batch in batches:
        for doc, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
            for at in range(0, len(text) - LENGTH + 1, BLOCK_BYTES):
                rows.append((doc, text_hash, at, text[at : at + BLOCK_BYTES + LENGTH - 1]))
                size += len(rows[-1][3])
                if size > BLOCK_BYTES:
                    yield found(rows)
                    rows, size = [], 0
    if rows:
        yield found(rows)


class Suffixes:
    """The suffixes of a text by their first 400 bytes, many pairs compared at once."""

    def __init__(self, text: bytes) -> None:
        self.data = np.frombuffer(text, np.uint8)
        powers, self.inverses = _powers(1 << max(len(text), BLOCK_BYTES).bit_length())
        self.sums = np.concatenate(([U(0)], np.cumsum((self.data.astype(U) + U(1)) * powers[: len(text)], dtype=U)))

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative where the suffix at ``a`` comes before that at ``b``, 0 where they agree in 400 bytes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        sums_a, sums_b, inverses_a, inverses_b = self.sums[a], self.sums[b], self.inverses[a], self.inverses[b]
        for _ in range(LENGTH.bit_length()):  # the longest common extension lies between low and high
            middle = (low + high + 1) // 2
            same = (self.sums[a + middle] - sums_a) * inverses_a == (self.sums[b + middle] - sums_b) * inverses_b
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        at = np.minimum(low, LENGTH - 1)
        return np.where(low < LENGTH, self.data[a + at].astype(np.int64) - self.data[b + at], 0)

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffixes agree in 400 bytes, byte by byte."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, LENGTH)
        steps = range(0, len(a), WINDOWS_AT_ONCE)
        return np.concatenate([np.zeros(0, bool), *((windows[a[i : i + WINDOWS_AT_ONCE]] == windows[b[i : i + WINDOWS_AT_ONCE]]).all(axis=1) for i in steps)])

    def merge(self, at: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Merge-sort the suffixes ``at`` within their classes, given by each one's ``first`` and ``end``; returns the order.

        In each turn, every suffix looks up its place among those of the run
        that its own is merged with.
        """
        order, width = np.arange(len(at)), 1
        while len(busy := np.flatnonzero(end - first > width)):
            run, inside = np.divmod(busy - first[busy], width)
            is_right = run % 2 == 1
            stop = np.minimum(first[busy] + ((run ^ 1) + 1) * width, end[busy])
            begin = np.minimum(first[busy] + (run ^ 1) * width, stop)
            low, high = begin.copy(), stop
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                sign = self.compare(at[order[middle]], at[order[busy[open_]]])
                before = (sign < 0) | (sign == 0) & is_right[open_]
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = order.copy()
            merged[first[busy] + (run - is_right) * width + inside + low - begin] = order[busy]
            order, width = merged, width * 2
        return order


def repeated_windows(text: bytes, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows that start ``at`` within their groups; returns the order and, in it, the number of each one's class of equal windows."""
    suffixes = Suffixes(text)
    head = functools.reduce(lambda h, i: h << U(8) | suffixes.data[at + i].astype(U), range(8), np.zeros(len(at), U))
    order = np.lexsort((head, group))
    head, group = head[order], group[order]
    new = np.ones(len(at), bool)
    new[1:] = (head[1:] != head[:-1]) | (group[1:] != group[:-1])
    bounds, own = np.append(np.flatnonzero(new), len(at)), np.cumsum(new) - 1
    order = order[suffixes.merge(at[order], bounds[own], bounds[own + 1])]
    alike = np.flatnonzero(~new)
    new[alike] = ~suffixes.equal(at[order[alike]], at[order[alike - 1]])
    return order, np.cumsum(new) - 1


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows; of a core sorted in several parts also each distinct window with its fingerprint."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        *columns, segments = zip(*rows)
        group, parts, doc, text_hash, start, n = (np.array(c, np.int64) for c in columns)
        text, lengths = b"".join(segments), np.array([len(s) for s in segments])
        owner = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        at = (np.cumsum(lengths) - lengths)[owner] + inside
        order, kind = repeated_windows(text, at, group[owner])
        again = np.zeros(len(at), bool)
        again[order] = np.bincount(kind)[kind] > 1
        windows = np.flatnonzero(again)  # those next to each other make one span
        begins = (np.diff(windows, prepend=-2) != 1) | (np.diff(owner[windows], prepend=-1) != 0)
        ends = (np.diff(windows, append=-2) != 1) | (np.diff(owner[windows], append=-1) != 0)
        distinct = order[np.diff(kind, prepend=-1) != 0]
        unsure = distinct[parts[owner[distinct]] > 1]
        first, last = (np.concatenate((windows[edge], unsure)) for edge in (begins, ends))
        prints = [None] * int(begins.sum()) + [xxhash.xxh3_128_digest(text[i : i + LENGTH]) for i in at[unsure].tolist()]
        k, starts = owner[first], start[owner]
        spans = doc[k], text_hash[k], starts[first] + inside[first], starts[last] + inside[last] + LENGTH, prints
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(spans, SPAN.types)], schema=SPAN)

    rows, size, group, last = [], 0, 0, None
    for batch in batches:
        names = ("core", "part", "parts", "doc", "text_hash", "start", "n", "segment")
        for core, part, *rest in zip(*(batch.column(name).to_pylist() for name in names)):
            if (core, part) != last:
                last, group = (core, part), group + 1
                if size > BLOCK_BYTES:
                    yield found(rows)
                    rows, size = [], 0
            rows.append((group, *rest))
            size += len(rest[-1])
    if rows:
        yield found(rows)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (doc, text_hash, start, end) of ``texts`` (doc, text_hash, bytes) that occur more than once; they may overlap."""
    found = stored(texts.mapInArrow(_scan, "doc long, text_hash long, start int, n int, core long, whole long"), "stretches")
    again = found.groupBy("core").agg(F.count("core").alias("times")).where("times > 1")
    met = found.join(again.select("core"), "core")
    one = F.min(F.struct("doc", "text_hash", "start", "n")).alias("one")
    kinds = stored(met.groupBy("core", "whole").agg(F.count("core").alias("times"), one), "kinds")
    sure = found.join(kinds.where("times > 1").select("core", "whole"), ["core", "whole"])
    sure = sure.select("doc", "text_hash", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))

    parts = kinds.groupBy("core").agg(F.count("core").alias("kinds")).where("kinds > 1")
    doubtful = kinds.join(parts, "core").withColumn("parts", F.ceil(F.col("kinds") / PART).cast("int"))
    doubtful = doubtful.select("core", "parts", F.pmod("whole", "parts").cast("int").alias("part"), "one.*")
    own = doubtful.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("core", "parts", "part", "start", "n")).alias("own"))
    segments = texts.join(own, ["doc", "text_hash"]).select("doc", "text_hash", "bytes", F.explode("own").alias("s")).select(
        "doc", "text_hash", "s.*", F.substring("bytes", F.col("s.start") + 1, F.col("s.n") + LENGTH - 1).alias("segment")
    )
    in_order = segments.repartition("core", "part").sortWithinPartitions("core", "part")
    spans = stored(in_order.mapInArrow(_sort, "doc long, text_hash long, start int, end int, unsure binary"), "spans")
    across = spans.where("unsure is not null").groupBy("unsure").agg(F.count("unsure").alias("times")).where("times > 1")
    merged = spans.join(across.select("unsure"), "unsure").select("doc", "text_hash", "start", "end")
    return sure.union(spans.where("unsure is null").drop("unsure")).union(merged)


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are left."""
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("bytes")
    rows = documents.select(F.col("doc_id").cast("long"), data)
    texts = rows.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("bytes").alias("text_hash"), "bytes")
    spans = repeated_spans(texts.select("doc", "text_hash", "bytes")).groupBy("doc", "text_hash")
    spans = spans.agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                kept, end, n = [], 0, 0
                for span in spans or []:
                    if span["start"] > end or not n:
                        kept.append(text[end : span["start"]])
                        n += 1
                    end = max(end, span["end"])
                kept = b"".join([*kept, text[end:]])
                out.append((doc_id, len(text), len(text) - len(kept), n, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), CUT.types)], schema=CUT) if out else pa.RecordBatch.from_pylist([], CUT)

    joined = texts.join(spans, ["doc", "text_hash"], "left").select("doc_id", "bytes", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


CUT = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})
