"""Compress vectors to short codes: one byte for each of 16 parts.

Product quantisation in whole numbers.  Components are scaled and rounded
down; every part position has a codebook of 64 entries, which starts as that
part of the vectors with the smallest ids and moves to the means of the parts
assigned to it, twice.  Ties go to the lower index, and all arithmetic is
exact, so neither the partitioning nor the order of rows changes a code.

The vectors are kept in chunks.  Within a chunk, the points of each part
position are sorted along a Hilbert curve and cut into flat blocks, with the
box that holds the block and the sum of its points.  In each round the
distances between box and entries leave a short list of entries that can be
nearest to any point of the block.  If it has one entry, the stored sum is all
that is needed; otherwise the block's points are compared with the short list.

Rows take no part if the vector is null, has another length than that of the
smallest id, or holds a component that is null, not finite, or not below
``LARGEST`` (distances would not fit 64 bits).  Repeated rows are coded each;
rows without an id come last when the codebooks are started.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BLOCK = 64
LARGEST = 1 << 19

CHUNKS = "vec_id array<long>, label array<long>, place binary, points binary, low binary, high binary, sums binary"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each row of ``points`` (whole numbers) along a Hilbert curve through their box.

    The curve is as fine as 63 bits allow.
    """
    n, width = points.shape
    x = (points - points.min(axis=0)).astype(np.int64).T.copy()
    needed = max(int(x.max()).bit_length(), 1)
    bits = max(min(needed, 63 // width), 1)
    x >>= max(needed - bits, 0)
    # from the highest bit down, each half is turned or mirrored so that the curve runs on
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for i in range(width):
            upper_half = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper_half, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(upper_half, lower, swap)
            x[i] ^= swap
    for i in range(1, width):
        x[i] ^= x[i - 1]
    flip = np.zeros(n, np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(n, np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(width):
            key = key << 1 | x[i] >> level & 1
    return key


@dataclass
class Part:
    """The points of one part position of a chunk, in blocks along the curve."""

    place: np.ndarray  # row of the chunk that each point belongs to
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    def short_lists(self, entries: np.ndarray) -> np.ndarray:
        """Per block and entry, whether the entry can be the nearest to a point in the block's box."""
        under, over = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and sum of the points per entry, and the entry of each point."""
        count, total = np.zeros(len(entries), np.int64), np.zeros_like(entries)
        nearest = np.empty(len(self.points), np.int64)
        for at, possible in enumerate(self.short_lists(entries)):
            listed = np.flatnonzero(possible)
            rows = slice(at * BLOCK, (at + 1) * BLOCK)
            points = self.points[rows]
            if len(listed) == 1:
                nearest[rows] = listed[0]
                count[listed[0]] += len(points)
                total[listed[0]] += self.sums[at]
                continue
            apart = points[:, None] - entries[listed]
            found = listed[np.einsum("ijk,ijk->ij", apart, apart).argmin(axis=1)]
            nearest[rows] = found
            np.add.at(count, found, 1)
            np.add.at(total, found, points)
        return count, total, nearest


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([np.concatenate(arrays).tobytes()], pa.binary())


def chunks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """One row per chunk of ``vectors`` (vec_id, label, scaled): its ids and labels and, part after part, its blocks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = batch.column(2).flatten().to_numpy().reshape(len(batch), parts, width // parts)
            starts = np.arange(0, len(batch), BLOCK)
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for part in range(parts):
                order = np.argsort(hilbert_keys(points[:, part]), kind="stable")
                ordered = points[order, part]
                blocks = (f.reduceat(ordered, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
                for column, values in zip(columns, (order, ordered, *blocks)):
                    column.append(values.astype(np.int64).ravel())
            ids = [pa.array([batch.column(i).to_pylist()], pa.list_(pa.int64())) for i in (0, 1)]
            names = [field.split()[0] for field in CHUNKS.split(", ")]
            yield pa.RecordBatch.from_arrays([*ids, *map(_packed, columns)], names)

    return vectors.mapInArrow(cut, CHUNKS)


def _parts_of(row: dict, parts: int, width: int) -> list[Part]:
    """The blocks of a row of ``chunks``."""
    shapes = {"place": (parts, -1), **dict.fromkeys(("points", "low", "high", "sums"), (parts, -1, width // parts))}
    arrays = {name: np.frombuffer(row[name], np.int64).reshape(shape) for name, shape in shapes.items()}
    return [Part(**{name: values[part] for name, values in arrays.items()}) for part in range(parts)]


def moved(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at its parts' mean, rounded down; unused ones stay.

    Tasks send one sum per entry; the driver gets as many numbers as the codebooks hold.
    """
    parts, entries, size = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for part, blocks in enumerate(_parts_of(row, parts, parts * size)):
                    count, total, _ = blocks.assign(codebooks[part])
                    totals[part, :, 0] += count
                    totals[part, :, 1:] += total
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "total"])

    found = table.select("place", "points", "low", "high", "sums").mapInArrow(sums, "at long, total long")
    totals = np.zeros(parts * entries * (size + 1), object)
    for row in found.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row["at"]] = int(row["total"])
    totals = totals.reshape(parts, entries, size + 1)
    used = totals[:, :, 0] > 0
    out = codebooks.copy()
    out[used] = totals[used][:, 1:] // totals[used][:, :1]
    return out


def coded(table: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Per vector of the chunks its vec_id, label, code (two hex digits per part) and error, the squared distance to what the code stands for."""
    parts, _, size = codebooks.shape

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = np.empty((len(row["vec_id"]), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for part, blocks in enumerate(_parts_of(row, parts, parts * size)):
                    _, _, nearest = blocks.assign(codebooks[part])
                    codes[blocks.place, part] = nearest
                    error[blocks.place] += ((blocks.points - codebooks[part][nearest]) ** 2).sum(axis=1)
                columns = [
                    pa.array(row["vec_id"], pa.int64()),
                    pa.array(row["label"], pa.int64()),
                    pa.array([c.tobytes().hex() for c in codes], pa.string()),
                    pa.array(error),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return table.mapInArrow(code, "vec_id long, label long, code string, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks (part, entry, component) that they refer to."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN counts as larger
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(usable)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = kept.select("vec_id", "label", scaled.alias("scaled")).where(F.size("scaled") > 0)
    in_order = kept.orderBy(F.col("vec_id").asc_nulls_last(), "scaled")
    smallest = in_order.first()
    width = len(smallest["scaled"]) if smallest else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    same = F.size("scaled") == width
    start = np.array([r["scaled"] for r in in_order.where(same).limit(entries).collect()], np.int64)
    start = start.reshape(-1, parts, width // parts)
    codebooks = start.transpose(1, 0, 2).copy()
    table = stored(chunks(kept.where(same), width, parts), "vector_chunks")
    for _ in range(rounds):
        codebooks = moved(table, codebooks)
    return coded(table, codebooks), codebooks
