import math
import random

import numpy as np
import pytest

from revlake.llm.vector_codes import compress, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds=2):
    """The same codes from every part's distance to every entry."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([[math.floor(float(np.float32(x)) * 256) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((points[:, None, p] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)], axis=1)

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for k in set(codes[:, p]):
                members = points[codes[:, p] == k, p]
                books[p, k] = members.sum(axis=0) // len(members)
    codes = nearest()
    errors = sum(((points[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(parts))
    return {(r[0], bytes(c.astype(np.uint8)).hex(), int(e)) for r, c, e in zip(rows, codes, errors)}, books


def test_equals_a_plain_search(spark):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(12)], i % 3) for i in range(1200)]
    rows += [(2000 + i, [0.25] * 12, None) for i in range(300)]  # equal vectors, and ties between entries
    rows += [(5000, None, 1), (5001, [], 1), (5002, [0.1] * 11 + [None], 1), (5003, [float("nan")] * 12, 1), (5004, [float("inf")] * 12, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found, books = compress(table, parts=4, entries=16)
    want, want_books = plain_codes(rows, 4, 16)
    assert {(r.vec_id, r.code, r.error) for r in found.collect()} == want
    assert (books == want_books).all()


def test_fewer_vectors_than_entries(spark):
    rows = [(1, [0.5] * 16, 1), (2, [0.5] * 16, 1), (3, [-1.0] * 16, None), (4, [1.0] * 8, None)]
    found, books = compress(spark.createDataFrame(rows, SCHEMA))
    assert {(r.vec_id, r.code, r.error) for r in found.collect()} == {(1, "00" * 16, 0), (2, "00" * 16, 0), (3, "02" * 16, 0)}
    assert books.shape == (16, 3, 1)
    found, books = compress(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="can't be cut"):
        compress(spark.createDataFrame([(1, [0.5] * 15, 1)], SCHEMA))


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3) - 4
    keys = hilbert_keys(grid)
    assert sorted(keys) == list(range(len(grid)))
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
