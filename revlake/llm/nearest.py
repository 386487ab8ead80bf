"""Nearest neighbours by inner product, through a forest of random-projection trees.

Vectors get one more component that makes them all equally long, so the largest
inner product is the smallest angle.  Trees are grown on a bounded sample: a
node splits by the direction between two random points of it, at the median.
Every vector is then put into one leaf of each tree.  A query walks all trees
through one shared priority queue, nearest side first, and marks the most
promising leaves; each leaf's vectors are scored exactly against its queries,
in parts of bounded size.

Equal vectors are searched as one: only the smallest ids, as many as can appear
in one answer, go into the trees, and equal queries share one search.  Vectors that are null, zero, of another
length than most, or hold null or non-finite components take no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .tables import stored

SAMPLE = 20_000
TREES = 12
LEAF = 50  # sampled vectors
LEAVES = 320  # visited by a query
LEAF_ROWS = 20_000  # vectors of a leaf in one task
LEAF_QUERIES = 20_000  # queries of a leaf in one task
SCORES_AT_ONCE = 4_000_000
TIE = 1e-12  # more than rounding changes a score, as a part of the product of both lengths


@dataclass
class Forest:
    """Nodes of all trees: a direction and where to split it; children are nodes, or leaves as negative numbers."""

    directions: np.ndarray
    splits: np.ndarray
    children: np.ndarray
    roots: list[int]

    @classmethod
    def grow(cls, points: np.ndarray, trees: int, leaf: int, seed: int = 11) -> "Forest":
        rng, nodes, leaves, roots = np.random.default_rng(seed), [], 0, []
        for _ in range(trees):
            waiting = [(np.arange(len(points)), None)]
            while waiting:
                own, above = waiting.pop()
                direction = np.subtract(*points[rng.choice(own, 2, replace=False)]) if len(own) > leaf else np.zeros(1)
                if direction.any():
                    at, along = len(nodes), points[own] @ direction
                    nodes.append([direction / np.linalg.norm(direction), np.median(along) / np.linalg.norm(direction), [0, 0]])
                    right = along > np.median(along)
                    waiting += [(own[~right], (at, 0)), (own[right], (at, 1))]
                else:
                    leaves += 1
                    at = -leaves
                if above is None:
                    roots.append(at)
                else:
                    nodes[above[0]][2][above[1]] = at
        directions = np.array([n[0] for n in nodes]).reshape(-1, points.shape[1])
        return cls(directions, np.array([n[1] for n in nodes]), np.array([n[2] for n in nodes]).reshape(-1, 2), roots)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree."""
        out = np.empty((len(points), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(points), root)
            while len(moving := np.flatnonzero(at >= 0)):
                node = at[moving]
                right = np.einsum("ij,ij->i", points[moving], self.directions[node]) > self.splits[node]
                at[moving] = self.children[node, right.astype(int)]
            out[:, tree] = at
        return out

    def likely_leaves(self, point: np.ndarray, n: int) -> list[int]:
        """The ``n`` leaves, over all trees, that the point is nearest to by the splits it is on the wrong side of."""
        margins, children = (self.directions @ point - self.splits).tolist(), self.children.tolist()
        queue, found = [(0.0, root) for root in self.roots], []
        while queue and len(found) < n:
            against, at = heapq.heappop(queue)
            if at < 0:
                found.append(at)
                continue
            left, right = children[at]
            over = margins[at] ** 2
            heapq.heappush(queue, (against + (over if margins[at] > 0 else 0.0), left))
            heapq.heappush(queue, (against + (over if margins[at] <= 0 else 0.0), right))
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and norm of the vectors that take part."""
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    norm = F.sqrt(F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda total, v: total + v * v)).alias("norm")  # null with a null component
    rows = rows.select("*", norm).where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_matches(queries: np.ndarray, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of queries and their ``n`` best points, with all ties for the last place."""
    n, step, found = min(n, len(points)), max(1, SCORES_AT_ONCE // len(points)), []
    margins = TIE * np.linalg.norm(queries, axis=1) * np.linalg.norm(points, axis=1).max()
    for at in range(0, len(queries), step):
        rough = queries[at : at + step] @ points.T
        least = np.partition(rough, -n, axis=1)[:, -n]
        query, point = np.nonzero(rough >= (least - margins[at : at + step])[:, None])
        found.append((query + at, point))
    return np.concatenate([q for q, _ in found]), np.concatenate([p for _, p in found])


def nearest(vectors: DataFrame, is_query: str, k: int = 20, leaves: int = LEAVES) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) where ``is_query`` holds, the ``k`` nearest other rows found.

    Returns query_id, rank from 1, vec_id and score, the inner product; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    digests = F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")
    same = Window.partitionBy(*digests).orderBy("vec_id")
    points = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    longest = rows.agg(F.max("norm")).first()[0] or 0.0

    def lengthened(x: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(0, longest**2 - norm**2))])

    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    grown = Forest.grow(lengthened(matrix(sample["embedding"]), sample["norm"].to_numpy()), TREES, LEAF)
    forest = spark.sparkContext.broadcast(grown)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = forest.value.leaves_of(lengthened(matrix(b.column(1)), b.column(2).to_numpy(zero_copy_only=False))) if len(b) else []
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(list(found), pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b.column(1)) if len(b) else []
            found = [forest.value.likely_leaves(np.append(q, 0.0), leaves) for q in x]
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(found, pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"])

    placed = f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, leaves array<long>"
    in_leaves = points.select("vec_id", "embedding", "norm").mapInArrow(place, placed)
    in_leaves = stored(in_leaves.select("vec_id", "embedding", F.explode("leaves").alias("leaf")), "leaves")
    queries = rows.where(is_query).select("vec_id", "embedding", *digests)
    distinct = queries.groupBy("h1", "h2").agg(F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"))
    distinct = distinct.select("vec_id", "embedding").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "vec_id")
    searches = stored(distinct.mapInArrow(look_up, placed), "searches")
    asked = searches.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))

    # leaves are as many as the sample makes, however many vectors there are
    n_rows, n_asked = in_leaves.groupBy("leaf").agg(F.count("vec_id").alias("n")), asked.groupBy("leaf").agg(F.count("vec_id").alias("m"))
    parts = n_rows.join(n_asked, "leaf").selectExpr("leaf", f"1 + n div {LEAF_ROWS} as row_parts", f"1 + m div {LEAF_QUERIES} as query_parts")
    parts = F.broadcast(stored(parts, "parts"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Deal each leaf's rows out to its ``own`` parts, and repeat them for every part of the ``other`` side."""
        part = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")).alias(own)
        df = df.join(parts, "leaf").select("vec_id", "embedding", "leaf", part, f"{other}_parts")
        return df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1))).drop(f"{other}_parts")

    def score(near: pa.Table, asked: pa.Table) -> pa.Table:
        if not near.num_rows or not asked.num_rows:
            return SCORES.empty_table()
        ids, x, asking, y = near["vec_id"].to_numpy(), matrix(near["embedding"]), asked["vec_id"].to_numpy(), matrix(asked["embedding"])
        query, found = best_matches(y, x, k + 1)
        scores = np.einsum("ij,ij->i", y[query], x[found])
        return pa.table([asking[query], ids[found], scores], schema=SCORES)

    scored = dealt(in_leaves, "row", "query").groupBy("leaf", "row", "query").cogroup(dealt(asked, "query", "row").groupBy("leaf", "row", "query"))
    scored = scored.applyInArrow(score, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best))
    answers = ranked.where(F.col("place") <= k + 1).groupBy("query_id")
    answers = answers.agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    answers = answers.join(searches.select(F.col("vec_id").alias("query_id"), *digests), "query_id").drop("query_id")
    answered = queries.select(F.col("vec_id").alias("query_id"), "h1", "h2").join(answers, ["h1", "h2"])
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    answered = answered.select("query_id", F.posexplode(others).alias("at", "found"))
    return answered.select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")


SCORES = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})
