"""Intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it from there.

    What follows neither computes it again nor depends on an executor that held it.
    So the shuffle files that it was made from go at once, and don't fill the disk
    until Spark's next garbage collection.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id of ``links`` (a long, b long) with the smallest id it is connected to.

    Large-star and small-star steps take turns: each id's neighbours are tied to
    the smallest of them until only stars are left, in a number of turns near the
    logarithm of the longest path.  No neighbourhood is gathered in one place.
    Returns id and component, for linked ids only.
    """
    tied = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(tied, "links")
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = edges.agg(F.count("a").alias("n"), digest.alias("digest")).first()
        if now == before or not now.n:
            break
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a <> b")
        tied = small.union(smallest.select("a", F.col("m").alias("b"))).distinct()
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
