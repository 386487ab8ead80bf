"""Reading the review lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.schemas import LAKE, LAKE_COLUMNS

COPY_BLOCK = 10_000


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The whole lake with its declared schema (``time`` stays a string)."""
    return spark.read.schema(LAKE).parquet(root).select(*LAKE_COLUMNS)


def read_lake_stream(spark: SparkSession, root: str) -> DataFrame:
    """The lake as a stream: what it holds now, then what is added."""
    return spark.readStream.schema(LAKE).parquet(root).select(*LAKE_COLUMNS)


def with_row_keys(rows: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of the row's columns and, for equal rows, the number of the copy.

    It depends on the lake's rows alone, not on the files they lie in.  Seeded
    sampling uses it.  Only hashes are shuffled to find rows that may have
    copies, and only those rows are grouped with their texts.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*LAKE_COLUMNS))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    single = hashed.join(again, "_hash", "left_anti").select(*LAKE_COLUMNS, F.xxhash64(*LAKE_COLUMNS, F.lit(0).cast("long")).alias("row_key"))
    # equal rows are counted before the shuffle and dealt out again after it, in blocks
    counted = hashed.join(again, "_hash", "left_semi").groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPY_BLOCK).cast("long")))
    blocks = counted.withColumn("_from", block)
    copies = F.explode(F.sequence(F.col("_from"), F.least(F.col("_n"), F.col("_from") + COPY_BLOCK) - 1))
    return single.union(blocks.withColumn("_copy", copies).select(*LAKE_COLUMNS, F.xxhash64(*LAKE_COLUMNS, "_copy").alias("row_key")))


def read_day(spark: SparkSession, root: str, day: str, with_key: bool = False) -> DataFrame:
    """One arrival day.  On a lake partitioned by ``time`` only that folder is read."""
    rows = read_lake(spark, root).where(F.col("time") == F.lit(day))
    return with_row_keys(rows) if with_key else rows


def lake_days(spark: SparkSession, root: str) -> DataFrame:
    """Rows per arrival day (a small aggregate)."""
    return spark.read.schema(LAKE).parquet(root).groupBy("time").agg(F.count(F.lit(1)).alias("rows"))


def busiest_day(spark: SparkSession, root: str) -> str:
    """The day with the most rows (latest on ties); the default training day."""
    row = lake_days(spark, root).orderBy(F.desc("rows"), F.desc("time")).first()
    if row is None:
        raise ValueError(f"the lake at {root} holds no rows")
    return row["time"]
