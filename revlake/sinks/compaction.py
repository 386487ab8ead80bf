"""Rewriting the review lake: few files per day, and no copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.schemas import LAKE, LAKE_COLUMNS
from revlake.sinks.versions import newest_version, write_version

FILE_BYTES = 256 << 20


def compact_lake(lake: DataFrame, root: str, file_bytes: int = FILE_BYTES) -> str:
    """Write the distinct rows of ``lake`` as the next version of the lake at ``root``; returns its folder.

    Rows are copies only if they are equal in every column.  They collapse in
    the tasks that read them, so a batch that was replayed very often costs no
    single task.  Each day then gets one file per ``file_bytes`` of text.
    """
    spark = lake.sparkSession
    rows = lake.select(*LAKE_COLUMNS).distinct()
    texts = F.sum(F.octet_length("content") + F.octet_length("value.content"))
    days = lake.groupBy("time").agg(F.ceil((texts + 1) / file_bytes).alias("_files"))
    part = F.pmod(F.xxhash64("content", "timestamp", "review_created_date"), F.coalesce("_files", F.lit(1)))
    placed = rows.join(days, "time").withColumn("_part", part).repartition("time", "_part")
    last = newest_version(spark, root)
    return write_version(placed.select(*LAKE_COLUMNS), root, last[0] + 1 if last else 1, ["time"])


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the lake at ``root``."""
    found = newest_version(spark, root)
    if found is None:
        raise ValueError(f"no complete lake at {root}")
    return spark.read.schema(LAKE).parquet(found[1]).select(*LAKE_COLUMNS)
