"""Replaying a JSON-lines file: one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.operators.ranking import blocked_row_number


def read_json_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of the file(s) at ``path`` with their raw bytes.

    Batch reads number the lines from 1 in file order (files by path) as
    ``line_no``.  Lines are numbered per file split and offset by the sizes of
    earlier splits, so no single task sees the whole file.  A stream yields
    ``file`` and ``value`` only, since a stream has no global line order.
    """
    if streaming:
        return spark.readStream.text(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")
        )
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").cast("binary").alias("value"),
    )
    numbered = blocked_row_number(lines, [], ["_file", "_start"], ["_mid"], out="line_no")
    return numbered.select("line_no", "value")
