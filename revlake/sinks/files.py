"""Batch writers for product lists, review dumps and training pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _dynamic_overwrite(df: DataFrame, *keys: str):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys or ["category"])


def write_product_lists(df: DataFrame, root: str) -> None:
    """One folder of text files per category, one ``url_path`` per line in
    ``line_no`` order.  A rerun replaces only the categories it writes.

    Rows are range-partitioned by (category, line_no), so a large category is
    written by several tasks, each a file holding a consecutive run of lines.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartitionByRange(int(parts), "category", "line_no").sortWithinPartitions("category", "line_no")
    _dynamic_overwrite(ordered.select("category", F.col("url_path").alias("value"))).text(root)


def write_review_dumps(df: DataFrame, root: str) -> None:
    """One JSON-lines dump per category (one review object per line).

    A rerun replaces only the categories it writes.
    """
    _dynamic_overwrite(df.select("category", F.col("review").alias("value"))).text(root)


def write_trainer_batches(pairs: DataFrame, groups: DataFrame, root: str) -> None:
    """Text pairs with the group they are trained in, one folder per topic partition and batch.

    A batch is gathered in one task first, so that its folder gets one file
    instead of one from every task.
    """
    rows = pairs.join(groups, ["partition", "offset", "batch_id"]).repartition("partition", "batch_id")
    _dynamic_overwrite(rows, "partition", "batch_id").parquet(root)
