"""Encoder-training data jobs over the trainer topic and stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.operators.pairs import (
    BATCH_SIZE,
    count_batches,
    counted_messages,
    embedding_pairs,
    in_batch_ranking_loss as ranking_loss,
    no_duplicate_groups,
    select_text_pairs,
    step_counts,
)
from revlake.session import job, work_dir
from revlake.sinks.files import write_trainer_batches
from revlake.sources.topic import read_review_stream
from revlake.streaming.count_windows import run_count_windows
from revlake.streaming.review_stream import await_all
from revlake.tables import read_table, table_glob

TOPIC = "trainer_messages"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TOPIC, ["partition", "offset", "timestamp", "value"])


@job
def text_pairs(spark: SparkSession, root: str, anchor: str = "review", positive: str = "movie") -> DataFrame:
    """(anchor, positive) texts of trainer messages that carry both keys as non-empty strings."""
    return select_text_pairs(_messages(spark, root), anchor, positive)


@job
def count_window_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Released count windows: (partition, offset, batch_id) of every message in a released batch."""
    counted = counted_messages(_messages(spark, root)).select("partition", "offset")
    return count_batches(counted, size).select("partition", "offset", "batch_id")


# Landed files that one micro-batch of the count-window stream takes on.
FILES_PER_BATCH = 8


@job
def count_window_batches_stream(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """The same count windows cut by a stream, with waiting messages kept in state."""
    base = work_dir(spark, "count_windows")
    stream = read_review_stream(spark, table_glob(root, TOPIC), max_files_per_trigger=FILES_PER_BATCH)
    await_all([run_count_windows(stream, f"{base}/batches", f"{base}/checkpoint", size, {"availableNow": True})])
    return spark.read.parquet(f"{base}/batches").select("partition", "offset", "batch_id")


def _batched_pairs(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> tuple[DataFrame, DataFrame]:
    batches = count_window_batches(spark, root, size)
    pairs = select_text_pairs(_messages(spark, root)).join(batches, ["partition", "offset"])
    return batches, pairs


@job
def no_duplicate_minibatches(spark: SparkSession, root: str, size: int = 8, seed: int = 100) -> DataFrame:
    """Groups of eight pairs per released batch with no text repeated in a group."""
    _, pairs = _batched_pairs(spark, root)
    return no_duplicate_groups(pairs, size, seed).select("partition", "offset", "batch_id", "group_id")


@job
def batch_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training and warm-up steps of every released batch."""
    batches, pairs = _batched_pairs(spark, root)
    per_batch = batches.select("partition", "batch_id").distinct()
    n_pairs = pairs.groupBy("partition", "batch_id").agg(F.count(F.lit(1)).alias("pairs"))
    joined = per_batch.join(n_pairs, ["partition", "batch_id"], "left").fillna(0, ["pairs"])
    return step_counts(joined.withColumn("pairs", F.col("pairs").cast("long"))).select(
        "partition", "batch_id", "pairs", "steps", "warmup"
    )


@job
def in_batch_ranking_loss(spark: SparkSession, root: str) -> DataFrame:
    """The in-batch ranking objective on stored embeddings paired within each label."""
    emb = read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"])
    return ranking_loss(embedding_pairs(emb)).select("label", "group_id", "pairs", "loss")


@job
def encoder_pair_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Released batches with their pairs grouped for the trainer, and step counts.

    Each batch's grouped pairs are written for the trainer under ``out``.
    """
    batches, pairs = _batched_pairs(spark, root)
    grouped = no_duplicate_groups(pairs)
    write_trainer_batches(pairs, grouped, out or work_dir(spark, "trainer_batches"))
    messages = batches.groupBy("partition", "batch_id").agg(F.count(F.lit(1)).alias("messages"))
    n_pairs = pairs.groupBy("partition", "batch_id").agg(F.count(F.lit(1)).alias("pairs"))
    n_groups = grouped.groupBy("partition", "batch_id").agg(F.countDistinct("group_id").alias("groups"))
    joined = (
        messages.join(n_pairs, ["partition", "batch_id"], "left")
        .join(n_groups, ["partition", "batch_id"], "left")
        .fillna(0, ["pairs", "groups"])
        .withColumn("pairs", F.col("pairs").cast("long"))
        .withColumn("groups", F.col("groups").cast("long"))
    )
    return step_counts(joined).select("partition", "batch_id", "messages", "pairs", "groups", "steps", "warmup")


# DuckDB statements of what some of these jobs return, over the input tables
# registered as views under their names.

TEXT_PAIRS_SQL = r"""
WITH m AS (SELECT partition, "offset", decode(value) AS body FROM trainer_messages)
SELECT partition, "offset", json_extract_string(body, '$.review') AS anchor, json_extract_string(body, '$.movie') AS positive
FROM m
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.review') = 'VARCHAR' AND json_type(body, '$.movie') = 'VARCHAR'
  AND json_extract_string(body, '$.review') <> '' AND json_extract_string(body, '$.movie') <> ''
"""

COUNT_WINDOW_BATCHES_SQL = r"""
WITH counted AS (
  SELECT partition, "offset",
         row_number() OVER (PARTITION BY partition ORDER BY "offset") AS rk,
         count(*) OVER (PARTITION BY partition) AS n
  FROM trainer_messages WHERE json_valid(decode(value))
)
SELECT partition, "offset", CAST((rk - 1) // 300 AS BIGINT) AS batch_id
FROM counted WHERE (rk - 1) // 300 < (n - 1) // 300
"""

BATCH_STEP_COUNTS_SQL = f"""
WITH b AS ({COUNT_WINDOW_BATCHES_SQL}), p AS ({TEXT_PAIRS_SQL}),
per AS (
  SELECT b.partition, b.batch_id, CAST(count(p."offset") AS BIGINT) AS pairs
  FROM b LEFT JOIN p ON b.partition = p.partition AND b."offset" = p."offset"
  GROUP BY b.partition, b.batch_id
)
SELECT partition, batch_id, pairs, CAST(pairs // 8 AS BIGINT) AS steps, CAST((pairs // 8) * 3 // 10 AS BIGINT) AS warmup FROM per
"""
