"""Running counts of usable reviews and their tokens per arrival day and rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.functions.text import tokenize
from revlake.operators.ingest import filter_min_tokens
from revlake.streaming.review_stream import review_stream_frames


def rating_token_counts(lake: DataFrame, min_tokens: int = 3) -> DataFrame:
    """(time, rating) -> reviews with at least ``min_tokens`` tokens, and their tokens.

    Works on a batch or a streaming DataFrame of lake rows; the aggregate is
    partial per task, so only one row per (day, rating) and task is shuffled.
    """
    kept = filter_min_tokens(lake.withColumn("words_token", tokenize("content")), min_tokens)
    return kept.groupBy("time", "rating").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.size("words_token")).cast("long").alias("tokens")
    )


def run_rating_token_counts(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the counts as checkpointed streaming state.

    Every micro-batch rewrites the (small, one row per day and rating) result
    table at ``out``, so a replayed batch writes the same table again.
    """
    counts = rating_token_counts(review_stream_frames(messages)["lake"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (w.trigger(**trigger) if trigger else w).start()
