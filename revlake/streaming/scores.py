"""Scoring reviews with a saved sentiment model while the stream delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from revlake.functions.text import tokenize
from revlake.ml.training import load_model, score
from revlake.streaming.review_stream import review_stream_frames


def scored_reviews(messages: DataFrame, model_path: str, source_tz: str = "UTC") -> DataFrame:
    """Every usable review of a (streaming or batch) DataFrame of messages with its score; the rating isn't looked at."""
    reviews = review_stream_frames(messages, source_tz)["lake"].select("content", "rating", "time", "timestamp")
    scored = score(load_model(model_path), reviews.withColumn("tokens", tokenize("content")))
    return scored.select("content", "rating", "time", "timestamp", "probability", "prediction")


def run_sentiment_scores(messages: DataFrame, model_path: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append scores to the Parquet table ``out``, whose commit log keeps a restart from losing or repeating any."""
    stream = scored_reviews(messages, model_path).writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return (stream.trigger(**trigger) if trigger else stream).start(out)
