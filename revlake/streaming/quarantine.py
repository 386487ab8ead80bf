"""A table of the messages that the review stream drops, so that losses can be explained and replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revlake.operators.ingest import dropped_messages

QUARANTINE = "partition int, offset bigint, time string, value binary, faults array<string>"


def run_quarantine(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, source_tz: str = "UTC") -> StreamingQuery:
    """Append dropped messages to the Parquet table ``out`` by arrival day, each place of the topic once.

    The table's commit log keeps a restart from losing or repeating any.  Only
    the places of dropped messages are kept as streaming state.
    """
    dropped = dropped_messages(messages, source_tz).dropDuplicates(["partition", "offset"])
    stream = dropped.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).partitionBy("time")
    return (stream.trigger(**trigger) if trigger else stream).start(out)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(out).select("partition", "offset", "time", "value", "faults")
