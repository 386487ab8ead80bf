"""Streaming sinks of the review stream: debug view, lake and topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def write_debug(
    stream: DataFrame,
    checkpoint: str,
    *,
    format: str = "console",
    path: str | None = None,
    name: str | None = None,
    trigger: dict | None = None,
    num_rows: int = 20,
) -> StreamingQuery:
    """Show parsed rows in append mode.

    ``console`` prints the first ``num_rows`` rows of each micro-batch;
    ``memory`` keeps them in an in-memory table called ``name`` (for tests);
    a file format appends every row under ``path`` so the view can be read
    back without passing through the driver.
    """
    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if format == "console":
        w = w.format("console").option("numRows", str(num_rows)).option("truncate", "true")
        return _trigger(w, trigger).start()
    if format == "memory":
        return _trigger(w.format("memory"), trigger).start()
    return _trigger(w.format(format), trigger).start(path)


def write_lake(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned rows to the Parquet lake, partitioned by arrival day."""
    w = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("time")
    )
    return _trigger(w, trigger).start(root)


def write_topic(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish one unkeyed ``value`` per row.

    ``format="kafka"`` publishes to the topic named in ``options``; a file
    format appends the messages to the folder ``sink`` (exactly once, through
    the file sink's commit log).
    """
    w = stream.select("value").writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if format == "kafka":
        return _trigger(w.format("kafka").options(**(options or {})), trigger).start()
    return _trigger(w.format(format).options(**(options or {})), trigger).start(sink)


def publish_batch(df: DataFrame, sink: str, *, format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Publish a batch DataFrame's ``value`` column, one unkeyed message per row.

    ``format="kafka"`` sends to the topic named in ``options``; a file format
    appends the messages to the folder ``sink``.
    """
    w = df.select("value").write.options(**(options or {}))
    if format == "kafka":
        w.format("kafka").save()
    else:
        w.mode("append").format(format).save(sink)
