"""Index relays for the raw and the processed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.functions.payload import gateway_parse
from revlake.sinks.index import index_then_forward

RAW_INDEX = "raw"
PROCESSED_INDEX = "processed"


def raw_documents(batch: DataFrame) -> DataFrame:
    """Raw messages to index documents: JSON objects are indexable.

    ``doc_id`` is the message's topic position, so a replayed or redelivered
    copy of the same record overwrites its document.
    """
    g = gateway_parse(F.col("value"))
    return batch.select(
        "partition",
        "offset",
        F.concat(F.lit("p"), F.col("partition").cast("string"), F.lit("-o"), F.col("offset").cast("string")).alias("doc_id"),
        F.col("value").alias("forwarded"),
        g["is_object"].alias("indexable"),
        F.when(~g["parses"], "invalid json").when(~g["is_object"], "not a JSON object").alias("reason"),
    )


def processed_documents(batch: DataFrame) -> DataFrame:
    """Processed messages to documents; ``doc_id`` is the message's place in
    the processed topic (file and row), the same when a batch is replayed."""
    return batch.select(
        F.sha2(F.concat_ws("#", "_file", F.col("_row").cast("string")), 256).substr(1, 32).alias("doc_id"),
        F.col("value").cast("binary").alias("forwarded"),
        F.lit(True).alias("indexable"),
    )


def run_raw_relay(stream: DataFrame, index_root: str, forward_root: str, checkpoint: str, reject_root: str | None = None, trigger: dict | None = None, forward_options: dict[str, str] | None = None) -> StreamingQuery:
    """``forward_options`` name a Kafka topic to forward to, instead of the folder ``forward_root``."""
    return index_then_forward(stream, raw_documents, RAW_INDEX, index_root, forward_root, checkpoint, reject_root, trigger, forward_options)


def run_processed_relay(stream: DataFrame, index_root: str, forward_root: str, checkpoint: str, trigger: dict | None = None, forward_options: dict[str, str] | None = None) -> StreamingQuery:
    """``stream`` must carry ``_file`` and ``_row`` (see ``read_processed_stream``)."""
    return index_then_forward(stream, processed_documents, PROCESSED_INDEX, index_root, forward_root, checkpoint, None, trigger, forward_options)


def read_processed_stream(spark, path: str | None = None, *, format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The processed topic as a stream, with each message's place in it.

    A folder topic gives the file and row of each message; a Kafka topic
    (``format="kafka"``, topic and servers in ``options``) gives the topic
    partition and offset.  Either identifies a message across replays.
    """
    if format == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load().select(
            F.col("value").cast("string").alias("value"),
            F.concat_ws(":", "topic", F.col("partition").cast("string")).alias("_file"),
            F.col("offset").alias("_row"),
        )
    return spark.readStream.schema("value string").format(format).load(path).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
