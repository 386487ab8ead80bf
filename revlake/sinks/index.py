"""Search-index bulk exports and index-then-forward relays.

An index holds documents by id, so writing a document again replaces it.
Each micro-batch is exported under its own ``batch_id`` folder (overwritten
when the batch is replayed), as Parquet rows and as gzipped bulk NDJSON
(an action line followed by the document line).  Only after the export succeeds
is the batch forwarded to the committed topic, again keyed by ``batch_id``:
delivery is at least once and every output is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from revlake.functions.payload import decode_utf8
from revlake.schemas import TOPIC_MESSAGE
from revlake.session import path_exists, spread


def index_actions(docs: DataFrame, index: str) -> DataFrame:
    """Add ``index`` (always the caller's, whatever the document says) and the
    ``bulk`` text: action line and document line."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    one_line = F.regexp_replace("document", r"[\r\n]+", " ")  # JSON has line breaks between its parts only
    return docs.withColumn("index", F.lit(index)).withColumn("bulk", F.concat(action, F.lit("\n"), one_line))


def overwrite_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", compression: str = "zstd") -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .option("compression", compression)
        .save(root)
    )


def export_index_batch(docs: DataFrame, index: str, root: str, batch_id: int) -> None:
    """Write one batch of documents to the index export (rows and bulk NDJSON)."""
    actions = index_actions(docs, index)
    overwrite_batch(actions.select("index", "doc_id", "document", *[c for c in docs.columns if c not in ("doc_id", "document", "forwarded")]), f"{root}/docs", batch_id)
    overwrite_batch(actions.select(F.col("bulk").alias("value")), f"{root}/bulk", batch_id, "text", "gzip")


def forward_batch(docs: DataFrame, root: str, batch_id: int, options: dict[str, str] | None = None) -> None:
    """Publish the forwarded bytes to the committed topic, keyed by document id.

    The topic is the folder ``root``, or with ``options`` a Kafka topic that they name.
    """
    if options is not None:
        docs.select(F.col("doc_id").alias("key"), F.col("forwarded").alias("value")).write.format("kafka").options(**options).save()
        return
    out = docs.select(
        F.col("partition").cast("int").alias("partition") if "partition" in docs.columns else F.lit(None).cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset") if "offset" in docs.columns else F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("doc_id").alias("key"),
        F.col("forwarded").alias("value"),
    )
    overwrite_batch(out, root, batch_id)


def is_forwarded(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether a batch is in the committed topic already; writing it again would make new files for its readers."""
    return path_exists(spark, f"{root}/batch_id={batch_id}")


def index_then_forward(
    stream: DataFrame,
    to_documents: Callable[[DataFrame], DataFrame],
    index: str,
    index_root: str,
    forward_root: str,
    checkpoint: str,
    reject_root: str | None = None,
    trigger: dict | None = None,
    forward_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Per micro-batch: build documents, export them, then forward them.

    Messages are forwarded to the folder ``forward_root``; with
    ``forward_options`` they go to the Kafka topic named there, where a batch
    that is run again sends its messages again.

    A micro-batch with fewer partitions than cores (a topic with few
    partitions) is spread first, since building documents runs Python.

    ``to_documents`` maps a batch to rows with ``doc_id``, ``forwarded`` and
    ``indexable`` (plus ``reason`` for rejects).  The document is the forwarded
    message as text, so a batch keeps each message only once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = to_documents(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = docs.where("indexable").drop("indexable").withColumn("document", decode_utf8("forwarded"))
            export_index_batch(good, index, index_root, batch_id)
            if reject_root is not None:
                bad = docs.where(~F.col("indexable")).drop("indexable")
                overwrite_batch(bad, reject_root, batch_id)
            if forward_options is not None or not is_forwarded(batch.sparkSession, forward_root, batch_id):
                forward_batch(good, forward_root, batch_id, forward_options)
        finally:
            docs.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (w.trigger(**trigger) if trigger else w).start()


def last_writes(rows: DataFrame, key: str) -> DataFrame:
    """One row of the latest batch for each ``key``, without ``batch_id``; rows are shuffled once."""
    others = [c for c in rows.columns if c not in (key, "batch_id")]
    together = rows.where(F.col(key).isNotNull()).repartition(key)
    last = together.groupBy(key).agg(F.max_by(F.struct(*others), "batch_id").alias("_last"))
    return last.select(key, *(F.col("_last")[c].alias(c) for c in others))


def read_index(spark: SparkSession, index_root: str) -> DataFrame:
    """Documents as the index holds them: the last write of each ``doc_id``."""
    return last_writes(spark.read.parquet(f"{index_root}/docs"), "doc_id")


def read_committed(spark: SparkSession, root: str) -> DataFrame:
    """Forwarded messages as a batch (partition, offset, timestamp, value, key)."""
    schema = T.StructType(
        TOPIC_MESSAGE.fields + [T.StructField("key", T.StringType()), T.StructField("batch_id", T.LongType())]
    )
    return spark.read.schema(schema).parquet(root)
