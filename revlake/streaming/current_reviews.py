"""A table of the newest version of every review, kept up to date by a stream.

Reviews arrive again: redelivered at a later place of the topic, or with a
whole batch that is replayed.  The version with the latest arrival counts, and
on ties the one at the higher partition, then offset, in whatever order they
come in.

The stream remembers which places of the topic it has counted, and each
micro-batch adds its changes to the table, one row per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.operators.ingest import clean_reviews, parse_messages
from revlake.sinks.changes import MERGE_EVERY, ChangeTable

# What decides between versions comes first.
VERSION = ["timestamp", "partition", "offset", "product_id", "content", "rating", "review_created_date"]
CHANGES = """
    review_id bigint,
    newest struct<timestamp: timestamp, partition: int, offset: bigint, product_id: bigint,
                  content: string, rating: int, review_created_date: timestamp>,
    versions bigint
"""


def identified_reviews(messages: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Usable reviews whose body has an id that is a whole number, with their place in the topic."""
    parsed = parse_messages(messages.select("partition", "offset", "timestamp", "value"), source_tz, ["id", "product_id"])
    return clean_reviews(parsed).where("id is not null").select(F.col("id").alias("review_id"), *VERSION)


def changes(reviews: DataFrame) -> DataFrame:
    """Per review its newest version and how many came in; every place of the topic must occur once."""
    return reviews.groupBy("review_id").agg(F.max(F.struct(*VERSION)).alias("newest"), F.count(F.lit(1)).alias("versions"))


def merged(rows: DataFrame) -> DataFrame:
    """One row per review from several tables of changes."""
    return rows.groupBy("review_id").agg(F.max("newest").alias("newest"), F.sum("versions").alias("versions"))


def read_current_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per review: its newest version and the number of its versions."""
    table = ChangeTable(root, CHANGES, merged).read(spark)
    fields = ("product_id", "content", "rating", "review_created_date", "timestamp")
    return table.select("review_id", *(F.col("newest")[f].alias(f) for f in fields), "versions")


def run_current_reviews(
    messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_EVERY, source_tz: str = "UTC"
) -> StreamingQuery:
    """Keep the table at ``root`` up to date from a stream of messages.

    The places counted are streaming state; on a long-lived topic, keep that
    in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    fresh = identified_reviews(messages, source_tz).dropDuplicates(["partition", "offset"])

    table = ChangeTable(root, CHANGES, merged, merge_every)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.add(changes(batch), batch_id)

    stream = fresh.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(update)
    return (stream.trigger(**trigger) if trigger else stream).start()
