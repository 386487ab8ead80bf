"""Reviews and ratings per day of writing, from the lake and the live topic together.

The topic feeds the lake, so most reviews come in on both sides, and some are
delivered again.  A review is known by when it was written, its exact text and
its rating, and counts once.  It counts on the day it was written, so a late
one corrects that day.

The stream remembers reviews by a digest of their text.  Each micro-batch adds
its counts per day, so only days that change are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.functions.time import arrival_day
from revlake.operators.ingest import lake_rows
from revlake.sinks.changes import MERGE_EVERY, ChangeTable

COUNTS = ("reviews", "bad_reviews", "stars", "rated")
CHANGES = "day string, " + ", ".join(f"{name} bigint" for name in COUNTS)
BAD_BELOW = 3


def identities(reviews: DataFrame) -> DataFrame:
    """What tells reviews apart: time of writing, rating and a digest of the text."""
    return reviews.select("review_created_date", "rating", F.sha2("content", 256).alias("digest"))


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Counts per day of writing; ``stars`` and ``rated`` are sum and number of the ratings from 1 to 5."""
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    return reviews.groupBy(arrival_day("review_created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating") < BAD_BELOW).alias("bad_reviews"),
        F.sum(valid).alias("stars"),
        F.count(valid).alias("rated"),
    )


def merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(*(F.sum(name).alias(name) for name in COUNTS))


def read_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per day: reviews, bad ones, and the mean rating, null where no rating is from 1 to 5."""
    mean = F.when(F.col("rated") > 0, F.col("stars") / F.col("rated"))
    return ChangeTable(root, CHANGES, merged).read(spark).select("day", "reviews", "bad_reviews", mean.alias("avg_rating"))


def run_rating_history(
    lake: DataFrame, messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    """Keep the history at ``root`` up to date from two streams: rows of the lake and messages of the topic."""
    both = identities(lake).union(identities(lake_rows(messages)))
    table = ChangeTable(root, CHANGES, merged, merge_every)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.add(daily_counts(batch), batch_id)

    stream = both.dropDuplicates().writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(update)
    return (stream.trigger(**trigger) if trigger else stream).start()
