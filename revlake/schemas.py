"""Schemas of the records that flow through the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The three fields the stream reads from a review body; other keys are ignored.
REVIEW_PAYLOAD = T.StructType(
    [
        T.StructField("content", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField(
            "timeline",
            T.StructType([T.StructField("review_created_date", T.StringType())]),
        ),
    ]
)

# A message as landed from a topic partition.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

LAKE_VALUE = T.StructType(
    [
        T.StructField("rating", T.IntegerType()),
        T.StructField("content", T.StringType()),
        T.StructField("time", T.StringType()),
    ]
)

# The review lake; ``time`` (arrival day, yyyy-MM-dd) is the partition column.
LAKE = T.StructType(
    [
        T.StructField("review_created_date", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", LAKE_VALUE),
        T.StructField("time", T.StringType()),
    ]
)

LAKE_COLUMNS = [f.name for f in LAKE.fields]

# Rows the debug sink receives: parsed, before any cleaning.
PARSED_COLUMNS = ["review_created_date", "content", "rating", "time", "timestamp"]
