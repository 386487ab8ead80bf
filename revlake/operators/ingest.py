"""Admission, parsing and cleaning of review messages.

All of these are narrow (no shuffle), so a stream built from them stays a
single pipelined stage from source to sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from revlake.functions.payload import decode_utf8, field_types, gateway_parse, parse_review
from revlake.functions.text import tokenize
from revlake.functions.time import arrival_day, parse_review_time

REJECT_FORMAT = "Data format error"
REJECT_JSON = "invalid json"

LEGACY_FIELDS = ("critic", "movie", "state", "date")


def admit_payloads(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``accepted`` and ``reason`` as the ingest gateway decides them.

    A body is accepted when it parses as JSON and is truthy.  Empty objects and
    arrays, empty strings, zeros, false and null are refused as a format error;
    text that does not parse (blank, truncated, trailing text, invalid UTF-8)
    is refused as invalid JSON.
    """
    g = gateway_parse(F.col(value_col).cast("binary"))
    return (
        df.withColumn("_g", g)
        .withColumn("accepted", F.col("_g.parses") & F.col("_g.truthy"))
        .withColumn(
            "reason",
            F.when(~F.col("_g.parses"), F.lit(REJECT_JSON))
            .when(~F.col("_g.truthy"), F.lit(REJECT_FORMAT)),
        )
        .drop("_g")
    )


def require_fields(df: DataFrame, fields: Sequence[str] = LEGACY_FIELDS, value_col: str = "value") -> DataFrame:
    """Add ``complete`` (every field present at the top level) and ``missing``.

    A key holding null counts as present.  ``missing`` lists absent fields in
    the given order, empty when complete and null when the body is not a JSON
    object.
    """
    wanted = F.array(*[F.lit(f) for f in fields])
    g = gateway_parse(F.col(value_col).cast("binary"))
    return (
        df.withColumn("_g", g)
        .withColumn(
            "missing",
            F.when(F.col("_g.is_object"), F.filter(wanted, lambda k: ~F.array_contains(F.col("_g.keys"), k))),
        )
        .withColumn("complete", F.coalesce(F.size("missing") == 0, F.lit(False)))
        .drop("_g")
    )


def parse_messages(df: DataFrame, source_tz: str = "UTC", ids: Sequence[str] = ()) -> DataFrame:
    """Parsed and flattened review rows, as the stream's debug sink shows them.

    Keeps every input row (nulls included); ``time`` is the arrival day of the
    broker ``timestamp``.  Other input columns are kept in front, and the whole
    numbers under the keys ``ids`` of the body are added at the end.
    """
    keep = [c for c in df.columns if c not in ("value", "timestamp")]
    # The parse sits in a generator so later filters cannot be pushed below it
    # and copy it: every body is parsed exactly once, for all three fields.
    once = df.select(*keep, F.inline(F.array(F.struct(parse_review("value", ids).alias("_p"), F.col("timestamp").alias("timestamp")))))
    p = F.col("_p")
    return once.select(
        *keep,
        parse_review_time(p["timeline"]["review_created_date"], source_tz).alias("review_created_date"),
        p["content"].alias("content"),
        p["rating"].alias("rating"),
        arrival_day("timestamp").alias("time"),
        F.col("timestamp"),
        *(p[name].alias(name) for name in ids),
    )


def filter_nonempty(df: DataFrame, col: str = "content") -> DataFrame:
    """Drop null and empty text; whitespace-only text is kept."""
    return df.where(F.col(col) != "")


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def clean_reviews(parsed: DataFrame) -> DataFrame:
    """Rows fit for the lake: non-empty content and no null among the five fields."""
    cols = ["review_created_date", "content", "rating", "timestamp", "time"]
    return drop_incomplete(filter_nonempty(parsed), cols)


def dropped_messages(messages: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """The messages that ``clean_reviews`` leaves out, unchanged, with their arrival day.

    ``faults`` names what the parsed message lacks: content (null or empty),
    rating or review_created_date.
    """
    kept_bytes = messages.select("partition", "offset", "timestamp", "value", F.col("value").alias("body"))
    parsed = parse_messages(kept_bytes, source_tz)
    lacks = {
        "content": F.coalesce(F.col("content") == "", F.lit(True)),
        "rating": F.col("rating").isNull(),
        "review_created_date": F.col("review_created_date").isNull(),
    }
    faults = F.array_compact(F.array(*(F.when(missing, name) for name, missing in lacks.items())))
    found = parsed.select("partition", "offset", "time", F.col("body").alias("value"), faults.alias("faults"))
    return found.where(F.size("faults") > 0)


def field_catalogue(messages: DataFrame) -> DataFrame:
    """Every field of the JSON objects among ``messages`` with its types, how many have it, and when.

    ``conflict`` marks fields of more than one type, which a typed index would
    refuse.  A place of the topic counts once, however often it was replayed.
    """
    read = messages.select("partition", "offset", "timestamp", field_types("value").alias("fields"))
    once = read.where("fields is not null").dropDuplicates(["partition", "offset"])
    fields = once.select("timestamp", F.inline("fields")).groupBy("path", "type").agg(
        F.count(F.lit(1)).alias("documents"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return fields.withColumn("conflict", F.count("type").over(Window.partitionBy("path")) > 1)


def pack_lake_value(df: DataFrame) -> DataFrame:
    """Add ``value`` = struct(rating, content, time) and order columns as the lake."""
    return df.select(
        "review_created_date",
        "content",
        "rating",
        "timestamp",
        F.struct("rating", "content", "time").alias("value"),
        "time",
    )


def lake_rows(messages: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Messages (value, timestamp) to cleaned lake rows."""
    return pack_lake_value(clean_reviews(parse_messages(messages.select("value", "timestamp"), source_tz)))


def with_tokens(df: DataFrame, col: str = "content", out: str = "words_token") -> DataFrame:
    return df.withColumn(out, tokenize(col))


def filter_min_tokens(df: DataFrame, n: int = 3, col: str = "words_token") -> DataFrame:
    """Keep rows with at least ``n`` tokens, empty tokens counted."""
    return df.where(F.size(col) >= n)


def encode_processed(df: DataFrame) -> DataFrame:
    """One JSON ``value`` per row: words_token, content, time, timestamp (in that order)."""
    return df.select(F.to_json(F.struct("words_token", "content", "time", "timestamp")).alias("value"))


def processed_messages(lake: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Cleaned rows to processed-topic messages (tokens, content, day, arrival time)."""
    return encode_processed(filter_min_tokens(with_tokens(lake), min_tokens))


def decoded_text(df: DataFrame, value_col: str = "value", out: str = "text") -> DataFrame:
    return df.withColumn(out, decode_utf8(value_col))
