"""Jobs over the raw review topic: admission, parsing, the review stream and
its side outputs, running counts and index relays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.operators.ingest import (
    LEGACY_FIELDS,
    admit_payloads,
    clean_reviews,
    field_catalogue,
    filter_min_tokens,
    lake_rows,
    parse_messages,
    processed_messages,
    require_fields,
    with_tokens,
)
from revlake.operators.search import build_index, search
from revlake.functions.payload import decode_utf8, parse_review
from revlake.functions.time import arrival_day, parse_review_time
from revlake.schemas import LAKE, PARSED_COLUMNS
from revlake.session import job, pin_utc, spread, work_dir
from revlake.sinks.index import last_writes, read_committed, read_index
from revlake.sinks.streams import publish_batch
from revlake.sources.lake import read_lake_stream
from revlake.sources.topic import read_review_stream
from revlake.streaming.counts import rating_token_counts, run_rating_token_counts
from revlake.streaming.current_reviews import read_current_reviews, run_current_reviews
from revlake.streaming.quarantine import read_quarantine, run_quarantine
from revlake.streaming.rating_history import read_rating_history, run_rating_history
from revlake.streaming.relays import read_processed_stream, run_processed_relay, run_raw_relay
from revlake.streaming.review_stream import ReviewStreamPaths, await_all, run_review_stream
from revlake.tables import table_glob, table_path

TOPIC = "review_messages"
DRAIN = {"availableNow": True}


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, TOPIC)).select("partition", "offset", "timestamp", "value")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return spread(_scan(spark, root))


def _per_position(df: DataFrame) -> DataFrame:
    """One row per topic position (replayed copies of a landed batch collapse).

    Applied after the per-message work: copies are identical, so deduplicating
    the small result columns gives the same rows while the shuffle carries a
    few bytes per message instead of every body.
    """
    return df.dropDuplicates(["partition", "offset"])


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_review_stream(spark, table_glob(root, TOPIC))


@job
def daily_rating_token_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day and rating: usable reviews with 3+ tokens and their token total (batch)."""
    pin_utc(spark)
    return rating_token_counts(lake_rows(_messages(spark, root))).select("time", "rating", "reviews", "tokens")


@job
def parse_review_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its parsed content, rating and unparsed date text."""
    p = parse_review("value")
    return _messages(spark, root).select(
        "partition",
        "offset",
        p["content"].alias("content"),
        p["rating"].alias("rating"),
        p["timeline"]["review_created_date"].alias("review_created_date_text"),
    )


@job
def review_event_time(spark: SparkSession, root: str, source_tz: str = "UTC") -> DataFrame:
    """Per topic position: date text, UTC event time, arrival day and lag in seconds."""
    pin_utc(spark)
    text = parse_review("value")["timeline"]["review_created_date"]
    df = _messages(spark, root).select("partition", "offset", "timestamp", text.alias("date_text"))
    created = parse_review_time("date_text", source_tz)
    lag = F.when(
        created.isNotNull(),
        (F.unix_micros("timestamp") - F.unix_micros(created)) / F.lit(1_000_000),
    )
    return _per_position(
        df.select(
            "partition",
            "offset",
            "date_text",
            created.alias("review_created_date"),
            arrival_day("timestamp").alias("time"),
            F.when(lag.isNotNull(), F.when(lag >= 0, F.floor(lag)).otherwise(F.ceil(lag))).cast("long").alias("lag_seconds"),
        )
    )


@job
def payload_admission(spark: SparkSession, root: str) -> DataFrame:
    """Per topic position: would the gateway admit the body, and why not."""
    return _per_position(admit_payloads(_messages(spark, root)).select("partition", "offset", "accepted", "reason"))


@job
def legacy_field_check(spark: SparkSession, root: str, fields: tuple[str, ...] = LEGACY_FIELDS) -> DataFrame:
    """Per topic position: does the body carry every legacy review key."""
    return _per_position(require_fields(_messages(spark, root), fields).select("partition", "offset", "complete", "missing"))


@job
def processed_topic_messages(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Processed-topic messages for kept reviews with 3+ tokens (batch form),
    published to the processed topic folder ``topic`` and read back from it."""
    pin_utc(spark)
    target = topic or work_dir(spark, "processed_topic")
    publish_batch(processed_messages(lake_rows(_messages(spark, root))), target)
    return spark.read.schema("value string").parquet(target)


@job
def review_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the review stream over the whole topic; returns the lake it wrote.

    The processed topic and the debug view are written beside the lake.
    """
    pin_utc(spark)
    base = work_dir(spark, "review_stream")
    paths = ReviewStreamPaths(f"{base}/lake", f"{base}/processed", f"{base}/checkpoints", f"{base}/debug")
    await_all(run_review_stream(_topic_stream(spark, root), paths, trigger=DRAIN, debug_format="parquet"))
    return spark.read.schema(LAKE).parquet(paths.lake).select(*[f.name for f in LAKE.fields])


@job
def current_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every review by id, from the topic consumed as a stream."""
    base = work_dir(spark, "current_reviews")
    await_all([run_current_reviews(_topic_stream(spark, root), f"{base}/table", f"{base}/checkpoint", DRAIN)])
    return read_current_reviews(spark, f"{base}/table")


@job
def dropped_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every message that the review stream drops, with its bytes and what it lacks, set aside by a stream."""
    base = work_dir(spark, "dropped_reviews")
    await_all([run_quarantine(_topic_stream(spark, root), f"{base}/table", f"{base}/checkpoint", DRAIN)])
    return read_quarantine(spark, f"{base}/table")


@job
def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, bad reviews and mean rating per day of writing, from the lake and the topic as one stream."""
    base, lake = work_dir(spark, "rating_history"), read_lake_stream(spark, table_glob(root, "review_lake"))
    await_all([run_rating_history(lake, _topic_stream(spark, root), f"{base}/table", f"{base}/checkpoint", DRAIN)])
    return read_rating_history(spark, f"{base}/table")


@job
def index_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the raw documents with its JSON types, for the mapping of the raw index."""
    return field_catalogue(_messages(spark, root))


QUERIES = ("giao hàng chậm", "Tai Nghe hỏng", "đóng gói cẩn thận")


@job
def review_search(spark: SparkSession, root: str, queries: tuple[str, ...] = QUERIES, k: int = 10) -> DataFrame:
    """Index the processed reviews and return the most relevant ones for each query."""
    parsed = clean_reviews(parse_messages(_messages(spark, root)))
    kept = _per_position(filter_min_tokens(with_tokens(parsed)).select("partition", "offset", "content"))
    return search(spark, build_index(with_tokens(kept), work_dir(spark, "review_search")), queries, k)


@job
def debug_parsed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed message before cleaning, as the debug sink of the stream receives it."""
    pin_utc(spark)
    base = work_dir(spark, "debug_stream")
    parsed = parse_messages(_topic_stream(spark, root).select("value", "timestamp")).select(*PARSED_COLUMNS)
    q = (
        parsed.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**DRAIN)
        .start(f"{base}/rows")
    )
    await_all([q])
    return spark.read.schema(parsed.schema).parquet(f"{base}/rows")


@job
def read_review_topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic as a stream from its earliest record: body bytes and broker time."""
    base = work_dir(spark, "topic_read")
    stream = _topic_stream(spark, root).select("value", "timestamp")
    q = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**DRAIN)
        .start(f"{base}/rows")
    )
    await_all([q])
    return spark.read.schema(stream.schema).parquet(f"{base}/rows")


@job
def stream_daily_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-day, per-rating counts kept as checkpointed streaming state."""
    pin_utc(spark)
    base = work_dir(spark, "rating_counts")
    q = run_rating_token_counts(_topic_stream(spark, root), f"{base}/counts", f"{base}/checkpoint", DRAIN)
    await_all([q])
    return spark.read.parquet(f"{base}/counts").select("time", "rating", "reviews", "tokens")


@job
def raw_index_relay(spark: SparkSession, root: str) -> DataFrame:
    """Index raw messages (JSON objects) and forward their bytes once indexed."""
    pin_utc(spark)
    base = work_dir(spark, "raw_relay")
    q = run_raw_relay(
        _topic_stream(spark, root),
        f"{base}/index",
        f"{base}/committed",
        f"{base}/checkpoint",
        reject_root=f"{base}/rejects",
        trigger=DRAIN,
    )
    await_all([q])
    return _indexed_and_forwarded(spark, base).select("partition", "offset", "index", "doc_id", "document", "forwarded")


@job
def processed_index_relay(spark: SparkSession, root: str) -> DataFrame:
    """Run the review stream, then index and forward its processed messages."""
    pin_utc(spark)
    base = work_dir(spark, "processed_relay")
    paths = ReviewStreamPaths(f"{base}/lake", f"{base}/processed", f"{base}/checkpoints", f"{base}/debug")
    await_all(run_review_stream(_topic_stream(spark, root), paths, trigger=DRAIN, debug_format="parquet"))
    q = run_processed_relay(
        read_processed_stream(spark, paths.processed), f"{base}/index", f"{base}/committed", f"{base}/checkpoints/relay", DRAIN
    )
    await_all([q])
    return _indexed_and_forwarded(spark, base).select("index", "doc_id", "document", "forwarded")


def _indexed_and_forwarded(spark: SparkSession, base: str) -> DataFrame:
    """Index documents joined to the message forwarded for each (latest copy)."""
    docs = read_index(spark, f"{base}/index")
    forwarded = read_committed(spark, f"{base}/committed")
    sent = forwarded.select(F.col("key").alias("doc_id"), F.col("value").alias("forwarded"), "batch_id")
    return docs.join(last_writes(sent, "doc_id"), "doc_id")


@job
def product_message_share(spark: SparkSession, root: str, hot_share: float = 0.01) -> DataFrame:
    """Messages per product in the raw topic, their share of all messages, and
    whether the product is hot (above ``hot_share``, the salted joins' threshold).

    Bodies without a product id (legacy records, broken JSON) form the null
    product.  One partial-aggregated group-by and one scalar total.
    """
    pid = F.from_json(decode_utf8("value"), "product_id bigint")["product_id"]
    counts = _messages(spark, root).select(pid.alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("messages")
    )
    total = counts.agg(F.sum("messages")).first()[0] or 0
    share = F.col("messages") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select(
        "product_id", F.col("messages").cast("long"), share.alias("share"), (share > hot_share).alias("is_hot")
    )


@job
def review_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per product: distinct review ids, ids delivered again at another topic
    position (redeliveries), extra copies of already-landed positions
    (replayed batches), and the first and last arrival.

    Aggregated in stages (position, then review id, then product), each a
    partial aggregate, so a product holding a large share of the topic is
    never gathered into one task.  Bodies without a review id are left out.
    """
    ids = F.from_json(decode_utf8("value"), "id bigint, product_id bigint")
    msgs = _messages(spark, root).select(
        "partition", "offset", "timestamp", ids["id"].alias("review_id"), ids["product_id"].alias("product_id")
    ).where(F.col("review_id").isNotNull())
    positions = msgs.groupBy("product_id", "review_id", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    per_review = positions.groupBy("product_id", "review_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("copies") - 1).alias("replayed"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_review.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum((F.col("positions") > 1).cast("long")).alias("redelivered_reviews"),
        F.sum(F.col("positions") - 1).alias("redeliveries"),
        F.sum("replayed").cast("long").alias("replayed_rows"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    ).select(
        "product_id",
        F.col("reviews").cast("long"),
        F.col("redelivered_reviews").cast("long"),
        F.col("redeliveries").cast("long"),
        "replayed_rows",
        "first_arrival",
        "last_arrival",
    )
