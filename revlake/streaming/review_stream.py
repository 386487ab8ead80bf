"""The review stream: one stateless parse feeding three sinks.

raw messages -> parse -> (debug sink)
                      -> clean -> lake (Parquet by arrival day)
                               -> tokenize, three or more tokens -> processed topic

Each sink is its own streaming query with its own checkpoint, so a restart
resumes every output exactly where it stopped.  The plan is narrow from
source to sink: no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from revlake.operators.ingest import clean_reviews, pack_lake_value, parse_messages, processed_messages
from revlake.schemas import PARSED_COLUMNS
from revlake.sinks.streams import write_debug, write_lake, write_topic


@dataclass
class ReviewStreamPaths:
    lake: str
    processed: str
    checkpoints: str
    debug: str | None = None


def review_stream_frames(messages: DataFrame, source_tz: str = "UTC") -> dict[str, DataFrame]:
    """The three outputs of the stream as (streaming or batch) DataFrames."""
    parsed = parse_messages(messages.select("value", "timestamp"), source_tz).select(*PARSED_COLUMNS)
    lake = pack_lake_value(clean_reviews(parsed))
    return {"debug": parsed, "lake": lake, "processed": processed_messages(lake)}


def run_review_stream(
    messages: DataFrame,
    paths: ReviewStreamPaths,
    *,
    trigger: dict | None = None,
    debug_format: str = "console",
    processed_format: str = "parquet",
    processed_options: dict[str, str] | None = None,
    source_tz: str = "UTC",
) -> list[StreamingQuery]:
    """Start the debug, lake and processed-topic queries; returns their handles.

    ``trigger`` is passed to every query (for example ``{"availableNow": True}``
    to drain what has landed and stop, or ``{"processingTime": "10 seconds"}``).
    """
    frames = review_stream_frames(messages, source_tz)
    ck = paths.checkpoints.rstrip("/")
    queries = [
        write_debug(
            frames["debug"],
            f"{ck}/debug",
            format=debug_format,
            path=paths.debug,
            trigger=trigger,
        ),
        write_lake(frames["lake"], paths.lake, f"{ck}/lake", trigger),
        write_topic(
            frames["processed"],
            paths.processed,
            f"{ck}/processed",
            format=processed_format,
            options=processed_options,
            trigger=trigger,
        ),
    ]
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish (or fail)."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
