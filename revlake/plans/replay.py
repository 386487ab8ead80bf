"""Replaying JSON-lines files into the raw topic, and the whole review flow.

raw file -> admission -> raw topic -> raw index relay -> committed raw topic
         -> review stream -> lake (+ processed topic -> processed index relay
         -> committed processed topic)

Every streaming step runs with its own checkpoint, so rerunning the flow on
the same folders picks up where it stopped and repeats nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.operators.ingest import admit_payloads
from revlake.schemas import LAKE
from revlake.session import job, path_exists, pin_utc, work_dir
from revlake.sinks.index import overwrite_batch
from revlake.sources.json_lines import read_json_lines
from revlake.sources.topic import read_review_stream, read_topic_batch
from revlake.streaming.relays import read_processed_stream, run_processed_relay, run_raw_relay
from revlake.streaming.review_stream import ReviewStreamPaths, await_all, run_review_stream

DRAIN = {"availableNow": True}


@job
def replay_json_lines(spark: SparkSession, lines: str, topic: str, rejects: str | None = None, partition: int = 0) -> DataFrame:
    """Admit each line of the file(s) at ``lines`` and publish accepted ones.

    Accepted lines go unchanged to the topic folder ``topic`` (offset = line
    number - 1 in the given partition, arrival time = publish time); refused
    lines go to ``rejects`` with their reason.  Returns one row per line:
    line_no, accepted, reason and the line's bytes when accepted.

    The admission result is written once to a new folder under the shared
    checkpoint root and read back, so line numbers and decisions are computed
    a single time.
    """
    decided = work_dir(spark, "admission")
    admit_payloads(read_json_lines(spark, lines)).write.parquet(decided, compression="zstd")
    admitted = spark.read.parquet(decided)
    accepted, refused = admitted.where("accepted"), admitted.where(~F.col("accepted"))
    if path_exists(spark, topic):  # lines that an earlier run has published stay as they are
        published = read_topic_batch(spark, topic).where(F.col("partition") == partition)
        accepted = accepted.join(published.select((F.col("offset") + 1).alias("line_no")), "line_no", "left_anti")
    if rejects is not None and path_exists(spark, rejects):
        refused = refused.join(spark.read.parquet(rejects).select("line_no"), "line_no", "left_anti")
    accepted.select(
        F.lit(partition).cast("int").alias("partition"),
        (F.col("line_no") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("value"),
    ).write.mode("append").parquet(topic, compression="zstd")
    if rejects is not None:
        refused.select("line_no", "reason", "value").write.mode("append").parquet(rejects)
    return admitted.select("line_no", "accepted", "reason", F.when(F.col("accepted"), F.col("value")).alias("value"))


def run_json_lines_replay(lines: DataFrame, topic: str, rejects: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Admit the lines of files as they appear (``read_json_lines`` with ``streaming``) and publish accepted ones.

    A stream has no order across files: offsets rise from one micro-batch to
    the next.  A micro-batch that is run again replaces what it wrote.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        offset = F.lit(batch_id << 40) + F.monotonically_increasing_id()
        decided = admit_payloads(batch).select("file", "accepted", "reason", "value", offset.alias("offset")).persist()
        accepted = decided.where("accepted").select(F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), "value")
        try:
            overwrite_batch(accepted, topic, batch_id)
            overwrite_batch(decided.where("not accepted").select("file", "offset", "reason", "value"), rejects, batch_id)
        finally:
            decided.unpersist()

    stream = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (stream.trigger(**trigger) if trigger else stream).start()


@dataclass(frozen=True)
class FlowPaths:
    """Folders of one run of the whole flow, all under ``base``."""

    base: str

    def _at(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    @property
    def raw_topic(self) -> str:
        return self._at("raw_topic")

    @property
    def rejects(self) -> str:
        return self._at("rejects")

    @property
    def raw_index(self) -> str:
        return self._at("raw_index")

    @property
    def raw_rejects(self) -> str:
        return self._at("raw_rejects")

    @property
    def committed_raw(self) -> str:
        return self._at("committed_raw")

    @property
    def lake(self) -> str:
        return self._at("lake")

    @property
    def processed(self) -> str:
        return self._at("processed")

    @property
    def debug(self) -> str:
        return self._at("debug")

    @property
    def processed_index(self) -> str:
        return self._at("processed_index")

    @property
    def committed_processed(self) -> str:
        return self._at("committed_processed")

    @property
    def checkpoints(self) -> str:
        return self._at("checkpoints")


@job
def run_review_flow(spark: SparkSession, lines: str, base: str) -> DataFrame:
    """The whole flow from a JSON-lines file; returns the lake it wrote."""
    pin_utc(spark)
    p = FlowPaths(base)
    replay_json_lines(spark, lines, p.raw_topic, p.rejects).count()
    await_all(
        [
            run_raw_relay(
                read_review_stream(spark, p.raw_topic),
                p.raw_index,
                p.committed_raw,
                f"{p.checkpoints}/raw_relay",
                reject_root=p.raw_rejects,
                trigger=DRAIN,
            )
        ]
    )
    paths = ReviewStreamPaths(p.lake, p.processed, f"{p.checkpoints}/stream", p.debug)
    await_all(run_review_stream(read_review_stream(spark, p.committed_raw), paths, trigger=DRAIN, debug_format="parquet"))
    await_all(
        [
            run_processed_relay(
                read_processed_stream(spark, p.processed),
                p.processed_index,
                p.committed_processed,
                f"{p.checkpoints}/processed_relay",
                DRAIN,
            )
        ]
    )
    return spark.read.schema(LAKE).parquet(p.lake)
