"""What the index relays keep, write and shuffle of each message."""

import datetime as dt
import json
import os

from revlake.plans import ingest
from revlake.schemas import TOPIC_MESSAGE
from revlake.sinks.index import last_writes
from revlake.sources.topic import read_review_stream
from revlake.streaming.relays import run_raw_relay
from revlake.streaming.review_stream import await_all


def _write_topic(spark, folder):
    bodies = [json.dumps({"id": i, "content": f"made up {i}"}).encode() for i in range(20)] + [b"[1]", b"{broken"]
    rows = [(i % 2, i, dt.datetime(2026, 5, 10), body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows + rows[:5], TOPIC_MESSAGE).write.parquet(os.path.join(folder, "review_messages.parquet"))
    return bodies[:20]


def test_relay_keeps_each_message_of_a_batch_once(spark, scratch, monkeypatch):
    frame = type(spark.range(1))
    kept, persist = [], frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    bodies = _write_topic(spark, scratch)
    rows = ingest.raw_index_relay(spark, scratch).collect()
    assert sorted(bytes(r.forwarded) for r in rows) == sorted(bodies)
    assert all(r.document == bytes(r.forwarded).decode() and r["index"] == "raw" for r in rows)
    assert len(kept) == 1 and "forwarded" in kept[0] and "document" not in kept[0]


def test_last_writes_shuffle_rows_once(spark):
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only"), (None, 1, "none")], "id string, batch_id long, text string")
    last = last_writes(rows, "id")
    assert sorted(map(tuple, last.collect())) == [("a", "new"), ("b", "only")]
    assert last._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_relay_writes_compressed_files(spark, scratch):
    _write_topic(spark, scratch)
    messages = read_review_stream(spark, os.path.join(scratch, "review_messages.parquet"))
    await_all([run_raw_relay(messages, f"{scratch}/index", f"{scratch}/committed", f"{scratch}/checkpoint", trigger={"availableNow": True})])
    assert spark.read.text(f"{scratch}/index/bulk").count() == 2 * 25  # with the repeated messages
    assert all(name.endswith(".txt.gz") for name in spark.read.text(f"{scratch}/index/bulk").inputFiles())
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(f"{scratch}/committed").inputFiles())
