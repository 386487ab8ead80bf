"""Streams over several landed files: restart on checkpoints, and stream
results equal to the batch forms, on messages built here."""

import datetime as dt
import json
import os
import random
import time

from revlake.operators.ingest import lake_rows, processed_messages
from revlake.operators.pairs import count_batches, counted_messages
from revlake.plans.replay import replay_json_lines, run_json_lines_replay
from revlake.schemas import LAKE, TOPIC_MESSAGE
from revlake.sources.json_lines import read_json_lines
from revlake.sources.topic import read_review_stream, read_topic_batch
from revlake.streaming.count_windows import run_count_windows
from revlake.streaming.counts import rating_token_counts, run_rating_token_counts
from revlake.streaming.review_stream import ReviewStreamPaths, await_all, run_review_stream


def _bodies(n, seed=5):
    # made-up review bodies, some dirty, some repeated
    rnd = random.Random(seed)
    words = ["giao", "hàng", "NHANH", "tốt", "", "rẻ!"]
    out = []
    for i in range(n):
        kind = i % 11
        if kind == 0:
            out.append(b"{bad")
        elif kind == 1:
            out.append(b"[]")
        elif kind == 2:
            out.append(json.dumps({"content": "", "rating": 5, "timeline": {"review_created_date": "2026-06-01 1:2:3"}}).encode())
        else:
            text = " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 8)))
            date = f"2026-06-{rnd.randint(1, 28)} {rnd.randint(0, 23)}:{rnd.randint(0, 59)}:00" if kind != 3 else "not a date"
            out.append(json.dumps({"content": text, "rating": rnd.randint(0, 6), "timeline": {"review_created_date": date}}).encode())
    return out


def _land(spark, folder, bodies, files):
    start = dt.datetime(2026, 6, 1)
    rows = [(i, 0, start + dt.timedelta(hours=3 * i), b) for i, b in enumerate(bodies)]
    step = len(rows) // files + 1
    for k in range(files):
        chunk = rows[k * step : (k + 1) * step]
        spark.createDataFrame(chunk, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_review_stream_restart_loses_and_repeats_nothing(spark, scratch):
    topic = os.path.join(scratch, "topic")
    batch = _land(spark, topic, _bodies(600), 4)
    paths = ReviewStreamPaths(*(os.path.join(scratch, p) for p in ("lake", "processed", "ck", "debug")))

    def start(trigger):
        return run_review_stream(read_review_stream(spark, topic, max_files_per_trigger=1), paths, trigger=trigger, debug_format="parquet")

    first = start({"processingTime": "1 second"})
    deadline = time.time() + 60
    while time.time() < deadline and any((q.lastProgress or {}).get("batchId", -1) < 0 for q in first):
        time.sleep(0.2)
    for q in first:
        q.stop()
    await_all(start({"availableNow": True}))
    lake = spark.read.schema(LAKE).parquet(paths.lake)
    cols = ["review_created_date", "content", "rating", "timestamp", "time"]
    want = _multiset(lake_rows(batch), cols)
    assert _multiset(lake, cols) == want
    await_all(start({"availableNow": True}))
    assert _multiset(spark.read.schema(LAKE).parquet(paths.lake), cols) == want
    processed = spark.read.parquet(paths.processed)
    assert _multiset(processed, ["value"]) == _multiset(processed_messages(lake_rows(batch)), ["value"])


def test_rating_counts_stream_equals_batch(spark, scratch):
    topic = os.path.join(scratch, "topic")
    batch = _land(spark, topic, _bodies(500, 9), 3)
    out = os.path.join(scratch, "counts")
    q = run_rating_token_counts(read_review_stream(spark, topic, max_files_per_trigger=1), out, os.path.join(scratch, "ck"), {"availableNow": True})
    await_all([q])
    cols = ["time", "rating", "reviews", "tokens"]
    assert _multiset(spark.read.parquet(out), cols) == _multiset(rating_token_counts(lake_rows(batch)), cols)


def test_count_window_stream_equals_batch(spark, scratch):
    topic = os.path.join(scratch, "topic")
    bodies = [b"null" if i % 13 == 0 else (b"{broken" if i % 7 == 0 else b'{"review":"a","movie":"b"}') for i in range(1_400)]
    batch = _land(spark, topic, bodies, 5)
    out = os.path.join(scratch, "batches")
    q = run_count_windows(read_review_stream(spark, topic, max_files_per_trigger=1), out, os.path.join(scratch, "ck"), 300, {"availableNow": True})
    await_all([q])
    want = _multiset(count_batches(counted_messages(batch).select("partition", "offset"), 300), ["partition", "offset", "batch_id"])
    assert _multiset(spark.read.parquet(out), ["partition", "offset", "batch_id"]) == want
    counted = sum(1 for b in bodies if b != b"{broken")
    assert len({r[2] for r in want}) == (counted - 1) // 300


def test_min_partitions_spreads_a_file_topic(spark, scratch):
    topic = os.path.join(scratch, "topic")
    batch = _land(spark, topic, _bodies(300, 3), 1)
    out = os.path.join(scratch, "counts")
    stream = read_review_stream(spark, topic, min_partitions=4)
    q = run_rating_token_counts(stream, out, os.path.join(scratch, "ck"), {"availableNow": True})
    await_all([q])
    cols = ["time", "rating", "reviews", "tokens"]
    assert _multiset(spark.read.parquet(out), cols) == _multiset(rating_token_counts(lake_rows(batch)), cols)


def test_json_lines_stream_publishes_what_the_batch_replay_admits(spark, scratch):
    lines, topic, rejects = (os.path.join(scratch, n) for n in ("lines", "topic", "rejects"))
    os.mkdir(lines)
    bodies = [b for b in _bodies(60, 4)] + [b"", b'{"a": NaN}', b'{"a": 1} junk']
    for part, name in ((bodies[:30], "a"), (bodies[30:], "b")):
        with open(os.path.join(lines, name), "wb") as f:
            f.write(b"\n".join(part) + b"\n")
        stream = read_json_lines(spark, lines, streaming=True)
        await_all([run_json_lines_replay(stream, topic, rejects, os.path.join(scratch, "ck"), {"availableNow": True})])
    batch = replay_json_lines(spark, lines, os.path.join(scratch, "batch_topic"), os.path.join(scratch, "batch_rejects"))
    published = read_topic_batch(spark, topic)
    assert _multiset(published, ["value"]) == _multiset(batch.where("accepted"), ["value"])
    assert published.select("offset").distinct().count() == published.count()
    assert _multiset(spark.read.parquet(rejects), ["reason"]) == _multiset(batch.where("not accepted"), ["reason"])
