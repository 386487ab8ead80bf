"""Dropped messages, the rating history and the field catalogue, on made-up messages."""

import datetime as dt
import json
import os
import time

from revlake.operators.ingest import field_catalogue, lake_rows
from revlake.schemas import LAKE, TOPIC_MESSAGE
from revlake.sources.lake import read_lake_stream
from revlake.sources.topic import read_review_stream
from revlake.streaming.quarantine import read_quarantine, run_quarantine
from revlake.streaming.rating_history import read_rating_history, run_rating_history
from revlake.streaming.review_stream import await_all

START = dt.datetime(2026, 6, 1, 23, 59)
DRAIN = {"availableNow": True}


def _body(content="fine", rating=4, created="2026-05-30 10:00:00", **more):
    return json.dumps({"content": content, "rating": rating, "timeline": {"review_created_date": created}} | more).encode()


def _topic(bodies):
    return [(offset, 0, START + dt.timedelta(minutes=offset), body) for offset, body in enumerate(bodies)]


def _land(spark, rows, path, schema=TOPIC_MESSAGE):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_dropped_messages_are_set_aside_once_with_their_faults(spark, scratch):
    every = ["content", "rating", "review_created_date"]
    cases = [
        (_body(), None),
        (_body(""), ["content"]),
        (_body(None), ["content"]),
        (_body("   "), None),
        (_body(rating="4"), ["rating"]),
        (_body(rating=9), None),
        (_body(created="30/05/2026"), ["review_created_date"]),
        (b'{"Content": "a", "rating": 1, "timeline": {}}', ["content", "review_created_date"]),
        (_body(rating=float("nan")), ["rating"]),
        (_body() + b" trailing", every),
        (b"[1]", every),
        (b"", every),
        (b"\xff\xfe", every),
    ]
    rows = _topic([body for body, _ in cases])
    topic, table, checkpoint = (os.path.join(scratch, name) for name in ("topic", "table", "checkpoint"))
    for part in (rows[:6], rows[3:]):  # the second part brings some messages again, after a restart
        _land(spark, part, topic)
        await_all([run_quarantine(read_review_stream(spark, topic), table, checkpoint, DRAIN)])
        time.sleep(1.1)
    found = sorted(tuple(r) for r in read_quarantine(spark, table).collect())
    expected = [(0, o, str(at.date()), body, faults) for (o, _, at, body), (_, faults) in zip(rows, cases) if faults]
    assert [(p, o, t, bytes(v), f) for p, o, t, v, f in found] == expected
    assert lake_rows(spark.createDataFrame(rows, TOPIC_MESSAGE)).count() == len(rows) - len(expected)


def _history(spark, lake_parts, topic_parts, folder):
    lake, topic, table, checkpoint = (os.path.join(folder, name) for name in ("lake", "topic", "table", "checkpoint"))
    for lake_part, topic_part in zip(lake_parts, topic_parts):
        _land(spark, lake_part, lake, LAKE)
        _land(spark, topic_part, topic)
        streams = read_lake_stream(spark, lake), read_review_stream(spark, topic)
        await_all([run_rating_history(*streams, table, checkpoint, DRAIN, merge_every=2)])
        time.sleep(1.1)
    return {r.day: (r.reviews, r.bad_reviews, r.avg_rating) for r in read_rating_history(spark, table).collect()}


def test_the_history_counts_each_review_once_on_the_day_it_was_written(spark, scratch):
    bodies = [_body(f"text {i % 9}", i % 7, f"2026-05-{10 + i % 4} 08:00:00") for i in range(120)]
    bodies += [_body("Text 1"), _body("text  1"), _body("é"), _body("é"), _body("late", 1, "2019-01-01 00:00:00"), _body("", 1), _body("odd", 0, "2018-01-01 00:00:00")]
    topic = _topic(bodies)
    arrived = [tuple(r) for r in lake_rows(spark.createDataFrame(topic, TOPIC_MESSAGE)).select(*LAKE.names).collect()]
    old = (dt.datetime(2026, 5, 10, 9), "only in the lake", 2, START, (2, "only in the lake", "2026-06-01"), "2026-06-01")

    days = {}
    for created, content, rating in {r[:3] for r in [*arrived, old]}:
        days.setdefault(str(created.date()), []).append(rating)
    expected = {}
    for day, ratings in days.items():
        valid = [r for r in ratings if 1 <= r <= 5]
        expected[day] = len(ratings), sum(r < 3 for r in ratings), sum(valid) / len(valid) if valid else None

    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    assert _history(spark, [[old], arrived[:40], [old]], [topic[:50], topic[30:], topic[:9]], first) == expected
    # what the stream keeps may lie in the lake beforehand, and the order doesn't matter
    assert _history(spark, [[*arrived, old]], [topic[::-1]], second) == expected


def test_an_empty_history_has_no_days(spark, scratch):
    assert read_rating_history(spark, os.path.join(scratch, "nothing")).count() == 0


def test_fields_are_listed_with_all_their_types(spark):
    bodies = [
        b'{"a": [{"b": 1}, {"b": "x"}]}',
        b'{"a": {"b": NaN}, "c": null, "d": [], "e": [[true], [2.5, "y"]]}',
        b'{"c": "lost", "c": false}',
        b"[1]",
        b"{} junk",
        b"{}",
        b'{"": {"": 1}, "A": "x"}',
    ]
    rows = _topic(bodies)
    found = field_catalogue(spark.createDataFrame(rows + rows[:2], TOPIC_MESSAGE)).collect()
    times = [r[2] for r in rows]
    assert {(r.path, r.type): (r.documents, r.first_seen, r.last_seen, r.conflict) for r in found} == {
        ("a", "object"): (2, times[0], times[1], False),
        ("a.b", "number"): (2, times[0], times[1], True),
        ("a.b", "string"): (1, times[0], times[0], True),
        ("e", "boolean"): (1, times[1], times[1], True),
        ("e", "number"): (1, times[1], times[1], True),
        ("e", "string"): (1, times[1], times[1], True),
        ("c", "boolean"): (1, times[2], times[2], False),
        ("", "object"): (1, times[6], times[6], False),
        (".", "number"): (1, times[6], times[6], False),
        ("A", "string"): (1, times[6], times[6], False),
    }
