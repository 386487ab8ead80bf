"""The table of current reviews, on made-up deliveries that arrive late, twice or out of order."""

import datetime as dt
import json
import os
import random
import time

from revlake.functions.payload import parse_review
from revlake.schemas import TOPIC_MESSAGE
from revlake.sinks.versions import newest_version, write_version
from revlake.sources.topic import read_review_stream
from revlake.streaming.current_reviews import read_current_reviews, run_current_reviews
from revlake.streaming.review_stream import await_all

START = dt.datetime(2026, 6, 1)


def _body(review_id, text, **more):
    fields = {"id": review_id, "product_id": 7, "content": text, "rating": 4, "timeline": {"review_created_date": "2026-05-30 10:00:00"}}
    return json.dumps(fields | more).encode()


def _deliveries():
    """Messages in the order in which they land; later ones may have arrived earlier."""
    rng = random.Random(8)
    rows = []
    for offset in range(400):
        review_id = rng.choice([rng.randrange(60), 5])  # one review is delivered very often
        rows.append((offset, rng.randrange(2), START + dt.timedelta(minutes=rng.randrange(300)), _body(review_id, f"text {offset}")))
    rows += [
        (900, 0, START, _body("12", "the id is a text")),
        (901, 0, START, _body(1.5, "the id is a fraction")),
        (902, 0, START + dt.timedelta(days=9), _body(5, "")),
        (903, 0, START, _body(2**40, "big", product_id="x")),
    ]
    rng.shuffle(rows)
    return rows[:250] + rows[100:150] + rows[250:] + rows[:30]  # two batches are replayed


def _expected(rows):
    newest, places = {}, {}
    for offset, partition, arrived, body in rows:
        review = json.loads(body)
        if type(review["id"]) is int and review["content"]:
            places.setdefault(review["id"], set()).add((partition, offset))
            newest[review["id"]] = max(newest.get(review["id"], ()), (arrived, partition, offset, review["content"]))
    return {(i, v[3], v[0], len(places[i])) for i, v in newest.items()}


def test_late_and_replayed_versions_never_win(spark, scratch):
    topic, rows = os.path.join(scratch, "topic"), _deliveries()
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    landed = 0
    for part in (rows[:120], rows[120:200], rows[200:330], rows[330:]):
        spark.createDataFrame(part, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(topic)
        landed += len(part)
        time.sleep(1.1)
        if landed in (200, len(rows)):  # the stream stops in between and starts again on its checkpoint
            stream = read_review_stream(spark, topic, max_files_per_trigger=1)
            await_all([run_current_reviews(stream, table, checkpoint, {"availableNow": True}, merge_every=3)])
            found = read_current_reviews(spark, table).select("review_id", "content", "timestamp", "versions")
            assert {tuple(r) for r in found.collect()} == _expected(rows[:landed])
    assert newest_version(spark, f"{table}/merged")[0] == 2
    assert {r.product_id for r in read_current_reviews(spark, table).where("review_id > 100").collect()} == {None}


def test_a_version_counts_once_it_is_complete(spark, scratch):
    root = os.path.join(scratch, "table")
    assert newest_version(spark, root) is None
    first = write_version(spark.range(3), root, 1)
    second = write_version(spark.range(5), root, 2)
    assert newest_version(spark, root) == (2, second)
    assert newest_version(spark, root, before=2) == (1, first)
    os.makedirs(os.path.join(root, f"{3:019d}-unfinished"))
    assert newest_version(spark, root) == (2, second)


def test_a_body_is_one_object_and_nothing_else(spark):
    whole = '{"content": "a", "rating": 3}'
    bodies = [whole, f" {whole}\n", f"{whole} junk", f"{whole}{whole}", f"{whole},{whole}", f"[{whole}]", f"{whole}] x", "null", "", "5", '{"content": "a", "rating": "3"}']
    rows = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)], "i int, value binary")
    found = rows.select("i", parse_review("value").alias("r")).select("i", "r.content", "r.rating").orderBy("i").collect()
    assert [r.content for r in found] == ["a", "a"] + [None] * 8 + ["a"]
    assert [r.rating for r in found] == [3, 3] + [None] * 9
