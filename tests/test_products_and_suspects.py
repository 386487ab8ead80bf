"""Products with names and reviews, their training pairs, and ratings that texts contradict; all rows are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from revlake.ml.suspects import judged_by_others
from revlake.ml.training import TrainingDataError
from revlake.operators.ingest import clean_reviews, filter_min_tokens, parse_messages, with_tokens
from revlake.operators.products import crawled_reviews, product_listings, product_overview
from revlake.plans.products import product_overview as overview_job, product_pair_batches


def _page(*reviews):
    fields = ({"id": i, "content": c, "rating": r, "timeline": {"review_created_date": d}} for i, c, r, d in reviews)
    return json.dumps({"data": [*fields, None, 5, "text", {}]})


def test_each_review_counts_for_one_product(spark):
    day = "2026-05-0{} 10:00:00".format
    pages = [
        (1, 1, _page((10, "a", 5, day(1)), (11, "b", 1, day(2)), ("12", "id is a text", 5, day(1)), (13, "", 5, day(1)))),
        (1, 2, _page((10, "again", 1, day(9)), (20, "also streamed", 5, day(9)))),
        (2, 1, _page((11, "under two products", 5, day(9)), (14, "c", 9, day(3)))),
        (3, 1, _page((21, "streamed without a product", 2, day(4)))),
    ]
    crawled = crawled_reviews(spark.createDataFrame(pages, "product_id bigint, page int, body string"))
    streamed = spark.sql("select 20L review_id, 4L product_id, 3 rating, timestamp '2026-05-05 00:00:00' review_created_date")
    streamed = streamed.union(spark.sql("select 21L, cast(null as bigint), 3, timestamp '2026-05-06 00:00:00'"))
    listed = [(1, "x", "b"), (1, "y", "a"), (1, "y", ""), (5, "x", None), (None, "x", "no product"), (6, "x", "é"), (6, "x", "z")]
    listings = product_listings(spark.createDataFrame(listed, "product_id bigint, category string, name string"))
    found = product_overview(listings, streamed, crawled).collect()
    assert {r.product_id: (*r[1:6], str(r.last_review)[:10]) for r in found} == {
        1: ("a", 2, 2, 1, 3.0, "2026-05-02"),
        2: (None, 0, 1, 0, None, "2026-05-03"),
        3: (None, 0, 1, 1, 2.0, "2026-05-04"),
        4: (None, 0, 1, 0, 3.0, "2026-05-05"),
        5: (None, 1, 0, 0, None, "None"),
        6: ("z", 1, 0, 0, None, "None"),
    }


def test_pairs_name_the_product_of_the_message(spark, data_dir):
    folder, size = os.path.join(data_dir, "sf0.001"), 50
    names = {r.product_id: r.name for r in overview_job(spark, folder).collect() if r.name}
    messages = spark.read.parquet(f"{folder}/review_messages.parquet").dropDuplicates(["partition", "offset"])
    messages = messages.select("partition", "offset", "timestamp", "value", F.col("value").alias("body"))
    processed = {}
    for r in filter_min_tokens(with_tokens(clean_reviews(parse_messages(messages)))).collect():
        processed.setdefault(r.partition, []).append((r.offset, r.content, json.loads(r.body).get("product_id")))
    expected = set()
    for partition, rows in processed.items():
        released = (len(rows) - 1) // size * size
        for rank, (offset, content, product) in enumerate(sorted(rows)[:released]):
            if product in names:
                expected.add((partition, offset, rank // size, content, names[product]))
    found = [tuple(r) for r in product_pair_batches(spark, folder, size).collect()]
    assert found and len(found) == len(expected) and set(found) == expected


def _reviews(spark, flipped=()):
    good, bad = "great lovely quick solid", "broken late awful torn"
    rows = []
    for i in range(400):
        text = f"{(good if i % 2 else bad)} item{i % 40}"
        rating = 5 if i % 2 else 1
        rows.append((text, 6 - rating if i in flipped else rating, i))
    return spark.createDataFrame(rows, "content string, rating int, row_key bigint")


def test_texts_that_contradict_their_rating_are_suspect(spark, scratch):
    wrong = {7, 90, 201}
    found = judged_by_others(_reviews(spark, wrong), os.path.join(scratch, "a")).collect()
    assert len(found) == 400
    assert {r.row_key for r in found if r.suspect} == wrong
    assert all(0 <= r.probability <= 1 for r in found)
    by_text = {}
    for r in found:
        by_text.setdefault(r.content, set()).add(r.probability)
    assert all(len(p) == 1 for p in by_text.values())


def test_ratings_given_to_a_text_leave_its_score_alone(spark, scratch):
    text = "great lovely quick solid item7"
    same = {i for i in range(400) if i % 40 == 7}
    scores = []
    for name, flipped in (("a", ()), ("b", same)):
        found = judged_by_others(_reviews(spark, flipped), os.path.join(scratch, name))
        scores.append({r.probability for r in found.where(f"content = '{text}'").collect()})
    assert scores[0] == scores[1] and len(scores[0]) == 1


def test_one_class_is_refused_and_no_rows_give_none(spark, scratch):
    rows = _reviews(spark)
    with pytest.raises(TrainingDataError, match="two classes"):
        judged_by_others(rows.where("rating = 5"), os.path.join(scratch, "a"))
    empty = judged_by_others(rows.where("rating > 5"), os.path.join(scratch, "b"))
    assert empty.count() == 0 and empty.columns == [*rows.columns, "label", "probability", "suspect"]
