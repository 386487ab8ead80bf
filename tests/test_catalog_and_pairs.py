"""Catalogue flattening and pair batching on rows built here."""

import json
import math

import numpy as np
from pyspark.sql import functions as F
from revlake.operators.catalog import (
    category_closure,
    explode_listings,
    extract_product_ids,
    number_lines,
    parse_category_urls,
    truncate_pagination,
)
from revlake.operators.pairs import count_batches, in_batch_ranking_loss, no_duplicate_groups, step_counts
from revlake.sinks.files import write_trainer_batches


def test_category_url_parse(spark):
    lines = ["https://shop.example/sach-hay/c42", "  /a-b/c7 \n", "", "/x/cx12", "/y/c12?src=menu", "nopieces"]
    got = [(r.slug, r.category_id) for r in parse_category_urls(spark.createDataFrame([(l,) for l in lines], "url string")).collect()]
    assert got == [("sach-hay", 42), ("a-b", 7), ("x", None), ("y", None)]


def test_pagination_cut(spark):
    full = json.dumps({"data": [{"url_path": "/p-p1.html"}]})
    empty = json.dumps({"data": []})
    rows = [
        ("a", 1, 200, full), ("a", 2, 200, full), ("a", 3, 200, empty), ("a", 4, 200, full),
        ("b", 1, 200, full), ("b", 3, 200, full),
        ("c", 2, 200, full),
        ("d", 1, 200, full), ("d", 1, 200, full), ("d", 2, 503, None), ("d", 3, 200, full),
        ("e", 1, 200, "<html>"), ("f", 1, 200, "[1]"), ("g", 1, 200, full), ("g", 2, 200, '{"data": "x"}'),
    ]
    df = spark.createDataFrame(rows, "category string, page int, status int, body string")
    got = sorted((r.category, r.page) for r in truncate_pagination(df, "category").collect())
    assert got == [("a", 1), ("a", 2), ("b", 1), ("d", 1), ("g", 1)]


def test_listing_elements_and_ids(spark):
    body = json.dumps(
        {"data": [{"url_path": "/tai-nghe-mp3-p123.html?spid=9"}, {"url_path": None}, {"id": 5}, {"url_path": 7}, {"url_path": "/x-p5.html"}, {"url_path": "/x-p5.html"}]}
    )
    df = spark.createDataFrame([("c", 1, body)], "category string, page int, body string")
    items = explode_listings(df)
    assert [(r.position, r.url_path) for r in items.collect()] == [
        (0, "/tai-nghe-mp3-p123.html?spid=9"),
        (4, "/x-p5.html"),
        (5, "/x-p5.html"),
    ]
    ids = extract_product_ids(items).collect()
    assert (ids[0].product_id, ids[0].loose_product_id) == (123, 3)
    assert [r.line_no for r in number_lines(items).orderBy("position").collect()] == [1, 2, 3]


def test_closure_with_cycle_and_depth(spark):
    edges = spark.createDataFrame(
        [("r", "a"), ("a", "b"), ("b", "a"), ("b", "c"), ("r", "c"), ("x", "y"), ("a", "a")], "page_url string, url string"
    )
    roots = spark.createDataFrame([("r",)], "url string")
    got = {r.url: r.depth for r in category_closure(edges, roots).collect()}
    assert got == {"r": 0, "a": 1, "c": 1, "b": 2}
    assert {r.url for r in category_closure(edges, roots, max_depth=1).collect()} == {"r", "a", "c"}


def test_count_batches_release_rule(spark):
    for n, want in [(300, 0), (301, 1), (600, 1), (601, 2)]:
        df = spark.range(n).select(F.lit(0).alias("partition"), F.col("id").alias("offset"))
        got = count_batches(df, 300).select("batch_id").distinct().count()
        assert got == want, n


def test_step_counts(spark):
    df = spark.createDataFrame([(300,), (7,), (0,)], "pairs long")
    assert [(r.steps, r.warmup) for r in step_counts(df).collect()] == [(37, 11), (0, 0), (0, 0)]


def test_no_duplicate_groups_laws(spark):
    # made-up texts: a few repeat with other case and outer spaces
    rows = []
    for i in range(100):
        a = f"text {i % 60}" if i % 3 else f"  TEXT {i % 60} "
        rows.append((0, i, 0, a, f"pos {i}"))
    for i in range(100, 140):
        rows.append((0, i, 1, f"u{i}", f"v{i}"))
    df = spark.createDataFrame(rows, "partition int, offset long, batch_id long, anchor string, positive string")
    out = no_duplicate_groups(df).collect()
    texts = {r[1]: (r[3].strip().lower(), r[4].strip().lower()) for r in rows}
    groups = {}
    for r in out:
        groups.setdefault((r.batch_id, r.group_id), []).append(r.offset)
    assert all(len(m) == 8 for m in groups.values())
    for m in groups.values():
        forms = [f for o in m for f in set(texts[o])]
        assert len(forms) == len(set(forms))
    assert len({r.offset for r in out}) == len(out)
    assert sum(1 for k in groups if k[0] == 1) == 5


def test_ranking_loss_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(2):
        for k in range(8 if g == 0 else 5):
            rows.append((1, g * 8 + k, g, rng.normal(size=6).tolist(), rng.normal(size=6).tolist()))
    rows.append((2, 0, 0, [0.0] * 6, [1.0] * 6))
    df = spark.createDataFrame(rows, "label int, pair_id long, group_id long, anchor array<float>, positive array<float>")
    got = {(r.label, r.group_id): r.loss for r in in_batch_ranking_loss(df).collect()}
    for g in range(2):
        a = np.array([r[3] for r in rows if r[0] == 1 and r[2] == g], dtype=np.float32).astype(float)
        p = np.array([r[4] for r in rows if r[0] == 1 and r[2] == g], dtype=np.float32).astype(float)
        s = 20 * (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (p / np.linalg.norm(p, axis=1, keepdims=True)).T
        want = np.mean(np.log(np.exp(s).sum(axis=1)) - np.diag(s))
        assert math.isclose(got[(1, g)], want, rel_tol=1e-9)
    assert got[(2, 0)] is None


def test_each_trainer_batch_is_one_file(spark, scratch):
    pairs = spark.range(0, 600, 1, 6).selectExpr("0 partition", "id offset", "id div 100 batch_id", "concat('a', id) anchor", "concat('p', id) positive")
    groups = pairs.selectExpr("partition", "offset", "batch_id", "offset div 8 group_id")
    with_settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in with_settings}
    for name, value in with_settings.items():
        spark.conf.set(name, value)
    try:
        write_trainer_batches(pairs, groups, scratch)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    written = spark.read.parquet(scratch)
    assert written.count() == 600 and len(written.inputFiles()) == 6
