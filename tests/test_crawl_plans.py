"""What the crawl still owes, and ratings rolled up the category tree."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from revlake.operators.catalog import owed_pages, subtree_members
from revlake.plans import catalog


def test_owed_pages(spark):
    good, end = '{"data": [{"id": 1}]}', '{"data": []}'
    pages = [
        ("complete", 1, 200, good), ("complete", 2, 200, end), ("complete", 3, 503, None),
        ("gaps", 0, 500, None), ("gaps", 2, 503, None), ("gaps", 3, 200, good), ("gaps", 6, 200, end), ("gaps", 9, 200, end),
        ("open", 1, 200, good), ("open", 2, 200, "<html>"), ("open", 2, 200, "<html>"),
        ("unknown", 4, 500, None),
    ]
    keys = spark.createDataFrame([("complete", 1), ("gaps", 2), ("open", 3), ("fresh", 4)], "slug string, key int")
    found = owed_pages(keys, spark.createDataFrame(pages, "slug string, page int, status int, body string"), "slug").collect()
    assert sorted((r.slug, r.page, r.reason) for r in found) == [
        ("fresh", 1, "next"),
        ("gaps", 1, "missing"), ("gaps", 2, "failed"), ("gaps", 4, "missing"), ("gaps", 5, "missing"),
        ("open", 2, "failed"), ("open", 3, "next"),
    ]


def test_members_of_a_tree_with_several_paths_and_links_back(spark):
    links = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("d", "a"), ("b", "c"), ("c", "d")]
    depths = {"a": 0, "b": 1, "c": 1, "d": 2, "e": 3, "z": 0}
    found = subtree_members(spark.createDataFrame(links, "page_url string, url string"), spark.createDataFrame(list(depths.items()), "url string, depth int"))
    members = collections.defaultdict(list)
    for r in found.collect():
        members[r.url].append(r.member)
    assert {u: "".join(sorted(m)) for u, m in members.items()} == {"a": "abcde", "b": "bde", "c": "cde", "d": "de", "e": "e", "z": "z"}


def _state(page):
    try:
        data = json.loads(page["body"])["data"] if page["status"] == 200 else None
    except (TypeError, ValueError, KeyError):
        data = None
    return "failed" if not isinstance(data, list) else "good" if data else "end"


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_next_requests_and_subtree_ratings(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    tree = [r for r in catalog.category_tree_crawl(spark, folder).collect()]
    extracted = [(r.category, r.product_id) for r in catalog.product_id_extract(spark, folder).collect() if r.product_id is not None]
    fetched = {"listing": collections.defaultdict(dict), "reviews": collections.defaultdict(dict)}
    for kind, table, key in (("listing", "listing_pages", "category"), ("reviews", "review_pages", "product_id")):
        for page in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            fetched[kind][page[key]][page["page"]] = _state(page)
    keys = {("listing", str(c.category_id), c.slug) for c in tree if c.category_id is not None} | {("reviews", str(p), p) for _, p in extracted}
    want = set()
    for kind, key, of in keys:
        pages = {p: s for p, s in fetched[kind][of].items() if p >= 1}
        ends = [p for p, s in pages.items() if s == "end"]
        stop = min(ends) if ends else max(pages, default=0) + 1
        want |= {(kind, key, p, pages.get(p, "missing")) for p in range(1, stop) if pages.get(p) != "good"}
        want |= set() if ends else {(kind, key, stop, "next")}
    found = catalog.crawl_next_requests(spark, folder).collect()
    assert len(found) == len({r.url for r in found}) and {(r.kind, r.key, r.page, r.reason) for r in found} == want

    depth, below = {c.url: c.depth for c in tree}, collections.defaultdict(set)
    for r in catalog.category_links(spark, folder).collect():
        if depth.get(r.page_url, -9) + 1 == depth.get(r.url):
            below[r.page_url].add(r.url)
    slugs = {c.url: c.slug for c in tree if c.category_id is not None}
    reviews = collections.defaultdict(list)
    for page in catalog.review_pagination_cut(spark, folder).collect():
        reviews[page.product_id] += json.loads(page.body)["data"]

    def members(url):
        return {url}.union(*(members(u) for u in below[url]))

    expected = {}
    for url in slugs:
        under = {slugs[u] for u in members(url) if u in slugs}
        products = {p for category, p in extracted if category in under}
        ratings = [r.get("rating") for p in products for r in reviews[p]]
        valid = [r for r in ratings if type(r) is int and 1 <= r <= 5]
        expected[url] = (len(products), len(ratings), sum(valid) / len(valid) if valid else None)
    got = {r.url: (r.products, r.reviews, r.avg_rating) for r in catalog.category_subtree_ratings(spark, folder).collect()}
    assert got == expected
