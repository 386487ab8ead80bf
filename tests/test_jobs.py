"""Jobs over the odd tables against a plain reading of their rules."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq

from revlake.plans import catalog, ingest, lake, pairs


def test_lake_day_quality(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/review_lake.parquet").to_pylist()
    want = {}
    seen = collections.Counter()
    for r in rows:
        d = want.setdefault(r["time"], [0, 0, 0, 0, 0, 0])
        d[0] += 1
        d[1] += int(len(r["content"].split()) == 0)
        d[2] += int(not 1 <= r["rating"] <= 5)
        d[4] += int(int(r["timestamp"].timestamp()) - int(r["review_created_date"].timestamp()) > 86400)
        d[5] += int(int(r["timestamp"].timestamp()) - int(r["review_created_date"].timestamp()) < 0)
        key = (r["review_created_date"], r["content"], r["rating"], r["timestamp"], tuple(r["value"].values()), r["time"])
        if seen[key]:
            d[3] += 1
        seen[key] += 1
    got = {r.day: [r.rows, r.blank_content, r.rating_out_of_range, r.duplicate_rows, r.late_rows, r.ahead_rows] for r in lake.lake_day_quality(spark, odd_dir).collect()}
    assert got == want


def test_product_message_share(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/review_messages.parquet").to_pylist()
    counts = collections.Counter()
    for r in rows:
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace"))
        except ValueError:
            obj = None
        pid = obj.get("product_id") if isinstance(obj, dict) else None
        counts[pid if isinstance(pid, int) and not isinstance(pid, bool) else None] += 1
    got = {r.product_id: (r.messages, r.is_hot) for r in ingest.product_message_share(spark, odd_dir).collect()}
    total = sum(counts.values())
    assert got == {k: (v, v / total > 0.01) for k, v in counts.items()}


SHAPE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$")


def _json(raw):
    try:
        return json.loads(bytes(raw).decode("utf-8", "replace"))
    except ValueError:
        return "unparsed"


def _review_time(obj):
    tl = obj.get("timeline") if isinstance(obj, dict) else None
    s = tl.get("review_created_date") if isinstance(tl, dict) else None
    if not isinstance(s, str) or not SHAPE.match(s):
        return None
    try:
        return dt.datetime(*map(int, re.split(r"[- :]", s)))
    except ValueError:
        return None


def _tokens(text):
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _lake(messages):
    out = []
    for m in messages:
        obj = _json(m["value"])
        if not isinstance(obj, dict):
            continue
        content, rating = obj.get("content"), obj.get("rating")
        if isinstance(content, (int, float)) and not isinstance(content, bool):
            content = json.dumps(content)
        ok_rating = isinstance(rating, int) and not isinstance(rating, bool) and -(2**31) <= rating < 2**31
        when = _review_time(obj)
        if isinstance(content, str) and content != "" and ok_rating and when is not None:
            out.append((when, content, rating, m["timestamp"].strftime("%Y-%m-%d")))
    return out


def test_stream_lake_and_summaries_match_the_rules(spark, odd_dir):
    messages = pq.read_table(f"{odd_dir}/review_messages.parquet").to_pylist()
    want = _lake(messages)
    got = ingest.review_stream_job(spark, odd_dir).collect()
    assert collections.Counter((r.review_created_date, r.content, r.rating, r.time) for r in got) == collections.Counter(want)
    summary = collections.defaultdict(lambda: [0, 0])
    for _, content, rating, day in want:
        n = len(_tokens(content))
        if n >= 3:
            summary[(day, rating)][0] += 1
            summary[(day, rating)][1] += n
    batch = {(r.time, r.rating): [r.reviews, r.tokens] for r in ingest.daily_rating_token_summary(spark, odd_dir).collect()}
    assert batch == dict(summary)


def test_event_lag(spark, odd_dir):
    want = {}
    for m in pq.read_table(f"{odd_dir}/review_messages.parquet").to_pylist():
        when = _review_time(_json(m["value"]))
        arrived = m["timestamp"].replace(tzinfo=None)
        want[(m["partition"], m["offset"])] = None if when is None else int((arrived - when).total_seconds())
    got = {(r.partition, r.offset): r.lag_seconds for r in ingest.review_event_time(spark, odd_dir).collect()}
    assert got == want


def test_text_pairs_and_count_windows(spark, odd_dir):
    rows = sorted(pq.read_table(f"{odd_dir}/trainer_messages.parquet").to_pylist(), key=lambda r: (r["partition"], r["offset"]))
    want_pairs = set()
    counted = collections.defaultdict(list)
    for r in rows:
        obj = _json(r["value"])
        if obj != "unparsed":
            counted[r["partition"]].append(r["offset"])
        if isinstance(obj, dict) and all(isinstance(obj.get(k), str) and obj[k] for k in ("review", "movie")):
            want_pairs.add((r["partition"], r["offset"], obj["review"], obj["movie"]))
    assert {tuple(r) for r in pairs.text_pairs(spark, odd_dir).collect()} == want_pairs
    want = set()
    for p, offs in counted.items():
        released = (len(offs) - 1) // 300
        want |= {(p, o, i // 300) for i, o in enumerate(offs) if i // 300 < released}
    assert {tuple(r) for r in pairs.count_window_batches(spark, odd_dir).collect()} == want


def test_category_closure_is_breadth_first(spark, odd_dir):
    links = [(r.page_url, r.url) for r in catalog.category_links(spark, odd_dir).collect()]
    roots = {f"https://shop.example/{r.slug}/c{r.category_id}" for r in catalog.category_url_parse(spark, odd_dir).collect() if r.category_id is not None}
    depth, frontier, d = {u: 0 for u in roots}, set(roots), 0
    while frontier:
        d += 1
        frontier = {b for a, b in links if a in frontier and b not in depth}
        depth.update({b: d for b in frontier})
    assert {r.url: r.depth for r in catalog.category_closure(spark, odd_dir).collect()} == depth


def test_listing_lines_and_review_objects(spark, odd_dir):
    products = catalog.product_id_extract(spark, odd_dir).collect()
    kept = catalog.review_pagination_cut(spark, odd_dir).collect()
    reviews = collections.defaultdict(list)
    for r in kept:
        for i, e in enumerate(json.loads(r.body)["data"]):
            reviews[r.product_id].append((r.page, i, json.dumps(e, sort_keys=True)))
    want = collections.Counter()
    for p in products:
        if p.product_id is not None:
            for page, pos, text in reviews[p.product_id]:
                want[(p.category, p.product_id, page, pos, text)] += 1
    got = collections.Counter(
        (r.category, r.product_id, r.page, r.position, json.dumps(json.loads(r.review), sort_keys=True))
        for r in catalog.product_review_objects(spark, odd_dir).collect()
    )
    assert got == want
    lines = catalog.listing_crawl_flatten(spark, odd_dir).collect()
    by_cat = collections.defaultdict(list)
    for r in lines:
        by_cat[r.category].append(r.line_no)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_cat.values())


def test_review_redelivery_report(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/review_messages.parquet").to_pylist()
    positions = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows:
        obj = _json(r["value"])
        if not isinstance(obj, dict):
            continue
        rid, pid = obj.get("id"), obj.get("product_id")
        rid = rid if isinstance(rid, int) and not isinstance(rid, bool) else None
        pid = pid if isinstance(pid, int) and not isinstance(pid, bool) else None
        if rid is not None:
            positions[(pid, rid)][(r["partition"], r["offset"])].append(r["timestamp"])
    want = {}
    for (pid, rid), pos in positions.items():
        w = want.setdefault(pid, [0, 0, 0, 0])
        w[0] += 1
        w[1] += int(len(pos) > 1)
        w[2] += len(pos) - 1
        w[3] += sum(len(v) - 1 for v in pos.values())
    got = {r.product_id: [r.reviews, r.redelivered_reviews, r.redeliveries, r.replayed_rows] for r in ingest.review_redelivery_report(spark, odd_dir).collect()}
    assert got == want
