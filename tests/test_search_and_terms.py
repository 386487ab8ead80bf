"""Search, complaint words and stop lists of any length against plain counts."""

import collections
import json
import math
import os
import random

import pyarrow.parquet as pq

from revlake.operators import search as search_operators, text as text_operators
from revlake.operators.search import build_index, search
from revlake.plans import ingest, lake


def _words(text):
    return [w for w in text.lower().replace("\t", " ").replace("\n", " ").split(" ") if w]


def _ranked(documents, query, k):
    words = {place: _words(text) for place, text in documents.items()}
    mean = sum(map(len, words.values())) / len(words)
    scores = collections.defaultdict(float)
    for word in set(_words(query)):
        holding = [place for place, found in words.items() if word in found]
        rarity = math.log(1 + (len(words) - len(holding) + 0.5) / (len(holding) + 0.5))
        for place in holding:
            times = words[place].count(word)
            scores[place] += rarity * times / (times + 1.2 * (0.25 + 0.75 * len(words[place]) / mean))
    best = sorted(scores, key=lambda place: (-round(scores[place], 6), place))[:k]
    return [(query, i + 1, *place, documents[place], round(scores[place], 6)) for i, place in enumerate(best)]


def test_search_ranks_like_a_plain_count(spark, scratch):
    rng = random.Random(2)
    vocabulary = ["giao", "hàng", "chậm", "Tốt", "đẹp", "tai", "nghe"] + [f"w{i}" for i in range(40)]
    documents = {(rng.randrange(3), i): " ".join(rng.choices(vocabulary, k=rng.randint(3, 25))) for i in range(300)}
    documents |= {(0, 900 + i): "GIAO hàng  giao" for i in range(20)}  # ties
    rows = [(*place, content, content.lower().split(" ")) for place, content in documents.items()]
    index = build_index(spark.createDataFrame(rows, "partition int, offset long, content string, words_token array<string>"), os.path.join(scratch, "index"))
    queries = ["giao HÀNG giao", "tốt w3", "nothing like it", "", "w1"]
    found = search(spark, index, queries, 15).collect()
    want = [row for q in queries for row in _ranked(documents, q, 15)]
    assert {tuple(r)[:-1] for r in found} == {r[:-1] for r in want}
    assert all(abs(a.score - b[-1]) < 2e-6 for a, b in zip(sorted(found), sorted(want)))


def test_search_job_indexes_each_place_once(spark, odd_dir):
    found = ingest.review_search(spark, odd_dir, ("giao hàng",), 5).collect()
    assert [r.rank for r in sorted(found, key=lambda r: r["rank"])] == list(range(1, len(found) + 1))
    bodies = {(m["partition"], m["offset"]): m["value"] for m in pq.read_table(f"{odd_dir}/review_messages.parquet").to_pylist()}
    assert all(json.loads(bodies[r.partition, r.offset])["content"] == r.content for r in found)


def test_long_stop_lists_give_what_short_ones_give(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "odd")
    jobs = [lake.stop_phrase_removal, lake.stop_word_removal]
    short = [sorted(map(tuple, job(spark, folder).collect())) for job in jobs]
    monkeypatch.setattr(text_operators, "MAX_INLINE_STOP_WORDS", 0)
    assert [sorted(map(tuple, job(spark, folder).collect())) for job in jobs] == short


def test_compacted_lake_has_few_files_and_survives_a_failed_run(spark, odd_dir, scratch):
    first = {repr(r) for r in lake.lake_compaction(spark, odd_dir, scratch).collect()}
    rows = [repr(r) for r in lake.lake_compaction(spark, odd_dir, scratch).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == first
    versions = sorted(os.listdir(scratch))
    days = [d for d in os.listdir(os.path.join(scratch, versions[0])) if d.startswith("time=")]
    assert len(versions) == 2 and days
    assert all(sum(f.endswith(".parquet") for f in os.listdir(os.path.join(scratch, versions[0], d))) == 1 for d in days)


def test_postings_lie_in_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(search_operators, "WORDS_PER_FILE", 100)
    rows = [(0, i, "a b a", ["a", "", "b", "a"]) for i in range(200)] + [(0, 900, " ", ["", ""])]
    index = build_index(spark.createDataFrame(rows, "partition int, offset long, content string, words_token array<string>"), os.path.join(scratch, "index"))
    postings = spark.read.parquet(index.postings)
    assert sorted((r.word, r.offset, r.times) for r in postings.collect()) == [(w, i, n) for w, n in (("a", 2), ("b", 1)) for i in range(200)]
    assert len(postings.inputFiles()) == 6
