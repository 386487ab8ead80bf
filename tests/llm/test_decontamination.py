import random
import re

from revlake.llm import decontamination
from revlake.llm.decontamination import Windows, find_passages, search_shard

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items):
    """Words covered by any window, and the items found, by comparing at every position."""
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, passage in items:
        own = WORD.findall(lower(passage))
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == own[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(words), len(hit), sorted(i for i in found if i is not None)


def random_cases(seed, n_docs=60):
    rng = random.Random(seed)
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(["a", "B", "é", "c1", "d", "ZZ"][: rng.choice([2, 6])]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 12, 13, 14, 30]))) for i in range(12)] + [(3, None), (None, text(14)), (5, "É 日本 x")]
    docs = []
    for _ in range(n_docs):
        parts = [rng.choice([text(rng.randint(0, 20)), rng.choice(items)[1] or ""]) for _ in range(rng.randint(0, 4))]
        docs.append(rng.choice([" ", " qqq "]).join(parts))
    return docs + [None, "", "...", "x" * 5000], items


def test_hits_equal_brute_force():
    for seed in range(15):
        docs, items = random_cases(seed)
        items = items if seed % 2 else [i for i in items if len((i[1] or "").split()) > 2]
        got = search_shard([Windows.of(items)], docs)
        assert list(zip(got["n_words"], got["n_hit"], got["items"])) == [brute_force(d, items) for d in docs]


def test_blocks_of_the_benchmark_add_up():
    docs, items = random_cases(99)
    whole, parts = search_shard([Windows.of(items)], docs), search_shard([Windows.of(items[:7]), Windows.of(items[7:])], docs)
    assert whole == parts


def test_spans_cut_the_passage_out():
    passage = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    text = f"before, {passage.upper()}! after"
    (spans,) = search_shard([Windows.of([(1, passage)])], [text])["spans"]
    assert [text[s["start"] : s["end"]] for s in spans] == [passage.upper()]


def test_operator_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    docs, items = random_cases(7, 30)
    rows = [(k, d, "x") for k, d in enumerate(docs)] * 2 + [(None, "a b", None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, items string")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items * 2], "item_id int, text string, doc_id string")
    got = find_passages(documents, benchmark).collect()
    key = lambda r: str(r)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == sorted(
        [(i, *brute_force(t, items)) for i, t, _ in rows], key=key
    )
    assert find_passages(documents.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in find_passages(documents, benchmark.limit(0)).collect()} == {0}
