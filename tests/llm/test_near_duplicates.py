import random

import numpy as np

from revlake.llm.near_duplicates import link, shingles
from revlake.llm.tables import connected_components


def brute_force(rows):
    """Smallest reachable id per document, over all pairs of exact shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        n = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                both = len(x & y)
                if a < b and both and 100 * both >= 85 * len(x | y) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {d: (len(s), group[d]) for d, s in sets.items()}


def edited_copies(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([4, 60, 300]))]
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(rng.choice([" ", "\n"]).join(copy))
            base = copy if rng.random() < 0.4 else base  # chains of edits
    rng.shuffle(rows)
    return list(enumerate(rows + ["", "  ", "One two", "one TWO", "one", "é É"], start=5))


def test_components_equal_brute_force(spark):
    rows = edited_copies()
    documents = spark.createDataFrame(rows + [(2, None)], "doc_id int, text string").withColumnRenamed("x", "x")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link(documents).collect()}
    assert got == brute_force(rows + [(2, None)])
    assert len({c for _, c in got.values()}) < len(got) - 20


def loose_copies(seed=5):
    """Copies that lie about as far from their common source as a link may reach, some with copies of their own."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(250)]
    rows = []
    for _ in range(70):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.choice([0, 1, 1, 2])] = rng.choice([[], ["the"], [f"n{rng.random()}"]])
        rows.append(" ".join(copy))
        if rng.random() < 0.3:
            copy[rng.randrange(len(copy))] = "once"
            rows.append(" ".join(copy))
    return list(enumerate(rows))


def test_loose_copies_equal_brute_force(spark):
    rows = loose_copies()
    expected = brute_force(rows)
    assert len({c for _, c in expected.values()}) > 3
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in link(documents).collect()} == expected


def bridged_copies(seed):
    """A text, copies just too far from it, and one in between that is near both and meets the far ones more often."""
    rng = random.Random(seed)
    source = [f"s{seed}w{i}" for i in range(254)]
    places = list(range(5, 250, 6))
    rng.shuffle(places)
    near, far = places[:4], (places[: rng.choice([2, 3, 4])] + places[4:7])[:6]
    edits = [[]] + [[places[20 + i]] for i in range(rng.choice([0, 1, 2]))] + [near, far]
    edits += [far + [places[30 + i]] for i in range(rng.choice([0, 1, 2]))]
    return [" ".join(f"s{seed}n{i}" if i in edit else w for i, w in enumerate(source)) for edit in edits]


def test_links_to_the_centre_equal_brute_force(spark):
    families = [[(100 * seed + i, text) for i, text in enumerate(bridged_copies(seed))] for seed in (2, 492, 523, 763, 2501, 2617, 2714, 3155)]
    documents = spark.createDataFrame(sum(families, []), "doc_id long, text string")
    expected = {doc_id: found for rows in families for doc_id, found in brute_force(rows).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in link(documents).collect()} == expected


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text, 1), (None, None, 1), (4, text, 2), (4, text, 2), (9, text.upper(), 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id, r.component_id) for r in link(documents).collect()), key=str)
    assert got == [(4, 4), (4, 4), (9, 4), (None, None), (None, None)]
    assert link(documents.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(500, 501), (501, 501)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(200), 0) | {500: 500, 501: 500}


def test_shingles_of_short_texts():
    assert len(shingles("a b c d e f a b c d e f a b c d e")) == 6
    assert len(shingles("a b")) == 1 and not len(shingles(" \n"))
    assert not np.array_equal(shingles("a b"), shingles("a b a"))
