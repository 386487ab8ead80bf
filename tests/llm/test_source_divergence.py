import random
import re
from collections import Counter

import numpy as np

from revlake.llm import source_divergence
from revlake.llm.source_divergence import compare_sources, skyband


def plain_comparison(rows, top):
    """The same comparison with whole numbers and dictionaries."""
    counts, docs = {}, {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, source, text in rows:
        terms = re.findall(r"(?:[a-z]|[^\x00-\x7F])+", (text or "").translate(lower))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        everything = sum((Counter({t: c[t] for t in kept}) for c in sources.values()), Counter())

        def p(counter, t):
            return 1 + 10**9 * (counter[t] + 1) // (sum(counter[k] for k in kept) + len(kept))

        shares = {name: {t: p(c, t) for t in kept} for name, c in [*sources.items(), (None, everything)]}
        for name, counter in sources.items():
            apart = {
                other: sum((shares[name][t] - shares[other][t]) ** 2 // shares[other][t] for t in kept) for other in sources if other != name
            }
            own = {t: (a - q) ** 2 // q for t in kept if counter[t] and (a := shares[name][t]) > (q := shares[None][t])}
            for part, values, limit in (("pair", apart, len(apart)), ("term", own, top)):
                ranked = sorted(values, key=lambda k: (-values[k], k.encode()))[:limit]
                out |= {(lang, name, part, item, values[item], i + 1) for i, item in enumerate(ranked)}
    return out


def test_equals_a_plain_comparison(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdeéü漢" for b in "xyzßk"] + ["Ab", "AB", "ÉX", "z9z"]
    rows = []
    for i in range(300):
        source = rng.choice(["s1", "s2", "s2", "s3", None])
        lean = rng.choices(words[:12] if source == "s1" else words, k=rng.randint(0, 30))
        rows.append((rng.choice(["en", "fr", None]), source, " ".join(lean)))
    rows += [("en", "s1", "copy copy, COPY")] * 50 + [("xx", "a", "rare"), ("xx", "b", None), ("xx", "c", ""), ("yy", None, "alone " * 1000)]
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    for top in (4, 200):
        found = [tuple(r) for r in compare_sources(table, top).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_comparison(rows, top)
    assert compare_sources(table.limit(0)).count() == 0


def test_skyband_keeps_rows_that_few_dominate(spark):
    rng = random.Random(6)
    rows = [("en", rng.choice("ab"), f"t{i}", n := rng.randint(1, 9), n + rng.randint(0, 9)) for i in range(1500)]
    table = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long")

    def dominated(r):
        return sum(o != r and o[1] == r[1] and o[3] >= r[3] and o[4] <= r[4] and o[2] < r[2] for o in rows)

    found = {tuple(r) for r in skyband(table.coalesce(1), 5).collect()}
    assert found == {r for r in rows if dominated(r) < 5}


def test_shares_are_exact_at_any_count():
    counts = np.array([0, 7, 10**12, 3 * 10**14])
    totals = np.array([3, 9 * 10**12, 10**12 + 1, 10**15])
    assert source_divergence.shares(counts, totals).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals)]
