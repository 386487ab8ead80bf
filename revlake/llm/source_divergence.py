"""Show how the sources of one language differ in the words they use.

Every source's share of each term is compared with that of the other sources
and with that of the language as a whole.  A term counts for a language if at
least ``LEAST_DOCUMENTS`` of its documents hold it.  Shares are parts of a
thousand million, smoothed by one occurrence per term, and all arithmetic is
in whole numbers: the divergence of share p from share q is (p - q)^2 / q,
rounded down.

For the terms that set a source apart, only the first few hundred are wanted.
Their order rises with the count in the source, falls with the count in the
language, and ties go by the term's bytes.  So a term that as many others beat
in all three can't be among them.  Partitions keep the terms that fewer beat
(a skyband), those are merged, and what is left is ranked exactly.

Null texts, languages and sources count as empty ones; each row is a document
of its own.  Only A-Z are lower-cased; a term is a run of letters A-Z and of
characters beyond ASCII.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import stored

LEAST_DOCUMENTS = 3
UNIT = 1_000_000_000
TOP_TERMS = 200

#: Terms that a task counts before it passes its counts on.
HELD_TERMS = 400_000
#: Tasks that merge the terms of one source.
MERGES = 8
#: Rows that are compared with each other at a time.
STEP = 512

_letters = bytes(range(65, 91)), bytes(range(97, 123))
_TO_TERMS = bytes(b if b > 127 or b in _letters[1] else _letters[1][b - 65] if b in _letters[0] else 32 for b in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """Counts of ``documents`` (lang, source, text): lang, source, term, n and docs, summed up within a task only."""

    def rows(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            held = docs[lang, source]
            named = (pa.array([name] * len(terms), pa.string()) for name in (lang, source))
            words = pa.array(list(terms), pa.binary()).cast(pa.string())
            numbers = pa.array(terms.values(), pa.int64()), pa.array([held[t] for t in terms], pa.int64())
            yield pa.RecordBatch.from_arrays([*named, words, *numbers], ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, fresh = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(_TO_TERMS).split()
                held = counts[lang, source]
                fresh -= len(held)
                held.update(terms)
                docs[lang, source].update(set(terms))
                fresh += len(held)
                if fresh >= HELD_TERMS:
                    yield from rows(counts, docs)
                    counts, docs, fresh = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, docs)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return documents.select("lang", "source", text).mapInArrow(count, "lang string, source string, term string, n long, docs long")


class Skyband:
    """Which rows of one source fewer than ``k`` earlier ones dominate, as they come in order of their terms.

    Rows that are dominated by ``k`` others are dominated by ``k`` that stay, so only those are remembered,
    as distinct pairs of counts with how often each came.  A pair is one complex number, which sorts fast and
    is exact up to 2^53.
    """

    def __init__(self, k: int):
        self.k = k
        self.pairs = np.zeros(0, complex)
        self.times = np.zeros(0)

    def stays(self, n: np.ndarray, total: np.ndarray) -> np.ndarray:
        new = n + 1j * total
        distinct, which = np.unique(new, return_inverse=True)
        earlier = (self._dominated(distinct, self.pairs) @ self.times)[which]
        open_rows = np.flatnonzero(earlier < self.k)
        among = new[open_rows]
        within = np.tril(self._dominated(among, among), -1).sum(axis=1)
        kept = open_rows[earlier[open_rows] + within < self.k]
        times = np.r_[self.times, np.ones(len(kept))]
        self.pairs, which = np.unique(np.r_[self.pairs, new[kept]], return_inverse=True)
        self.times = np.bincount(which, times, len(self.pairs))
        return kept

    @staticmethod
    def _dominated(pairs: np.ndarray, by: np.ndarray) -> np.ndarray:
        """For each of ``pairs`` (down) and ``by`` (across), whether the second has no lower n and no higher total."""
        return ((by.real >= pairs.real[:, None]) & (by.imag <= pairs.imag[:, None])).astype(float)


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """Rows of ``terms`` (lang, source, term, n, lang_n) that fewer than ``k`` others of their source and partition dominate.

    One row dominates another if its n is not lower, its lang_n not higher and
    its term earlier in UTF-8.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, group = Skyband(k), None
        for batch in batches:
            n, total = (batch.column(c).to_numpy() for c in ("n", "lang_n"))
            names = [np.array(batch.column(c).to_pylist(), object) for c in ("lang", "source")]
            starts = np.flatnonzero((names[0][1:] != names[0][:-1]) | (names[1][1:] != names[1][:-1])) + 1
            kept = []
            for start, end in pairwise([0, *starts, len(batch)]):
                if start < end and group != (group := (names[0][start], names[1][start])):
                    band = Skyband(k)
                for at in range(start, end, STEP):
                    rows = slice(at, min(at + STEP, end))
                    kept.append(at + band.stays(n[rows], total[rows]))
            yield batch.take(pa.array(np.concatenate([*kept, np.zeros(0, np.int64)]).astype(np.int64)))

    return terms.sortWithinPartitions("lang", "source", "term").mapInArrow(reduce, terms.schema)


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of ``UNIT``, exact at any count."""
    whole = [c.cast("decimal(18,0)") for c in (count, total, terms)]
    scaled = F.lit(UNIT).cast("decimal(10,0)") * (whole[0] + 1)
    return F.call_function("div", scaled, whole[1] + whole[2]) + 1


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays, a thousandfold at a time, so that nothing passes 64 bits."""
    out, left = np.zeros_like(counts), counts + 1
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // totals
        left = left % totals
    return out + 1


def pair_sums(kept: DataFrame) -> DataFrame:
    """Divergence of each source from each other one, summed over the terms of a task: lang, source, item, value.

    ``kept`` has a row per term: lang, by_source (source, n), and the language's
    sources with their smoothed totals (source, total), all in one order.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[list[str], np.ndarray]] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                listed = rows.column("sources")[0].as_py()
                names, totals = [s["source"] for s in listed], np.array([s["total"] for s in listed], np.int64)
                found = rows.column("by_source")
                counts = np.zeros((len(rows), len(names)), np.int64)
                owner = np.repeat(np.arange(len(rows)), found.value_lengths().to_numpy())
                entries = found.flatten()
                at = pa.compute.index_in(entries.field("source"), value_set=pa.array(names, pa.string())).to_numpy()
                counts[owner, at] = entries.field("n").to_numpy()
                p = shares(counts, totals)
                total = sums.setdefault(lang, (names, np.zeros((len(names),) * 2, np.int64)))[1]
                for i in range(len(names)):
                    apart = p[:, i, None] - p
                    total[i] += (apart * apart // p).sum(axis=0)
        columns = [
            (lang, a, b, int(total[i, j]))
            for lang, (names, total) in sums.items()
            for i, a in enumerate(names)
            for j, b in enumerate(names)
            if i != j
        ]
        kinds = pa.string(), pa.string(), pa.string(), pa.int64()
        arrays = [pa.array(c, kind) for c, kind in zip(list(zip(*columns)) or [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "item", "value"])

    return kept.select("lang", "by_source", "sources").mapInArrow(add, "lang string, source string, item string, value long")


def compare_sources(documents: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per lang and source of ``documents`` (lang, source, text): part, item, value and rank.

    Part 'pair' ranks all other sources of the language by how far this source
    departs from them, over all terms.  Part 'term' ranks the ``top_terms``
    terms that it uses more than the language does.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    documents = documents.select(*named, "text")
    # tasks have summed up their own counts; what is dealt out by term serves both group-bys
    counts = term_counts(documents).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source")
    )
    kept = stored(kept.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "terms")
    used = kept.select("lang", "term", "lang_n", F.inline("by_source"))

    langs = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = documents.groupBy("lang", "source").count().drop("count").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "sources")

    smoothed = F.struct("source", (F.col("total") + F.col("terms")).alias("total"))
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(smoothed)).alias("sources"))
    others = listed.select("lang", F.explode("sources.source").alias("source"), F.col("sources.source").alias("others"))
    others = others.select("lang", "source", F.explode("others").alias("item")).where("item <> source")
    pairs = pair_sums(kept.join(listed, "lang")).union(others.withColumn("value", F.lit(0).cast("long")))  # zeros for languages without terms
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    band = skyband(used.select("lang", "source", "term", "n", "lang_n"), top_terms)
    band = skyband(band.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGES))), top_terms)
    p, q = (share(F.col(n), F.col(total), F.col("terms")) for n, total in (("n", "total"), ("lang_n", "lang_total")))
    terms = band.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    terms = terms.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", pairs).union(ranked("term", terms).where(F.col("rank") <= top_terms))
