"""Group documents whose sets of five-word shingles are nearly equal.

MinHash with an inverted join over signature coordinates.  Every distinct set
gets a signature of 64 coordinates.  Two sets that share 85% of their shingles
agree in at least 40 coordinates (missed less than once in 100,000 at exactly
85%), so

* a value that only one set has at a coordinate can't collide and is skipped,
  and so is a set with fewer than 40 values that others share;
* of the shared values, a set is posted under its rarest ones only, as many as
  are needed for two sets with 40 equal coordinates to meet at least once.

Sets that meet are compared in steps, each leaving out what earlier links have
already joined: every set with the most typical set it meets; then, in each
cluster of sets around one centre, every set with the centre, and those that
deviate from the centre alike (see ``deviating_alike``), which spares a large
group of loose copies the comparison of all its pairs; then, between clusters,
the likeliest pair of any two groups, and all pairs left over.  Pairs are confirmed on the full shingle
sets.  Copies of a set never form pairs.

Words are runs of non-space characters with A-Z lower-cased.  A text with one
to four words has one shingle, all of it; a null or blank text has none and is
linked with nothing.  Rows that share a doc_id are one document to the links;
rows without a doc_id are never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .tables import connected_components, stored

SHINGLE = 5
SIMILARITY = 85  # percent of the union
COORDINATES = 64
MATCHES = 40

_rng = np.random.default_rng(20240607)
_FACTORS = _rng.integers(0, 1 << 63, (2, COORDINATES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Distinct shingles of a text as sorted 64-bit hashes."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ out >> np.uint64(29)) * _STEP + hashes[i : len(words) - size + 1 + i]
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest of the shingles' values under that coordinate's own hash."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 2048):
        mixed = hashes[at : at + 2048] * _FACTORS[0]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _FACTORS[1]
        np.minimum(lowest, mixed.min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_shingles, a digest of the set, and its signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, signature array<int>")


def similar(a: Column, b: Column) -> Column:
    """Whether two texts share at least 85% of their shingles, by their full sets."""

    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, x = [], None, None
        for s, t in zip(left, right):
            s = s.as_py()
            if s != last:
                last, x = s, shingles(s)
            y = shingles(t.as_py())
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both > 0 and 100 * both >= SIMILARITY * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return compare(a, b)


def deviations(text: Column, centre: Column) -> Column:
    """Struct of two texts' numbers of shingles (n, n_centre) and the shingles that only one of them has."""

    @F.arrow_udf("n long, n_centre long, only array<long>")
    def compare(texts: pa.Array, centres: pa.Array) -> pa.Array:
        sizes, centre_sizes, only, last, c = [], [], [], None, None
        for t, s in zip(texts, centres):
            s = s.as_py()
            if s != last:
                last, c = s, shingles(s)
            x = shingles(t.as_py())
            sizes.append(len(x))
            centre_sizes.append(len(c))
            only.append(np.setxor1d(x, c, assume_unique=True).view(np.int64))
        columns = pa.array(sizes, pa.int64()), pa.array(centre_sizes, pa.int64()), pa.array(only, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(columns, ["n", "n_centre", "only"])

    return compare(text, centre)


def near_centre() -> Column:
    """Whether a set (n, n_centre, only) is similar to its cluster's centre."""
    return 37 * F.size("only") <= 3 * (F.col("n") + F.col("n_centre"))


def deviating_alike(members: DataFrame) -> DataFrame:
    """Links (a, b) between ``members`` (id, cluster, group_id, n, n_centre, only) of one cluster but two groups.

    Two sets that are both similar to the centre are left out: their links with it join them.

    Two sets x and y are similar if they differ in at most 3/37 of |x| + |y|
    shingles, and they differ in what only one of them has against the centre
    c: |X| + |Y| - 2 |X and Y|.  So if x isn't similar to c, y must share more
    than (|Y| + 3/37 (|c| - |y|)) / 2 of its deviations Y with x.  It is enough
    to post y under its rarest ones, leaving out as many as it must share but
    one, and those that no other set has.  If y isn't similar to c either, the
    same holds for x, and they meet under what is among the rarest of both.
    Pairs that meet are then tested exactly.
    """
    deviation = members.select("id", "cluster", "group_id", F.explode("only").alias("shingle"))
    counts = deviation.groupBy("cluster", "shingle").agg(
        F.count("id").alias("sets"), F.min("group_id").alias("low"), F.max("group_id").alias("high")
    )
    shared = deviation.join(counts.where("low < high").drop("low", "high"), ["cluster", "shingle"])
    must_share = F.floor((37 * F.size("only") + 3 * (F.col("n_centre") - F.col("n"))) / 74).cast("int")
    own = shared.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("rarest"))
    ranked = members.select("id", "cluster", "group_id", near_centre().alias("near"), must_share.alias("beyond")).join(own, "id")
    ranked = ranked.select("*", F.posexplode("rarest").alias("at", "found")).select(
        "id", "cluster", "group_id", "near", (F.col("at") < F.size("rarest") - F.col("beyond")).alias("rare"), "found.shingle"
    )
    probes = ranked.where("not near").select(F.col("id").alias("a"), "cluster", F.col("group_id").alias("group_a"), "rare", "shingle")
    posted = ranked.where("rare").select(F.col("id").alias("b"), "cluster", F.col("group_id").alias("group_b"), "near", "shingle")
    pairs = probes.join(posted, ["cluster", "shingle"]).where("group_a <> group_b and (near or rare and a < b)").select("a", "b").distinct()
    ours, theirs = (members.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("only").alias(f"only_{x}")) for x in "ab")
    differ = F.size("only_a") + F.size("only_b") - 2 * F.size(F.array_intersect("only_a", "only_b"))
    return pairs.join(ours, "a").join(theirs, "b").where(37 * differ <= 3 * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def postings(sets: DataFrame) -> DataFrame:
    """Post each set (id, signature) under the coordinate values where a match must show.

    Returns id, key and typical: how common the set's values are in all.
    """
    key = F.col("coordinate") * F.lit(1 << 32) + F.col("value").cast("long")
    all_keys = sets.select("id", F.posexplode("signature").alias("coordinate", "value")).select("id", key.alias("key"))
    shared = all_keys.groupBy("key").agg(F.count("id").alias("n")).where("n > 1")
    own = all_keys.join(shared, "key").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"), F.sum("n").alias("typical")
    )
    rarest = F.slice("keys", 1, F.size("keys") - (MATCHES - 1))
    return own.where(F.size("keys") >= MATCHES).select("id", "typical", F.explode(rarest.getField("key")).alias("key"))


def link(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    component_id is the smallest doc_id that links lead to, the document's own
    if it is linked with none.
    """
    signed = stored(signatures(documents), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    members = usable.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    sets = stored(members, "sets")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).where("id is not null")
    met = stored(postings(sets), "postings")

    def with_texts(pairs: DataFrame) -> DataFrame:
        ours, theirs = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return pairs.join(ours, "a").join(theirs, "b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts are similar."""
        return with_texts(pairs.select("a", "b")).where(similar(F.col("text_b"), F.col("text_a"))).select("a", "b")

    def labelled(df: DataFrame, groups: DataFrame, column: str) -> DataFrame:
        """Add the group of ``column``, which is the id itself while it has no links."""
        own = groups.select(F.col("id").alias(column), F.col("component").alias(f"group_{column}"))
        return df.join(own, column, "left").withColumn(f"group_{column}", F.coalesce(f"group_{column}", column))

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        """The groups after further links."""
        links = stored(links, "links")
        if links.isEmpty():
            return groups
        return stored(connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links)), "groups")

    centre = met.groupBy("key").agg(F.max(F.struct("typical", "id"))["id"].alias("b"))
    stars = met.join(centre, "key").where("id <> b").groupBy(F.col("id").alias("a"), "b").agg(F.count("key").alias("n"))
    stars = stored(stars.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")), "stars")
    groups = stored(connected_components(confirmed(stars)), "groups")

    # sets that point to each other's centres, directly or in turn, form a cluster around the most typical one
    clusters = connected_components(stars).withColumnRenamed("component", "cluster")
    clusters = stored(labelled(clusters.join(met.select("id", "typical").distinct(), "id"), groups, "id"), "clusters")
    centres = clusters.groupBy("cluster").agg(
        F.max(F.struct("typical", "id"))["id"].alias("b"), F.min("group_id").alias("low"), F.max("group_id").alias("high")
    )
    members = clusters.join(centres.where("low < high").select("cluster", "b"), "cluster").withColumnRenamed("id", "a")
    members = with_texts(members.select("a", "b", "cluster", F.col("group_id")))
    members = members.withColumn("found", deviations(F.col("text_a"), F.col("text_b")))
    members = stored(members.select(F.col("a").alias("id"), F.col("b").alias("centre"), "cluster", "group_id", "found.*"), "deviations")
    to_centre = members.where(near_centre()).where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    groups = joined(groups, to_centre.union(deviating_alike(members)))

    placed = labelled(met.select(F.col("id").alias("a"), "key"), groups, "a")
    # a set that no other set points to, and that points to none, is a cluster of its own
    placed = placed.join(clusters.select(F.col("id").alias("a"), "cluster"), "a", "left").withColumn("cluster", F.coalesce("cluster", "a"))
    several = F.min("cluster") < F.max("cluster"), F.min("group_a") < F.max("group_a")
    mixed = placed.groupBy("key").agg(several[0].alias("clusters"), several[1].alias("groups")).where("clusters and groups")
    left = placed.join(mixed.select("key"), "key", "left_semi")
    right = left.select(F.col("a").alias("b"), F.col("group_a").alias("group_b"), F.col("cluster").alias("cluster_b"), "key")
    pairs = left.join(right, "key").where("a < b and cluster <> cluster_b and group_a <> group_b")
    pairs = pairs.select("a", "b", "group_a", "group_b").distinct()
    first, second = (sets.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}")) for x in "ab")
    equal = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    pairs = pairs.join(first, "a").join(second, "b").withColumn("n", equal).where(F.col("n") >= MATCHES)
    pairs = stored(pairs.select("a", "b", "group_a", "group_b", "n"), "pairs")

    if not pairs.isEmpty():
        between = F.least("group_a", "group_b"), F.greatest("group_a", "group_b")
        likeliest = pairs.groupBy(*between).agg(F.max(F.struct("n", "a", "b")).alias("best")).select("best.a", "best.b")
        groups = joined(groups, confirmed(likeliest))
        rest = labelled(labelled(pairs.select("a", "b"), groups, "a"), groups, "b").where("group_a <> group_b")
        groups = joined(groups, confirmed(rest.join(likeliest, ["a", "b"], "left_anti")))

    classes = labelled(sets.select("digest", "id"), groups, "id").select("digest", "group_id")
    component = F.when(F.col("n_shingles") > 0, F.col("group_id"))
    return signed.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id")
    )
