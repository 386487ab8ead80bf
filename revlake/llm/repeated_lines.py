"""Remove lines that repeat an earlier line of the corpus, but for a few edits.

Equal lines of any length are found with a group-by.  From 20 characters on,
lines may also differ: in one edit if the shorter has 20 characters, and in one
more each time its length doubles, so a date or a number may change in a long
line.

Those are found with an edit join by segment partition, in DataFrame functions
only.  Lines are cut into one segment more than the edits allowed, so a line
within that distance still holds one segment whole, moved by a few characters
at most.  Lines of similar length are cut at the same places, indexed by their
segments, and looked up by the substrings that can match.  Each line is first
compared, with Spark's banded edit distance, with the earliest line that it
meets under a key: of many lines that are all alike, that decides nearly every
one.  Those that are left are compared with the next ones, a few times over,
and only what is left then meets all others.

The order of lines is that of doc_id, then of the text; an occurrence goes if
the same line or one within the distance occurs before it.  Blank lines stay.
Null and empty texts have no lines.  Rows without a doc_id stay as they are and
rows that share one count as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import stored

SHORTEST = 20
ROUNDS = 6


def allowed_edits(length: Column) -> Column:
    """Edits in which a line may differ from one of ``length``, the shorter of both: 1 from 20 characters, 2 from 40, 3 from 80."""
    return F.length(F.bin(F.floor(length / SHORTEST)))


def _range(edits: Column) -> Column:
    """Lengths that are cut at the same places lie between two multiples of this."""
    return F.call_function("shiftleft", F.lit(5), edits)


def _cut(size: Column, edits: Column) -> Column:
    """The shortest length that is cut at the same places as ``size``."""
    return F.greatest(F.floor(size / _range(edits)) * _range(edits), F.lit(SHORTEST)).cast("int")


def _segment(shift: Column) -> Column:
    """Key of segment ``i`` of lines cut from length ``cut`` on for ``edits``, read ``shift`` characters further on in ``line``."""
    width = F.floor(F.col("cut") / (F.col("edits") + 1)).cast("int")
    return F.xxhash64("i", "cut", "edits", F.substring("line", F.col("i") * width + shift + 1, width))


def segment_keys(lines: DataFrame, edits: Callable[[Column], Column]) -> DataFrame:
    """Keys under which each of ``lines`` (line, place) is indexed: place and key."""
    size = F.char_length("line")
    lines = lines.withColumn("edits", edits(size)).withColumn("cut", _cut(size, F.col("edits")))
    return lines.withColumn("i", F.explode(F.sequence(F.lit(0), "edits"))).select("place", _segment(F.lit(0)).alias("key"))


def lookup_keys(lines: DataFrame, edits: Callable[[Column], Column]) -> DataFrame:
    """Keys that find every indexed line that is within the edits and not longer: place and key."""
    size, i = F.char_length("line"), F.col("i")
    shortest = size - edits(size)  # it may be cut at other places
    cuts = F.array_distinct(F.transform(F.array(size, shortest), lambda n: F.struct(_cut(n, edits(n)).alias("cut"), edits(n).alias("edits"))))
    lines = lines.select("place", "line", F.inline(F.filter(cuts, lambda c: (c["edits"] > 0) & (c["cut"] <= size))))
    # how much shorter the indexed line can be
    last = (F.floor(F.col("cut") / _range(F.col("edits"))) + 1) * _range(F.col("edits")) - 1
    least, most = F.greatest(size - last, F.lit(0)), F.least(size - F.col("cut"), F.col("edits"))
    lines = lines.withColumn("least", least.cast("int")).withColumn("most", most.cast("int")).where("least <= most")
    lines = lines.withColumn("i", F.explode(F.sequence(F.lit(0), "edits")))
    # edits before the segment move it by at most i, those after it leave the rest of the difference
    after = F.col("edits") - i
    lines = lines.withColumn("low", F.greatest(-i, F.col("least") - after)).withColumn("high", F.least(i, F.col("most") + after))
    shifts = lines.where("low <= high").withColumn("shift", F.explode(F.sequence("low", "high"))).where("i * floor(cut / (edits + 1)) + shift >= 0")
    return shifts.select("place", _segment(F.col("shift")).alias("key"))


def lines_of(documents: DataFrame) -> DataFrame:
    """The lines that count: doc_id, line_no from 0, line, and place in the order of all lines."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    longest = texts.agg(F.max(F.char_length("text")).alias("length"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    places = (longest.length or 0) + 1  # that a doc_id takes up
    fits = max(abs(longest.low or 0), abs(longest.high or 0)) * places + places < 1 << 63
    first = F.col("doc_id") * F.lit(places).cast("long") if fits else F.col("doc_id").cast("decimal(27,0)") * F.lit(places).cast("decimal(11,0)")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("place", (first + F.col("line_no")).cast("long" if fits else "decimal(38,0)"))


def near_earlier(lines: DataFrame, edits: Callable[[Column], Column] = allowed_edits) -> DataFrame:
    """Places of distinct ``lines`` (line, place) that have an earlier line within the edits for the shorter of both."""
    keyed = segment_keys(lines, edits).withColumn("longer", F.lit(False)).union(lookup_keys(lines, edits).withColumn("longer", F.lit(True)))
    under = Window.partitionBy("key")
    ends = F.min("place").over(under).alias("first"), F.max("place").over(under).alias("last")
    sides = F.min("longer").over(under).alias("shorter_side"), F.max("longer").over(under).alias("longer_side")
    # lines that are alone under a key, most of them, end here
    met = keyed.select("*", *ends, *sides).where("first < last and longer_side and not shorter_side").select("key", "longer", "place").distinct()
    order = Window.partitionBy("key", "longer").orderBy("place")
    met = stored(met.withColumn("nth", F.row_number().over(order)), "met_lines")
    texts = stored(lines.join(stored(met.select("place").distinct(), "met_places"), "place", "left_semi"), "met_texts")
    others = met.select("key", F.col("place").alias("earlier"), (~F.col("longer")).alias("longer"), "nth")

    decided = texts.select("place").limit(0)
    for nth in range(1, ROUNDS + 2):
        left = met.select("key", "longer", "place").join(decided, "place", "left_anti")
        now = others.where(F.col("nth") == nth if nth <= ROUNDS else F.col("nth") >= nth).drop("nth")
        pairs = stored(left.join(now, ["key", "longer"]).where("earlier < place").select("place", "earlier").distinct(), "line_pairs")
        if pairs.isEmpty():
            break
        ours = pairs.join(texts, "place")
        both = ours.join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier")
        allowed = edits(F.least(F.char_length("line"), F.char_length("other")))
        near = F.call_function("levenshtein", F.col("line"), F.col("other"), allowed) >= 0
        decided = stored(decided.union(both.where(near).select("place").distinct()), "near_lines")
    return decided


def repeated_lines(documents: DataFrame, edits: int | None = None) -> DataFrame:
    """Per document with lines to remove: doc_id and their numbers (from 0), ascending.

    ``edits`` holds for lines of every length; without it, longer lines may differ in more.
    """
    occurrences = lines_of(documents)
    distinct = stored(occurrences.groupBy("line").agg(F.min("place").alias("place"), F.count("place").alias("n")), "lines")
    long_lines = distinct.where(F.char_length("line") >= SHORTEST).select("line", "place")
    near = near_earlier(long_lines, allowed_edits if edits is None else lambda _: F.lit(edits)).withColumn("near", F.lit(True))
    hashes = F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")
    repeated = distinct.select(*hashes, "place", "n").join(near, "place", "left").where("n > 1 or near").select("h1", "h2", F.col("place").alias("first"), "near")
    found = occurrences.select("doc_id", "line_no", "place", *hashes).join(repeated, ["h1", "h2"]).where("near or place > first")
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of these numbers."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.when(F.size(removed) > 0, F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).otherwise(text)
