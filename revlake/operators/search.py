"""Full-text search over processed reviews, ranked as a search index ranks them.

The index has one row per word and document, sorted by word, so a search reads
only the parts that hold its words.  Scores are BM25: rare words weigh more,
further occurrences weigh less and less, and long documents are held back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from revlake.functions.text import tokenize

SATURATION = 1.2  # how soon further occurrences of a word stop counting
LENGTH_SHARE = 0.75  # how much the document's length matters

# Words of documents per file of postings: each file is sorted in one task.
WORDS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class SearchIndex:
    """Folders of an index: ``documents`` with their lengths, and ``postings`` by word."""

    root: str

    @property
    def documents(self) -> str:
        return f"{self.root.rstrip('/')}/documents"

    @property
    def postings(self) -> str:
        return f"{self.root.rstrip('/')}/postings"


def build_index(documents: DataFrame, root: str) -> SearchIndex:
    """Index ``documents`` (partition, offset, content, words_token), one row per place, in a new folder."""
    index, spark = SearchIndex(root), documents.sparkSession
    words = F.sort_array(F.filter("words_token", lambda w: w != ""))
    documents.select("partition", "offset", "content", words.alias("words"), F.size(words).alias("length")).write.parquet(index.documents)
    stored = spark.read.parquet(index.documents)
    # equal words lie side by side, so each document's words are counted in place, without a shuffle
    new = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    ends = F.concat(F.slice(new, 2, F.col("length")), F.array("length"))
    counted = F.zip_with(new, ends, lambda i, end: F.struct(F.get("words", i).alias("word"), (end - i).cast("long").alias("times")))
    postings = stored.where("length > 0").select("partition", "offset", "length", F.inline(counted))
    # a frequent word spreads over several files, each sorted
    files = -(-(stored.agg(F.sum("length")).first()[0] or 1) // WORDS_PER_FILE)
    ordered = postings.repartitionByRange(files, "word", "partition", "offset").sortWithinPartitions("word")
    ordered.write.parquet(index.postings)
    return index


def search(spark: SparkSession, index: SearchIndex, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: query, rank, partition, offset, content, score.

    Documents need one of the query's words.  Ties of the rounded score go to
    the lower partition, then offset.
    """
    documents = spark.read.parquet(index.documents)
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(F.filter(tokenize("query"), lambda w: w != ""))).alias("word"))
    words = sorted({r["word"] for r in asked.collect()})
    found = spark.read.parquet(index.postings).where(F.col("word").isin(words))

    size = documents.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("length")).first()
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (size["n"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weights = F.broadcast(asked.join(holding, "word").select("query", "word", rarity.alias("rarity")))  # as many rows as words were asked for
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size["length"]))
    scored = found.join(weights, "word").withColumn("score", F.col("rarity") * F.col("times") / (F.col("times") + held_back))
    scored = scored.groupBy("query", "partition", "offset").agg(F.round(F.sum("score"), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "partition", "offset")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(documents, ["partition", "offset"]).select("query", "rank", "partition", "offset", "content", "score")
