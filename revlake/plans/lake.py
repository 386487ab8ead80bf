"""Jobs over the review lake: tokens, stop lists, hashed features, IDF, the
training rows of a day and their split, rebalancing and class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from revlake.functions.text import tokenize, word_count
from revlake.ml.training import training_rows as day_training_rows
from revlake.operators.sampling import (
    class_counts,
    rebalance,
    select_training_columns,
    train_test_split,
    undersample,
    with_class,
)
from revlake.operators.text import (
    fit_idf_weights,
    remove_stop_phrases,
    remove_stop_words,
    telling_words,
    term_counts,
    tf_idf,
    with_review_tokens,
)
from revlake.schemas import LAKE_COLUMNS
from revlake.session import job, spread, work_dir
from revlake.sinks.compaction import compact_lake, read_compacted
from revlake.sources.lake import busiest_day, read_day, read_lake
from revlake.tables import table_path

LAKE = "review_lake"
STOP_WORDS = "stop_words"
WIDTH = 10_000
SEED = 100


def lake_root(root: str) -> str:
    return table_path(root, LAKE)


def _stop_words(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, STOP_WORDS)).select("word")


def _day(spark: SparkSession, root: str, day: str | None) -> str:
    return day or busiest_day(spark, lake_root(root))


@job
def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every lake review's tokens, token count and three-token flag."""
    lake = spread(read_lake(spark, lake_root(root)).select("content", "rating"))
    return with_review_tokens(lake).select("content", "rating", "tokens", "n_tokens", "has_min_tokens")


@job
def stop_word_removal(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every lake review with stop words removed (whole tokens, any case)."""
    lake = spread(read_lake(spark, lake_root(root)).select("content")).withColumn("tokens", tokenize("content"))
    return remove_stop_words(lake, _stop_words(spark, root)).select("content", "tokens", "filtered")


@job
def stop_phrase_removal(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every lake review with stop words and multi-word stop phrases removed."""
    lake = spread(read_lake(spark, lake_root(root)).select("content")).withColumn("tokens", tokenize("content"))
    return remove_stop_phrases(lake, _stop_words(spark, root)).select("content", "tokens", "filtered")


@job
def hashed_term_counts(spark: SparkSession, root: str, width: int = WIDTH) -> DataFrame:
    """Every lake review's token counts in ``width`` hashed buckets."""
    lake = spread(read_lake(spark, lake_root(root)).select("content")).withColumn("tokens", tokenize("content"))
    return term_counts(lake, width).select("content", "buckets", "counts")


@job
def long_comment_filter(spark: SparkSession, root: str, more_than: int = 3) -> DataFrame:
    """Lake reviews with more than ``more_than`` Unicode-whitespace-separated words."""
    lake = spread(read_lake(spark, lake_root(root)).select("content", "rating"))
    return lake.withColumn("n_words", word_count("content")).where(F.col("n_words") > more_than)


@job
def read_lake_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One arrival day of the lake, every column unchanged."""
    return read_day(spark, lake_root(root), _day(spark, root, day)).select(*LAKE_COLUMNS)


@job
def training_rows(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Rating and content of one day, without empty content or nulls."""
    return day_training_rows(spark, lake_root(root), _day(spark, root, day)).select("rating", "content")


@job
def rating_classes(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Training rows with the minority/majority class and binary label."""
    rows = day_training_rows(spark, lake_root(root), _day(spark, root, day))
    return with_class(rows).select("rating", "content", "cls", "label")


def _split(spark: SparkSession, root: str, day: str | None, seed: int = SEED) -> DataFrame:
    return train_test_split(day_training_rows(spark, lake_root(root), _day(spark, root, day), with_key=True), seed=seed)


@job
def keyed_train_test_split(spark: SparkSession, root: str, day: str | None = None, seed: int = SEED) -> DataFrame:
    """Each training row of the day on the 'train' (about 70%) or 'test' side."""
    return _split(spark, root, day, seed).select("rating", "content", "side")


@job
def majority_undersample(spark: SparkSession, root: str, day: str | None = None, seed: int = SEED) -> DataFrame:
    """About a third of the day's majority-class training rows."""
    train = _split(spark, root, day, seed).where(F.col("side") == "train")
    return undersample(train.where(F.col("rating") >= 3), 0.33, seed).select("rating", "content")


@job
def rebalanced_training_set(spark: SparkSession, root: str, day: str | None = None, seed: int = SEED) -> DataFrame:
    """All minority training rows plus the sampled majority, labelled."""
    train = _split(spark, root, day, seed).where(F.col("side") == "train")
    return rebalance(train, 0.33, seed).select("rating", "content", "label")


@job
def training_class_counts(spark: SparkSession, root: str, day: str | None = None, seed: int = SEED) -> DataFrame:
    """Rows per rating at each rebalancing stage of one day."""
    split = _split(spark, root, day, seed)
    train = split.where(F.col("side") == "train")
    minority = train.where(F.col("rating") < 3)
    majority = train.where(F.col("rating") >= 3)
    sampled = undersample(majority, 0.33, seed)
    final = rebalance(train, 0.33, seed)
    return class_counts(
        {"all": split, "minority": minority, "majority": majority, "sampled": sampled, "final": final}
    ).where(F.col("n") > 0)


@job
def idf_weights(spark: SparkSession, root: str, day: str | None = None, width: int = WIDTH, min_doc_freq: int = 5) -> DataFrame:
    """IDF weight of every hashed bucket used by the day's training rows."""
    rows = day_training_rows(spark, lake_root(root), _day(spark, root, day)).withColumn("tokens", tokenize("content"))
    return fit_idf_weights(term_counts(rows, width), min_doc_freq).select("bucket", "df", "weight")


@job
def tfidf_vectors(spark: SparkSession, root: str, day: str | None = None, width: int = WIDTH, min_doc_freq: int = 5) -> DataFrame:
    """The day's training rows as sparse TF-IDF vectors (buckets and values)."""
    rows = day_training_rows(spark, lake_root(root), _day(spark, root, day)).withColumn("tokens", tokenize("content"))
    return tf_idf(rows, width, min_doc_freq).select("rating", "content", "buckets", "values")


@job
def held_out_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per lake day: area under ROC of the token count against the binary label.

    Exact rank-sum form with ties counted one half, from per-(day, score)
    class counts: positives at a score beat every negative at a lower score.
    """
    rows = read_lake(spark, lake_root(root)).select("time", "rating", "content")
    usable = F.coalesce((F.col("content") != "") & F.col("rating").isNotNull(), F.lit(False))
    scored = rows.select(
        F.col("time").alias("day"),
        F.size(tokenize("content")).alias("score"),
        F.when(usable, F.col("rating") >= 3).alias("pos"),  # null: the day stays, the row doesn't count
    )
    per_score = scored.groupBy("day", "score").agg(
        F.count_if(F.col("pos")).alias("p"), F.count_if(~F.col("pos")).alias("n")
    )
    below = Window.partitionBy("day").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("n_below", F.coalesce(F.sum("n").over(below), F.lit(0)))
    per_day = per_score.groupBy("day").agg(
        F.sum("p").alias("n_pos"),
        F.sum("n").alias("n_neg"),
        F.sum(F.col("p") * (F.col("n_below") + F.col("n") * F.lit(0.5))).alias("wins"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("wins") / F.col("n_pos").cast("double") / F.col("n_neg"))
    return per_day.select("day", F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


@job
def lake_compaction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the lake with few files per day and without copies, as a new version under ``out``; returns its rows."""
    target = out or work_dir(spark, "compacted_lake")
    compact_lake(read_lake(spark, lake_root(root)), target)
    return read_compacted(spark, target)


@job
def complaint_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per arrival day, the words that set bad reviews apart from good ones."""
    rows = select_training_columns(spread(read_lake(spark, lake_root(root))), keep=["time"])
    found = telling_words(rows.select(F.col("time").alias("day"), (F.col("rating") < 3).alias("bad"), "content"), k)
    return found.select("day", "rank", "word", "n_bad", "n_good", "score")


# DuckDB statements of what some of these jobs return, over the input tables
# registered as views under their names.  The default day is the busiest one.

_TOKENS_SQL = r"""CASE WHEN content = '' THEN ['']
     WHEN regexp_replace(content, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(content), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END"""

_BUSIEST_DAY_SQL = "(SELECT time FROM review_lake GROUP BY time ORDER BY count(*) DESC, time DESC LIMIT 1)"

REVIEW_TOKENS_SQL = f"""
SELECT content, rating, {_TOKENS_SQL} AS tokens,
       CAST(len({_TOKENS_SQL}) AS INTEGER) AS n_tokens,
       len({_TOKENS_SQL}) >= 3 AS has_min_tokens
FROM review_lake
"""

STOP_WORD_REMOVAL_SQL = f"""
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
t AS (SELECT content, {_TOKENS_SQL} AS tokens FROM review_lake)
SELECT content, tokens, list_filter(tokens, lambda x: NOT list_contains(stop.words, lower(x))) AS filtered
FROM t, stop
"""

LONG_COMMENT_FILTER_SQL = r"""
WITH w AS (
  SELECT content, rating,
         CAST(len(regexp_extract_all(content,
           '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS n_words
  FROM review_lake
)
SELECT content, rating, n_words FROM w WHERE n_words > 3
"""

TRAINING_ROWS_SQL = f"""
SELECT CAST(rating AS INTEGER) AS rating, content FROM review_lake
WHERE time = {_BUSIEST_DAY_SQL} AND content <> '' AND rating IS NOT NULL AND content IS NOT NULL
"""

RATING_CLASSES_SQL = f"""
SELECT rating, content,
       CASE WHEN rating < 3 THEN 'minority' ELSE 'majority' END AS cls,
       CASE WHEN rating < 3 THEN 0.0 ELSE 1.0 END::DOUBLE AS label
FROM ({TRAINING_ROWS_SQL})
"""

COMPLAINT_TERMS_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS id, time AS day, rating < 3 AS bad, {_TOKENS_SQL} AS tokens
  FROM review_lake WHERE content <> '' AND rating IS NOT NULL
), days AS (
  SELECT day, count(*) FILTER (bad) AS n, count(*) FILTER (NOT bad) AS p FROM r GROUP BY day
), w AS (
  SELECT DISTINCT id, day, bad, unnest(tokens) AS word FROM r
), c AS (
  SELECT day, word, count(*) FILTER (bad) AS a, count(*) FILTER (NOT bad) AS b FROM w WHERE word <> '' GROUP BY day, word
), s AS (
  SELECT day, word, a, b, round(ln((a + 0.5) / (n - a + 0.5)) - ln((b + 0.5) / (p - b + 0.5)), 6) AS score
  FROM c JOIN days USING (day) WHERE a + b >= 5 AND n > 0 AND p > 0
), k AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, encode(word)) AS rank FROM s WHERE score > 0
)
SELECT day, CAST(rank AS INTEGER) AS rank, word, a AS n_bad, b AS n_good, score FROM k WHERE rank <= 20
"""

LAKE_COMPACTION_SQL = """
SELECT DISTINCT review_created_date, content, rating, "timestamp", value, time FROM review_lake
"""

HELD_OUT_AUC_SQL = f"""
WITH s AS (
  SELECT time AS day, len({_TOKENS_SQL}) AS score, rating >= 3 AS pos
  FROM review_lake WHERE content <> '' AND rating IS NOT NULL AND content IS NOT NULL
), c AS (
  SELECT day, score, sum(CAST(pos AS BIGINT)) AS p, sum(CAST(NOT pos AS BIGINT)) AS n FROM s GROUP BY day, score
), w AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY day ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM c
)
SELECT day, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + n * 0.5)) / (sum(p) * sum(n)) END::DOUBLE AS auc
FROM w GROUP BY day
"""


LATE_AFTER_SECONDS = 24 * 3600


@job
def lake_day_quality(spark: SparkSession, root: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival day: rows, blank content, ratings outside 1-5, exact
    duplicate rows, reviews arriving more than a day after they were written,
    and reviews dated after their arrival.

    Duplicates are counted from a group-by over whole rows, with digests for
    their texts, which collapses copies map-side, so a row copied very many
    times costs no single task and no text is shuffled.
    """
    rows = read_lake(spark, lake_root(root))
    lag = F.unix_seconds("timestamp") - F.unix_seconds("review_created_date")
    flags = rows.select(
        F.col("time").alias("day"),
        (word_count("content") == 0).cast("long").alias("blank"),
        (~F.col("rating").between(1, 5)).cast("long").alias("bad_rating"),
        (lag > late_after_seconds).cast("long").alias("late"),
        (lag < 0).cast("long").alias("ahead"),
    )
    per_day = flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("blank").alias("blank_content"),
        F.sum("bad_rating").alias("rating_out_of_range"),
        F.sum("late").alias("late_rows"),
        F.sum("ahead").alias("ahead_rows"),
    )
    value = F.col("value")
    digests = [F.sha2("content", 256), F.sha2(value["content"], 256), value["rating"], value["time"], value.isNull()]
    copies = (
        rows.groupBy(*(c for c in LAKE_COLUMNS if c not in ("content", "value")), *digests)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col("time").alias("day"))
        .agg(F.sum(F.col("_n") - 1).alias("duplicate_rows"))
    )
    return per_day.join(copies, "day", "left").select(
        "day",
        F.col("rows").cast("long"),
        F.col("blank_content").cast("long"),
        F.col("rating_out_of_range").cast("long"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
        F.col("late_rows").cast("long"),
        F.col("ahead_rows").cast("long"),
    )

LAKE_DAY_QUALITY_SQL = r"""
WITH flags AS (
  SELECT time AS day,
         CAST(len(regexp_extract_all(content,
           '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 0 AS BIGINT) AS blank,
         CAST(NOT (rating BETWEEN 1 AND 5) AS BIGINT) AS bad_rating,
         CAST(floor(epoch("timestamp")) AS BIGINT) - CAST(floor(epoch(review_created_date)) AS BIGINT) AS lag
  FROM review_lake
), per_day AS (
  SELECT day, count(*) AS rows, sum(blank) AS blank_content, sum(bad_rating) AS rating_out_of_range,
         sum(CAST(lag > 86400 AS BIGINT)) AS late_rows, sum(CAST(lag < 0 AS BIGINT)) AS ahead_rows
  FROM flags GROUP BY day
), copies AS (
  SELECT time AS day, sum(n - 1) AS duplicate_rows FROM (
    SELECT review_created_date, content, rating, "timestamp", value, time, count(*) AS n
    FROM review_lake GROUP BY ALL
  ) GROUP BY time
)
SELECT p.day, CAST(rows AS BIGINT) AS rows, CAST(blank_content AS BIGINT) AS blank_content,
       CAST(rating_out_of_range AS BIGINT) AS rating_out_of_range,
       CAST(coalesce(duplicate_rows, 0) AS BIGINT) AS duplicate_rows,
       CAST(late_rows AS BIGINT) AS late_rows, CAST(ahead_rows AS BIGINT) AS ahead_rows
FROM per_day p LEFT JOIN copies c ON p.day = c.day
"""
