"""Text features: stop-word removal, hashed term counts, IDF and TF-IDF."""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window, functions as F

from revlake.functions.text import tokenize

# A stop list is inlined into the plan only up to this many entries; a longer
# list is matched with a join instead.
MAX_INLINE_STOP_WORDS = 50_000


def with_review_tokens(df: DataFrame, col: str = "content", out: str = "tokens") -> DataFrame:
    """Tokens, their count and the three-token flag, as the stream and trainer tokenize."""
    return (
        df.withColumn(out, tokenize(col))
        .withColumn("n_tokens", F.size(out).cast("int"))
        .withColumn("has_min_tokens", F.col("n_tokens") >= 3)
    )


def _bounded_list(words: DataFrame, col: str) -> list[str] | None:
    """Distinct lowercased entries (lowercased by Spark), or None past the inline bound."""
    low = words.where(F.col(col).isNotNull()).select(F.lower(col).alias("w")).distinct()
    sample = low.limit(MAX_INLINE_STOP_WORDS + 1).collect()
    if len(sample) > MAX_INLINE_STOP_WORDS:
        return None
    return sorted(r["w"] for r in sample)


def _str_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def remove_stop_words(df: DataFrame, words: DataFrame, tokens: str = "tokens", out: str = "filtered", word_col: str = "word") -> DataFrame:
    """Drop tokens equal to a stop entry, ignoring case; order and empty tokens stay.

    Entries are used as given (not trimmed), so an entry holding a space never
    equals a single token.  A short list is inlined as a literal and becomes a
    hash-set membership test; a long one is matched with a join.
    """
    listed = _bounded_list(words, word_col)
    if listed is not None:
        if not listed:
            return df.withColumn(out, F.col(tokens))
        return df.withColumn(out, F.filter(F.col(tokens), lambda t: ~F.lower(t).isin(*listed)))
    entries = words.where(F.col(word_col).isNotNull()).select(F.array(F.lower(word_col)).alias("phrase")).distinct()
    return _without_runs(df, entries, tokens, out)


def _without_runs(df: DataFrame, phrases: DataFrame, tokens: str, out: str) -> DataFrame:
    """Drop runs of tokens that equal one of ``phrases`` (phrase, an array of lowercase words), however many there are.

    Runs are looked up by joins, one phrase length at a time.  Rows with equal
    tokens get equal results, so every distinct row of tokens is looked up
    once, under a digest of it.
    """
    spark, key = df.sparkSession, F.unhex(F.sha2(F.to_json(F.struct(tokens)), 256))
    rows = df.where(F.size(tokens) > 0).groupBy(key.alias("_key")).agg(F.any_value(F.transform(tokens, lambda t: F.lower(t))).alias("_low"))
    phrases = phrases.withColumn("_length", F.size("phrase"))
    hits = spark.createDataFrame([], "_key binary, p int, len int")
    for length in sorted(r[0] for r in phrases.select("_length").distinct().collect()):
        starts = F.when(F.size("_low") >= length, F.sequence(F.lit(1), F.size("_low") - length + 1))
        runs = rows.select("_key", "_low", F.explode(starts).alias("p")).select("_key", "p", F.slice("_low", F.col("p"), length).alias("phrase"))
        found = runs.join(phrases.where(F.col("_length") == length).select("phrase"), "phrase", "left_semi")
        hits = hits.union(found.select("_key", "p", F.lit(length)))
    longest = hits.groupBy("_key", "p").agg(F.max("len").alias("len"))
    per_row = longest.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("p", "len"))).alias("_hits"))
    joined = df.withColumn("_key", key).join(per_row, "_key", "left")
    return joined.withColumn(out, F.when(F.col("_hits").isNull(), F.col(tokens)).otherwise(_scan(F.col(tokens), F.col("_hits")))).drop("_key", "_hits")


def _scan(toks: Column, hits: Column) -> Column:
    """Tokens left after a scan from left to right over ``hits`` (p, len), which removes each match that starts past the last.

    Covered positions go in one set difference, so long texts stay linear in their length.
    """
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("removed"))

    def step(acc: Column, h: Column) -> Column:
        return F.when(
            h["p"] >= acc["next"],
            F.struct(
                (h["p"] + h["len"]).alias("next"),
                F.concat(acc["removed"], F.sequence(h["p"], h["p"] + h["len"] - 1)).alias("removed"),
            ),
        ).otherwise(acc)

    removed = F.aggregate(hits, start, step)["removed"]
    return F.transform(F.array_except(F.sequence(F.lit(1), F.size(toks)), removed), lambda p: F.element_at(toks, p))


def _phrase_words(listed: list[str]) -> list[list[str]]:
    import re

    phrases = {tuple(p for p in re.split(r"\s+", entry.strip()) if p) for entry in listed}
    return [list(p) for p in sorted((p for p in phrases if p), key=lambda p: (-len(p), p))]


def remove_stop_phrases(df: DataFrame, words: DataFrame, tokens: str = "tokens", out: str = "filtered", word_col: str = "word") -> DataFrame:
    """Drop stop words and multi-word stop phrases as runs of consecutive tokens.

    Entries are trimmed and split at whitespace.  Scanning left to right, the
    longest entry matching the next tokens (ignoring case) is removed whole
    and the scan resumes after it; otherwise the token is kept.  The scan is a
    native ``aggregate`` over token positions, so it stays in the JVM.  Phrases
    of a short list are looked up in a literal, those of a long one by joins.
    """
    listed = _bounded_list(words, word_col)
    if listed is None:
        split = F.filter(F.split(F.lower(word_col), r"(?U)\s+"), lambda w: w != "")
        entries = words.select(split.alias("phrase")).where(F.size("phrase") > 0).distinct()
        return _without_runs(df, entries, tokens, out)
    phrases = _phrase_words(listed)
    toks = F.col(tokens)
    if not phrases:
        return df.withColumn(out, toks)
    # Phrases indexed by their first word, longest first, so a position only
    # tries the few entries that can start there.
    by_first: dict[str, list[list[str]]] = {}
    for p in phrases:
        by_first.setdefault(p[0], []).append(p)
    keys = sorted(by_first)
    index = F.map_from_arrays(
        _str_array(keys),
        F.array(*[F.array(*[_str_array(p) for p in by_first[k]]) for k in keys]),
    )
    low = F.col("_low")
    n = F.size(toks)

    def longest_at(pos: Column) -> Column:
        word = F.try_element_at(low, pos)
        candidates = F.when(word.isin(*keys), F.try_element_at(index, word)).otherwise(
            F.array().cast("array<array<string>>")
        )
        fits = F.filter(
            candidates,
            lambda p: (pos + F.size(p) - 1 <= n) & (F.slice(low, pos, F.size(p)) == p),
        )
        return F.coalesce(F.size(F.try_element_at(fits, F.lit(1))), F.lit(0))

    # Candidate matches first (a position and its longest phrase), then the scan over those hits only.
    hits = F.filter(
        F.transform(F.sequence(F.lit(1), n), lambda pos: F.struct(pos.alias("p"), longest_at(pos).alias("len"))),
        lambda h: h["len"] > 0,
    )
    kept = _scan(toks, hits)
    return (
        df.withColumn("_low", F.transform(toks, lambda t: F.lower(t)))
        .withColumn(out, F.when(n == 0, F.array().cast("array<string>")).otherwise(kept))
        .drop("_low")
    )


def hashing_tf(df: DataFrame, num_features: int = 10_000, tokens: str = "tokens", out: str = "tf") -> DataFrame:
    """Raw term counts in hashed buckets (MLlib ``HashingTF``), as a sparse vector."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)


def sparse_parts(vec: str) -> Column:
    """Indices and values of a vector column as native arrays, without densifying."""
    return F.unwrap_udt(vec)


def term_counts(df: DataFrame, num_features: int = 10_000, tokens: str = "tokens") -> DataFrame:
    """Add ``buckets`` (ascending) and ``counts`` arrays of the hashed term counts."""
    parts = sparse_parts("_tf")
    return (
        hashing_tf(df, num_features, tokens, "_tf")
        .withColumn("_p", parts)
        .withColumn("buckets", F.col("_p.indices"))
        .withColumn("counts", F.col("_p.values"))
        .drop("_tf", "_p")
    )


def fit_idf_weights(docs: DataFrame, min_doc_freq: int = 5, buckets: str = "buckets") -> DataFrame:
    """Per bucket with df >= 1: df and weight ln((N+1)/(df+1)), or 0 under ``min_doc_freq``.

    Document frequencies are a partial-aggregated count over exploded
    buckets; N (documents, empty ones included) is one scalar.
    """
    n_docs = docs.count()
    df_counts = docs.select(F.explode(F.array_distinct(buckets)).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("df")
    )
    weight = F.when(
        F.col("df") >= min_doc_freq, F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    ).otherwise(F.lit(0.0))
    return df_counts.select(F.col("bucket").cast("int"), F.col("df").cast("long"), weight.alias("weight"))


def tf_idf(df: DataFrame, num_features: int = 10_000, min_doc_freq: int = 5, tokens: str = "tokens") -> DataFrame:
    """Hashed counts times IDF weights fitted on ``df`` (MLlib ``IDF``), unnormalised.

    Adds ``buckets`` and ``values`` arrays of the sparse product.
    """
    tf = hashing_tf(df, num_features, tokens, "_tf")
    model = IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=min_doc_freq).fit(tf)
    return (
        model.transform(tf)
        .withColumn("_p", sparse_parts("_tfidf"))
        .withColumn("buckets", F.col("_p.indices"))
        .withColumn("values", F.col("_p.values"))
        .drop("_tf", "_tfidf", "_p")
    )


def telling_words(reviews: DataFrame, k: int = 20, least_reviews: int = 5) -> DataFrame:
    """Per ``day`` the ``k`` words that speak most for a review being ``bad``: rank, word, n_bad, n_good and score.

    ``reviews`` has day, bad and content.  A word counts once per review.  Its
    score is the difference of its log odds in bad and in good reviews, each
    smoothed by half a review.  Words of fewer than ``least_reviews`` reviews
    don't count, nor do days that lack bad or good ones.
    """
    counts = [F.count_if(F.col("bad")).alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good")]
    days = reviews.groupBy("day").agg(counts[0].alias("all_bad"), counts[1].alias("all_good")).where("all_bad > 0 and all_good > 0")
    words = F.array_distinct(F.filter(tokenize("content"), lambda t: t != ""))
    found = reviews.select("day", "bad", F.explode(words).alias("word")).groupBy("day", "word").agg(*counts)
    found = found.where(F.col("n_bad") + F.col("n_good") >= least_reviews).join(days, "day")

    def log_odds(part: str, whole: str) -> Column:
        return F.log((F.col(part) + 0.5) / (F.col(whole) - F.col(part) + 0.5))

    scored = found.withColumn("score", F.round(log_odds("n_bad", "all_bad") - log_odds("n_good", "all_good"), 6)).where("score > 0")
    order = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("all_bad", "all_good")
