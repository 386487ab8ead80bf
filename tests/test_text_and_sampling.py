"""Stop lists, hashed counts, IDF, seeded sampling, folds and AUC."""

import math
import random

from pyspark.sql import functions as F

from revlake.operators.ranking import blocked_row_number
from revlake.operators.sampling import assign_folds, rebalance, train_test_split, undersample
from revlake.operators.text import fit_idf_weights, remove_stop_phrases, remove_stop_words, term_counts, tf_idf


def _tokens(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "tokens array<string>")


def _stop(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_stop_words_whole_tokens_any_case(spark):
    df = _tokens(spark, [["bao", "giờ", "RẤT", "tốt"], ["", "rất", "Bao"]])
    got = [r.filtered for r in remove_stop_words(df, _stop(spark, ["bao giờ", "rất", "rất"])).collect()]
    assert got == [["bao", "giờ", "tốt"], ["", "Bao"]]


def test_stop_words_untrimmed_entry_and_normal_forms(spark):
    decomposed = "tét"  # e + combining acute
    df = _tokens(spark, [["tét", decomposed, "x"]])
    got = remove_stop_words(df, _stop(spark, [" x", decomposed])).first().filtered
    assert got == ["tét", "x"]


def test_stop_phrases_longest_match(spark):
    df = _tokens(spark, [["bao", "giờ", "RẤT", "tốt"], ["bao", "bao", "giờ", "giờ"], ["a", "", "b"], []])
    words = _stop(spark, ["bao giờ", "rất", "  giờ  ", "", "a b"])
    got = [r.filtered for r in remove_stop_phrases(df, words).collect()]
    assert got == [["tốt"], ["bao"], ["a", "", "b"], []]


def test_stop_phrases_matches_brute_force(spark):
    rnd = random.Random(7)
    vocab = ["a", "B", "c", "d", ""]
    entries = ["a b", "b", "a b c", "C D", "d"]
    rows = [[rnd.choice(vocab) for _ in range(rnd.randint(0, 9))] for _ in range(200)]
    phrases = sorted({tuple(e.lower().split()) for e in entries}, key=len, reverse=True)

    def brute(toks):
        out, i, low = [], 0, [t.lower() for t in toks]
        while i < len(toks):
            hit = next((len(p) for p in phrases if tuple(low[i : i + len(p)]) == p), 0)
            if hit:
                i += hit
            else:
                out.append(toks[i])
                i += 1
        return out

    got = [r.filtered for r in remove_stop_phrases(_tokens(spark, rows), _stop(spark, entries)).collect()]
    assert got == [brute(r) for r in rows]


def test_hashed_buckets_match_hashing_tf(spark):
    df = _tokens(spark, [["a"], ["abcd"], ["tốt"], ["a", "a", "", "tốt"]])
    rows = term_counts(df, 10_000).collect()
    assert [r.buckets for r in rows[:3]] == [[6467], [7100], [8202]]
    assert sum(rows[3].counts) == 4
    assert rows[3].buckets == sorted(rows[3].buckets)


def test_idf_weights_formula_and_mllib(spark):
    docs = [["x", "y"]] * 4 + [["y"]] + [[]]
    df = term_counts(_tokens(spark, docs), 50)
    weights = {r.df: r.weight for r in fit_idf_weights(df, 5).collect()}
    n = len(docs)
    assert weights[4] == 0.0
    assert math.isclose(weights[5], math.log((n + 1) / 6))
    vec = {tuple(r.buckets): r["values"] for r in tf_idf(_tokens(spark, docs), 50, 5).collect()}
    y_only = [v for k, v in vec.items() if len(k) == 1][0]
    assert math.isclose(y_only[0], math.log((n + 1) / 6))


def test_split_is_repeatable_and_partition_free(spark):
    df = spark.range(20_000).withColumn("row_key", F.xxhash64("id"))
    a = {r.id: r.side for r in train_test_split(df).collect()}
    b = {r.id: r.side for r in train_test_split(df.repartition(7)).collect()}
    assert a == b
    n = len(a)
    train = sum(1 for s in a.values() if s == "train")
    assert abs(train - 0.7 * n) <= 3 * math.sqrt(0.21 * n) + 1


def test_undersample_and_rebalance(spark):
    df = spark.range(6_000).select(
        F.xxhash64("id").alias("row_key"), (F.col("id") % 5 + 1).cast("int").alias("rating"), F.lit("t").alias("content")
    )
    major = df.where("rating >= 3")
    m = major.count()
    s = undersample(major).count()
    assert abs(s - 0.33 * m) <= 3 * math.sqrt(0.2211 * m) + 1
    reb = rebalance(df)
    assert reb.where("rating < 3").count() == df.where("rating < 3").count()
    assert reb.where("rating >= 3").count() == s
    assert {r.label for r in reb.where("rating = 2").collect()} == {0.0}
    assert {r.label for r in reb.where("rating = 3").collect()} == {1.0}


def test_folds_are_stratified(spark):
    df = spark.range(103).select(F.xxhash64("id").alias("row_key"), (F.col("id") < 9).cast("double").alias("label"))
    folds = assign_folds(df, 4).groupBy("label", "fold").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r.label, []).append(r["count"])
    assert sorted(per[1.0]) == [2, 2, 2, 3]
    assert max(per[0.0]) - min(per[0.0]) <= 1


def test_blocked_row_number_matches_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(5_000).select(
        (F.col("id") % 3).alias("k"), (F.col("id") * 7919 % 100_003).alias("o")
    )
    mine = blocked_row_number(df.withColumn("b", F.floor(F.col("o") / 1000)), ["k"], ["b"], ["o"]).select("k", "o", "rank")
    ref = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    joined = mine.join(ref, ["k", "o"])
    assert joined.where(F.col("rank") != F.col("r")).count() == 0
    assert joined.count() == 5_000
