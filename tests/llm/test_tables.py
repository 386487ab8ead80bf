from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from revlake.llm.tables import connected_components, stored


def test_labels_chains_and_stars_and_leaves_the_session_fit_for_models(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

    rows = spark.createDataFrame([(["good"], 1.0), (["bad"], 0.0)] * 5, "words array<string>, label double")
    features = HashingTF(inputCol="words", outputCol="features", numFeatures=8).transform(rows)
    scored = LogisticRegression(maxIter=3).fit(features).transform(features)
    assert scored.where(F.col("prediction") == F.col("label")).count() == 10


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffle_files()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = stored(counts.join(spark.range(5).withColumnRenamed("id", "k").repartition(3), "k"), "counts")
    assert not shuffle_files() - before
    assert {tuple(r) for r in table.collect()} == {(k, 143) for k in range(5)}
    assert counts.count() == 7  # what the table was made from can still be used
