"""Reviews whose text contradicts their rating.

Ratings serve as training labels, so a wrong one teaches the models the wrong
thing.  Reviews are divided into parts, and each part is judged by a model that
was trained on the others.  Equal texts lie in the same part, so no model has
seen a rating given to the text it judges.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, functions as F

from revlake.functions.text import tokenize
from revlake.ml.training import MIN_DOC_FREQ, SEED, TrainingDataError, score
from revlake.operators.sampling import rebalance, with_label

PARTS = 4
WIDTH = 10_000
#: Sums of a fit depend on the order in which tasks end, which shows far behind this digit.
DIGITS = 6


def judged_by_others(rows: DataFrame, path: str, parts: int = PARTS, seed: int = SEED) -> DataFrame:
    """Add label, probability of label 1 and ``suspect`` to ``rows`` (content, rating, row_key and others).

    Word counts are written once under ``path``, one folder per part; a fit
    reads the folders of the other parts.
    """
    part = F.pmod(F.xxhash64(F.lit("parts"), F.lit(seed), "content"), F.lit(parts)).cast("int")
    tokens = with_label(rows).withColumn("part", part).withColumn("tokens", tokenize("content"))
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=WIDTH).transform(tokens).drop("tokens")
    hashed.write.partitionBy("part").parquet(path)
    stored = rows.sparkSession.read.schema(hashed.schema).parquet(path)
    sampled = rebalance(stored, seed=seed)
    labels = {(r["part"], r["label"]) for r in sampled.select("part", "label").distinct().collect()}
    present = sorted(r["part"] for r in stored.select("part").distinct().collect())
    for own in present:
        if len({label for other, label in labels if other != own}) < 2:
            raise TrainingDataError(f"the reviews outside part {own} of {parts} hold fewer than two classes to train on")

    def judge(own: int) -> DataFrame:
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ)
        model = Pipeline(stages=[idf, LogisticRegression(maxIter=20, regParam=0.01)]).fit(sampled.where(F.col("part") != own))
        return score(model, stored.where(F.col("part") == own)).withColumn("probability", F.round("probability", DIGITS))

    with ThreadPoolExecutor(max_workers=parts) as pool:
        judged = list(pool.map(judge, present))
    if not judged:
        judged = [stored.drop("tf").withColumn("probability", F.lit(None).cast("double"))]
    suspect = (F.col("probability") > 0.5) == (F.col("label") == 0.0)
    columns = [*rows.columns, "label", "probability"]
    return reduce(DataFrame.union, (d.select(*columns) for d in judged)).withColumn("suspect", suspect)
