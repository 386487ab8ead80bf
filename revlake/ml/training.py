"""Tuning, scoring and saving the daily sentiment classifiers.

Each family is the pipeline hashed term counts -> IDF -> classifier, with the
IDF estimator inside the pipeline so every fold fits its own weights at the
width being tried.  Folds come from a fold column (stratified, seeded) rather
than CrossValidator's own random split, so a rerun on the same day picks the
same folds.  The tokenized training set is persisted once and shared by every
fit of every family.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.functions.text import tokenize
from revlake.operators.sampling import (
    assign_folds,
    rebalance,
    select_training_columns,
    train_test_split,
    with_label,
)
from revlake.sources.lake import read_day

SEED = 100
MIN_DOC_FREQ = 5
FEATURE_GRID = (10, 50)


class TrainingDataError(ValueError):
    """The day's rows cannot support the requested training."""


@dataclass
class Family:
    name: str
    folds: int
    param: str | None  # grid parameter besides the feature width
    values: tuple = ()
    make: object = None
    binary_only: bool = False
    extra: dict = field(default_factory=dict)


def families() -> dict[str, Family]:
    """The three classifier families and their grids."""
    return {
        "logistic": Family(
            "logistic", 4, "regParam", (0.1, 0.01), lambda: LogisticRegression(maxIter=20)
        ),
        "random_forest": Family(
            "random_forest", 5, "maxDepth", (5, 15), lambda: RandomForestClassifier(numTrees=15, seed=SEED)
        ),
        "gbt": Family("gbt", 3, None, (), lambda: GBTClassifier(maxIter=10, seed=SEED), binary_only=True),
    }


@dataclass
class DaySplit:
    """One day's rows, tokenized and persisted, and the two sides they are split into."""

    day: str
    train: DataFrame  # rebalanced, labelled
    test: DataFrame  # held out, labelled, not rebalanced
    n_train: int
    n_test: int
    rows: DataFrame  # both sides, persisted

    def release(self) -> None:
        self.rows.unpersist()


def training_rows(spark: SparkSession, lake_root: str, day: str, with_key: bool = False) -> DataFrame:
    """Rating and content of the day, if wanted with the stable row key for seeded draws."""
    return select_training_columns(read_day(spark, lake_root, day, with_key), keep=["row_key"] if with_key else [])


def prepare_day(
    spark: SparkSession,
    lake_root: str,
    day: str,
    seed: int = SEED,
    mode: str = "binary",
    tokens_fn=None,
) -> DaySplit:
    """Split 70/30, tokenize, persist, rebalance the training side (binary mode).

    A small day lies in few partitions, because every pass of every fit takes
    one task for each.
    """
    rows = training_rows(spark, lake_root, day, with_key=True)
    if mode == "rating":
        rows = rows.where(F.col("rating").between(1, 5))
    split = train_test_split(rows, seed=seed).withColumn("tokens", tokenize("content"))
    if tokens_fn is not None:
        split = tokens_fn(split)
    split = split.repartition(_partitions(spark, read_day(spark, lake_root, day).count())).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("side") == "train").drop("side")
    test = with_label(split.where(F.col("side") == "test").drop("side"), mode)
    train = rebalance(train, seed=seed) if mode == "binary" else with_label(train, "rating")
    return DaySplit(day, train, test, train.count(), test.count(), split)


def _check_classes(train: DataFrame, folds: int, mode: str) -> int:
    """The number of training rows, if they can fill the folds."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        raise TrainingDataError("no training rows for this day")
    if len(counts) < 2:
        raise TrainingDataError("the day's training rows hold a single class")
    if mode == "binary":
        small = {k: v for k, v in counts.items() if v < folds}
        if small:
            raise TrainingDataError(f"classes {sorted(small)} have fewer rows than the {folds} folds")
    elif sum(counts.values()) < folds:
        raise TrainingDataError(f"fewer training rows than the {folds} folds")
    return sum(counts.values())


# Rows per partition of a persisted training set: each fit runs dozens of
# small jobs over it, so tiny days stay in few partitions and big days spread
# over at most twice the cluster's cores.
ROWS_PER_PARTITION = 100_000


def _partitions(spark: SparkSession, n_rows: int) -> int:
    return max(1, min(2 * spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_PARTITION)))


@dataclass
class Tuned:
    family: str
    model: CrossValidatorModel
    grid: list[dict]  # num_features, param value, mean metric
    best: dict


def side_by_side(spark: SparkSession, tasks: list[Callable], parallelism: int) -> list:
    """Results of ``tasks``, run in threads.

    Each thread gets its own copy of the caller's Spark properties.  Threads
    that share one overwrite each other's execution ids, which ends in
    "Cannot parse null string" now and then.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]


def cross_validate(train: DataFrame, fam: Family, mode: str = "binary", seed: int = SEED, parallelism: int = 8) -> Tuned:
    """Grid search with k stratified folds; the best point is refitted on all rows.

    Words are hashed once per width.  Each fold fits its own IDF weights, once
    per width, for all values of the family's parameter.  Fits of different
    folds run side by side, because a single one keeps few cores busy.
    """
    n_rows = _check_classes(train, fam.folds, mode)
    spark = train.sparkSession
    evaluator = (
        BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
        if mode == "binary"
        else MulticlassClassificationEvaluator(metricName="f1")
    )
    hashers = {width: HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width) for width in FEATURE_GRID}
    idf, clf = IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ), fam.make()
    if isinstance(clf, RandomForestClassifier):
        # a large day grows large trees: remember each row's node, so that they aren't sent to every task and walked again
        clf.setCacheNodeIds(n_rows > ROWS_PER_PARTITION)
    values, folds = fam.values if fam.param else (None,), range(fam.folds)

    def classifier(value):
        return clf.copy({clf.getParam(fam.param): value}) if fam.param else clf

    data = assign_folds(train, fam.folds, seed=seed, key="row_key", label="label").repartition(_partitions(spark, n_rows))
    for width, hasher in hashers.items():
        data = hasher.transform(data).withColumnRenamed("tf", f"tf_{width}")
    data = data.select("label", "fold", *(f"tf_{width}" for width in hashers)).persist(StorageLevel.MEMORY_AND_DISK)

    def hashed(width: int) -> DataFrame:
        return data.select("label", "fold", F.col(f"tf_{width}").alias("tf"))

    def judge(fold: int, width: int, weights, value) -> float:
        rows = weights.transform(hashed(width))
        model = classifier(value).fit(rows.where(F.col("fold") != fold))
        return evaluator.evaluate(model.transform(rows.where(F.col("fold") == fold)))

    try:
        parts = [(fold, width) for width in hashers for fold in folds]
        fits = [partial(idf.fit, hashed(width).where(F.col("fold") != fold)) for fold, width in parts]
        weights = dict(zip(parts, side_by_side(spark, fits, parallelism)))
        points = [(width, value) for width in hashers for value in values]
        tasks = [partial(judge, fold, width, weights[fold, width], value) for width, value in points for fold in folds]
        metrics = side_by_side(spark, tasks, parallelism)
        means = [sum(metrics[i : i + fam.folds]) / fam.folds for i in range(0, len(metrics), fam.folds)]
        best = max(range(len(points)), key=lambda i: (means[i], -i))
        width, value = points[best]
        weighted = idf.fit(hashed(width))
        fitted = classifier(value).fit(weighted.transform(hashed(width)))
    finally:
        data.unpersist()
    model = CrossValidatorModel(PipelineModel([hashers[width], weighted, fitted]), means)
    # saving needs them
    model.set(model.estimator, Pipeline(stages=[hashers[width], idf, classifier(value)]))
    model.set(model.estimatorParamMaps, [{}])
    model.set(model.evaluator, evaluator)
    grid = [{"num_features": w, "param": v, "metric": m, "is_best": i == best} for i, ((w, v), m) in enumerate(zip(points, means))]
    return Tuned(fam.name, model, grid, grid[best])


def score(model, df: DataFrame) -> DataFrame:
    """Add ``probability`` of label 1 and ``prediction`` (probability above 0.5)."""
    scored = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return scored.withColumn("p1", p1).drop("probability", "rawPrediction", "prediction", "tf", "features").withColumnRenamed(
        "p1", "probability"
    ).withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def evaluate_auc(scored: DataFrame) -> float:
    """Area under ROC of ``probability`` against ``label``, without binning."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored))


def evaluate_f1(model, df: DataFrame) -> float:
    return float(MulticlassClassificationEvaluator(metricName="f1").evaluate(model.transform(df)))


def preview_predictions(scored: DataFrame, n: int = 5) -> DataFrame:
    """A fixed handful of scored rows (ordered by the stable row key)."""
    return scored.orderBy("row_key").limit(n).select("content", "rating", "probability", "prediction")


def model_path(root: str, family: str, day: str, mode: str | None = None) -> str:
    parts = [root.rstrip("/"), family] + ([mode] if mode else []) + [day]
    return "/".join(parts)


def save_model(model: CrossValidatorModel, root: str, family: str, day: str, mode: str | None = None) -> str:
    """Save under root/family[/mode]/day, replacing an earlier save."""
    path = model_path(root, family, day, mode)
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> CrossValidatorModel:
    return CrossValidatorModel.load(path)


def train_day(
    spark: SparkSession,
    lake_root: str,
    day: str,
    model_root: str,
    names: tuple[str, ...] = ("logistic", "random_forest", "gbt"),
    seed: int = SEED,
    parallelism: int = 8,
    show_preview: bool = True,
    skip_untrainable: bool = False,
    families_at_once: int = 3,
) -> list[dict]:
    """One day's whole job: split, rebalance, tune, evaluate, save every family.

    Returns one metrics dict per family.  With ``skip_untrainable`` a family
    whose folds the day cannot fill is reported as skipped instead of failing.
    Families are trained side by side: the last fit of one, on all rows, leaves
    most cores to the others.
    """
    fams = families()
    split = prepare_day(spark, lake_root, day, seed)

    def train(name: str) -> tuple[dict, DataFrame | None]:
        row = {"day": day, "family": name, "n_train": split.n_train, "n_test": split.n_test}
        try:
            tuned = cross_validate(split.train, fams[name], seed=seed, parallelism=parallelism)
        except TrainingDataError:
            if not skip_untrainable:
                raise
            return {**row, "status": "skipped", "num_features": None, "best_param": None, "auc": None}, None
        scored = score(tuned.model, split.test)
        auc = evaluate_auc(scored) if split.n_test else None
        save_model(tuned.model, model_root, name, day)
        best = tuned.best
        param = float(best["param"]) if best["param"] is not None else None
        return {**row, "status": "ok", "num_features": best["num_features"], "best_param": param, "auc": auc}, scored

    try:
        if split.n_train == 0 and not skip_untrainable:
            raise TrainingDataError(f"no training rows for {day}")
        trained = side_by_side(spark, [partial(train, name) for name in names], families_at_once)
        for _, scored in trained:
            if show_preview and scored is not None:
                preview_predictions(scored).show(truncate=60)
    finally:
        split.release()
    return [row for row, _ in trained]
