"""Training on a small lake built here: a planted signal, grids, saving and
reloading, partition pruning, and failures on unusable days."""

import datetime as dt
import json
import os
import random
import threading
import time

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from revlake.ml import training
from revlake.ml.training import (
    TrainingDataError,
    cross_validate,
    families,
    load_model,
    prepare_day,
    save_model,
    score,
    train_day,
)
from revlake.operators.ingest import pack_lake_value
from revlake.schemas import TOPIC_MESSAGE
from revlake.sources.lake import read_day

DAY = "2026-05-10"


def _write_lake(spark, folder, n=240, seed=11, one_class=False):
    # made-up reviews: good words lean positive, bad words lean negative
    rnd = random.Random(seed)
    good, bad, filler = ["tốt", "đẹp", "nhanh"], ["tệ", "lỗi", "chậm"], ["hàng", "giao", "shop", "và", "là"]
    rows = []
    for i in range(n):
        rating = 5 if one_class else rnd.choice([1, 2, 4, 5, 5, 5])
        words = rnd.sample(good if rating >= 3 else bad, 2) + rnd.sample(filler, 3)
        rnd.shuffle(words)
        arrived = dt.datetime(2026, 5, 10, rnd.randint(0, 23), rnd.randint(0, 59))
        rows.append((arrived - dt.timedelta(hours=3), " ".join(words), rating, arrived, DAY))
    other = [(dt.datetime(2026, 5, 9, 1), "tốt tốt tốt", 5, dt.datetime(2026, 5, 9, 2), "2026-05-09")]
    df = spark.createDataFrame(rows + other, "review_created_date timestamp, content string, rating int, timestamp timestamp, time string")
    pack_lake_value(df).write.mode("overwrite").partitionBy("time").parquet(folder)
    return folder


def test_read_day_prunes_partitions(spark, scratch):
    lake = _write_lake(spark, os.path.join(scratch, "lake"))
    df = read_day(spark, lake, DAY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and DAY in plan
    assert df.count() == 240
    assert read_day(spark, lake, "2026-01-01").count() == 0
    assert dict(df.dtypes)["time"] == "string"


def test_logistic_grid_learns_planted_signal_and_reloads(spark, scratch):
    lake = _write_lake(spark, os.path.join(scratch, "lake"))
    split = prepare_day(spark, lake, DAY)
    try:
        tuned = cross_validate(split.train, families()["logistic"])
        assert len(tuned.grid) == 4
        assert sum(p["is_best"] for p in tuned.grid) == 1
        assert tuned.best["metric"] == max(p["metric"] for p in tuned.grid)
        scored = score(tuned.model, split.test)
        probs = [r.probability for r in scored.select("probability").collect()]
        assert all(0.0 <= p <= 1.0 for p in probs)
        good = scored.where("rating >= 3").agg(F.avg("probability")).first()[0]
        bad = scored.where("rating < 3").agg(F.avg("probability")).first()[0]
        assert good > bad
        path = save_model(tuned.model, os.path.join(scratch, "models"), "logistic", DAY)
        save_model(tuned.model, os.path.join(scratch, "models"), "logistic", DAY)
        again = score(load_model(path), split.test)
        diff = scored.select("row_key", F.col("probability").alias("a")).join(
            again.select("row_key", F.col("probability").alias("b")), "row_key"
        ).agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
        assert diff == 0.0
    finally:
        split.release()


def test_fits_side_by_side_keep_their_own_spark_properties(spark, scratch, monkeypatch):
    kept = []

    def evaluate(self, rows, params=None):
        own = str(threading.get_ident())
        spark.sparkContext.setLocalProperty("revlake.test", own)
        time.sleep(0.5)
        kept.append(spark.sparkContext.getLocalProperty("revlake.test") == own)
        return 0.5

    monkeypatch.setattr(BinaryClassificationEvaluator, "evaluate", evaluate)
    split = prepare_day(spark, _write_lake(spark, os.path.join(scratch, "lake")), DAY)
    cross_validate(split.train, families()["logistic"])
    split.release()
    assert kept == [True] * 16


def test_families_of_a_day_train_side_by_side(spark, scratch, monkeypatch):
    all_begun = threading.Barrier(3, timeout=20)

    def tune(*args, **kwargs):
        all_begun.wait()
        raise TrainingDataError("made up for this test")

    monkeypatch.setattr(training, "cross_validate", tune)
    lake = _write_lake(spark, os.path.join(scratch, "lake"))
    rows = training.train_day(spark, lake, DAY, os.path.join(scratch, "models"), skip_untrainable=True)
    assert [(r["family"], r["status"]) for r in rows] == [(name, "skipped") for name in families()]


def test_forests_of_a_large_day_remember_the_nodes_of_rows(spark, scratch, monkeypatch):
    cached, fit = [], RandomForestClassifier.fit

    def noted(self, rows, params=None):
        cached.append(self.getCacheNodeIds())
        return fit(self, rows, params)

    monkeypatch.setattr(RandomForestClassifier, "fit", noted)
    monkeypatch.setattr(training, "_partitions", lambda *_: 1)
    split = prepare_day(spark, _write_lake(spark, os.path.join(scratch, "lake")), DAY)
    small = cross_validate(split.train, families()["random_forest"])
    monkeypatch.setattr(training, "ROWS_PER_PARTITION", split.n_train - 1)
    large = cross_validate(split.train, families()["random_forest"])
    split.release()
    assert cached == [False] * 21 + [True] * 21
    assert large.grid == small.grid


def test_small_day_lies_in_few_partitions(spark, scratch):
    split = prepare_day(spark, _write_lake(spark, os.path.join(scratch, "lake")), DAY)
    assert split.train.rdd.getNumPartitions() == split.test.rdd.getNumPartitions() == 1
    split.release()


def test_train_day_reports_every_family(spark, scratch):
    lake = _write_lake(spark, os.path.join(scratch, "lake"))
    rows = train_day(spark, lake, DAY, os.path.join(scratch, "models"), show_preview=False)
    assert [r["family"] for r in rows] == ["logistic", "random_forest", "gbt"]
    for r in rows:
        assert r["status"] == "ok" and 0.0 <= r["auc"] <= 1.0
        assert r["num_features"] in (10, 50)
    assert rows[2]["best_param"] is None


def test_one_class_day_fails_clearly_or_skips(spark, scratch):
    lake = _write_lake(spark, os.path.join(scratch, "lake"), n=60, one_class=True)
    with pytest.raises(TrainingDataError):
        train_day(spark, lake, DAY, os.path.join(scratch, "models"), names=("logistic",), show_preview=False)
    rows = train_day(spark, lake, DAY, os.path.join(scratch, "models"), names=("logistic",), show_preview=False, skip_untrainable=True)
    assert rows[0]["status"] == "skipped" and rows[0]["auc"] is None


def _write_topic(spark, folder, n=400):
    """The raw topic of the reviews that ``_write_lake`` makes up, with some unusable messages."""
    lake = _write_lake(spark, os.path.join(folder, "as_lake"), n)
    rows = []
    for i, r in enumerate(read_day(spark, lake, DAY).collect()):
        body = {"content": r.content, "rating": r.rating, "timeline": {"review_created_date": "2026-05-10 1:2:3"}}
        rows.append((i, 0, r.timestamp, json.dumps(body).encode()))
    rows += [(n + i, 0, dt.datetime(2026, 5, 11), b"{broken") for i in range(20)]
    rows.append((n + 50, 0, dt.datetime(2026, 5, 12), json.dumps(body).encode()))
    spark.createDataFrame(rows, TOPIC_MESSAGE).write.parquet(os.path.join(folder, "review_messages.parquet"))
