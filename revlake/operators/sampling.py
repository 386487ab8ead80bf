"""Class labels, seeded splits and undersampling, and cross-validation folds.

Random draws are hashes of a stable per-row key, a purpose and a seed, so
the same rows always land on the same side however the data is partitioned,
and the split, the undersampling and the folds are independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from revlake.operators.ranking import blocked_row_number

THRESHOLD = 3
SCALE = 1_000_000


def unit_draw(key: str, purpose: str, seed: int) -> Column:
    """A uniform draw in [0, 1) from the row key."""
    return F.pmod(F.xxhash64(F.lit(purpose), F.lit(seed), F.col(key)), F.lit(SCALE)) / F.lit(float(SCALE))


def select_training_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``rating`` as int and ``content``; empty content and nulls dropped, no range check."""
    rating = F.col("rating").try_cast("int").alias("rating")
    return (
        df.select(rating, "content", *keep)
        .where(F.col("content") != "")
        .dropna(how="any", subset=["rating", "content"])
    )


def with_class(df: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``cls`` minority (rating below threshold) or majority, and ``label`` 0.0 / 1.0."""
    major = F.col("rating") >= threshold
    return df.withColumn("cls", F.when(major, "majority").otherwise("minority")).withColumn(
        "label", major.cast("double")
    )


def with_label(df: DataFrame, mode: str = "binary", threshold: int = THRESHOLD) -> DataFrame:
    if mode == "binary":
        return df.withColumn("label", (F.col("rating") >= threshold).cast("double"))
    if mode == "rating":
        return df.withColumn("label", F.col("rating").cast("double"))
    raise ValueError(f"unknown label mode {mode!r}")


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 100, key: str = "row_key") -> DataFrame:
    """Add ``side``: 'train' or 'test', drawn with the given weights."""
    share = weights[0] / float(sum(weights))
    return df.withColumn("side", F.when(unit_draw(key, "split", seed) < share, "train").otherwise("test"))


def undersample(df: DataFrame, fraction: float = 0.33, seed: int = 100, key: str = "row_key") -> DataFrame:
    """Bernoulli sample without replacement of a fixed fraction."""
    return df.where(unit_draw(key, "undersample", seed) < fraction)


def split_by_rating(df: DataFrame, threshold: int = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col("rating") < threshold), df.where(F.col("rating") >= threshold)


def rebalance(train: DataFrame, fraction: float = 0.33, seed: int = 100, key: str = "row_key", threshold: int = THRESHOLD) -> DataFrame:
    """All minority rows plus the sampled majority, labelled; one filter, no union."""
    minority = F.col("rating") < threshold
    keep = minority | (unit_draw(key, "undersample", seed) < fraction)
    return with_label(train.where(keep), "binary", threshold)


def class_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows per (stage, rating) over named DataFrames holding ``rating``."""
    parts = [df.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(name)) for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "rating", "n")


def assign_folds(df: DataFrame, k: int, seed: int = 100, key: str = "row_key", label: str = "label", out: str = "fold") -> DataFrame:
    """Add an integer fold in [0, k), stratified by label.

    Each label's rows are dealt round-robin in hashed order, so every fold gets
    its share even of a class with a handful of rows.  The order is numbered in
    blocks of the hash, so no class is sorted in one task.
    """
    draw = F.xxhash64(F.lit("fold"), F.lit(seed), F.col(key))
    blocks = df.withColumn("_draw", draw).withColumn("_block", F.shiftright("_draw", 52))
    ranked = blocked_row_number(blocks, [label], ["_block"], ["_draw", key], "_rank")
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_draw", "_block", "_rank")
