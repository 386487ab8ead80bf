"""Per-category product URL lists, one path per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_url_lists(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty line: ``category`` and ``url_path``.

    The category comes from the file's location: a ``category=<slug>`` folder
    (as written by ``write_product_lists``) or else the file name without its
    ``.txt`` ending.  Line ends are removed; other whitespace is kept.
    """
    df = spark.read.text(path)
    if "category" in df.columns:  # declared as text, so that a slug of digits stays as it is
        df = spark.read.schema("value string, category string").text(path)
        category = F.coalesce("category", F.lit(""))
    else:
        category = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\.txt$", 1)
    return df.where(F.col("value") != "").select(category.alias("category"), F.col("value").alias("url_path"))


def read_review_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Per-category JSON-lines review dumps: ``category`` and one ``review`` per line."""
    return read_url_lists(spark, path).withColumnRenamed("url_path", "review")
