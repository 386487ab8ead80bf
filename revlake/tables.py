"""Input tables by name, read from one folder of Parquet files.

Each table is stored as ``<root>/<name>.parquet``.  Readers always name the
columns they need so that only those columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A pattern that only the table's path matches, for streams: given as a pattern, a table
    is read whole whether it is one file or a folder of files."""
    return f"{table_path(root, name)[:-1]}[t]"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
