"""Tables that are replaced as a whole while others read them.

Each version is written to a new folder.  Spark marks the folder when the last
file is in place, and readers take the newest marked one, so a run that fails
leaves them the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revlake.session import path_exists

DIGITS = 19


def write_version(df: DataFrame, root: str, number: int, partition_by: Sequence[str] = ()) -> str:
    """Write version ``number`` of the table at ``root`` and return its folder."""
    folder = f"{root.rstrip('/')}/{number:0{DIGITS}d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(folder)
    return folder


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest complete version, of those numbered under ``before`` if it is given."""
    if not path_exists(spark, root):
        return None
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    listed = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(top)
    names = sorted((f.getPath().getName() for f in listed), reverse=True)
    for name in names:
        number, _, rest = name.partition("-")
        if not rest or not number.isdigit() or before is not None and int(number) >= before:
            continue
        folder = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return int(number), folder
    return None
