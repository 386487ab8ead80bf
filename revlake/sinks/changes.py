"""Tables that a stream keeps up to date by adding what each micro-batch changes.

The changes of a micro-batch lie in a folder of their own, so a batch that is
run again writes the same folder again.  From time to time they are merged into
a new version of the table.  Readers merge the newest version with the changes
since, which gives the same rows at any moment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.session import path_exists
from revlake.sinks.versions import newest_version, write_version

#: Micro-batches after which their changes are merged into the table.
MERGE_EVERY = 20


@dataclass(frozen=True)
class ChangeTable:
    """The table at ``root``; ``merge`` turns rows of several micro-batches, with the columns ``schema``, into one row per key."""

    root: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = MERGE_EVERY

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as it is after all micro-batches, or after those numbered under ``before``."""
        version = newest_version(spark, f"{self.root}/merged", before)
        parts = [spark.read.parquet(version[1])] if version else []
        if path_exists(spark, f"{self.root}/changes"):
            since = spark.read.schema(f"{self.schema}, batch_id bigint").parquet(f"{self.root}/changes")
            if version:
                since = since.where(F.col("batch_id") > version[0])
            if before is not None:
                since = since.where(F.col("batch_id") < before)
            parts.append(since.drop("batch_id"))
        if not parts:
            return spark.createDataFrame([], self.schema)
        return self.merge(parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0])

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes of one micro-batch, in place of those of an earlier try."""
        writer = changes.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.root}/changes")
        if (batch_id + 1) % self.merge_every == 0:
            write_version(self.read(changes.sparkSession, batch_id + 1), f"{self.root}/merged", batch_id)
