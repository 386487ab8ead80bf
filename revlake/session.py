"""Session settings and shared working folders.

Jobs pin the session time zone to UTC: arrival days, event times and the
JSON timestamps of processed messages are all defined in UTC.

Outputs that must survive executor loss (stream checkpoints, lake folders,
saved models, reliable checkpoints that cut long lineages) live under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import functools
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Make the session render and parse timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Pandas UDFs refer to functions of this package by module name, so the
    workers must be able to import it.  The package is zipped on the driver
    and added with ``addPyFile`` once per application.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped:
            return
        pkg = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="revlake-pkg-"), "revlake.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.join("revlake", os.path.relpath(full, pkg)))
        sc.addPyFile(target)
        _shipped.add(sc.applicationId)


def prepare(spark: SparkSession) -> None:
    """Pin the session to UTC and ship the package to the executors."""
    pin_utc(spark)
    ship_package(spark)


def job(fn):
    """Decorator for runnable jobs whose first argument is the SparkSession."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        prepare(spark)
        return fn(spark, *args, **kwargs)

    return run


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  A local-mode session without one gets a new temporary
    folder; any other session without one is refused, because a folder on
    one machine is not visible to executors elsewhere.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach (for example on HDFS or object storage)"
            )
        root = tempfile.mkdtemp(prefix="revlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder (reliable checkpoint)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores when it has fewer partitions than cores.

    A small input stored as one file (one row group) would otherwise run all
    per-row work in a single task; a large input already has more splits than
    cores and is left as it is, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
