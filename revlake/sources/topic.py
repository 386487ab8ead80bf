"""The raw review topic, as a stream or as landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlake.schemas import TOPIC_MESSAGE

TOPIC_COLUMNS = ["partition", "offset", "timestamp", "value"]


def read_review_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the raw review topic from its earliest record.

    ``format="kafka"`` reads a broker topic (pass ``kafka.bootstrap.servers``
    and ``subscribe`` in ``options``).  Any file format reads a folder of
    landed records with the columns partition, offset, timestamp and value;
    ``file_glob`` restricts which files of the folder belong to the topic.
    ``min_partitions`` raises a micro-batch's parallelism above the number of
    topic partitions (Kafka splits offset ranges; a file topic is
    repartitioned).  Yields partition, offset, timestamp and the body bytes
    unchanged.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if min_partitions:
            opts.setdefault("minPartitions", str(min_partitions))
        return spark.readStream.format("kafka").options(**opts).load().select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_MESSAGE).format(format).options(**opts)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(path).select(*TOPIC_COLUMNS)
    return stream.repartition(min_partitions) if min_partitions else stream


def read_topic_batch(spark: SparkSession, path: str, *, format: str = "parquet", file_glob: str | None = None) -> DataFrame:
    """The same records as a batch DataFrame."""
    reader = spark.read.schema(TOPIC_MESSAGE).format(format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path).select(*TOPIC_COLUMNS)
