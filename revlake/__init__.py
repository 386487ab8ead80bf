"""revlake: review analytics on Spark.

Flattens already-fetched catalogue and review pages into tables; validates,
parses, cleans and tokenizes JSON reviews in batch or with Structured
Streaming; writes a day-partitioned Parquet lake, message-topic folders and
search-index bulk exports; trains and cross-validates daily TF-IDF sentiment
classifiers with MLlib; and prepares text-pair batches for encoder training.

Every job is a DataFrame-to-DataFrame function, so the same transform serves
batch and stream.  ``revlake.plans`` holds the runnable jobs, each taking a
SparkSession and the folder that holds the input tables.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "ml", "plans"]
