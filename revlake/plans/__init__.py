"""Runnable jobs.  Each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write
outputs put them in a fresh folder under ``spark.checkpoint.dir``."""
