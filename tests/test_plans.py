"""Plan shapes that the design relies on."""

from revlake.plans import ingest
from revlake.sources.topic import read_review_stream
from revlake.streaming.review_stream import review_stream_frames


def _plan(df):
    """The physical plan text, as ``explain()`` prints it (works for streams too)."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_stream_sinks_are_narrow_jvm_plans(spark, odd_dir):
    stream = read_review_stream(spark, odd_dir, file_glob="review_messages.parquet")
    for name, frame in review_stream_frames(stream).items():
        plan = _plan(frame)
        assert "Exchange" not in plan, name
        assert "EvalPython" not in plan, name
        assert plan.count("from_json") == 1, name


def test_flagship_reads_two_columns_and_shuffles_once(spark, odd_dir):
    df = ingest.daily_rating_token_summary(spark, odd_dir)
    plan = _plan(df)
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<timestamp:timestamp,value:binary>" in plan
    aggregate_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(time" in line]
    assert "partial_count" in plan
    assert len(aggregate_exchanges) == 1
