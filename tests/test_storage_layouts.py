"""Results must not depend on how many files a table is stored in, or on how often a job runs."""

import json

import pytest
from pyspark.sql import functions as F

from revlake.operators.pairs import counted_messages, select_text_pairs
from revlake.operators.ingest import admit_payloads
from revlake.operators.sampling import assign_folds, train_test_split
from revlake.plans import ingest, pairs
from revlake.plans.replay import run_review_flow
from revlake.sources.lake import read_lake, with_row_keys
from revlake.sources.url_lists import read_url_lists


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("review_messages", "trainer_messages", "review_lake"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(4).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [ingest.read_review_topic, ingest.review_stream_job, ingest.stream_daily_rating_counts])
def test_streams_read_tables_of_several_files(spark, data_dir, split_tables, job):
    rows = lambda root: sorted(map(str, job(spark, root).collect()))
    one = rows(f"{data_dir}/sf0.001")
    assert one and rows(split_tables) == one


def test_count_window_stream_reads_a_folder(spark, data_dir, tmp_path):
    topic = spark.read.parquet(f"{data_dir}/sf0.01/trainer_messages.parquet")
    topic.orderBy("partition", "offset").coalesce(1).write.parquet(f"{tmp_path}/trainer_messages.parquet")
    got = pairs.count_window_batches_stream(spark, str(tmp_path)).collect()
    assert got and sorted(got) == sorted(pairs.count_window_batches(spark, str(tmp_path)).collect())


def test_split_and_folds_ignore_the_files(spark, data_dir, split_tables):
    def sides(root):
        keyed = train_test_split(with_row_keys(read_lake(spark, f"{root}/review_lake.parquet")))
        folds = assign_folds(keyed.withColumn("label", (F.col("rating") > 2).cast("double")), 3)
        return sorted(map(str, folds.select("content", "timestamp", "side", "fold", "row_key").collect()))

    one = sides(f"{data_dir}/sf0.001")
    assert one == sides(split_tables)
    assert len(one) == spark.read.parquet(f"{split_tables}/review_lake.parquet").count() == len(set(one))


def test_bodies_that_only_one_reader_accepts(spark):
    # made-up bodies: a half surrogate pair as a key, deep nesting, trailing text, a repeated key, NaN
    bodies = ['{"\\ud800": 1}', "[" * 100_000, '{"review":"a","movie":"b"} x', '{"review":"z","review":"a","movie":"b"}', "NaN", "null"]
    rows = [(0, i, b.encode()) for i, b in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    assert sorted(r.offset for r in counted_messages(messages).collect()) == [0, 3, 4, 5]
    assert [(r.offset, r.anchor, r.positive) for r in select_text_pairs(messages).collect()] == [(3, "a", "b")]
    assert sorted(r.offset for r in admit_payloads(messages).where("accepted").collect()) == [0, 3, 4]


def test_running_the_flow_again_adds_nothing(spark, tmp_path):
    review = {"content": "good and cheap\nphone", "rating": 5, "timeline": {"review_created_date": "2026-06-01 10:00:00"}}
    lines = [json.dumps(review | {"id": i}) for i in range(5)] + ["[1]", "{}", "broken"]
    (tmp_path / "in.jsonl").write_text("\n".join(lines))
    run = lambda: run_review_flow(spark, str(tmp_path / "in.jsonl"), str(tmp_path / "flow")).count()
    assert (run(), run()) == (5, 5)
    assert spark.read.parquet(f"{tmp_path}/flow/rejects").count() == 2
    bulk = [r.value for r in spark.read.text(f"{tmp_path}/flow/raw_index/bulk").collect()]
    assert len(bulk) == 10 and all(json.loads(line) for line in bulk)


def test_categories_with_special_characters(spark, tmp_path):
    slugs = ["50%", "a'b:c", "x+y z", "007", "đồ-chơi"]
    rows = spark.createDataFrame([(s, f"/p{i}") for i, s in enumerate(slugs)], "category string, value string")
    rows.write.partitionBy("category").text(f"{tmp_path}/lists")
    assert {r.category: r.url_path for r in read_url_lists(spark, f"{tmp_path}/lists").collect()} == {s: f"/p{i}" for i, s in enumerate(slugs)}
