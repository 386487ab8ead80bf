import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("corpus"))


def words(start, n=40):
    return " ".join(f"w{start + i}x" for i in range(n))


def test_stages_catch_their_cases_and_keep_the_rest(spark, folder):
    # made-up texts: labels teach that "idiot" is toxic
    labelled = [(1000 + i, f"{words(i * 50)}{' idiot' if i % 2 else ''}", i % 2) for i in range(120)]
    passage = words(90_000, 30)
    line = "This same line stands at the end of two pages."
    rows = [
        (1, words(20_000)),
        (2, words(20_000).upper()),
        (3, f"you idiot {words(30_000)}"),
        (4, f"{words(40_000)}\n{line}"),
        (5, f"{words(50_000)}\n{line}"),
        (6, f"{passage} {words(60_000)}"),
        (7, None),
        (8, ""),
        (None, "a text without an id"),
    ]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t, *_ in rows + labelled], "doc_id long, text string, removed string, id int")
    documents.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, y) for i, _, y in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i in kept if i is None or i < 1000} == {1, 4, 5, 7, 8, None}
    assert kept[4].endswith(line) and kept[5] == words(50_000) and kept[1] == words(20_000)
    assert {i for i in kept if i and i >= 1000} == {i for i, _, toxic in labelled if not toxic}


def test_empty_tables(spark, tmp_path):
    for name, schema in [("documents", "doc_id long, text string"), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_columns_with_clashing_and_dotted_names(spark):
    line = "a line that is long enough to count"
    rows = [(1, line, 5, "x", "a"), (2, f"{line}\nits own end", 6, "y", "b"), (3, None, 7, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _removed int, `a.b` string, _of string")
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [rows[0], (2, "its own end", 6, "y", "b"), rows[2]]
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 3
