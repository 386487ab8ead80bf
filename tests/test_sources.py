"""Readers on files written here."""

import os

from revlake.sources.json_lines import read_json_lines
from revlake.sources.url_lists import read_url_lists


def test_json_lines_numbered_in_file_order_across_splits(spark, scratch):
    path = os.path.join(scratch, "replay.jsonl")
    # made-up records, some malformed, one blank line
    lines = [f'{{"id": {i}, "content": "review {i}"}}' if i % 17 else "{broken" for i in range(3_000)]
    lines[500] = ""
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        df = read_json_lines(spark, path)
        got = {r.line_no: r.value.decode("utf-8") for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_url_lists_from_named_files_and_category_folders(spark, scratch):
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    with open(os.path.join(flat, "sach-hay.txt"), "w", encoding="utf-8") as fh:
        fh.write("/a-p1.html\n\n/b-p2.html \r\n")
    with open(os.path.join(flat, "do-choi.txt"), "w", encoding="utf-8") as fh:
        fh.write("/c-p3.html")
    got = sorted(tuple(r) for r in read_url_lists(spark, flat).collect())
    assert got == [("do-choi", "/c-p3.html"), ("sach-hay", "/a-p1.html"), ("sach-hay", "/b-p2.html ")]
    nested = os.path.join(scratch, "nested", "category=dien-thoai")
    os.makedirs(nested)
    with open(os.path.join(nested, "part-00000.txt"), "w", encoding="utf-8") as fh:
        fh.write("/x-p9.html\n")
    got = [tuple(r) for r in read_url_lists(spark, os.path.join(scratch, "nested")).collect()]
    assert got == [("dien-thoai", "/x-p9.html")]
