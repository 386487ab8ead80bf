"""Parsing, admission, event time and tokenizing on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlake.functions.text import tokenize, word_count
from revlake.functions.time import arrival_day, parse_review_time
from revlake.operators.ingest import admit_payloads, lake_rows, parse_messages, processed_messages, require_fields

TOKEN_CASES = [
    ("Giao Hàng NHANH", ["giao", "hàng", "nhanh"]),
    ("Tốt, rẻ!", ["tốt,", "rẻ!"]),
    ("a  b", ["a", "", "b"]),
    (" a b", ["", "a", "b"]),
    ("a b  ", ["a", "b"]),
    ("a\nb\tc", ["a", "b", "c"]),
    ("a\r\nb", ["a", "", "b"]),
    ("a\u000bb", ["a", "b"]),
    ("a b c", ["a b", "c"]),
    ("   ", []),
    ("", [""]),
]


def test_tokenize_matches_expected_and_mllib(spark):
    from pyspark.ml.feature import Tokenizer

    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "c string")
    mine = {r["c"]: r["t"] for r in df.select("c", tokenize("c").alias("t")).collect()}
    ml = {r["c"]: r["t"] for r in Tokenizer(inputCol="c", outputCol="t").transform(df).collect()}
    for text, want in TOKEN_CASES:
        assert mine[text] == want, text
        assert ml[text] == want, text


def test_word_count_collapses_unicode_space(spark):
    df = spark.createDataFrame([("a  b c d",), ("a b c d",), (" one two three ",), ("x",)], "c string")
    got = [r[0] for r in df.select(word_count("c")).collect()]
    assert got == [4, 4, 3, 1]


def test_parse_review_fields(spark):
    bodies = [
        '{"content":"x","rating":"5"}',
        '{"content":"x","rating":4.5}',
        '{"content":12,"rating":9,"z":1}',
        '{"content":"x","rating":5,"timeline":"no"}',
        '{"Content":"x","rating":1}',
        "{bad",
        "[1,2]",
        '{"content":"x","rating":99999999999}',
    ]
    ts = dt.datetime(2026, 6, 16, 23, 30, 0)
    df = spark.createDataFrame([(b.encode(), ts) for b in bodies], "value binary, timestamp timestamp")
    rows = parse_messages(df).collect()
    assert [(r.content, r.rating) for r in rows] == [
        ("x", None),
        ("x", None),
        ("12", 9),
        ("x", 5),
        (None, 1),
        (None, None),
        (None, None),
        ("x", None),
    ]
    assert all(r.time == "2026-06-16" for r in rows)


def test_invalid_utf8_is_replaced(spark):
    # made-up body with deliberately broken UTF-8 bytes
    body = b'{"content":"a\xff b c","rating":5,"timeline":{"review_created_date":"2026-06-01 10:00:00"}}'
    df = spark.createDataFrame([(body, dt.datetime(2026, 6, 1, 12))], "value binary, timestamp timestamp")
    row = lake_rows(df).first()
    assert row.content == "a� b c"


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024-06-01 20:00:00", dt.datetime(2024, 6, 1, 20, 0, 0)),
        ("2024-6-1 2:0:0", dt.datetime(2024, 6, 1, 2, 0, 0)),
        ("", None),
        (None, None),
        ("not a date", None),
        ("01/06/2026 20:00", None),
        ("2026-06-01T05:52:11+07:00", None),
        ("2026-02-30 10:00:00", None),
        ("26-6-1 1:2:3", None),
    ],
)
def test_parse_review_time(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_review_time("s")).first()[0] == want


def test_parse_review_time_source_zone(spark):
    df = spark.createDataFrame([("2024-06-01 20:00:00",)], "s string")
    got = df.select(parse_review_time("s", "Asia/Ho_Chi_Minh")).first()[0]
    assert got == dt.datetime(2024, 6, 1, 13, 0, 0)


def test_arrival_day_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 16, 23, 59, 59),)], "t timestamp")
    assert df.select(arrival_day("t")).first()[0] == "2026-06-16"


def test_processed_message_json(spark):
    ts = dt.datetime(2024, 6, 16, 23, 30, 0, 123456)
    body = '{"content":"Giao Hàng NHANH","rating":5,"timeline":{"review_created_date":"2024-06-16 20:00:00"}}'
    df = spark.createDataFrame([(body.encode(), ts)], "value binary, timestamp timestamp")
    msg = processed_messages(lake_rows(df)).first().value
    assert msg == (
        '{"words_token":["giao","hàng","nhanh"],"content":"Giao Hàng NHANH",'
        '"time":"2024-06-16","timestamp":"2024-06-16T23:30:00.123Z"}'
    )


def test_three_token_filter_keeps_empty_tokens(spark):
    rows = [("a  b",), ("a b  ",), (" a b",)]
    df = spark.createDataFrame(rows, "content string").withColumn("words_token", tokenize("content"))
    got = [r.content for r in df.where(F.size("words_token") >= 3).collect()]
    assert sorted(got) == sorted(["a  b", " a b"])


ADMISSION = [
    ("{}", False, "Data format error"),
    ("[]", False, "Data format error"),
    ("0", False, "Data format error"),
    ("0.0", False, "Data format error"),
    ('""', False, "Data format error"),
    ("false", False, "Data format error"),
    ("null", False, "Data format error"),
    ("{bad", False, "invalid json"),
    ("", False, "invalid json"),
    ("   ", False, "invalid json"),
    ('{"a":1} trailing', False, "invalid json"),
    ('{"a":1}', True, None),
    ("[1]", True, None),
    ('{"a":NaN}', True, None),
    ('{"a":1,"a":2}', True, None),
]


def test_admission(spark):
    df = spark.createDataFrame([(b.encode(),) for b, _, _ in ADMISSION], "value binary")
    got = [(r.accepted, r.reason) for r in admit_payloads(df).collect()]
    assert got == [(a, r) for _, a, r in ADMISSION]


def test_admission_rejects_invalid_utf8(spark):
    # made-up body with a deliberately broken byte
    df = spark.createDataFrame([(b'{"a":"\xff"}',)], "value binary")
    row = admit_payloads(df).first()
    assert (row.accepted, row.reason) == (False, "invalid json")


def test_require_fields(spark):
    bodies = [
        '{"critic":"c","movie":null,"state":"s","date":"d","extra":1}',
        '{"critic":"c","state":"s"}',
        '{"Critic":"c","movie":"m","state":"s","date":"d"}',
        "[1]",
        "{bad",
    ]
    df = spark.createDataFrame([(b.encode(),) for b in bodies], "value binary")
    got = [(r.complete, r.missing) for r in require_fields(df).collect()]
    assert got == [
        (True, []),
        (False, ["movie", "date"]),
        (False, ["critic"]),
        (False, None),
        (False, None),
    ]
