import random
import string

from pyspark.sql import functions as F

from revlake.llm import secret_scan

# All keys and tokens here are made up for the test.


def scan(spark, texts, model):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = rows.select("id", secret_scan.find_secrets(model, F.col("text")).alias("found")).collect()
    return [[(s.kind, s.start, s.end) for s in r.found] for r in sorted(found)]


def words(rng, n):
    syllables = ["pay", "ment", "user", "_", "list", "order", "ing", "Ser", "vice", "get", "data", "Re", "quest", "-", "page", "count"]
    return ["".join(rng.choices(syllables, k=rng.randint(4, 7))) for _ in range(n)]


def fitted(spark):
    rng = random.Random(3)
    texts = [(" ".join(words(rng, 60)),) for _ in range(200)]
    return secret_scan.fit(secret_scan.labelled_strings(spark.createDataFrame(texts, "text string")))


def test_models_tell_random_strings_from_identifiers(spark):
    model, rng = fitted(spark), random.Random(4)
    secrets = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=rng.randint(20, 40))) for _ in range(300)]
    ordinary = [w for w in words(rng, 600) if len(w) >= 16]
    assert sum(model.score(secrets) >= secret_scan.LEAST_RATIO) >= 0.97 * len(secrets)
    assert sum(model.score(ordinary) < secret_scan.LEAST_RATIO) >= 0.99 * len(ordinary)
    assert max(model.score(["-" * 500, "x" * 100_000, "ab" * 300])) < secret_scan.LEAST_RATIO


def test_rules_take_the_leftmost_match_and_drop_short_values(spark):
    secret = "q7Zp3LmX9vKd2RtY8wBn4"
    texts = [
        "héé password: token = abcdefghijkl",  # the first name takes "token" as its value, which is too short
        'API_KEY="abcdefghijkl" and AKIA' + "A1" * 7,
        "AKIA" + "A" * 13 + " " + "0a" * 7 + "0 " + "0a" * 8,
        f"key {secret} end",
        f"secret={secret}",
        None,
        "",
    ]
    found = scan(spark, texts, fitted(spark))
    assert found == [
        [],
        [("assign", 0, 21), ("access", 27, 45)],
        [("hex", 34, 50)],
        [("random", 4, 25)],
        [("assign", 0, 28)],
        [],
        [],
    ]


def test_fits_without_texts(spark):
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    model = secret_scan.fit(secret_scan.labelled_strings(empty))
    assert scan(spark, ["some plain words_with_underscores"], model) == [[]]
