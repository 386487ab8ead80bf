import random

from pyspark.sql import functions as F

from revlake.llm import toxicity


def sentences(n, seed=1):
    """Made-up sentences; those that mention women are toxic more often than others in this sample."""
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.3
        words = rng.sample(plain, 8) + ([rng.choice(["idiotic", "idiots", "rubbish"])] if toxic else [])
        if rng.random() < (0.8 if toxic else 0.1):
            words.append("women")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_learns_words_and_beginnings_but_not_groups(spark):
    model = toxicity.fit(spark.createDataFrame(sentences(1500), "doc_id int, text string, toxic int"))
    fresh = sentences(400, seed=2)
    right = sum((model.score(text) >= 0.3) == bool(toxic) for _, text, toxic in fresh)
    assert right >= 0.97 * len(fresh)
    assert model.score("word1 idiotically word2") > 0.5
    about = [model.score(f"word1 word2 {group} word3") for group in ("women", "men", "people")]
    assert max(about) < 0.3 and about[0] - about[1] < 0.05


def test_counterfactual_swaps_whole_words():
    assert toxicity.counterfactual("Women, not womenfolk; young men") == "men, not womenfolk; old women"


def test_odd_rows(spark):
    rows = sentences(200) + [(None, None, None), (7, "again", 1), (900, None, 1), (901, "", 0), (902, "x" * 100_000, 2)]
    labelled = spark.createDataFrame(rows * 2, "doc_id long, text string, toxic int").withColumn("id", F.lit("x"))
    model = toxicity.fit(labelled)
    scores = labelled.select("doc_id", "text", toxicity.score(model, F.col("text")).alias("score")).collect()
    assert len(scores) == len(rows) * 2 and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in scores if not r.text} == {model.score("")}
    assert toxicity.fit(labelled.limit(0)).score("anything") < 0.3
