"""Allow or block URLs by rules, and learn the verdict where no rule fits.

A written rule names a host, with all its subdomains, and the beginning of a
path; the longest that fits a URL decides.  URLs decided that way are the
labels from which FP-growth mines combinations of URL words that go with a
verdict.  Combinations below a support of 1% or a confidence of 90% are pruned;
the rest are matched to undecided URLs through an inverted index of words, and
the surest one decides.  URLs that nothing fits are allowed.

A null URL, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

SUPPORT = 0.01
CONFIDENCE = 0.9
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` ((verdict, "host/path") each) that fits, as struct(size, rule, verdict), or null."""
    fits = []
    for verdict, rule in rules:
        name, _, rest = rule.partition("/")
        fit = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of a URL, those of the host marked; numbers are left out."""
    words = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}"))
    return F.array_sort(F.array_distinct(F.concat(F.transform(words(host), lambda w: F.concat(F.lit("//"), w)), words(path))))


def mined_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Word combinations of ``labelled`` (words, verdict) that go with a verdict: antecedent, verdict, confidence, support."""
    label = F.concat(F.lit("="), "verdict")
    baskets = labelled.select(F.concat("words", F.array(label)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    verdict = F.substring(F.get("consequent", F.lit(0)), 2, 10)
    rules = model.associationRules.where(F.get("consequent", F.lit(0)).startswith("="))
    return rules.select("antecedent", verdict.alias("verdict"), "confidence", "support")


def learnt_verdicts(undecided: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest rule for every distinct ``words`` array that a rule fits.

    Ties go to the rule with more support, then more words, then to a block.
    """
    index = rules.withColumn("word", F.explode("antecedent")).withColumn("size", F.size("antecedent"))
    seen = undecided.select("words").distinct().withColumn("word", F.explode("words"))
    met = seen.join(index, "word").groupBy("words", "antecedent", "verdict", "size", "confidence", "support").count()
    surest = F.max(F.struct("confidence", "support", "size", "verdict"))["verdict"]
    return met.where("count = size").groupBy("words").agg(surest.alias("learnt"))


def judge(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the written rule that decides (or null) and the verdict."""
    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    judged = found.select("page_id", "host", "path", "found.rule", "found.verdict", url_words(F.col("host"), F.col("path")).alias("words"))
    learnt = learnt_verdicts(judged.where("verdict is null"), mined_rules(judged.where("verdict is not null")))
    verdict = F.coalesce("verdict", "learnt", F.lit(ALLOW)).alias("verdict")
    return judged.join(learnt, "words", "left").select("page_id", "host", "path", "rule", verdict)
