"""Jobs that apply the corpus operators to whole tables, each taking the session and the tables' folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import job, work_dir
from ..tables import read_table
from . import (
    bpe,
    decontamination,
    main_text,
    near_duplicates,
    nearest,
    repeated_lines,
    repeated_passages,
    secret_scan,
    source_divergence,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from .tables import stored

TOKENIZER = "byte_bpe_50k.json"


@job
def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; per document its token count and digests of ids and decoded text.

    ``tokenizer`` is a byte-level BPE file, by default the one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    definition = bpe.read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    lexicon = bpe.build_lexicon(documents, definition)
    encoded = documents.select("doc_id", bpe.encode(spark, definition, lexicon, F.col("text")).alias("ids"))
    decoded = encoded.select("*", bpe.decode(spark, definition, F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that benchmark passages cover, the items they come from, and the verdict."""
    found = decontamination.find_passages(
        read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


@job
def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document its group of near copies, and whether it is the one of the group to keep."""
    linked = near_duplicates.link(read_table(spark, root, "documents", ["doc_id", "text"]))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


TOXIC_FROM = 0.3


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Fit on labelled documents, without the quarter that is held out for testing."""
    known = labels.select(F.col("doc_id").alias("labelled"), "toxic").where(~held_out("labelled"))
    rows = documents.select("doc_id", "text").join(known, F.col("doc_id") == F.col("labelled"))
    return toxicity.fit(rows.select("doc_id", "text", "toxic"))


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


@job
def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's text for toxicity with a model learnt from the labels of three quarters of them."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    model = toxicity_model(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


@job
def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document its lines, and the numbers of those that repeat an earlier line of the corpus but for a few edits."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    removed = repeated_lines.repeated_lines(documents)
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    lines = documents.select("doc_id", F.when(F.length("text") > 0, n_lines).otherwise(0).cast("long").alias("n_lines"))
    removed = lines.join(removed, "doc_id", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
    return removed.withColumn("n_removed", F.size("removed").cast("long"))


#: Verdict, host and path; a rule holds for subdomains too, and the longest one decides.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


@job
def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL by the written rules, or by what is learnt from them."""
    return url_filter.judge(read_table(spark, root, "pages", ["page_id", "url"]), URL_RULES)


@job
def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back finds, without the payloads."""
    path = work_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages", ["page_id", "url", "html"]), path)
    return warc.read_archives(spark, path).drop("payload")


@job
def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices, forms and comments."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


@job
def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return nearest.nearest(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), "vec_id % 20 = 0")


@job
def repeated_passage_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats in passages of 400 bytes or more, and a digest of the rest."""
    cut = repeated_passages.cut_repeated_passages(read_table(spark, root, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


@job
def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the places of its secrets, a count per written rule, and a digest of what the rules alone find."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    model = secret_scan.fit(secret_scan.labelled_strings(documents))
    found = documents.select("doc_id", secret_scan.find_secrets(model, F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    rules = secret_scan.KINDS[:3]
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in rules),
        F.sha2(listed(of(*rules)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


@job
def source_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """Per language and source, how far it departs from each other source, and the terms that set it apart."""
    return source_divergence.compare_sources(read_table(spark, root, "documents", ["lang", "source", "text"]))


@job
def vector_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding its code, its error and that of all embeddings with its label, and a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"])
    codes, codebooks = vector_codes.compress(vectors)
    codes = stored(codes, "vector_codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
