"""Clean a corpus of documents for language-model training, stage by stage.

Toxic documents go, repeated lines are cut, one document of each group of near
copies stays, documents that benchmark passages make up go, and what is left
is encoded to token ids.  A stage takes the session, the documents that the
stage before kept (doc_id and text, with any further columns) and the folder
of the input tables.  All stages but the last return the same columns.
Documents without a doc_id are judged by their text alone and never count as
copies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from revlake.llm import bpe, decontamination, near_duplicates, repeated_lines, toxicity
from revlake.llm.jobs import TOKENIZER, TOXIC_FROM, toxicity_model
from revlake.llm.tables import stored
from revlake.session import prepare
from revlake.tables import read_table


def columns_of(docs: DataFrame) -> list[Column]:
    """The table's own columns, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``rejected``, with their own columns only."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(columns_of(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't find toxic."""
    prepare(spark)
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(model, F.col("text").cast("string")) < TOXIC_FROM)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line."""
    prepare(spark)
    longer = "_" * max(map(len, docs.columns))  # makes a name that no column has
    of, lines = f"of{longer}", f"removed{longer}"
    removed = repeated_lines.repeated_lines(docs).select(F.col("doc_id").alias(of), F.col("removed").alias(lines))
    text = F.coalesce(repeated_lines.without_lines(F.col("text"), F.col(lines)), "text")
    joined = docs.join(removed, F.col("doc_id") == F.col(of), "left")
    return joined.withColumn("text", text).select(columns_of(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id."""
    prepare(spark)
    return without(docs, near_duplicates.link(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    prepare(spark)
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, found.where(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document its doc_id, number of tokens, packed token ids and the text they decode to."""
    prepare(spark)
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    lexicon = bpe.build_lexicon(docs, definition)
    encoded = docs.select("doc_id", bpe.encode(spark, definition, lexicon, F.col("text").cast("string")).alias("ids"))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", bpe.decode(spark, definition, F.col("ids")).alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
