"""Jobs that bring listings and streamed reviews together by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.operators.catalog import explode_listings, extract_product_ids
from revlake.operators.ingest import clean_reviews, filter_min_tokens, parse_messages, with_tokens
from revlake.operators.pairs import BATCH_SIZE, count_batches, no_duplicate_groups
from revlake.operators.products import crawled_reviews, product_listings, product_overview as overview
from revlake.plans.catalog import listing_pagination_cut, review_pagination_cut
from revlake.plans.ingest import current_reviews
from revlake.session import cut_lineage, job, spread, work_dir
from revlake.sinks.files import write_trainer_batches
from revlake.tables import read_table


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return product_listings(extract_product_ids(explode_listings(listing_pagination_cut(spark, root), ["name"])))


@job
def product_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per product its name, number of categories, reviews, bad reviews, mean rating and latest review."""
    crawled = crawled_reviews(review_pagination_cut(spark, root))
    return overview(_listings(spark, root), current_reviews(spark, root), crawled)


@job
def product_pair_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE, out: str | None = None) -> DataFrame:
    """Each processed review with its product's name, in batches as the encoder takes them.

    The pairs are also written under ``out`` in the groups that it trains on.
    """
    messages = spread(read_table(spark, root, "review_messages", ["partition", "offset", "timestamp", "value"]))
    processed = filter_min_tokens(with_tokens(clean_reviews(parse_messages(messages, ids=["product_id"]))))
    processed = processed.select("partition", "offset", "product_id", F.col("content").alias("anchor"))
    batches = count_batches(cut_lineage(processed.dropDuplicates(["partition", "offset"])), size)
    names = _listings(spark, root).where("name is not null").select("product_id", F.col("name").alias("positive"))
    pairs = cut_lineage(batches.join(names, "product_id").select("partition", "offset", "batch_id", "anchor", "positive"))
    write_trainer_batches(pairs, no_duplicate_groups(pairs), out or work_dir(spark, "product_pairs"))
    return pairs
