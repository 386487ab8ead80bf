"""Products with their names, categories and reviews from listings, crawled pages and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from revlake.operators.catalog import explode_reviews
from revlake.operators.ingest import clean_reviews, parse_messages


def product_listings(products: DataFrame) -> DataFrame:
    """Per product its name and the number of categories that list it.

    ``products`` has product_id, category and name, one row per listing.  Of
    several names, the first in the order of their UTF-8 bytes counts.
    """
    return products.where("product_id is not null").groupBy("product_id").agg(
        F.min(F.when(F.col("name") != "", F.col("name"))).alias("name"), F.countDistinct("category").alias("categories")
    )


def crawled_reviews(pages: DataFrame) -> DataFrame:
    """Usable reviews of crawled pages by their id, each from the first place it is found at.

    A review has to pass the same rules as one that comes through the topic.
    """
    elements = explode_reviews(pages).withColumnRenamed("review", "value")
    parsed = clean_reviews(parse_messages(elements.withColumn("timestamp", F.timestamp_seconds(F.lit(0))), ids=["id"]))
    place = F.struct("product_id", "page", "position", "rating", "review_created_date")
    first = parsed.where("id is not null").groupBy(F.col("id").alias("review_id")).agg(F.min(place).alias("first"))
    return first.select("review_id", "first.product_id", "first.rating", "first.review_created_date")


def product_overview(listings: DataFrame, streamed: DataFrame, crawled: DataFrame) -> DataFrame:
    """One row per product that is listed or has reviews.

    ``streamed`` and ``crawled`` hold review_id, product_id, rating and
    review_created_date; a review in both counts as streamed.
    """
    columns = ["review_id", "product_id", "rating", "review_created_date"]
    known = streamed.where("product_id is not null").select(*columns)
    reviews = known.union(crawled.join(known, "review_id", "left_anti").select(*columns))
    rated = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating") < 3).alias("bad_reviews"),
        F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("avg_rating"),
        F.max("review_created_date").alias("last_review"),
    )
    found = listings.join(rated, "product_id", "full").fillna(0, ["categories", "reviews", "bad_reviews"])
    return found.select("product_id", "name", "categories", "reviews", "bad_reviews", "avg_rating", "last_review")
