"""Catalogue jobs: category discovery, listing and review page flattening,
product lists and review dumps, HTML reviews, and replaying dumps into the lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlake.functions.urls import LISTING_REQUEST, REVIEW_REQUEST, category_id, category_slug
from revlake.operators.catalog import (
    TREE_CLASSES,
    category_closure as closure,
    explode_listings,
    explode_reviews,
    extract_category_links,
    extract_html_reviews,
    extract_product_ids,
    listing_keys,
    listing_requests,
    number_lines,
    owed_pages,
    parse_category_urls,
    request_urls,
    reviews_by_category,
    review_requests,
    seed_roots,
    subtree_members,
    subtree_ratings,
    truncate_pagination,
)
from revlake.operators.ingest import admit_payloads, lake_rows
from revlake.schemas import LAKE_COLUMNS
from revlake.session import cut_lineage, job, pin_utc, work_dir
from revlake.sinks.files import write_product_lists, write_review_dumps
from revlake.sources.url_lists import read_review_dumps, read_url_lists
from revlake.tables import read_table

ARRIVAL = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@job
def category_url_parse(spark: SparkSession, root: str) -> DataFrame:
    """Slug and numeric id of every seed category line."""
    return parse_category_urls(read_table(spark, root, "category_urls", ["url"]))


@job
def category_links(spark: SparkSession, root: str, classes: tuple[str, ...] = TREE_CLASSES) -> DataFrame:
    """The subcategory link of every category-tree item on fetched category pages."""
    return extract_category_links(read_table(spark, root, "category_html", ["url", "html"]), classes)


@job
def category_closure(spark: SparkSession, root: str, max_depth: int | None = None) -> DataFrame:
    """Every category reachable from the seeds, once, with its link distance."""
    roots = seed_roots(category_url_parse(spark, root))
    edges = category_links(spark, root).select("page_url", "url")
    return closure(edges, roots, max_depth).select("url", F.col("depth").cast("int"))


def _category_tree(spark: SparkSession, root: str) -> DataFrame:
    return _with_ids(category_closure(spark, root))


def _with_ids(reached: DataFrame) -> DataFrame:
    return reached.select("url", category_slug("url").alias("slug"), category_id("url").alias("category_id"), "depth")


@job
def category_tree_crawl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The category URL list for the listing crawl, written one URL per line."""
    tree = _category_tree(spark, root)
    tree.select("url").write.mode("overwrite").text(out or work_dir(spark, "category_urls"))
    return tree


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return _category_tree(spark, root).where(F.col("category_id").isNotNull())


@job
def listing_pagination_cut(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the listing pages before the first empty, failed or missing page."""
    pages = read_table(spark, root, "listing_pages", ["category", "page", "status", "body"])
    return truncate_pagination(pages, "category")


@job
def listing_products(spark: SparkSession, root: str) -> DataFrame:
    """One product path per listed element of the kept listing pages."""
    return explode_listings(listing_pagination_cut(spark, root))


@job
def product_id_extract(spark: SparkSession, root: str) -> DataFrame:
    """Strict and loose product ids of every listed product path."""
    return extract_product_ids(listing_products(spark, root)).select(
        "category", "page", "position", "url", "product_id", "loose_product_id"
    )


@job
def page_request_urls(spark: SparkSession, root: str, pages: int = 5, listing_template: str = LISTING_REQUEST, review_template: str = REVIEW_REQUEST) -> DataFrame:
    """Listing requests per discovered category and review requests per product, pages 1..pages."""
    listing = listing_requests(_categories(spark, root), pages, listing_template)
    reviews = review_requests(product_id_extract(spark, root), pages, review_template)
    return listing.unionByName(reviews)


@job
def crawl_next_requests(spark: SparkSession, root: str, listing_template: str = LISTING_REQUEST, review_template: str = REVIEW_REQUEST) -> DataFrame:
    """The page requests that the crawl still owes: failed pages, gaps, and what follows where no end was reached."""
    columns = ["page", "status", "body"]
    listings = read_table(spark, root, "listing_pages", ["category", *columns]).withColumnRenamed("category", "slug")
    products = product_id_extract(spark, root).where("product_id is not null").select("product_id").distinct()
    owed = owed_pages(products, read_table(spark, root, "review_pages", ["product_id", *columns]), "product_id")
    categories = owed_pages(listing_keys(_categories(spark, root)), listings, "slug")
    requests = [
        request_urls(categories, "listing", listing_template, None, extra={"slug": "slug"}, keep=["reason"]),
        request_urls(owed, "reviews", review_template, None, key_col="product_id", keep=["reason"]),
    ]
    return requests[0].unionByName(requests[1])


@job
def category_subtree_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per category its products, reviews and mean rating, those of all subcategories included."""
    edges = cut_lineage(category_links(spark, root).select("page_url", "url"))
    tree = cut_lineage(_with_ids(closure(edges, seed_roots(category_url_parse(spark, root)))))
    categories = tree.where(F.col("category_id").isNotNull())
    rating = F.from_json("review", "rating int")["rating"].alias("rating")
    reviews = explode_reviews(review_pagination_cut(spark, root)).select("product_id", rating)
    found = subtree_ratings(categories, subtree_members(edges, tree), product_id_extract(spark, root), reviews)
    return found.select("url", "slug", "category_id", F.col("depth").cast("int"), "products", "reviews", "avg_rating")


def _discovered_products(spark: SparkSession, root: str) -> DataFrame:
    slugs = _categories(spark, root).select(F.col("slug").alias("category")).distinct()
    return explode_listings(listing_pagination_cut(spark, root).join(slugs, "category", "left_semi"))


@job
def listing_crawl_flatten(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Product-path lists per discovered category, written as one list per category."""
    numbered = cut_lineage(number_lines(_discovered_products(spark, root)).select("category", "line_no", "url_path"))
    write_product_lists(numbered, out or work_dir(spark, "product_lists"))
    return numbered


@job
def read_product_url_lists(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-category product lists, then read them back from the files."""
    out = work_dir(spark, "product_lists")
    listing_crawl_flatten(spark, root, out)
    return read_url_lists(spark, out)


@job
def review_pagination_cut(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the review pages before the first empty, failed or missing page."""
    pages = read_table(spark, root, "review_pages", ["product_id", "page", "status", "body"])
    return truncate_pagination(pages, "product_id")


@job
def product_review_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched review object of every listed product, under its category."""
    products = product_id_extract(spark, root)
    return reviews_by_category(products, explode_reviews(review_pagination_cut(spark, root)))


@job
def review_dump_flatten(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Seeds to per-category JSON-lines review dumps, through the written product lists."""
    lists = work_dir(spark, "product_lists")
    listing_crawl_flatten(spark, root, lists)
    products = extract_product_ids(read_url_lists(spark, lists))
    dumps = reviews_by_category(products, explode_reviews(review_pagination_cut(spark, root))).select("category", "review")
    target = out or work_dir(spark, "review_dumps")
    write_review_dumps(dumps, target)
    return read_review_dumps(spark, target)


@job
def html_reviews(spark: SparkSession, root: str, more_than: int = 3) -> DataFrame:
    """Title and comment of each review block with a comment of more than three words."""
    pages = read_table(spark, root, "review_html", ["url", "html"])
    return extract_html_reviews(pages, more_than).select("url", "position", "rate", "comment")


@job
def review_pages_to_lake(spark: SparkSession, root: str, arrival: dt.datetime = ARRIVAL) -> DataFrame:
    """Replay the crawled review dumps, all arriving at ``arrival``, through
    admission and the stream's parsing and filters into lake rows."""
    pin_utc(spark)
    dumps = review_dump_flatten(spark, root)
    messages = dumps.select(
        F.col("review").cast("binary").alias("value"),
        F.lit(arrival).cast("timestamp").alias("timestamp"),
    )
    admitted = admit_payloads(messages).where("accepted")
    return lake_rows(admitted).select(*LAKE_COLUMNS)


# DuckDB statements of what some of these jobs return, over the input tables
# registered as views under their names.

CATEGORY_URL_PARSE_SQL = r"""
WITH p AS (SELECT url, string_split(url, '/') AS pcs FROM category_urls)
SELECT url,
       regexp_replace(pcs[-2], '^\s+|\s+$', '', 'g') AS slug,
       CASE WHEN regexp_matches(regexp_replace(substr(pcs[-1], 2), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(substr(pcs[-1], 2), '^\s+|\s+$', '', 'g') AS BIGINT) END AS category_id
FROM p
WHERE len(pcs) >= 2
"""

_GOOD_PAGES_SQL = r"""
WITH good AS (
  SELECT DISTINCT {key}, page, body FROM {table}
  WHERE status = 200 AND page >= 1 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
    AND json_array_length(body, '$.data') > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY page) AS rn FROM good
)
SELECT {key}, page, body FROM ranked WHERE page = rn
"""

LISTING_PAGINATION_CUT_SQL = _GOOD_PAGES_SQL.format(key="category", table="listing_pages")

REVIEW_PAGINATION_CUT_SQL = _GOOD_PAGES_SQL.format(key="product_id", table="review_pages")

LISTING_PRODUCTS_SQL = r"""
WITH kept AS ({cut}),
elems AS (
  SELECT category, page, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS position, body FROM kept
)
SELECT category, page, CAST(position AS INTEGER) AS position,
       json_extract_string(body, '$.data[' || position || '].url_path') AS url_path
FROM elems
WHERE json_type(body, '$.data[' || position || '].url_path') = 'VARCHAR'
""".replace("{cut}", LISTING_PAGINATION_CUT_SQL)

PRODUCT_ID_EXTRACT_SQL = r"""
WITH items AS ({items})
SELECT category, page, position, 'https://shop.example' || url_path AS url,
       TRY_CAST(NULLIF(regexp_extract('https://shop.example' || url_path, '-p([0-9]+)\.html', 1), '') AS BIGINT) AS product_id,
       TRY_CAST(NULLIF(regexp_extract('https://shop.example' || url_path, 'p([0-9]+)', 1), '') AS BIGINT) AS loose_product_id
FROM items
""".replace("{items}", LISTING_PRODUCTS_SQL)
