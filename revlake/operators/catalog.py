"""Flattening fetched catalogue pages: categories, listings and reviews.

These take tables of pages that were already fetched; nothing here fetches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from revlake.functions.html import review_blocks_udf, tree_links_udf
from revlake.functions.text import word_count
from revlake.functions.urls import (
    LISTING_REQUEST,
    REVIEW_REQUEST,
    SHOP_BASE,
    canonical_category_url,
    category_id,
    category_slug,
    fill_template,
    loose_product_id,
    product_id,
    url_pieces,
)
from revlake.operators.ranking import blocked_row_number
from revlake.session import cut_lineage

TREE_CLASSES = ("cat-tree__item", "cat-tree__sub")


def parse_category_urls(df: DataFrame, col: str = "url") -> DataFrame:
    """Slug and numeric id of each category line; lines without a '/' are dropped."""
    return df.where(F.size(url_pieces(col)) >= 2).select(
        F.col(col).alias("url"), category_slug(col).alias("slug"), category_id(col).alias("category_id")
    )


def seed_roots(categories: DataFrame, base: str = SHOP_BASE) -> DataFrame:
    """Canonical page URLs of the parsed seed categories that have an id."""
    return categories.where(F.col("category_id").isNotNull()).select(
        canonical_category_url("slug", "category_id", base).alias("url")
    )


def extract_category_links(pages: DataFrame, classes: Sequence[str] = TREE_CLASSES, base: str = SHOP_BASE) -> DataFrame:
    """One row per tree item or sub-item div: the href of its first direct-child anchor.

    ``position`` is the 0-based order, in the page, of the tree divs that
    yield a link; ``url`` is the href resolved against the shop's address.
    """
    links = tree_links_udf(tuple(classes), base)
    return pages.select(F.col("url").alias("page_url"), F.explode(links("html")).alias("l")).select(
        "page_url", "l.position", "l.href", "l.url"
    )


def category_closure(edges: DataFrame, roots: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every URL reachable from a root, once, with its fewest-edge depth.

    Breadth-first: each round joins the frontier to the edges and keeps only
    URLs never reached before (anti-join), so cycles and repeated links end
    the walk.  Each round's reached set is checkpointed, keeping the plan
    short however deep the tree.
    """
    # written once: every round reads it, and the links come out of whole pages
    edges = cut_lineage(edges.select(F.col("page_url").alias("src"), F.col("url").alias("dst")).dropDuplicates())
    reached = cut_lineage(roots.select("url").dropDuplicates().withColumn("depth", F.lit(0)))
    frontier = reached
    depth = 0
    while max_depth is None or depth < max_depth:
        nxt = (
            frontier.join(edges, frontier["url"] == edges["src"])
            .select(F.col("dst").alias("url"))
            .dropDuplicates()
            .join(reached, "url", "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
        depth += 1
    return reached


def subtree_members(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Pairs (url, member): each of ``reached`` (url, depth) with itself and every URL below it, once.

    ``edges`` (page_url, url) count where they lead from one depth to the next.
    Levels are joined from the deepest up, so a URL that several paths lead to
    is one member of each category above it.
    """
    tree = cut_lineage(reached.select("url", "depth"))
    below = tree.select(F.col("url").alias("child"), (F.col("depth") - 1).alias("depth"))
    links = edges.select(F.col("page_url").alias("url"), F.col("url").alias("child")).distinct()
    links = cut_lineage(links.join(tree, "url").join(below, ["child", "depth"]))
    deepest = tree.agg(F.max("depth")).first()[0]
    levels = []
    for depth in range(deepest if deepest is not None else -1, -1, -1):
        level = tree.where(F.col("depth") == depth).select("url", F.col("url").alias("member"))
        if levels:
            members = levels[-1].withColumnRenamed("url", "child")
            level = level.union(links.where(F.col("depth") == depth).join(members, "child").select("url", "member")).distinct()
        levels.append(cut_lineage(level))
    return reduce(DataFrame.union, levels) if levels else tree.select("url", F.col("url").alias("member"))


def subtree_ratings(categories: DataFrame, members: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll products and their reviews up to every category above them.

    Takes ``categories`` (url, slug), ``members`` of their subtrees,
    ``products`` (category, product_id) and one row per review (product_id,
    rating).  Reviews are summed up per product first, and a product counts
    once per category, however often it is listed below it.
    """
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(valid).alias("stars"), F.count(valid).alias("rated")
    )
    slugs = categories.select(F.col("url").alias("member"), F.col("slug").alias("category"))
    listed = products.where("product_id is not null").select("category", "product_id").distinct()
    below = members.join(slugs, "member").join(listed, "category").select("url", "product_id").distinct()
    totals = below.join(per_product, "product_id", "left").groupBy("url").agg(
        F.count(F.lit(1)).alias("products"), *(F.sum(c).alias(c) for c in ("reviews", "stars", "rated"))
    )
    found = categories.join(totals, "url", "left").fillna(0, ["products", "reviews", "rated"])
    return found.withColumn("avg_rating", F.when(F.col("rated") > 0, F.col("stars") / F.col("rated"))).drop("stars", "rated")


def request_urls(
    keys: DataFrame,
    kind: str,
    template: str,
    pages: int | None = 5,
    key_col: str = "key",
    extra: dict[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One request per (key, page) for pages 1..pages, from a URL template.

    ``{id}`` and ``{page}`` are always available; ``extra`` maps further
    placeholders to columns of ``keys``.  With ``pages`` None, each row of
    ``keys`` has its own ``page``.  Columns of ``keep`` stay.
    """
    with_pages = keys if pages is None else keys.withColumn("page", F.explode(F.sequence(F.lit(1), F.lit(pages))))
    values = {"id": F.col(key_col), "page": F.col("page")}
    values.update({name: F.col(c) for name, c in (extra or {}).items()})
    return with_pages.select(
        F.lit(kind).alias("kind"),
        F.col(key_col).cast("string").alias("key"),
        F.col("page").cast("int").alias("page"),
        *keep,
        fill_template(template, **values).alias("url"),
    )


SEQUENCE_BLOCK = 10_000


def owed_pages(keys: DataFrame, pages: DataFrame, key: str) -> DataFrame:
    """Pages that a crawl of ``keys`` still has to fetch, given those it has (``key``, page, status, body).

    A key is complete up to its first page without data.  Before it, pages that
    failed ('failed') or were never fetched ('missing') are due; a key without
    such a page goes on after its last one ('next').  Returns the columns of
    ``keys``, page and reason.
    """
    data = F.size(_data_array("body"))
    state = F.when((F.col("status") == 200) & (data == 0), "end").when((F.col("status") == 200) & (data > 0), "good").otherwise("failed")
    seen = pages.where("page >= 1").select(key, "page", state.alias("reason")).distinct()
    reached = seen.groupBy(key).agg(F.min(F.when(F.col("reason") == "end", F.col("page"))).alias("_end"), F.max("page").alias("_last"))
    bounds = keys.join(reached, key, "left").withColumn("_stop", F.coalesce("_end", F.col("_last") + 1, F.lit(1)))
    failed = bounds.join(seen.where("reason = 'failed'"), key).where("page < _stop")
    # page numbers in blocks, so that a key with very many of them is no single long array
    block = F.explode(F.sequence(F.lit(1), F.col("_stop") - 1, F.lit(SEQUENCE_BLOCK)))
    blocks = bounds.where("_stop > 1").withColumn("_from", block)
    page = F.explode(F.sequence("_from", F.least(F.col("_from") + SEQUENCE_BLOCK, "_stop") - 1))
    missing = blocks.withColumn("page", page).join(seen.select(key, "page"), [key, "page"], "left_anti").withColumn("reason", F.lit("missing"))
    following = bounds.where("_end is null").withColumn("page", F.col("_stop")).withColumn("reason", F.lit("next"))
    return reduce(DataFrame.union, (d.select(*keys.columns, "page", "reason") for d in (failed, missing, following)))


def listing_keys(categories: DataFrame) -> DataFrame:
    """Categories that listings are fetched for: key (the numeric id) and slug."""
    return categories.where(F.col("category_id").isNotNull()).select(F.col("category_id").alias("key"), "slug").distinct()


def listing_requests(categories: DataFrame, pages: int = 5, template: str = LISTING_REQUEST) -> DataFrame:
    keys = listing_keys(categories)
    return request_urls(keys, "listing", template, pages, extra={"slug": "slug"})


def review_requests(products: DataFrame, pages: int = 5, template: str = REVIEW_REQUEST) -> DataFrame:
    keys = products.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("key")).distinct()
    return request_urls(keys, "reviews", template, pages)


def _data_array(body: str) -> F.Column:
    return F.from_json(F.col(body), "struct<data: array<string>>")["data"]


def page_is_good(status: str = "status", body: str = "body") -> F.Column:
    """A page is usable when it returned 200 with a JSON object holding a non-empty data array."""
    return (F.col(status) == 200) & F.coalesce(F.size(_data_array(body)) > 0, F.lit(False))


def truncate_pagination(pages: DataFrame, key: str) -> DataFrame:
    """Per key, the pages before the first bad or missing page number.

    With G the set of usable page numbers of a key, the cut is at the
    smallest page p + 1 (p in G) that is not in G, and nothing is kept when
    page 1 is not in G.  This is found from page numbers alone.  The bodies are
    shuffled once, dealt out by (key, page), so a key with very many pages is
    spread over tasks.
    """
    good = pages.where(page_is_good()).select(key, "page", "body")
    numbers = good.select(key, "page").distinct()
    gaps = (
        numbers.select(key, (F.col("page") + 1).alias("page"))
        .join(numbers, [key, "page"], "left_anti")
        .groupBy(key)
        .agg(F.min("page").alias("_cut"))
    )
    starts = numbers.where(F.col("page") == 1).select(key)
    cuts = gaps.join(starts, key, "left_semi")
    kept = numbers.join(cuts, key).where(F.col("page") < F.col("_cut")).select(key, "page")
    return good.join(kept, [key, "page"], "left_semi").distinct()  # rows sharing (key, page) are copies


def explode_listings(pages: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """One row per data element whose url_path is a JSON string, with its 0-based position.

    The strings under the keys ``texts`` are added, null where there is none.
    """
    elems = pages.select(
        "category", "page", F.posexplode(_data_array("body")).alias("position", "elem")
    )

    def is_string(key: str) -> F.Column:
        value = F.try_variant_get(F.try_parse_json("elem"), f"$.{key}", "variant")
        return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))

    return elems.where(is_string("url_path")).select(
        "category",
        "page",
        F.col("position").cast("int").alias("position"),
        F.get_json_object("elem", "$.url_path").alias("url_path"),
        *(F.when(is_string(key), F.get_json_object("elem", f"$.{key}")).alias(key) for key in texts),
    )


def number_lines(products: DataFrame) -> DataFrame:
    """``line_no`` from 1 per category in (page, position) order.

    Pages are the blocks: a category's pages are counted once each and offset,
    so the rows of one big category are never sorted in a single task.
    """
    numbered = blocked_row_number(products, ["category"], ["page"], ["position"], out="line_no")
    return numbered.withColumn("line_no", F.col("line_no").cast("int"))


def extract_product_ids(products: DataFrame, base: str = SHOP_BASE) -> DataFrame:
    url = F.concat(F.lit(base), F.col("url_path"))
    return products.withColumn("url", url).withColumn("product_id", product_id("url")).withColumn(
        "loose_product_id", loose_product_id("url")
    )


def explode_reviews(pages: DataFrame) -> DataFrame:
    """One row per review element of kept review pages: product_id, page, position, review."""
    return pages.select(
        "product_id", "page", F.posexplode(_data_array("body")).alias("position", "review")
    ).withColumn("position", F.col("position").cast("int"))


def reviews_by_category(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every review of every listed product, under the product's category.

    A product listed twice contributes its reviews twice.  Adaptive execution
    splits the reviews of a product that holds a large share of them.
    """
    listed = products.where(F.col("product_id").isNotNull()).select("category", "product_id")
    joined = reviews.join(listed, "product_id")
    return joined.select("category", "product_id", "page", "position", "review")


def extract_html_reviews(pages: DataFrame, more_than: int = 3) -> DataFrame:
    """Title and comment of each review block, keeping comments of more than ``more_than`` words."""
    blocks = pages.select("url", F.explode(review_blocks_udf("html")).alias("b")).select(
        "url", "b.position", "b.rate", "b.comment"
    )
    return filter_min_words(blocks, more_than, "comment")


def filter_min_words(df: DataFrame, more_than: int = 3, col: str = "comment") -> DataFrame:
    return df.where(word_count(col) > more_than)
