"""Jobs against DuckDB statements of what they return, on the small and odd tables."""

import datetime as dt
import os

import duckdb
import pytest

from revlake.plans import catalog, lake, pairs

CASES = {
    "category_url_parse": (catalog.category_url_parse, catalog.CATEGORY_URL_PARSE_SQL),
    "listing_pagination_cut": (catalog.listing_pagination_cut, catalog.LISTING_PAGINATION_CUT_SQL),
    "review_pagination_cut": (catalog.review_pagination_cut, catalog.REVIEW_PAGINATION_CUT_SQL),
    "listing_products": (catalog.listing_products, catalog.LISTING_PRODUCTS_SQL),
    "product_id_extract": (catalog.product_id_extract, catalog.PRODUCT_ID_EXTRACT_SQL),
    "review_tokens": (lake.review_tokens, lake.REVIEW_TOKENS_SQL),
    "stop_word_removal": (lake.stop_word_removal, lake.STOP_WORD_REMOVAL_SQL),
    "long_comment_filter": (lake.long_comment_filter, lake.LONG_COMMENT_FILTER_SQL),
    "training_rows": (lake.training_rows, lake.TRAINING_ROWS_SQL),
    "rating_classes": (lake.rating_classes, lake.RATING_CLASSES_SQL),
    "held_out_auc": (lake.held_out_auc, lake.HELD_OUT_AUC_SQL),
    "complaint_terms": (lake.complaint_terms, lake.COMPLAINT_TERMS_SQL),
    "lake_compaction": (lake.lake_compaction, lake.LAKE_COMPACTION_SQL),
    "lake_day_quality": (lake.lake_day_quality, lake.LAKE_DAY_QUALITY_SQL),
    "text_pairs": (pairs.text_pairs, pairs.TEXT_PAIRS_SQL),
    "count_window_batches": (pairs.count_window_batches, pairs.COUNT_WINDOW_BATCHES_SQL),
    "batch_step_counts": (pairs.batch_step_counts, pairs.BATCH_STEP_COUNTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, name, which):
    folder = os.path.join(data_dir, which)
    job, sql = CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(folder, sql)), key=repr)
    assert len(got) == len(want)
    assert got == want
