"""Merging spellings of a category; the lines are made up."""

from __future__ import annotations

import os

from conftest import data_dir
from test_changes import rows
from test_plans import plan_text
from test_review_texts import feed_of

from shelfline.operators.store import Warehouse
from shelfline.plans import category_merge, changes, core
from shelfline.plans.categories import build_name_variants
from shelfline.plans.staging import staging_from_tables

PATHS = ["Home | Lamps", "home|lamps", "HOME|lamps||x", "home", "Toys|home", "Toys|Home", "To ys", None, "Home|", "  |Lamps "]


def test_most_frequent_spelling_replaces_the_others(spark, scratch_dir):
    # The third product is listed under two spellings, and one line has no product.
    products = ["p1", "p2", "p3", None, "p3", "p4", "p5", "p6", "p3", "p7"]
    feed = feed_of(spark, [{"product_id": p, "category": c, "product_name": "n"} for p, c in zip(products, PATHS)])
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    changes.refresh(spark, feed, wh)
    same = ["dim_product", "fact_review", "mart_product_performance"]
    before = {name: rows(wh.table(name)) for name in same}

    category_merge.merge_variants(wh)
    staging = wh.table(changes.STAGING)
    # 'Home' and 'home' are on two lines each at level one, as are 'Lamps' and 'lamps' at level
    # two, so code point order decides; so it does between the two names below 'Toys'.
    merged = ["Home|Lamps", "Home|Lamps", "Home|Lamps||x", "Home", "Toys|Home", "Toys|Home", "Toys", None, "Home|", "|Lamps"]
    assert [r.category for r in staging.orderBy("source_row_id").collect()] == merged
    assert build_name_variants(core.path_items(staging)).count() == 0
    assert {name: rows(wh.table(name)) for name in same} == before
    counts = {r.top_category: r.product_count for r in wh.table("mart_category_performance").collect()}
    assert counts == {"Home": 3, "Toys": 3}

    tables = {name: rows(wh.table(name)) for name in changes.TABLES}
    category_merge.merge_variants(wh)
    assert {name: rows(wh.table(name)) for name in changes.TABLES} == tables
    # A later refresh still knows which files were taken.
    changes.refresh(spark, feed, wh)
    assert {name: rows(wh.table(name)) for name in changes.TABLES} == tables


def test_lines_are_not_shuffled_to_get_merged_names(spark, little_room):
    merged = category_merge.merge_names(staging_from_tables(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" not in plan_text(merged)
