"""Category and reviewer reports on the edge feed, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from edge_feed import edge_feed, edge_rows

from shelfline.plans import categories, core, marts, reviews, timeline
from shelfline.plans.staging import stage_listing_lines


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def staging(spark):
    return stage_listing_lines(edge_feed(spark))


def test_distributions_of_rating_and_discount(staging):
    products = categories.products_with_measures(staging)
    assert set(rows(categories.build_rating_histogram(products))) == {
        ("Tech", 4, 4), ("Tech", None, 1), ("Home", 4, 1), ("Home", 3, 1)
    }
    assert set(rows(categories.build_discount_bands(products))) == {
        ("Tech", 60, 1, 4.3), ("Tech", 50, 3, 4.05), ("Tech", 20, 1, 4.1), ("Home", 60, 1, 4.3), ("Home", 0, 1, 3.9)
    }
    found = {top: (n, r) for top, n, r in rows(categories.build_discount_rating_correlation(products))}
    assert found["Home"] == (2, None) and found["Tech"] == (4, pytest.approx(0.56592, abs=1e-5))


def test_rollup_counts_each_product_once_at_every_level(staging):
    assert rows(categories.build_category_rollup(staging, core.build_dim_product(staging))) == [
        (0, "Home", "Cables", 1, 4.3), (0, "Home", "USB", 1, 3.9), (0, "Tech", "Cables", 2, 4.2),
        (1, "Home", None, 2, 4.1), (1, "Tech", None, 5, 4.13), (2, None, None, 6, 4.08),
    ]


def test_top_products_reviewers_and_title_terms(staging):
    tops, facts = core.build_product_top_category(staging), core.review_rows(staging)
    ranked = categories.build_top_products_per_category(tops, marts.product_mart_from_staging(staging))
    assert sorted(rows(ranked)) == [
        ("Home", 1, "A1", 4), ("Home", 2, "A3", 0),
        ("Tech", 1, "A1", 4), ("Tech", 2, "A2", 2), ("Tech", 3, "A4", 2), ("Tech", 4, "A5", 1), ("Tech", 5, "A6", 1),
    ]
    once = [(u, 1, 1, 1, 1) for u in ("u3", "u5", "u6", "u7", "u8")]
    assert sorted(rows(reviews.build_reviewer_activity(facts, tops))) == [
        ("u1", 3, 2, 2, 2), ("u2", 2, 1, 1, 2), *once, ("u9", 1, 1, 1, 0)
    ]
    assert sorted(rows(reviews.build_title_terms(facts, tops))) == [
        ("Home", 1, "t1", 2), ("Home", 2, "t2", 2),
        ("Tech", 1, "t", 4), ("Tech", 2, "t1", 2), ("Tech", 3, "t2", 2), ("Tech", 4, "t3", 1), ("Tech", 5, "t5", 1),
    ]


def test_category_mart_without_lines_that_landed_later(spark):
    lines = edge_rows()
    lines[7]["landed_at"] = dt.datetime(2026, 5, 1)  # A6
    mart = timeline.build_category_mart_as_of(edge_feed(spark, lines))
    assert rows(mart) == [("Tech", 4, 54.5, 4.13, 9, 0.6875), ("Home", 2, 34.0, 4.1, 4, 0.375)]
