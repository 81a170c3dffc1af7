from __future__ import annotations

from edge_feed import edge_feed
from pyspark.sql import functions as F

from shelfline.plans import core, kpis, marts, reviews, timeline
from shelfline.plans.staging import stage_listing_lines


def _parts(spark):
    st = stage_listing_lines(edge_feed(spark))
    dp = core.build_dim_product(st)
    rows = core.review_rows(st)
    ptc = core.build_product_top_category(st)
    return st, dp, rows, ptc


def test_product_mart(spark):
    _, dp, rows, _ = _parts(spark)
    got = {r.product_id: (r.review_count, r.review_text_coverage_ratio)
           for r in marts.build_product_mart(dp, rows).collect()}
    assert got == {
        "A1": (4, 0.75), "A2": (2, 0.5), "A4": (2, 0.5), "A3": (0, 0.0),
        "A5": (1, 1.0), "A6": (1, 1.0), "A7": (1, 1.0),
    }


def test_category_and_review_marts(spark):
    _, dp, rows, ptc = _parts(spark)
    pm = marts.build_product_mart(dp, rows)
    cm = [tuple(r) for r in marts.build_category_mart(ptc, pm).collect()]
    assert cm == [("Tech", 5, 48.6, 4.13, 10, 0.75), ("Home", 2, 34.0, 4.1, 4, 0.375)]
    rq = [tuple(r) for r in marts.build_review_quality_mart(ptc, rows).collect()]
    assert rq == [("Tech", 10, 7, 7, 0.7), ("Home", 4, 2, 2, 0.75)]


def test_kpis(spark):
    _, dp, rows, ptc = _parts(spark)
    assert [tuple(r) for r in kpis.build_category_coverage(ptc).collect()] == [
        ("Tech", 5), ("Home", 2)
    ]
    assert [tuple(r) for r in kpis.build_discount_vs_rating(ptc, dp).collect()] == [
        ("Tech", 48.6, 4.13, 5)
    ]
    top = [r.product_id for r in kpis.build_top_products(rows, dp).collect()]
    assert top == ["A1", "A2", "A4", "A5", "A6", "A7"]


def test_product_top_category_matches_bridge(spark):
    st, _, _, ptc = _parts(spark)
    dc = core.build_dim_category(st)
    via_bridge = (
        core.build_bridge(st, dc).join(dc, "category_id").where("category_level = 1")
        .selectExpr("product_id", "category_name as top_category").distinct()
    )
    assert sorted(map(tuple, via_bridge.collect())) == sorted(map(tuple, ptc.collect()))


def test_price_index_follows_matched_products(spark):
    # a is priced on all dates; b leaves, c comes later, and d has no usable price.
    history = spark.createDataFrame(
        [("a", "2026-01-01", 10.0), ("b", "2026-01-01", 5.0), ("a", "2026-01-04", 20.0), ("b", "2026-01-04", 10 / 4),
         ("a", "2026-01-05", 40.0), ("c", "2026-01-05", 1.0), ("c", "2026-01-07", 3.0), ("b", "2026-01-09", 9.0),
         ("d", "2026-01-02", 0.0), ("d", "2026-01-03", None), ("d", "2026-01-04", float("inf"))],
        "product_id string, feed_date string, discounted_price double",
    ).withColumn("feed_date", F.to_date("feed_date"))
    tops = spark.createDataFrame([(p, "T") for p in "abcd"] + [("c", "U")], "product_id string, top_category string")

    def index(prices):
        found = timeline.build_price_index(prices, tops).orderBy("top_category", "feed_date").collect()
        return [(r.top_category, r.feed_date.day, r.matched_products, round(r.price_index, 9)) for r in found]

    # In T: doubled and halved, a doubled again, c tripled, then nothing to compare.
    expected = [("T", 1, 0, 100.0), ("T", 4, 2, 100.0), ("T", 5, 1, 200.0), ("T", 7, 1, 600.0), ("T", 9, 0, 600.0),
                ("U", 5, 0, 100.0), ("U", 7, 1, 300.0)]
    assert index(history) == expected
    assert index(history.withColumn("discounted_price", F.col("discounted_price") * 7)) == expected


def test_merged_sketches_estimate_distinct_reviewers(spark):
    # Half of all reviewers of a also reviewed b; each wrote twice.
    one = spark.range(0, 40_000).selectExpr("'a' AS product_id", "concat('u', id DIV 2) AS user_id")
    two = spark.range(20_000, 60_000).selectExpr("'b' AS product_id", "concat('u', id DIV 2) AS user_id")
    none = spark.createDataFrame([("c", None)], "product_id string, user_id string")
    tops = spark.createDataFrame(
        [("a", "both"), ("b", "both"), ("a", "one"), ("c", "none"), ("x", "none")], "product_id string, top_category string"
    )
    got = dict(map(tuple, reviews.build_approx_reviewers(reviews.reviewer_sketches(one.union(two).union(none)), tops).collect()))
    assert abs(got["both"] - 30_000) < 600 and abs(got["one"] - 20_000) < 400 and got["none"] == 0
