from __future__ import annotations

from edge_feed import edge_feed

from shelfline.plans import core
from shelfline.plans.staging import stage_listing_lines


def test_staging_parses_measures(spark):
    st = {r.source_row_id: r for r in stage_listing_lines(edge_feed(spark)).collect()}
    assert st[1].product_id == "A1"
    assert st[1].discounted_price == 399.0 and st[1].actual_price == 1099.0
    assert st[1].rating_count == 24269 and st[1].discount_percentage == 64.0
    assert st[3].discounted_price == 199.5 and st[3].rating is None
    assert st[3].rating_count is None and st[3].discount_amount == 200.5
    assert st[9].category is None and st[9].rating == 5.0


def test_dim_product(spark):
    st = stage_listing_lines(edge_feed(spark))
    dp = {r.product_id: r for r in core.build_dim_product(st).collect()}
    assert len(dp) == 7
    assert dp["A1"].product_name == "Cable relisted"
    assert dp["A4"].product_name == "Mouse"
    assert dp["A2"].rating is None and dp["A2"].discount_amount == 200.5


def test_dim_category_and_bridge(spark):
    st = stage_listing_lines(edge_feed(spark))
    dc = core.build_dim_category(st)
    got = sorted((r.category_id, r.category_name, r.category_level) for r in dc.collect())
    assert got == [(1, "Home", 1), (2, "Tech", 1), (3, "Cables", 2), (4, "USB", 2), (5, "USB", 3)]
    br = sorted(tuple(r) for r in core.build_bridge(st, dc).collect())
    assert br == sorted(
        [("A1", 1), ("A1", 2), ("A1", 3), ("A1", 5), ("A2", 2), ("A2", 5), ("A3", 1),
         ("A3", 4), ("A4", 2), ("A5", 2), ("A5", 3), ("A6", 2)]
    )


def test_fact_review(spark):
    st = stage_listing_lines(edge_feed(spark))
    fr = core.build_fact_review(st).orderBy("review_sk").collect()
    got = [
        (r.review_sk, r.product_id, r.review_ordinal, r.review_id, r.user_id, r.user_name,
         r.review_title, r.review_content_item)
        for r in fr
    ]
    assert got == [
        (1, "A1", 1, "r1", "u1", "Ann", "T1", "fast"),
        (2, "A1", 2, "r2", "u2", "Bo", "T2", "sturdy"),
        (3, "A1", 1, "r1", "u1", "Ann", "T1", "only one"),
        (4, "A1", 2, "r2", "u2", "Bo", "T2", None),
        (5, "A2", 1, "r3", "u3", "Cy", "T3", "x"),
        (6, "A2", 3, "r5", "u5", None, "T5", None),
        (7, "A4", 1, "r6", "u1", "Ann", "T", "good"),
        (8, "A4", 1, "r7", "u6", "Di", "T", None),
        (9, "A5", 1, "r1", "u7", "Ed", "T", "ok"),
        (10, "A6", 1, "r8", "u8", "Flo", "T", "ok"),
        (11, "A7", 1, "r9", "u9", "Gil", "T", "ok"),
    ]
    assert fr[0].review_content_raw == "fast, sturdy,ok"


def test_zipped_explode_equals_positional_joins(spark):
    """The one-pass zipped explode equals exploding each list and joining on position."""
    import os

    from pyspark.sql import functions as F

    from shelfline.functions import text as tx
    from shelfline.plans.staging import staging_from_tables

    st = staging_from_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    base = core.with_product(st)

    def exploded(col, name):
        items = F.transform(tx.split_items(col, ","), lambda x: F.nullif(F.trim(x), F.lit("")))
        return base.select("source_row_id", F.posexplode(items).alias("pos", name))

    ids = exploded("review_id", "review_id").where("review_id is not null")
    joined = ids
    for col, name in [("user_id", "user_id"), ("user_name", "user_name"),
                      ("review_title", "review_title"), ("review_content", "review_content_item")]:
        joined = joined.join(exploded(col, name), ["source_row_id", "pos"], "left")
    joined = joined.select("source_row_id", (F.col("pos") + 1).cast("int").alias("review_ordinal"),
                           "review_id", "user_id", "user_name", "review_title", "review_content_item")
    zipped = core.review_rows(st).select(*joined.columns)
    assert joined.exceptAll(zipped).count() == 0 and zipped.exceptAll(joined).count() == 0
