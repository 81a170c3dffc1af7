from __future__ import annotations

import datetime as dt

import pytest
from edge_feed import edge_feed, edge_rows

from shelfline.operators import checks as ck
from shelfline.plans import quality
from shelfline.plans.staging import stage_listing_lines
from shelfline.schemas import STAGING_SCHEMA


def _report(df):
    return {r.check_name: r.violation_count for r in df.collect()}


def test_clean_feed_passes_gates(spark):
    st = stage_listing_lines(edge_feed(spark))
    assert set(_report(quality.build_staging_report(st)).values()) == {0}
    t = quality.core_tables(st)
    core_report = _report(quality.build_core_report(
        t["dim_product"], t["dim_category"], t["bridge_product_category"], t["fact_review"]))
    assert len(core_report) == 7 and set(core_report.values()) == {0}
    m = quality.mart_tables(st)
    mart_report = _report(quality.build_mart_report(
        m["mart_product_performance"], m["mart_category_performance"], m["mart_review_quality"]))
    assert len(mart_report) == 6 and set(mart_report.values()) == {0}
    cons = quality.build_constraint_report({**t, **m}).collect()
    assert len(cons) == 11 and all(r.violation_count == 0 for r in cons)


def test_staging_rules_fire(spark):
    rows = edge_rows()
    extra = [dict(rows[0], source_row_id=20, product_id=None),
             dict(rows[0], source_row_id=21, product_id="   "),
             dict(rows[0], source_row_id=22, rating="5.1"),
             dict(rows[0], source_row_id=23, rating="-1"),
             dict(rows[0], source_row_id=24, discounted_price="30", actual_price="20")]
    st = stage_listing_lines(edge_feed(spark, rows + extra))
    rep = _report(quality.build_staging_report(st))
    assert rep == {"null_or_blank_product_id": 2, "rating_out_of_range": 2,
                   "negative_price": 0, "discounted_above_actual": 1}
    prof = quality.build_staging_profile(st).collect()[0]
    assert prof.row_count == 14 and prof.null_product_id == 2 and prof.invalid_discount_rows == 1
    with pytest.raises(ck.GateFailure, match="null_or_blank_product_id=2"):
        ck.enforce(quality.build_staging_report(st), "gate 1")
    bad, good = quality.build_quarantine(st)
    assert bad.count() == 5 and good.count() == 9


def test_negative_price_rule_on_typed_rows(spark):
    row = (1, "f", dt.datetime(2026, 1, 1), "P1", "n", "c", -1.0, 10.0, 5.0, 4.0, 3,
           "a", None, None, None, None, None, "i", "l", 11.0)
    st = spark.createDataFrame([row], STAGING_SCHEMA)
    assert _report(quality.build_staging_report(st))["negative_price"] == 1


def test_core_checks_fire(spark):
    st = stage_listing_lines(edge_feed(spark))
    t = quality.core_tables(st)
    dp = t["dim_product"]
    tripled = dp.unionByName(dp.where("product_id = 'A1'")).unionByName(dp.where("product_id = 'A1'"))
    br = t["bridge_product_category"]
    bad_bridge = br.unionByName(spark.createDataFrame([("ZZ", 1), ("ZZ", 1)], br.schema))
    rep = _report(quality.build_core_report(tripled, t["dim_category"], bad_bridge, t["fact_review"]))
    assert rep["dim_product_duplicate_product_id"] == 1
    assert rep["bridge_orphan_product_id"] == 2
    assert rep["bridge_duplicate_pairs"] == 1


def test_mart_checks_fire(spark):
    st = stage_listing_lines(edge_feed(spark))
    m = quality.mart_tables(st)
    pm = m["mart_product_performance"]
    blank = pm.limit(2).selectExpr("case when product_id = 'A1' then null else '  ' end as product_id",
                                   *[c for c in pm.columns if c != "product_id"])
    rep = _report(quality.build_mart_report(pm.unionByName(blank), m["mart_category_performance"].limit(0),
                                            m["mart_review_quality"]))
    assert rep["mart_product_performance_null_product_id"] == 2
    assert rep["mart_category_performance_empty"] == 1
