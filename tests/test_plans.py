"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from conftest import data_dir

from shelfline.plans import categories, core, kpis, marts, quality, reviews
from shelfline.plans.staging import staging_from_tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def on_staging(build):
    return lambda spark, source_dir: build(staging_from_tables(spark, source_dir))


@pytest.mark.parametrize(
    "query",
    [on_staging(core.build_dim_product), on_staging(marts.product_mart_from_staging),
     on_staging(lambda st: marts.build_review_quality_mart(core.build_product_top_category(st), core.review_rows(st))),
     kpis.kpi_discount_vs_rating, reviews.reviewer_activity,
     categories.category_edges],
)
def test_rows_never_meet_in_one_partition(spark, query):
    """No Python evaluation, and no exchange that gathers rows into one partition."""
    plan = plan_text(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("query", [quality.check_staging_rules, categories.category_rollup])
def test_gates_and_totals_stay_in_the_jvm(spark, query):
    plan = plan_text(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan


def test_fact_keys_gather_only_partition_totals(spark):
    """The one single-partition step of the fact keys sums one row per range partition."""
    plan = plan_text(core.build_fact_review(staging_from_tables(spark, data_dir("sf0.001"))))
    assert "EvalPython" not in plan
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) == 1


def test_feed_scan_reads_only_needed_columns(spark):
    st = staging_from_tables(spark, data_dir("sf0.001"))
    plan = plan_text(core.path_items(st).distinct())
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("struct<category:string>" in line for line in scans)


@pytest.mark.parametrize(
    "query", [categories.top_products_per_category, reviews.stratified_product_sample,
              reviews.review_title_terms],
)
def test_per_group_limits_apply_before_the_shuffle(spark, query):
    assert "WindowGroupLimit" in plan_text(query(spark, data_dir("sf0.001")))
