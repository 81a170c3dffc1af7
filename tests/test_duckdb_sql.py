"""The core queries on Spark against their DuckDB statements over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest
from conftest import data_dir

from shelfline.plans import (
    categories,
    core,
    feed_audit,
    jobs,
    kpis,
    layout,
    matching,
    published,
    quality,
    reviews,
    staging,
    timeline,
)
from shelfline.plans.duckdb_sql import STATED, duckdb_statement

ORDERED = {"kpi_top_products"}
CLOSE = {"discount_consistency", "co_reviewed_product_pairs"}
# Replays of landing and stopping live outside the library; their statements are
# exercised with the registered queries.
REPLAYED = {"resume_after_stop", "read_feed_csv", "stream_feed_to_staging",
            "stream_product_review_counts", "stream_daily_feed_volume"}


def spark_query(spark, name, d):
    modules = [published, core, kpis, quality, feed_audit, categories, timeline, reviews,
               matching]
    if name == "shared_review_product_groups":
        return matching.shared_review_product_groups(spark, d)
    if name == "full_refresh":
        return jobs.full_refresh_report(spark, d)
    if name in ("build_core_tables", "staging_csv_export"):
        return getattr(jobs, name)(spark, d)
    if name == "merge_dim_product":
        return jobs.merge_dim_product_query(spark, d)
    if name == "fact_review_keyed_layout":
        return layout.fact_review_keyed_layout(spark, d)
    if name == "check_staging_rules":
        return quality.build_staging_report(staging.staging_from_tables(spark, d))
    if name == "profile_staging":
        return quality.build_staging_profile(staging.staging_from_tables(spark, d))
    if name == "quarantine_bad_lines":
        return quality.build_quarantine(staging.staging_from_tables(spark, d))[0]
    for m in modules:
        if hasattr(m, name):
            return getattr(m, name)(spark, d)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", [n for n in STATED if n not in REPLAYED])
def test_matches_duckdb_statement(spark, name):
    d = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["listing_feed", "feed_manifest", "analyst_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    expected = [tuple(_norm(v) for v in r) for r in con.execute(duckdb_statement(name)).fetchall()]
    got_df = spark_query(spark, name, d)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    if name in CLOSE:
        got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got]
        expected = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in expected]
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=_row_key) == sorted(expected, key=_row_key)
