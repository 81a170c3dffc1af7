from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import data_dir

from shelfline.operators.sql_policy import assess, statements
from shelfline.operators.store import Warehouse
from shelfline.plans import adhoc, quality
from shelfline.plans.staging import staging_from_tables

ALLOWED = [
    "SELECT * FROM mart_product_performance",
    "select top_category from ANALYTICS.MART_CATEGORY_PERFORMANCE order by 1;",
    'SELECT * FROM "analytics"."mart_review_quality"',
    "WITH c AS (SELECT * FROM analytics.mart_category_performance) SELECT * FROM c",
    "SELECT p.product_id FROM analytics.mart_product_performance p "
    "JOIN analytics.mart_review_quality q ON q.top_category = p.product_name",
    "SELECT product_id FROM mart_product_performance WHERE product_name LIKE '%drop%'",
    "  SELECT 1 -- drop table x\n",
    "/* delete */ SELECT extract(year FROM current_date) FROM `mart_review_quality`",
    "SELECT rating AS comment, review_count load FROM mart_product_performance WHERE rating IS DISTINCT FROM 5",
    "SELECT * FROM mart_review_quality q, LATERAL (SELECT q.review_count + 1 AS n)",
    "SELECT sum(rating) OVER w FROM mart_product_performance WINDOW w AS (ORDER BY product_id)",
    "WITH a AS (SELECT 1 AS x), b AS (SELECT * FROM a) SELECT (SELECT max(x) FROM b) FROM a",
    "SELECT 'a;b' AS \"x;y\" ; -- end;",
]

REJECTED = [
    (None, "no_sql"),
    ("   \n ", "no_sql"),
    ("SELECT 1; SELECT 2", "multiple_statements"),
    ("DROP TABLE analytics.mart_review_quality", "not_read_only"),
    ("CREATE TABLE t AS SELECT * FROM mart_product_performance", "not_read_only"),
    ("WITH t AS (SELECT * FROM mart_product_performance) INSERT INTO x SELECT * FROM t",
     "not_read_only"),
    ("SELECT * INTO copy FROM mart_product_performance", "not_read_only"),
    ("GRANT SELECT ON analytics.mart_review_quality TO analyst", "not_read_only"),
    ("SELECT * FROM parquet.`/data/warehouse/fact_review`", "table_not_allowed"),
    ("SELECT * FROM IDENTIFIER('analytics.fact_review')", "table_not_allowed"),
    ('SELECT * FROM "analytics"."dim_product"', "table_not_allowed"),
    ("SELECT * FROM analytics.mart_product_performance m, analytics.dim_category c",
     "table_not_allowed"),
    ("SELECT * FROM mart_product_performance WHERE product_id IN "
     "(SELECT product_id FROM analytics.bridge_product_category)", "table_not_allowed"),
    ("SELECT * FROM range(10)", "table_not_allowed"),
    ("SELECT reflect('java.lang.System', 'getenv', 'HOME')", "forbidden_function"),
    ("SELECT java_method('java.lang.Math', 'abs', -1) FROM mart_review_quality",
     "forbidden_function"),
    ("SELECT * FROM (dim_product)", "table_not_allowed"),
    ("SELECT * FROM (TABLE dim_product)", "table_not_allowed"),
    ("SELECT d.* FROM mart_product_performance TABLESAMPLE (100 PERCENT), dim_product d", "table_not_allowed"),
    ("WITH dim_product AS (SELECT * FROM dim_product) SELECT * FROM dim_product", "table_not_allowed"),
    ("SELECT `reflect`('java.lang.System','getProperty','user.home') FROM mart_product_performance",
     "forbidden_function"),
    (r"SELECT r'\' AS a, b.* FROM dim_product b -- '", "table_not_allowed"),
    ("SELECT sum(rating) OVER w FROM mart_product_performance WINDOW w AS (ORDER BY (SELECT max(rating) FROM dim_product))",
     "table_not_allowed"),
    ("SELECT * FROM mart_review_quality VERSION AS OF 1", "table_not_allowed"),
    ("SELECT TRANSFORM(product_id) USING 'cat' FROM mart_product_performance", "not_read_only"),
    ("SELECT IDENTIFIER('reflect')('java.lang.System', 'getenv', 'HOME')", "forbidden_function"),
    ("SELECT 1; GRANT SELECT ON analytics.mart_review_quality TO analyst", "multiple_statements"),
    ("SHOW TABLES", "not_read_only"),
    ("SET spark.sql.ansi.enabled=false", "not_read_only"),
]


@pytest.mark.parametrize("sql", ALLOWED)
def test_allowed(spark, sql):
    assert assess(spark, sql) == (True, None)


@pytest.mark.parametrize("sql,reason", REJECTED)
def test_rejected(spark, sql, reason):
    assert assess(spark, sql) == (False, reason)


def test_guard_and_answers_on_spark(spark, scratch_dir):
    ts = dt.datetime(2026, 1, 1)
    # Made-up analyst requests; request 2 is logged twice.
    rows = [
        (1, ts, "ann", "q", "SELECT top_category FROM analytics.mart_review_quality"),
        (2, ts, "bo", "q", "DROP TABLE analytics.mart_review_quality"),
        (2, ts, "bo", "q", "DROP TABLE analytics.mart_review_quality"),
        (3, ts, "cy", "q", None),
        (4, ts, "di", "q", "SELECT * FROM mart_review_quality"),
    ]
    reqs = spark.createDataFrame(
        rows, "request_id long, asked_at timestamp, analyst string, question string, sql_text string"
    )
    guard = {r.request_id: (r.allowed, r.reason) for r in adhoc.build_guard(reqs).collect()}
    assert guard == {1: (True, None), 2: (False, "not_read_only"), 3: (False, "no_sql"),
                     4: (True, None)}
    mart = spark.createDataFrame([("Tech", 3), ("Home", 1)], "top_category string, review_count long")
    path = os.path.join(scratch_dir, "mrq")
    mart.write.parquet(path)
    ans = {r.request_id: r for r in adhoc.build_answers(spark, reqs, {"mart_review_quality": path}).collect()}
    assert ans[1].result_rows == 2 and ans[1].result_columns == ["top_category"]
    assert ans[4].result_columns == ["top_category", "review_count"]
    assert ans[2].result_rows is None and ans[2].allowed is False
    assert spark.read.parquet(path).count() == 2


def test_ask_runs_only_allowed_sql(spark, scratch_dir):
    mart = spark.createDataFrame([("Tech", 3)], "top_category string, review_count long")
    path = os.path.join(scratch_dir, "m")
    mart.write.parquet(path)
    adhoc.catalog_views(spark, {"mart_review_quality": path})
    got = adhoc.ask(spark, "SELECT * FROM analytics.mart_review_quality")
    assert got.rows.count() == 1 and got.sql.startswith("SELECT")
    with pytest.raises(adhoc.RejectedQuery, match="not_read_only"):
        adhoc.ask(spark, "DROP TABLE analytics.mart_review_quality")
    assert spark.read.parquet(path).count() == 1


def test_trailing_semicolons_and_comments_are_no_statements(spark):
    sql = "  -- note\n SELECT 1 AS x -- low\n ;  /* end */ "
    assert len(statements(spark, sql)) == 1
    assert adhoc.ask(spark, sql).rows.columns == ["x"]


def test_requests_with_faults_of_their_own_have_no_answer(spark, scratch_dir):
    path = os.path.join(scratch_dir, "m")
    spark.createDataFrame([("Tech", 3)], "top_category string, review_count long").write.parquet(path)
    texts = [
        "SELECT nothing FROM mart_review_quality",
        "SELECT 1 / (review_count - 3) FROM mart_review_quality WHERE review_count = 3 ORDER BY 1",
        'SELECT "top_category" FROM "mart_review_quality"',
    ]
    rows = [(i, "ann", t) for i, t in enumerate(texts)]
    requests = spark.createDataFrame(rows, "request_id long, analyst string, sql_text string")
    found = adhoc.build_answers(spark, requests, {"mart_review_quality": path}).orderBy("request_id").collect()
    assert [r.allowed for r in found] == [True] * 3
    assert found[0].result_rows is None and found[2].result_rows == 1
    assert found[2].result_columns == ["top_category"]


def test_stored_marts_equal_those_built_from_staging(spark, scratch_dir):
    staging = staging_from_tables(spark, data_dir("sf0.001"))
    paths = adhoc.store_marts(Warehouse(spark, scratch_dir), staging, "run")
    for name, built in quality.mart_tables(staging).items():
        assert sorted(map(repr, spark.read.parquet(paths[name]).collect())) == sorted(map(repr, built.collect()))
