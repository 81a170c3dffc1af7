from __future__ import annotations

import contextlib
import io
import os

import pytest
from edge_feed import edge_feed, edge_rows
from pyspark.sql import functions as F

from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import jobs, layout
from shelfline.plans.staging import stage_listing_lines
from shelfline.sources import csv_feed


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_full_refresh_publishes_all_tables(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    result = jobs.full_refresh(spark, edge_feed(spark), wh)
    assert result.ok, result.message
    assert [g for g, _, _ in result.report] == [1] * 4 + [2] * 7 + [3] * 6
    assert wh.table("dim_product").count() == 7
    assert wh.table("fact_review").count() == 11
    assert wh.table("mart_category_performance").count() == 2
    copy = csv_feed.read_staging_csv(spark, wh.current("staging_csv")[0])
    assert copy.count() == 9


def test_failed_gate_writes_nothing(spark, scratch_dir):
    rows = edge_rows() + [dict(edge_rows()[0], source_row_id=30, product_id=None)]
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    result = jobs.full_refresh(spark, edge_feed(spark, rows), wh)
    assert not result.ok and "null_or_blank_product_id=1" in result.message
    assert {g for g, _, _ in result.report} == {1}
    assert not wh.has("stage_listing_feed") and not wh.has("dim_product")


@pytest.mark.parametrize("stop", ["staging", "gate2"])
def test_resume_after_stop_matches_uninterrupted_run(spark, scratch_dir, stop):
    feed = edge_feed(spark)
    clean = Warehouse(spark, os.path.join(scratch_dir, "clean"))
    expected = jobs.full_refresh(spark, feed, clean)
    wh = Warehouse(spark, os.path.join(scratch_dir, "resumed"))
    run_id = new_run_id()
    with pytest.raises(jobs.StopRequested):
        jobs.full_refresh(spark, feed, wh, run_id=run_id, stop_after=stop)
    resumed = jobs.full_refresh(spark, feed, wh, run_id=run_id)
    assert resumed.report == expected.report
    for name in ["dim_category", "fact_review", "mart_review_quality"]:
        cols = wh.table(name).columns
        assert _rows(wh.table(name), cols) == _rows(clean.table(name), cols)


def test_merge_dim_product_is_idempotent(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "merge"))
    rows = edge_rows()
    for r in rows:
        r["feed_file"] = "a.csv" if r["source_row_id"] <= 4 else "b.csv"
    feed = edge_feed(spark, rows)
    jobs.merge_dim_product(spark, feed.where("feed_file = 'a.csv'"), wh)
    first = jobs.merge_dim_product(spark, feed, wh)
    second = jobs.merge_dim_product(spark, feed, wh)
    cols = first.columns
    assert _rows(first, cols) == _rows(second, cols)
    got = {r.product_id: r for r in first.collect()}
    assert got["A1"].product_name == "Cable relisted" and got["A1"].source_row_id == 2
    assert got["A4"].source_row_id == 5 and len(got) == 7


def test_staging_csv_round_trip(spark, scratch_dir):
    rows = edge_rows()
    # Made-up cell values with padding, quotes and line breaks.
    rows[0]["product_name"] = ' padded "quoted",\n two lines\r\n '
    rows[1]["about_product"] = "   "
    staging = stage_listing_lines(edge_feed(spark, rows))
    path = os.path.join(scratch_dir, "csv")
    csv_feed.write_staging_csv(staging, path)
    back = csv_feed.read_staging_csv(spark, path)
    expected = staging.selectExpr(
        *[f"nullif({c}, '') as {c}" if t == "string" else c for c, t in staging.dtypes]
    )
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_keyed_layout_groups_without_shuffle(spark, scratch_dir):
    from shelfline.plans import core, layout

    fact = core.build_fact_review(stage_listing_lines(edge_feed(spark)))
    stored = layout.write_keyed_fact(spark, fact, os.path.join(scratch_dir, "keyed"), "fact_keyed_test", 4)
    cols = fact.columns
    assert _rows(stored.select(*cols), ["review_sk"]) == _rows(fact, ["review_sk"])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.groupBy("product_id").count().explain()
    assert "Exchange" not in buf.getvalue()

    def rows_read(review_id):
        found = stored.where(F.col("review_id") == review_id)
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read("r3") > 0
    assert rows_read("r33") == 0  # between r1 and r9, but in no file


def test_keyed_fact_holds_repeated_texts_once(spark, scratch_dir):
    text = F.expr("array_join(transform(sequence(1, 15), k -> sha2(concat(id, 'x', k), 256)), '')")
    lines = spark.range(2000).select(F.concat(F.lit("p"), F.col("id") % 50).alias("product_id"), text.alias("review_content_raw"), "id")
    fact = lines.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(8))).alias("k"), "review_content_raw", "id")
    fact = fact.select("product_id", F.sha2(F.concat("id", F.lit("r"), "k"), 256).alias("review_id"), "review_content_raw")
    path = os.path.join(scratch_dir, "keyed")
    assert layout.write_keyed_fact(spark, fact, path, "fact_texts_test", 4).count() == 16000
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    assert size < 16000 * 960 / 2
