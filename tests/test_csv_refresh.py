"""A refresh from landed CSV files; the files are made up for the tests."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from edge_feed import EDGE_CSV, edge_feed
from pyspark.sql import functions as F
from test_plans import plan_text

from shelfline.operators.checks import GateFailure
from shelfline.operators.store import Warehouse
from shelfline.plans import csv_refresh, jobs
from shelfline.sources import tables
from shelfline.sources.csv_feed import read_feed_csv

TABLES = [*jobs.CORE_TABLES, "mart_product_performance", "mart_category_performance", "mart_review_quality"]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def landed(scratch_dir):
    """The nine edge lines in two files of nested folders, and one line that breaks two rules."""
    header, *lines = EDGE_CSV.splitlines()
    bad = ",Nobody's,Tech,₹9,₹5,1%,4,1,a,u1,Ann,r1,T,ok,i,l"
    files = {"day=01/late/b.csv": [bad, *lines[4:]], "day=01/a.csv": lines[:4], "day=00/none.csv": []}
    for name, own in files.items():
        path = os.path.join(scratch_dir, "landed", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join([header, *own]) + "\n")
    return os.path.join(scratch_dir, "landed")


def test_tables_equal_a_refresh_of_the_good_lines(spark, scratch_dir, landed):
    wh, plain = (Warehouse(spark, os.path.join(scratch_dir, name)) for name in ("csv", "plain"))
    csv_refresh.refresh_from_csv(spark, [landed + "-missing", landed], wh)
    assert jobs.full_refresh(spark, edge_feed(spark), plain).ok
    first = {name: rows(wh.table(name)) for name in TABLES}
    assert first == {name: rows(plain.table(name)) for name in TABLES}
    assert [tuple(r) for r in wh.table("quarantined_lines").collect()] == [(5, "day=01/late/b.csv", True, False, False, True)]
    staged = wh.table("stage_listing_feed").select("source_row_id", "feed_file").orderBy("source_row_id").collect()
    assert [r.source_row_id for r in staged] == [1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert rows(wh.table("staging_csv"))

    csv_refresh.refresh_from_csv(spark, [landed], wh)
    assert {name: rows(wh.table(name)) for name in TABLES} == first


def test_a_failed_gate_leaves_the_tables(spark, scratch_dir, landed):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    csv_refresh.refresh_from_csv(spark, [landed], wh)
    before = {name: wh.current(name) for name in ["stage_listing_feed", "staging_csv", *TABLES]}
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with open(os.path.join(empty, "a.csv"), "w") as f:
        f.write(EDGE_CSV.splitlines()[0] + "\n")
    with pytest.raises(GateFailure, match="mart_product_performance_empty=1"):
        csv_refresh.refresh_from_csv(spark, [empty], wh)
    assert {name: wh.current(name) for name in before} == before


def test_wide_headers_and_odd_names(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a b+c%.csv"), "w") as f:
        f.write("﻿rating,x,product_id,rating\n4,1,NA,5\n\"4\n\",,\" NA\",\n")
    read = read_feed_csv(spark, [scratch_dir])
    got = read.rows.select("feed_file", "line_no", "rating", "product_id", "category").collect()
    assert [tuple(r) for r in got] == [("a b+c%.csv", 1, "4", None, None), ("a b+c%.csv", 2, "4\n", " NA", None)]
    assert read.lines_read() == 2
    with pytest.raises(Exception, match="more than 3 columns"):
        read_feed_csv(spark, [scratch_dir], max_columns=3).rows.collect()


def test_lines_are_not_shuffled_to_be_numbered(spark, little_room):
    feed = tables.listing_feed(spark, data_dir("sf0.01"))
    lines = feed.withColumns({"line_no": F.col("source_row_id").cast("int"), "modified_at": F.col("landed_at")}).drop("landed_at")
    numbered = csv_refresh.landed_lines(lines, feed.select("feed_file", "landed_at"))
    assert "SortMergeJoin" not in plan_text(numbered)
