from __future__ import annotations

import datetime as dt
import os

from edge_feed import EDGE_CSV, edge_feed, edge_rows
from pyspark.sql import functions as F

from shelfline.plans import core, kpis, marts
from shelfline.plans.staging import stage_listing_lines
from shelfline.streaming import feed_stream as fs


def _feed(spark):
    rows = edge_rows()
    # Three made-up files; the third lands late, two days after its feed date.
    for r in rows:
        k = (r["source_row_id"] - 1) % 3
        r["feed_file"] = f"inbound/feed_date=2026-01-0{k + 1}/f{k}.csv"
        r["landed_at"] = dt.datetime(2026, 1, 1 + k + (2 if k == 2 else 0), 6, 0)
    return edge_feed(spark, rows)


def _land(feed, landing, files, first=0):
    for i, name in enumerate(files, start=first):
        feed.where(F.col("feed_file") == name).coalesce(1).write.parquet(f"{landing}/{i:04d}")
        for f in os.listdir(f"{landing}/{i:04d}"):
            if f.endswith(".parquet"):
                os.utime(f"{landing}/{i:04d}/{f}", (1_700_000_000 + i, 1_700_000_000 + i))


def _run_two_parts(feed, root, start):
    files = sorted(r.feed_file for r in feed.select("feed_file").distinct().collect())
    landing = os.path.join(root, "landing")
    glob = landing + "/*/*.parquet"
    ck = os.path.join(root, "ck")
    _land(feed, landing, files[:1])
    start(glob, ck).awaitTermination()
    _land(feed, landing, files[1:], first=1)
    start(glob, ck).awaitTermination()


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staging_stream_equals_batch(spark, scratch_dir):
    feed = _feed(spark)
    sink = os.path.join(scratch_dir, "staging")
    _run_two_parts(feed, scratch_dir, lambda g, ck: fs.start_staging_stream(spark, g, sink, ck))
    assert _same(spark.read.parquet(sink), stage_listing_lines(feed))


def test_count_streams_equal_batch(spark, scratch_dir):
    feed = _feed(spark)
    staging = stage_listing_lines(feed)
    log_a = os.path.join(scratch_dir, "reviews")
    _run_two_parts(feed, os.path.join(scratch_dir, "a"),
                   lambda g, ck: fs.start_review_count_stream(spark, g, log_a, ck))
    expected = marts.product_mart_from_staging(staging).select("product_id", "review_count")
    assert _same(fs.read_changelog(spark, log_a, ["product_id"]), expected)

    log_b = os.path.join(scratch_dir, "tops")
    _run_two_parts(feed, os.path.join(scratch_dir, "b"),
                   lambda g, ck: fs.start_top_category_stream(spark, g, log_b, ck))
    expected = kpis.build_category_coverage(core.build_product_top_category(staging))
    assert _same(fs.read_changelog(spark, log_b, ["top_category"]), expected)


def test_daily_volume_stream_counts_late_lines(spark, scratch_dir):
    feed = _feed(spark)
    log = os.path.join(scratch_dir, "daily")
    _run_two_parts(feed, scratch_dir, lambda g, ck: fs.start_daily_volume_stream(spark, g, log, ck))
    got = {r.feed_date.day: (r.files, r.lines, r.late_lines) for r in fs.read_daily_volume(spark, log).collect()}
    assert got == {1: (1, 3, 0), 2: (1, 3, 0), 3: (1, 3, 3)}


def test_csv_stream_binds_each_file_by_its_header(spark, scratch_dir):
    landing, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "staging", "checkpoint"))
    header, *lines = EDGE_CSV.splitlines()
    os.makedirs(f"{landing}/day=1/late")
    with open(f"{landing}/day=1/a.csv", "w") as f:
        f.write("\n".join([header, *lines[:5]]) + "\n")
    fs.start_csv_staging_stream(spark, landing, sink, checkpoint).awaitTermination()
    fs.start_csv_staging_stream(spark, landing, sink, checkpoint).awaitTermination()
    with open(f"{landing}/day=1/late/b.csv", "w") as f:  # other columns, a line break in quotes, an old time stamp
        f.write('rating,product_id\n4,"B\n1"\n5,B2\n')
    os.utime(f"{landing}/day=1/late/b.csv", (1, 1))
    with open(f"{landing}/day=1/c.csv", "w") as f:
        f.write("\n".join([header, *lines[5:]]) + "\n")
    fs.start_csv_staging_stream(spark, landing, sink, checkpoint, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.columns[:3] == ["feed_file", "line_no", "product_id"] and len(got.columns) == 19
    late = got.where("feed_file = 'day=1/late/b.csv'").orderBy("line_no").select("line_no", "product_id", "rating", "category")
    assert [tuple(r) for r in late.collect()] == [(1, "B\n1", 4.0, None), (2, "B2", 5.0, None)]
    batch = stage_listing_lines(edge_feed(spark)).drop("source_row_id", "feed_file", "landed_at")
    same = got.where("feed_file != 'day=1/late/b.csv'").select(*batch.columns)
    assert sorted(map(repr, same.collect())) == sorted(map(repr, batch.collect()))


def test_files_that_piled_up_are_counted_together(spark, scratch_dir):
    feed = _feed(spark)
    files = sorted(r.feed_file for r in feed.select("feed_file").distinct().collect())
    landing, log, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "log", "checkpoint"))
    _land(feed, landing, files)
    fs.start_daily_volume_stream(spark, landing + "/*/*.parquet", log, checkpoint).awaitTermination()
    assert len(files) == 3 and spark.read.parquet(log).select(fs.BATCH_COL).distinct().count() == 1
    assert fs.read_daily_volume(spark, log).agg(F.sum("lines")).first()[0] == feed.count()
