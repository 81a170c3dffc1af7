"""Tables kept current file by file equal a build over all lines; the lines are made up."""

from __future__ import annotations

import os

from edge_feed import edge_feed, edge_rows
from pyspark.sql import functions as F

from shelfline.operators.store import Warehouse
from shelfline.plans import changes, jobs


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def contents(wh):
    return {name: rows(wh.table(name)) for name in changes.TABLES}


def feed_of(spark, places: dict[str, list[int]]):
    """The edge lines, dealt out over files by line number."""
    own = edge_rows()
    for name, lines in places.items():
        for i in lines:
            own[i - 1]["feed_file"] = name
    return edge_feed(spark, own)


def test_tables_follow_files_that_come_and_go(spark, scratch_dir):
    # Files land out of order, and their lines lie between each other's.
    feed = feed_of(spark, {"a": [1, 4, 7], "b": [2, 5, 8], "c": [3, 6, 9]})
    wh, full, rest = (Warehouse(spark, os.path.join(scratch_dir, name)) for name in ("wh", "full", "rest"))
    changes.refresh(spark, feed.where("feed_file = 'b'"), wh)
    # Cleaning a taken file's lines again would stop the job.
    broken = feed.withColumn("product_name", F.expr("if(feed_file = 'b', raise_error('read again'), product_name)"))
    counts = changes.refresh(spark, broken, wh, announced=feed)
    assert jobs.full_refresh(spark, feed, full).ok
    found = contents(wh)
    assert found == contents(full)
    assert dict(counts) == {name: len(table) for name, table in found.items()}
    before = {name: wh.current(name) for name in changes.KEPT}
    assert changes.refresh(spark, feed, wh) == counts
    assert {name: wh.current(name) for name in changes.KEPT} == before

    names = feed.where("feed_file = 'b'").select("feed_file")
    changes.withdraw(wh, names)
    assert jobs.full_refresh(spark, changes.without_withdrawn(wh, feed), rest).ok
    expected = contents(rest)
    assert contents(wh) == expected
    before = wh.current("fact_review")
    changes.withdraw(wh, names)
    changes.refresh(spark, feed, wh)
    assert wh.current("fact_review") == before

    # Another job publishes only some lines: the next refresh starts anew and loses none.
    jobs.quarantine_job(spark, wh.table("stage_listing_feed").where("source_row_id < 3"), wh)
    changes.refresh(spark, feed, wh)
    assert contents(wh) == expected
