"""Product versions from made-up files that land in any order."""

from __future__ import annotations

import datetime as dt
import os
import random

from test_review_texts import feed_of

from shelfline.operators.store import Warehouse
from shelfline.plans.product_history import take_files


def day(n: int) -> dt.date:
    return dt.date(2026, 1, n)


def versions(lines, dates):
    """The history in plain Python: the best line of each day, then runs of equal ones."""
    best = {}
    for at, line in enumerate(lines, 1):
        if line["product_id"] and line["feed_file"] in dates:
            rank = (int(line["rating_count"] or -1), -at)
            days = best.setdefault(line["product_id"], {})
            key = dates[line["feed_file"]]
            days[key] = max(days.get(key, ((-2, 0), None)), (rank, (line["product_name"], line["actual_price"])), key=lambda x: x[0])
    found = []
    for product, days in best.items():
        runs = []
        for date in sorted(days):
            listing = days[date][1]
            if runs and runs[-1][1] == listing:
                runs[-1][2] += 1
            else:
                runs.append([date, listing, 1])
        ends = [r[0] for r in runs[1:]] + [None]
        found += [(product, start, end, name, price and float(price), n) for (start, (name, price), n), end in zip(runs, ends)]
    return sorted(found, key=str)


def rows(history):
    kept = history.select("product_id", "valid_from", "valid_to", "product_name", "actual_price", "listed_dates")
    return sorted(map(tuple, kept.collect()), key=str)


def test_late_files_correct_the_history(spark, scratch_dir):
    rnd = random.Random(2)
    dates = {f"f{n}": day(n) for n in range(1, 7)} | {"f2-again": day(2)}
    lines = [
        {"product_id": rnd.choice(["p", "q", "r", None]), "product_name": rnd.choice(["old", "new", None]),
         "actual_price": rnd.choice(["1", "2"]), "rating_count": rnd.choice([None, "3", "4"]), "feed_file": rnd.choice([*dates, "unknown"])}
        for _ in range(60)
    ]
    feed = feed_of(spark, lines).cache()
    manifest = spark.createDataFrame(list(dates.items()), "feed_file string, feed_date date")
    expected = versions(lines, dates)
    assert rows(take_files(Warehouse(spark, os.path.join(scratch_dir, "all")), feed, manifest)) == expected

    wh = Warehouse(spark, os.path.join(scratch_dir, "each"))
    for landed in (["f5", "unknown"], ["f1", "f3"], ["f2-again"], ["f2", "f4", "f6"]):
        last = take_files(wh, feed.where(feed.feed_file.isin(landed)), manifest)
    assert rows(last) == expected
    before = wh.current("dim_product_history")
    take_files(wh, feed, manifest)
    assert wh.current("dim_product_history") == before


def test_no_lines_give_an_empty_history(spark, scratch_dir):
    manifest = spark.createDataFrame([], "feed_file string, feed_date date")
    assert take_files(Warehouse(spark, os.path.join(scratch_dir, "none")), feed_of(spark, [{}]), manifest).count() == 0
