"""Erasing reviewers on request.

A reviewer's id and the reviews that stand beside it in any staged line are emptied
wherever they occur. Names, titles and texts cannot be told apart by reviewer, as commas in
prose shift their lists, so a line that held anything to erase loses these three columns.
All tables are then built anew, and older versions of them go out of use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.operators.keys import with_mark
from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import changes
from shelfline.plans.core import LIST_SEP
from shelfline.plans.review_texts import CORPUS, build_review_corpus
from shelfline.sources import csv_feed

IDS = ["user_id", "review_id"]
FREE_TEXTS = ["user_name", "review_title", "review_content"]


def reviewer_items(staging: DataFrame) -> DataFrame:
    """(source_row_id, user_id, review_id) for each position of a line's two id lists."""
    lists = [F.transform(tx.split_items(c, LIST_SEP), lambda x: F.nullif(F.trim(x), F.lit(""))).alias(c) for c in IDS]
    zipped = staging.select("source_row_id", *lists)
    each = zipped.select("source_row_id", F.explode(F.arrays_zip(*IDS)).alias("item"))
    return each.select("source_row_id", "item.user_id", "item.review_id")


def _without(ids: str, erased: str) -> Column:
    """An id list with the erased items emptied; all other items stay as they are."""
    items = F.transform(
        F.split(ids, LIST_SEP, -1), lambda x: F.when(F.array_contains(erased, F.trim(x)), F.lit("")).otherwise(x)
    )
    return F.when(F.size(erased) > 0, F.array_join(items, LIST_SEP)).otherwise(F.col(ids))


def erase_from_staging(staging: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Staging without the people in ``reviewers`` (user_id) and without their reviews.

    Lines that hold none of them are not touched, and no line is dropped. Only lines that
    change are shuffled, and those have lost their free texts by then.
    """
    items = reviewer_items(staging)
    users = reviewers.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    reviews = items.join(users, "user_id", "left_semi").select("review_id").where("review_id IS NOT NULL").distinct()
    found = (
        items.join(users, "user_id", "left_semi").select("source_row_id", F.col("user_id").alias("user"))
        .unionByName(
            items.join(reviews, "review_id", "left_semi").select("source_row_id", F.col("review_id").alias("review")),
            allowMissingColumns=True,
        )
        .groupBy("source_row_id")
        .agg(F.collect_set("user").alias("users"), F.collect_set("review").alias("reviews"))
    )
    lines = with_mark(staging, found, "source_row_id", "held")
    changed = lines.where("held").join(found, "source_row_id").withColumns({
        "user_id": _without("user_id", "users"),
        "review_id": _without("review_id", "reviews"),
        **{c: F.lit(None).cast("string") for c in FREE_TEXTS},
    })
    return lines.where("NOT held").select(*staging.columns).unionByName(changed.select(*staging.columns))


def erase_reviewers(wh: Warehouse, reviewers: DataFrame) -> list[str]:
    """Publish all tables and the CSV copy of staging without ``reviewers``.

    Older versions are no longer published, and those that this run wrote are deleted.
    Returns the folders of the others, which it may not delete.
    """
    run_id = new_run_id()
    staged = wh.write(erase_from_staging(wh.table(changes.STAGING), reviewers), changes.STAGING, run_id)
    copy = wh.new_location("staging_csv", run_id)
    csv_feed.write_staging_csv(wh.read_path(staged), copy)
    paths = {**changes.rebuild(wh, staged, run_id), "staging_csv": copy}
    if wh.has(CORPUS):
        paths[CORPUS] = wh.write(build_review_corpus(wh.read_path(staged)), CORPUS, run_id)
    # The files taken are the same as before.
    if files := wh.current(changes.FILES):
        paths[changes.FILES] = files[0]
    wh.publish_all(paths, run_id, {"staging_csv": "csv"})
    return wh.retire_older(list(paths))
