"""Versions of each product's listing, with the dates they held.

The best line of every product and feed date is kept in ``product_days``. A file adds its own
lines there, whatever date it is for, and only products that it lists get new versions. Since
the best line of a date does not depend on the order in which lines come, late files correct
the history to what it would have been had they landed in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.keys import best_row_per_key, highest_first_nulls_last
from shelfline.operators.shared_tables import stored
from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import core
from shelfline.plans.jobs import warehouse_for
from shelfline.plans.staging import stage_listing_lines
from shelfline.plans.timeline import with_feed_date
from shelfline.sources import tables

HISTORY, DAYS, FILES = "dim_product_history", "product_days", "history_files"

#: A new version begins when one of these changes.
TRACKED = ["product_name", "category", "about_product", "discounted_price", "actual_price"]


def best_of_day(lines: DataFrame) -> DataFrame:
    """One line per product and feed date: the one with the highest rating count."""
    rank = highest_first_nulls_last("rating_count", "source_row_id")
    return best_row_per_key(lines, ["product_id", "feed_date"], rank, keep=["rating_count", "source_row_id", *TRACKED])


def build_versions(days: DataFrame) -> DataFrame:
    """Runs of equal listings from one line per product and date.

    A version holds until the next one begins, also on dates without a listing.
    """
    dates = Window.partitionBy("product_id").orderBy("feed_date")
    listing = F.struct(*TRACKED)
    numbered = days.select(
        "product_id", "feed_date", *TRACKED,
        F.row_number().over(dates).alias("nth"),
        F.count(F.lit(1)).over(Window.partitionBy("product_id")).alias("all"),
        listing.eqNullSafe(F.lag(listing).over(dates)).alias("same"),
    )
    begun = numbered.where("NOT same")
    until = F.coalesce(F.lead("nth").over(dates), F.col("all") + 1)
    return begun.select(
        "product_id", F.col("feed_date").alias("valid_from"), F.lead("feed_date").over(dates).alias("valid_to"),
        *TRACKED, (until - F.col("nth")).cast("long").alias("listed_dates"),
    )


def take_files(wh: Warehouse, feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Bring the stored history up to date with files not taken before, and return it.

    Files that ``manifest`` does not name have no date yet; they are taken once it does.
    """
    run_id = new_run_id()
    base = wh.published_together([HISTORY, DAYS, FILES])
    landed = feed.select("feed_file").distinct().join(manifest.select("feed_file"), "feed_file", "left_semi")
    if base:
        landed = landed.join(wh.read_path(base[FILES]), "feed_file", "left_anti")
    new_files = stored(landed, "new-files")
    first, last = new_files.agg(F.min("feed_file"), F.max("feed_file")).first()
    if base and first is None:
        return wh.read_path(base[HISTORY])

    # The range reaches the Parquet scan, which skips whole row groups of older files.
    lines = feed.where(F.col("feed_file").between(first, last)).join(new_files, "feed_file", "left_semi")
    dated = with_feed_date(core.with_product(stage_listing_lines(lines)), manifest)
    paths = {DAYS: wh.write(best_of_day(dated), DAYS, run_id), FILES: wh.write(new_files, FILES, run_id)}
    if base:
        listed = wh.read_path(paths[DAYS]).select("product_id").distinct()
        paths = {name: f"{base[name]},{path}" for name, path in paths.items()}
        days = wh.read_path(paths[DAYS]).join(listed, "product_id", "left_semi")
        untouched = wh.read_path(base[HISTORY]).join(listed, "product_id", "left_anti")
        history = untouched.unionByName(build_versions(best_of_day(days)))
    else:
        history = build_versions(wh.read_path(paths[DAYS]))
    paths[HISTORY] = wh.write(history, HISTORY, run_id)
    wh.publish_all(paths, run_id)
    return wh.read_path(paths[HISTORY])


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every product's listing, after taking the files that are new."""
    feed, manifest = tables.listing_feed(spark, source_dir), tables.feed_manifest(spark, source_dir)
    return take_files(warehouse_for(spark, source_dir), feed, manifest)
