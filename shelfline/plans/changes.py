"""Keeping all tables current from newly landed files, and taking files back.

A refresh reads only files that no refresh before it has taken. It adds their lines to
staging and carries the change through: products keep the better of their stored and their
new line, new category items and reviews move the dense keys behind them, review counts are
added up, and only categories with a changed product get new mart rows. The result equals a
rebuild over all lines.

``landed_files`` names the files taken and withdrawn. It is published together with the
tables, so a stopped run leaves no trace and its files are taken by the next one. If another
job has replaced one of the tables since, they no longer belong together, and the refresh
builds all of them from the files anew.

Besides the eight tables two small ones are kept: ``product_lines`` tells which line each
product was taken from and how many reviews it has, and ``review_lines`` how many reviews
each line has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.keys import best_row_per_key, dense_index, highest_first_nulls_last, prefix_offsets
from shelfline.operators.shared_tables import new_folder, stored
from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import core, feed_audit, jobs, marts
from shelfline.plans.staging import stage_listing_lines
from shelfline.schemas import CORE_TABLES, DIM_PRODUCT_COLUMNS
from shelfline.sources import tables

STAGING = "stage_listing_feed"
FILES = "landed_files"
MARTS = ["mart_product_performance", "mart_category_performance", "mart_review_quality"]
TABLES = [STAGING, *CORE_TABLES, *MARTS]
KEPT = [*TABLES, FILES, "product_lines", "review_lines"]

#: Places at which new reviews may come between old ones; beyond, the fact is built anew.
MAX_PLACES = 1_000_000


def best_line() -> Column:
    """The order by which a product's line is chosen."""
    return highest_first_nulls_last("rating_count", "source_row_id")


def taken_files(wh: Warehouse, state: str | None = None) -> DataFrame:
    """The files taken or withdrawn so far, or only those in one ``state``."""
    if not wh.has(FILES):
        return wh.spark.createDataFrame([], "feed_file string")
    files = wh.table(FILES)
    return (files.where(F.col("state") == state) if state else files).select("feed_file").distinct()


def without_withdrawn(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Feed lines without those of withdrawn files."""
    return feed.join(taken_files(wh, "withdrawn"), "feed_file", "left_anti")


def refresh(
    spark: SparkSession, feed: DataFrame, wh: Warehouse, announced: DataFrame | None = None
) -> list[tuple[str, int]]:
    """Take the files that are new and return the row count of each table.

    ``announced`` has a row with ``feed_file`` for every file that may have landed. Without
    it, the names are read from the feed.
    """
    run_id = new_run_id()
    base = wh.published_together(KEPT)
    known = (feed if announced is None else announced).select("feed_file").distinct()
    new_files = known.join(taken_files(wh, None if base else "withdrawn"), "feed_file", "left_anti")
    new_files = stored(new_files, "new-files")
    first, last = new_files.agg(F.min("feed_file"), F.max("feed_file")).first()
    if base and first is None:
        return jobs.table_counts(wh, {name: base[name] for name in TABLES})

    # The range reaches the Parquet scan, which skips whole row groups of older files.
    lines = feed.where(F.col("feed_file").between(first, last)).join(new_files, "feed_file", "left_semi")
    added = wh.write(stage_listing_lines(lines), STAGING, run_id)
    files = wh.write(new_files.withColumn("state", F.lit("taken")), FILES, run_id)
    if base:
        paths = _advance(wh, base, added, run_id)
        paths[FILES] = f"{base[FILES]},{files}"
    else:
        old_files = wh.current(FILES)
        paths = rebuild(wh, added, run_id)
        # Files taken before are taken again here, but withdrawn ones stay withdrawn.
        paths[FILES] = f"{old_files[0]},{files}" if old_files else files
    wh.publish_all(paths, run_id)
    return jobs.table_counts(wh, {name: paths[name] for name in TABLES})


def rebuild(wh: Warehouse, staging_path: str, run_id: str) -> dict[str, str]:
    """Store all tables that follow from staging; they are not published yet."""
    staging = wh.read_path(staging_path)
    paths = {STAGING: staging_path, **jobs.write_core(wh, staging, run_id)}
    paths |= jobs.write_marts(wh, {name: paths[name] for name in CORE_TABLES}, run_id)
    reviews = marts.reviews_per_product(wh.read_path(paths["fact_review"]))
    paths["product_lines"] = wh.write(_with_reviews(core.best_lines(staging), reviews), "product_lines", run_id)
    paths["review_lines"] = wh.write(core.reviews_per_line(staging), "review_lines", run_id)
    return paths


def _with_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products with their number of reviews and of reviews with text."""
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("review_count", "text_count")]
    return products.join(reviews, "product_id", "left").select(*products.columns, *counts)


def _advance(wh: Warehouse, base: dict[str, str], added_path: str, run_id: str) -> dict[str, str]:
    """Carry newly staged lines through all tables; returns the new folders."""
    old = {name: wh.read_path(path) for name, path in base.items()}
    added = wh.read_path(added_path)
    paths = {STAGING: f"{base[STAGING]},{added_path}"}
    paths |= _advance_categories(wh, base, old, added, run_id)
    facts, new_reviews = _advance_reviews(wh, base, old, added, run_id)
    paths |= facts

    chosen = [*DIM_PRODUCT_COLUMNS, "source_row_id"]
    fresh = best_row_per_key(core.with_product(added), ["product_id"], best_line(), chosen)
    known = old["dim_product"].join(old["product_lines"].select("product_id", "source_row_id"), "product_id")
    best = stored(best_row_per_key(known.unionByName(fresh), ["product_id"], best_line(), chosen), "best-lines")
    reviews = (
        old["product_lines"].select("product_id", "review_count", "text_count")
        .unionByName(marts.reviews_per_product(new_reviews))
        .groupBy("product_id").agg(F.sum("review_count").alias("review_count"), F.sum("text_count").alias("text_count"))
    )
    counted = _with_reviews(best.select("product_id", "source_row_id"), reviews)
    paths["dim_product"] = wh.write(best.select(*DIM_PRODUCT_COLUMNS), "dim_product", run_id)
    paths["product_lines"] = wh.write(counted, "product_lines", run_id)

    now = {name: wh.read_path(paths[name]) for name in [*CORE_TABLES, "product_lines"]}
    product_mart = marts.product_mart(now["dim_product"], now["product_lines"].drop("source_row_id"))
    paths[MARTS[0]] = wh.write(product_mart, MARTS[0], run_id)

    in_category = jobs.top_categories_from_core(now)
    products = core.with_product(added).select("product_id").distinct()
    changed = stored(in_category.join(products, "product_id", "left_semi").select("top_category").distinct(), "changed")
    of_changed = in_category.join(changed, "top_category", "left_semi")
    facts = now["fact_review"].join(of_changed.select("product_id").distinct(), "product_id", "left_semi")
    news = {
        MARTS[1]: marts.build_category_mart(of_changed, wh.read_path(paths[MARTS[0]])),
        MARTS[2]: marts.build_review_quality_mart(of_changed, facts),
    }
    for name, rows in news.items():
        same = old[name].join(changed, "top_category", "left_anti")
        paths[name] = wh.write(marts.in_report_order(same.unionByName(rows)), name, run_id)
    return paths


def _advance_categories(wh, base, old, added: DataFrame, run_id: str) -> dict[str, str]:
    """The category dimension and the bridge; ids move only if there are new items."""
    item = ["category_level", "category_name"]
    categories, bridge = old["dim_category"], old["bridge_product_category"]
    new_items = stored(core.path_items(added).distinct().join(categories, item, "left_anti"), "new-items")
    if new_items.isEmpty():
        pairs = core.build_bridge(added, categories).join(bridge, ["product_id", "category_id"], "left_anti")
        more = wh.write(pairs, "bridge_product_category", run_id)
        return {
            "dim_category": base["dim_category"],
            "bridge_product_category": f"{base['bridge_product_category']},{more}",
        }
    items = categories.withColumnRenamed("category_id", "old_id").unionByName(new_items, allowMissingColumns=True)
    numbered = stored(dense_index(items, item, "category_id"), "numbered-items")
    dimension = numbered.select(F.col("category_id").cast("long"), "category_name", "category_level")
    moved = bridge.withColumnRenamed("category_id", "old_id").join(numbered, "old_id").select("product_id", "category_id")
    pairs = moved.unionByName(core.build_bridge(added, dimension)).distinct()
    return {
        "dim_category": wh.write(dimension, "dim_category", run_id),
        "bridge_product_category": wh.write(pairs, "bridge_product_category", run_id),
    }


def _advance_reviews(wh, base, old, added: DataFrame, run_id: str) -> tuple[dict[str, str], DataFrame]:
    """The review fact and the reviews per line, and the new reviews by themselves.

    New reviews take the keys of their place in feed order. Usually that is behind all
    others. Where late files come between, only folders with reviews behind them are rewritten.
    """
    per_line = wh.write(core.reviews_per_line(added), "review_lines", run_id)
    new = wh.read_path(per_line)
    paths = {"review_lines": f"{base['review_lines']},{per_line}", "fact_review": base["fact_review"]}
    first = new.agg(F.min("source_row_id")).first()[0]
    if first is None:
        return paths, old["fact_review"].limit(0)

    lines = old["review_lines"]
    before = lines.where(F.col("source_row_id") < first).agg(F.coalesce(F.sum("reviews"), F.lit(0))).first()[0]
    behind = lines.where(F.col("source_row_id") > first).select("source_row_id", "reviews").unionByName(new)
    starts = prefix_offsets(behind, "source_row_id", "reviews", "start")
    starts = starts.withColumn("start", F.col("start") + before).join(new, "source_row_id")
    starts = stored(starts, "new-starts")
    own = wh.write(core.build_fact_review(added, starts.select("source_row_id", "start")), "fact_review", run_id)

    # ``place`` is the number of old reviews before a new line.
    earlier = prefix_offsets(new, "source_row_id", "reviews", "new_before")
    places = (
        starts.join(earlier, "source_row_id")
        .groupBy((F.col("start") - F.col("new_before")).alias("place")).agg(F.sum("reviews").alias("reviews"))
        .where(F.col("place") < old["fact_review"].count())
        .orderBy("place").limit(MAX_PLACES + 1).toPandas()
    )
    if len(places) > MAX_PLACES:
        staging = wh.read_path(base[STAGING]).unionByName(added)
        paths["fact_review"] = wh.write(core.build_fact_review(staging), "fact_review", run_id)
    elif len(places):
        behind = wh.with_folder(base["fact_review"]).where(F.col("review_sk") > int(places["place"][0]))
        same, moving = wh.split_folders(base["fact_review"], behind)
        key = _moved("review_sk", places["place"].to_numpy(), places["reviews"].to_numpy())
        moved = wh.write(wh.read_path(moving).withColumn("review_sk", key), "fact_review", run_id)
        paths["fact_review"] = ",".join(filter(None, [same, moved, own]))
    else:
        paths["fact_review"] = f"{base['fact_review']},{own}"
    return paths, wh.read_path(own)


def _moved(key: str, places: np.ndarray, added: np.ndarray) -> Column:
    """Dense keys after ``added`` rows came in behind each of the (sorted) ``places``."""
    shift = np.append(0, np.cumsum(added)).astype(np.int64)

    @F.arrow_udf("long")
    def move(keys: pa.Array) -> pa.Array:
        old = keys.to_numpy(zero_copy_only=False)
        return pa.array(old + shift[np.searchsorted(places, old)])

    return move(key)


def withdraw(wh: Warehouse, files: DataFrame) -> None:
    """Take back all lines of ``files`` (feed_file), as if these files had never landed.

    Their names are kept, so no later refresh takes them again. Only staging folders that
    hold such lines are rewritten. Files that are not in staging change nothing.
    """
    run_id = new_run_id()
    path = wh.current(STAGING)[0]
    named = wh.with_folder(path).select("feed_file", "folder")
    gone = stored(named.join(files.select("feed_file"), "feed_file", "left_semi").distinct(), "withdrawn-files")
    if gone.isEmpty():
        return
    same, hit = wh.split_folders(path, gone)
    rest = wh.write(wh.read_path(hit).join(gone, "feed_file", "left_anti"), STAGING, run_id)
    paths = rebuild(wh, ",".join(filter(None, [same, rest])), run_id)
    withdrawn = gone.select("feed_file").union(taken_files(wh, "withdrawn")).distinct()
    taken = wh.read_path(paths[STAGING]).select("feed_file").distinct()
    states = taken.withColumn("state", F.lit("taken")).union(withdrawn.withColumn("state", F.lit("withdrawn")))
    paths[FILES] = wh.write(states, FILES, run_id)
    wh.publish_all(paths, run_id)


# Queries over the landed tables ------------------------------------------------


def withdraw_resent_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole feed, take back re-sent files, and return the review-quality mart."""
    feed = tables.listing_feed(spark, source_dir)
    wh = Warehouse(spark, new_folder(spark, "without-resent-files"))
    refresh(spark, feed, wh, tables.feed_manifest(spark, source_dir))
    withdraw(wh, feed_audit.build_resent_files(feed))
    return marts.in_report_order(wh.table("mart_review_quality"))
