"""Merging categories whose names differ only in letter case or white space.

Such variants split one category over several rows of every category table. The spelling that
most staged lines use replaces the others in staging, and all tables are built anew from there.
Files taken later can bring variants back, so the merge belongs behind each refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.operators.shared_tables import new_folder, stored
from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import changes, core
from shelfline.plans.categories import normal_name
from shelfline.plans.marts import in_report_order
from shelfline.plans.staging import staging_from_tables


def replaced_names(staging: DataFrame) -> DataFrame:
    """(category_level, category_name, name) for each name that gives way to a more frequent variant."""
    used = core.path_items(staging).groupBy("category_level", "category_name").agg(F.count(F.lit(1)).alias("lines"))
    used = stored(used.withColumn("normal", normal_name("category_name")), "category-names")
    best = used.groupBy("category_level", "normal").agg(
        F.min_by("category_name", F.struct(-F.col("lines"), F.col("category_name"))).alias("name")
    )
    return used.join(best, ["category_level", "normal"]).where("category_name != name").select("category_level", "category_name", "name")


def merge_names(staging: DataFrame) -> DataFrame:
    """Staging with one spelling per category; blank path items and all positions stay.

    Names are looked up once for each distinct path, not for each line.
    """
    paths = staging.select("category").where(~tx.is_null_or_empty("category")).distinct()
    items = paths.select("category", F.posexplode(tx.split_items("category", core.PATH_SEP)).alias("at", "item"))
    items = items.select("category", "at", "item", (F.col("at") + 1).alias("category_level"), tx.strip_spaces("item").alias("category_name"))
    named = items.join(replaced_names(staging), ["category_level", "category_name"], "left")
    kept = F.coalesce("name", F.nullif("category_name", F.lit("")), "item")
    in_order = F.array_sort(F.collect_list(F.struct("at", kept.alias("item"))))
    merged = named.groupBy("category").agg(in_order.alias("items"))
    merged = merged.select("category", F.array_join("items.item", core.PATH_SEP).alias("merged")).where("merged != category")
    merged = stored(merged, "merged-paths")  # its size is known then, and lines need no shuffle if it is small
    columns = [F.coalesce("merged", "category").alias(c) if c == "category" else F.col(c) for c in staging.columns]
    return staging.join(merged, "category", "left").select(*columns)


def merge_variants(wh: Warehouse) -> None:
    """Rewrite staging with one spelling per category and every table that follows from it."""
    run_id = new_run_id()
    staged = wh.write(merge_names(wh.table(changes.STAGING)), changes.STAGING, run_id)
    paths = changes.rebuild(wh, staged, run_id)
    # The files taken are the same as before.
    if files := wh.current(changes.FILES):
        paths[changes.FILES] = files[0]
    wh.publish_all(paths, run_id)


def merge_category_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the whole feed, merge its category variants, and return the category mart."""
    wh, run_id = Warehouse(spark, new_folder(spark, "merged-categories")), new_run_id()
    wh.publish(changes.STAGING, wh.write(staging_from_tables(spark, source_dir), changes.STAGING, run_id), run_id)
    merge_variants(wh)
    return in_report_order(wh.table("mart_category_performance"))
