"""Single warehouse tables: build, check, publish and read back.

Each function brings one table up to date with the landed feed. The new version is stored
and its declared keys are checked on the stored rows; a table that breaks them raises
:class:`~shelfline.operators.checks.GateFailure` and is not published, so readers keep the
version before. Tables that a foreign key points to are stored on the way and published in
the same step.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.shared_tables import stored
from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import core, marts
from shelfline.plans.jobs import constraints_of, warehouse_for
from shelfline.plans.staging import stage_listing_lines, staging_from_tables
from shelfline.schemas import FEED_COLUMNS
from shelfline.sources import tables

log = logging.getLogger(__name__)


def publish_checked(wh: Warehouse, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store and check the tables in order, each against those before it, and publish all at once."""
    run_id = new_run_id()
    paths: dict[str, str] = {}
    for name, df in frames.items():
        parents = {parent: wh.read_path(path) for parent, path in paths.items()}
        paths[name] = wh.write_checked(df, name, run_id, constraints_of(name, parents))
    wh.publish_all(paths, run_id)
    return {name: wh.read_path(path) for name, path in paths.items()}


def stage_listing_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed line typed and cleaned."""
    wh, run_id = warehouse_for(spark, source_dir), new_run_id()
    path = wh.write(stage_listing_lines(tables.listing_feed(spark, source_dir)), "stage_listing_feed", run_id)
    wh.publish("stage_listing_feed", path, run_id)
    staging = wh.read_path(path)
    log.info("staged %d lines with %d columns", staging.count(), len(FEED_COLUMNS))
    return staging


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product."""
    built = {"dim_product": core.build_dim_product(staging_from_tables(spark, source_dir))}
    return publish_checked(warehouse_for(spark, source_dir), built)["dim_product"]


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per category item and level."""
    built = {"dim_category": core.build_dim_category(staging_from_tables(spark, source_dir))}
    return publish_checked(warehouse_for(spark, source_dir), built)["dim_category"]


def bridge_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category item of every product, with both dimensions."""
    staging = staging_from_tables(spark, source_dir)
    categories = stored(core.build_dim_category(staging), "categories")
    built = {
        "dim_product": core.build_dim_product(staging),
        "dim_category": categories,
        "bridge_product_category": core.build_bridge(staging, categories),
    }
    return publish_checked(warehouse_for(spark, source_dir), built)["bridge_product_category"]


def fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per review of every line, with the product dimension."""
    staging = staging_from_tables(spark, source_dir)
    built = {"dim_product": core.build_dim_product(staging), "fact_review": core.build_fact_review(staging)}
    return publish_checked(warehouse_for(spark, source_dir), built)["fact_review"]


def _reviews(staging: DataFrame) -> DataFrame:
    """What the marts read of each review, unpacked once."""
    return stored(
        core.review_rows(staging).select("product_id", "review_id", "user_id", "review_content_item"), "reviews"
    )


def mart_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its measures and reviews."""
    staging = staging_from_tables(spark, source_dir)
    built = {"mart_product_performance": marts.build_product_mart(core.build_dim_product(staging), _reviews(staging))}
    return publish_checked(warehouse_for(spark, source_dir), built)["mart_product_performance"]


def mart_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top categories by products, built from the product mart that was just stored."""
    products = mart_product_performance(spark, source_dir)
    of_products = core.build_product_top_category(staging_from_tables(spark, source_dir))
    built = {"mart_category_performance": marts.build_category_mart(of_products, products)}
    wh = warehouse_for(spark, source_dir)
    return marts.in_report_order(publish_checked(wh, built)["mart_category_performance"])


def mart_review_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top categories by reviews."""
    staging = staging_from_tables(spark, source_dir)
    of_products = core.build_product_top_category(staging)
    built = {"mart_review_quality": marts.build_review_quality_mart(of_products, _reviews(staging))}
    wh = warehouse_for(spark, source_dir)
    return marts.in_report_order(publish_checked(wh, built)["mart_review_quality"])
