"""Reports over feed dates: daily and rolling category discounts, product
price history, and the category mart as of a past landing time.

Rolling windows run over per-day aggregates (one row per category and date),
never over raw lines, so a window partition holds at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.numeric import exact_avg, mean_parts, rounded_mean
from shelfline.operators.keys import best_row_per_key, highest_first_nulls_last
from shelfline.plans import core, marts
from shelfline.plans.staging import stage_listing_lines, staging_from_tables
from shelfline.sources import tables

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def with_feed_date(staging: DataFrame, manifest: DataFrame) -> DataFrame:
    """Staging lines with their file's announced feed_date."""
    return staging.join(manifest.select("feed_file", "feed_date"), "feed_file", "inner")


def category_lines(staging: DataFrame, manifest: DataFrame) -> DataFrame:
    """(feed_date, top_category, product_id, discount_percentage) per listed line."""
    rows = core.with_product(staging).where(
        F.col("category").isNotNull() & (F.col("category") != "")
    )
    top = F.trim(F.split(F.col("category"), r"\|", -1)[0])
    lines = rows.select(
        "feed_file", "product_id", "discount_percentage", top.alias("top_category")
    ).where(F.col("top_category") != "")
    return with_feed_date(lines, manifest)


def build_daily_discounts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("feed_date", "top_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        exact_avg("discount_percentage", 2).alias("avg_discount_pct"),
    )


def build_rolling_discounts(lines: DataFrame, days: int = 7) -> DataFrame:
    parts = mean_parts("discount_percentage")
    daily = lines.groupBy("top_category", "feed_date").agg(
        F.count(F.lit(1)).alias("_lines"), *[part.alias(name) for name, part in parts.items()]
    )
    day = F.unix_date(F.col("feed_date"))
    w = Window.partitionBy("top_category").orderBy(day).rangeBetween(-(days - 1), 0)
    return daily.select(
        "top_category",
        "feed_date",
        F.sum("_lines").over(w).cast("long").alias("window_lines"),
        rounded_mean({name: F.sum(name).over(w) for name in parts}, 2).alias("avg_discount_pct_7d"),
    )


def build_price_history(staging: DataFrame, manifest: DataFrame) -> DataFrame:
    """The product's chosen line per feed date and whether its prices changed."""
    lines = with_feed_date(core.with_product(staging), manifest)
    rank = highest_first_nulls_last("rating_count", "source_row_id")
    daily = best_row_per_key(
        lines, ["product_id", "feed_date"], rank, keep=["discounted_price", "actual_price"]
    )
    w = Window.partitionBy("product_id").orderBy("feed_date")
    prev_d = F.lag("discounted_price").over(w)
    prev_a = F.lag("actual_price").over(w)
    first = F.row_number().over(w) == 1
    changed = F.when(first, F.lit(False)).otherwise(
        ~F.col("discounted_price").eqNullSafe(prev_d) | ~F.col("actual_price").eqNullSafe(prev_a)
    )
    return daily.select(
        "product_id", "feed_date", "discounted_price", "actual_price", changed.alias("price_changed")
    )


def build_price_index(history: DataFrame, product_top_category: DataFrame) -> DataFrame:
    """A chained price index of each top category, 100 on its first date.

    Each date is compared with the category's previous one, by the geometric mean of the
    price changes of products that have a price on both. Products that come and go
    therefore do not move the index. ``history`` is that of :func:`build_price_history`;
    rows without a finite price above 0 are left out.
    """
    price = F.col("discounted_price")
    priced = history.where((price > 0) & (price < float("inf"))).select("product_id", "feed_date", F.ln(price).alias("log"))
    listed = priced.join(product_top_category.select("product_id", "top_category"), "product_id")
    # One row per product and date, so even a product on half of all lines is a short window.
    of_product = Window.partitionBy("top_category", "product_id").orderBy("feed_date")
    listed = listed.select(
        "top_category", "feed_date",
        F.lag("feed_date").over(of_product).alias("since"),
        (F.col("log") - F.lag("log").over(of_product)).alias("change"),
    )
    # A category has few dates, and its changes are added up by the date they count from.
    sums = listed.groupBy("top_category", "feed_date", "since").agg(
        F.count("change").alias("products"), F.sum("change").alias("change")
    )
    dates = Window.partitionBy("top_category").orderBy("feed_date")
    daily = sums.select("top_category", "feed_date").distinct()
    daily = daily.withColumn("since", F.lag("feed_date").over(dates))
    matched = daily.join(sums, ["top_category", "feed_date", "since"], "left")
    steps = F.coalesce(F.col("change") / F.col("products"), F.lit(0.0))
    return matched.select(
        "top_category", "feed_date",
        F.coalesce("products", F.lit(0)).cast("long").alias("matched_products"),
        (F.exp(F.sum(steps).over(dates)) * 100).alias("price_index"),
    )


def build_category_mart_as_of(feed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The category mart computed from the lines landed at or before ``as_of``."""
    staging = stage_listing_lines(feed.where(F.col("landed_at") <= F.lit(as_of)))
    return marts.build_category_mart(
        core.build_product_top_category(staging), marts.product_mart_from_staging(staging)
    )


# Queries over the landed tables ------------------------------------------------


def daily_category_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_daily_discounts(
        category_lines(staging_from_tables(spark, source_dir), tables.feed_manifest(spark, source_dir))
    )


def rolling_category_discount_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_rolling_discounts(
        category_lines(staging_from_tables(spark, source_dir), tables.feed_manifest(spark, source_dir))
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_price_history(
        staging_from_tables(spark, source_dir), tables.feed_manifest(spark, source_dir)
    )


def category_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_from_tables(spark, source_dir)
    history = build_price_history(staging, tables.feed_manifest(spark, source_dir))
    return build_price_index(history, core.build_product_top_category(staging))


def category_mart_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_category_mart_as_of(tables.listing_feed(spark, source_dir))
