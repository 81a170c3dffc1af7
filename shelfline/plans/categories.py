"""Category analytics: hierarchy links, roll-ups, distributions and rankings.

Every report starts from per-product rows (one per product and category),
so a category holding most products is still aggregated map-side first, and
per-category rankings use a row-number limit that Spark applies before the
shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.functions.numeric import exact_avg
from shelfline.plans import core, marts
from shelfline.plans.staging import staging_from_tables


def _trimmed_path(col: str = "category"):
    """Path items split on every pipe and space-trimmed (empty items kept)."""
    return F.transform(tx.split_items(col, core.PATH_SEP), lambda x: F.trim(x))


def top_sub_pairs(staging: DataFrame) -> DataFrame:
    """Distinct (product_id, top_category, sub_category) with both levels non-empty."""
    rows = core.with_product(staging).select("product_id", _trimmed_path().alias("_items"))
    pairs = rows.select(
        "product_id",
        F.try_element_at("_items", F.lit(1)).alias("top_category"),
        F.try_element_at("_items", F.lit(2)).alias("sub_category"),
    )
    return pairs.where(
        (F.col("top_category") != "") & (F.col("sub_category") != "")
    ).distinct()


def build_category_rollup(staging: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Product counts and 2-place mean ratings by (top, sub), by top, and overall."""
    rated = dim_product.select("product_id", "rating")
    tops = core.build_product_top_category(staging)
    pairs = top_sub_pairs(staging)

    def summary(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.join(rated, "product_id", "left").groupBy(*keys).agg(
            F.count_distinct("product_id").alias("product_count"),
            exact_avg("rating", 2).alias("avg_rating"),
        )

    none = F.lit(None).cast("string")
    level0 = summary(pairs, ["top_category", "sub_category"]).select(
        F.lit(0).alias("grouping_level"), "top_category", "sub_category", "product_count", "avg_rating"
    )
    level1 = summary(tops, ["top_category"]).select(
        F.lit(1).alias("grouping_level"), "top_category", none.alias("sub_category"),
        "product_count", "avg_rating",
    )
    level2 = summary(tops.select("product_id").distinct(), []).select(
        F.lit(2).alias("grouping_level"), none.alias("top_category"), none.alias("sub_category"),
        "product_count", "avg_rating",
    )
    return level0.unionByName(level1).unionByName(level2).orderBy(
        "grouping_level", "top_category", "sub_category"
    )


def normal_name(name: str) -> Column:
    """A category name in lower case and without white space; variants of a name share it."""
    return F.lower(tx.remove_ws(name))


def build_name_variants(category_items: DataFrame) -> DataFrame:
    """Names at one level that differ only in case or white space."""
    items = category_items.select("category_level", "category_name").distinct()
    grouped = items.groupBy("category_level", normal_name("category_name").alias("normal_form")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("category_name")).alias("names"),
    )
    return grouped.where(F.col("variants") >= 2)


def products_with_measures(staging: DataFrame) -> DataFrame:
    """(product_id, top_category, rating, discount_percentage), each product once per top."""
    dp = core.build_dim_product(staging).select("product_id", "rating", "discount_percentage")
    return core.build_product_top_category(staging).join(dp, "product_id", "inner")


def build_rating_histogram(per_product: DataFrame) -> DataFrame:
    r = F.col("rating")
    bucket = F.when(r.isNull(), F.lit(None)).when((r >= 0) & (r <= 5), F.floor(r)).otherwise(-1)
    return per_product.groupBy("top_category", bucket.cast("int").alias("rating_bucket")).agg(
        F.count(F.lit(1)).alias("products")
    )


def build_discount_bands(per_product: DataFrame) -> DataFrame:
    p = F.col("discount_percentage")
    band = F.when(p.isNull(), F.lit(None)).when(p >= 100, 100).otherwise(F.floor(p / 10) * 10)
    return per_product.groupBy("top_category", band.cast("int").alias("discount_band")).agg(
        F.count(F.lit(1)).alias("products"),
        exact_avg("rating", 2).alias("avg_rating"),
    )


def build_discount_rating_correlation(per_product: DataFrame) -> DataFrame:
    both = per_product.where(
        F.col("discount_percentage").isNotNull() & F.col("rating").isNotNull()
    )
    agg = per_product.select("top_category").distinct().join(
        both.groupBy("top_category").agg(
            F.count(F.lit(1)).alias("n"),
            # Pearson's r as covariance over the product of deviations; a flat
            # column gives a zero denominator, which yields null, not an error.
            F.try_divide(
                F.covar_pop("discount_percentage", "rating"),
                F.stddev_pop("discount_percentage") * F.stddev_pop("rating"),
            ).alias("_r"),
            (F.min("discount_percentage") == F.max("discount_percentage")).alias("_flat_d"),
            (F.min("rating") == F.max("rating")).alias("_flat_r"),
        ),
        "top_category",
        "left",
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    usable = (n >= 3) & ~F.col("_flat_d") & ~F.col("_flat_r") & ~F.isnan("_r")
    return agg.select("top_category", n.alias("n"), F.when(usable, F.col("_r")).alias("correlation"))


def build_discount_consistency(dim_product: DataFrame, tolerance: float = 1.0) -> DataFrame:
    d, a, p = F.col("discounted_price"), F.col("actual_price"), F.col("discount_percentage")
    considered = dim_product.where(d.isNotNull() & a.isNotNull() & p.isNotNull() & (a > 0))
    implied = F.lit(100.0) * (F.lit(1.0) - F.try_divide(d, a))
    out = considered.select("product_id", "discount_percentage", implied.alias("implied_pct"))
    out = out.withColumn("gap", F.col("implied_pct") - F.col("discount_percentage"))
    return out.where(F.abs(F.col("gap")) > tolerance)


def build_category_edges(staging: DataFrame) -> DataFrame:
    """Parent-to-child links between adjacent non-empty path levels."""
    rows = staging.where(F.col("category").isNotNull() & (F.col("category") != "")).select(
        F.when(F.col("product_id") != "", F.col("product_id")).alias("product_id"),
        _trimmed_path().alias("_items"),
    )
    steps = rows.where(F.size("_items") >= 2).select(
        "product_id", "_items", F.explode(F.sequence(F.lit(1), F.size("_items") - 1)).alias("_i")
    )
    links = steps.select(
        "product_id",
        F.col("_i").cast("int").alias("parent_level"),
        F.try_element_at("_items", F.col("_i")).alias("parent_name"),
        F.try_element_at("_items", F.col("_i") + 1).alias("child_name"),
    ).where((F.col("parent_name") != "") & (F.col("child_name") != ""))
    return links.groupBy("parent_level", "parent_name", "child_name").agg(
        F.count_distinct("product_id").alias("products")
    )


def build_level_coverage(
    dim_category: DataFrame, bridge: DataFrame, review_rows: DataFrame
) -> DataFrame:
    per = marts.reviews_per_product(review_rows).select("product_id", "review_count")
    linked = bridge.join(per, "product_id", "left").groupBy("category_id").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sum(F.coalesce("review_count", F.lit(0))).alias("review_count"),
    )
    out = dim_category.join(linked, "category_id", "left")
    return out.select(
        "category_id",
        "category_level",
        "category_name",
        F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
    )


def build_top_products_per_category(
    product_top_category: DataFrame, product_mart: DataFrame, k: int = 5
) -> DataFrame:
    joined = product_top_category.join(
        product_mart.select("product_id", "review_count"), "product_id", "inner"
    )
    w = Window.partitionBy("top_category").orderBy(
        F.col("review_count").desc(), F.col("product_id").asc()
    )
    ranked = joined.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "top_category", "rank", "product_id", "review_count"
    )


def build_relisting_summary(staging: DataFrame) -> DataFrame:
    return core.with_product(staging).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("feed_file").alias("files"),
        F.count_distinct("product_name").alias("distinct_names"),
        F.count_distinct("category").alias("distinct_paths"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min("discounted_price").alias("min_discounted_price"),
        F.max("discounted_price").alias("max_discounted_price"),
    )


# Queries over the landed tables ------------------------------------------------


def category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    return build_category_rollup(st, core.build_dim_product(st))


def category_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_name_variants(core.path_items(staging_from_tables(spark, source_dir)))


def rating_histogram_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_rating_histogram(products_with_measures(staging_from_tables(spark, source_dir)))


def discount_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_discount_bands(products_with_measures(staging_from_tables(spark, source_dir)))


def discount_rating_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_discount_rating_correlation(
        products_with_measures(staging_from_tables(spark, source_dir))
    )


def discount_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_discount_consistency(core.build_dim_product(staging_from_tables(spark, source_dir)))


def category_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_category_edges(staging_from_tables(spark, source_dir))


def category_level_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    dc = core.build_dim_category(st)
    return build_level_coverage(dc, core.build_bridge(st, dc), core.review_rows(st))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    return build_top_products_per_category(
        core.build_product_top_category(st), marts.product_mart_from_staging(st)
    )


def product_relisting_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_relisting_summary(staging_from_tables(spark, source_dir))
