"""The three KPI reports over the core model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.numeric import exact_avg, rounded_ratio
from shelfline.plans import core
from shelfline.plans.marts import reviews_per_product
from shelfline.plans.staging import staging_from_tables

MIN_PRODUCTS = 5
TOP_K = 20


def build_category_coverage(product_top_category: DataFrame) -> DataFrame:
    """Distinct products per top category, by count descending then name."""
    agg = product_top_category.groupBy("top_category").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    return agg.orderBy(F.col("product_count").desc(), F.col("top_category").asc())


def build_discount_vs_rating(
    product_top_category: DataFrame, dim_product: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Exact 2-place mean discount and rating of top categories with enough products.

    Sorted by mean discount, then mean rating, both descending with nulls
    first, then by name.
    """
    joined = product_top_category.join(
        dim_product.select("product_id", "discount_percentage", "rating"), "product_id", "inner"
    )
    agg = joined.groupBy("top_category").agg(
        exact_avg("discount_percentage", 2).alias("avg_discount_pct"),
        exact_avg("rating", 2).alias("avg_rating"),
        F.count(F.lit(1)).alias("product_count"),
    )
    return agg.where(F.col("product_count") >= min_products).orderBy(
        F.col("avg_discount_pct").desc_nulls_first(),
        F.col("avg_rating").desc_nulls_first(),
        F.col("top_category").asc(),
    )


def build_top_products(fact: DataFrame, dim_product: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most-reviewed products with their 2-place text share; ties by id."""
    per = reviews_per_product(fact)
    joined = per.join(dim_product.select("product_id", "product_name"), "product_id", "inner")
    out = joined.select(
        "product_id",
        "product_name",
        F.col("review_count").cast("long"),
        rounded_ratio(F.col("text_count"), F.col("review_count"), 2).alias(
            "has_review_text_ratio"
        ),
    )
    return out.orderBy(F.col("review_count").desc(), F.col("product_id").asc()).limit(k)


# Queries over the landed tables ------------------------------------------------


def kpi_category_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_from_tables(spark, source_dir)
    return build_category_coverage(core.build_product_top_category(staging))


def kpi_discount_vs_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_from_tables(spark, source_dir)
    return build_discount_vs_rating(
        core.build_product_top_category(staging), core.build_dim_product(staging)
    )


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_from_tables(spark, source_dir)
    return build_top_products(core.review_rows(staging), core.build_dim_product(staging))
