"""Marts: product performance, category performance and review quality.

Review facts are reduced per product before they meet any dimension, so the
joins see one row per product (or per distinct product/review pair) rather
than one per review row, and a hot product never fans out through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numeric import exact_avg, rounded_ratio
from shelfline.functions.text import is_blank
from shelfline.plans import core

PRODUCT_MART_COLUMNS = [
    "product_id",
    "product_name",
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "discount_amount",
    "rating",
    "rating_count",
    "review_count",
    "review_text_coverage_ratio",
]


def has_text(col: str = "review_content_item"):
    """A review carries text: not null and not empty after space-trimming."""
    return ~is_blank(col)


def reviews_per_product(fact: DataFrame) -> DataFrame:
    """(product_id, review_count, text_count) over fact rows, partially aggregated."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(has_text()).alias("text_count"),
    )


def build_product_mart(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Every product with its review count and text coverage (4 places; 0 without reviews)."""
    return product_mart(dim_product, reviews_per_product(fact))


def product_mart(dim_product: DataFrame, reviews: DataFrame) -> DataFrame:
    """The product mart from the counts that :func:`reviews_per_product` gives."""
    joined = dim_product.join(reviews, "product_id", "left")
    n = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    ratio = F.coalesce(rounded_ratio(F.col("text_count"), n, 4), F.lit(0.0))
    return joined.select(
        *PRODUCT_MART_COLUMNS[:8],
        n.alias("review_count"),
        ratio.alias("review_text_coverage_ratio"),
    )


def build_category_mart(product_top_category: DataFrame, product_mart: DataFrame) -> DataFrame:
    """Per top category: products, exact 2-place means of discount and rating,
    summed reviews and the 4-place mean of the products' rounded coverage.

    The product mart carries the dimension's measures, so one join suffices.
    """
    joined = product_top_category.join(product_mart, "product_id", "inner")
    agg = joined.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("product_count"),
        exact_avg("discount_percentage", 2).alias("avg_discount_pct"),
        exact_avg("rating", 2).alias("avg_rating"),
        F.sum(F.coalesce(F.col("review_count"), F.lit(0))).cast("long").alias("total_review_count"),
        exact_avg("review_text_coverage_ratio", 4).alias("avg_review_text_coverage_ratio"),
    )
    return in_report_order(agg)


def build_review_quality_mart(product_top_category: DataFrame, fact: DataFrame) -> DataFrame:
    """Per top category: review rows, distinct review ids and users, text coverage.

    Coverage is over the category's review rows, and null for a category
    without reviews. Each distinct count runs on (product, value) pairs that
    are de-duplicated before the join, which removes repeated lines early.
    """
    f = fact.select("product_id", "review_id", "user_id", "review_content_item")
    per = reviews_per_product(f)
    ptc = product_top_category.select("product_id", "top_category")
    rows = (
        ptc.join(per, "product_id", "left")
        .groupBy("top_category")
        .agg(
            F.sum(F.coalesce(F.col("review_count"), F.lit(0))).cast("long").alias("review_count"),
            F.sum(F.coalesce(F.col("text_count"), F.lit(0))).cast("long").alias("text_count"),
        )
    )

    def distinct_per_top(col: str, name: str) -> DataFrame:
        pairs = f.select("product_id", col).where(F.col(col).isNotNull()).distinct()
        return (
            ptc.join(pairs, "product_id", "inner")
            .groupBy("top_category")
            .agg(F.count_distinct(col).alias(name))
        )

    out = rows.join(
        distinct_per_top("review_id", "distinct_review_id_count"), "top_category", "left"
    ).join(distinct_per_top("user_id", "distinct_user_count"), "top_category", "left")
    report = out.select(
        "top_category",
        "review_count",
        F.coalesce("distinct_review_id_count", F.lit(0)).cast("long").alias("distinct_review_id_count"),
        F.coalesce("distinct_user_count", F.lit(0)).cast("long").alias("distinct_user_count"),
        rounded_ratio(F.col("text_count"), F.col("review_count"), 4).alias(
            "review_text_coverage_ratio"
        ),
    )
    return in_report_order(report)


def in_report_order(mart: DataFrame) -> DataFrame:
    """A category mart from the largest category to the smallest, then by name."""
    size = "product_count" if "product_count" in mart.columns else "review_count"
    return mart.orderBy(F.col(size).desc(), F.col("top_category").asc())


def product_mart_from_staging(staging: DataFrame) -> DataFrame:
    return build_product_mart(core.build_dim_product(staging), core.review_rows(staging))
