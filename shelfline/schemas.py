"""Column names and types of the feed, staging and published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen raw columns of a listing feed line, in feed order.
FEED_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
    "about_product",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
    "img_link",
    "product_link",
]

# Feed columns that stay text in staging (all but the five measures).
TEXT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "about_product",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
    "img_link",
    "product_link",
]

# The five packed review lists, aligned by position; review_id decides which
# reviews exist.
REVIEW_LISTS = ["review_id", "user_id", "user_name", "review_title", "review_content"]

RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_row_id", T.LongType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("source_row_id", T.LongType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("discounted_price", T.DoubleType()),
        T.StructField("actual_price", T.DoubleType()),
        T.StructField("discount_percentage", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("about_product", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("review_title", T.StringType()),
        T.StructField("review_content", T.StringType()),
        T.StructField("img_link", T.StringType()),
        T.StructField("product_link", T.StringType()),
        T.StructField("discount_amount", T.DoubleType()),
    ]
)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()

DIM_PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "discount_amount",
    "rating",
    "rating_count",
    "about_product",
    "img_link",
    "product_link",
]

FACT_REVIEW_COLUMNS = [
    "review_sk",
    "product_id",
    "review_ordinal",
    "review_id",
    "user_id",
    "user_name",
    "review_title",
    "review_content_item",
    "review_content_raw",
]

CORE_TABLES = ["dim_product", "dim_category", "bridge_product_category", "fact_review"]
