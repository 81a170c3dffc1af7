"""Review and reviewer analytics over the review fact.

Reviewer-level results are plain partial aggregations; reports that need a
reviewer's categories first reduce the fact to distinct (reviewer, product)
pairs, so a reviewer who wrote millions of rows costs one row per product.
Approximate reports use Spark's sketches (HyperLogLog and the Greenwald-
Khanna quantile summary), which merge map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.plans import core
from shelfline.plans.categories import products_with_measures
from shelfline.plans.marts import has_text
from shelfline.plans.staging import staging_from_tables

# The logarithm of a sketch's size. With 2^16 places a merged estimate has a standard
# deviation of 1.04 / 256 = 0.4%, so an error of 2% is five standard deviations away.
SKETCH_SIZE = 16
# Rank accuracy of the quantile summary: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10000


def build_distinct_reviews(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("product_id").alias("products"),
        F.min("review_sk").alias("first_review_sk"),
        F.min_by("user_id", "review_sk").alias("user_id"),
    )


def build_reviewer_activity(fact: DataFrame, product_top_category: DataFrame) -> DataFrame:
    users = fact.where(F.col("user_id").isNotNull())
    per_user = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("review_id").alias("distinct_reviews"),
        F.count_distinct("product_id").alias("products"),
    )
    reviewed = users.select("user_id", "product_id").distinct()
    tops = reviewed.join(product_top_category, "product_id", "inner").groupBy("user_id").agg(
        F.count_distinct("top_category").alias("top_categories")
    )
    out = per_user.join(tops, "user_id", "left")
    return out.select(
        "user_id", "review_rows", "distinct_reviews", "products",
        F.coalesce("top_categories", F.lit(0)).cast("long").alias("top_categories"),
    )


def build_name_conflicts(fact: DataFrame) -> DataFrame:
    names = fact.where(F.col("user_id").isNotNull() & F.col("user_name").isNotNull()).select(
        "user_id", "user_name"
    ).distinct()
    grouped = names.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("user_name")).alias("names"),
    )
    return grouped.where(F.col("name_count") >= 2)


def build_text_metrics(fact: DataFrame) -> DataFrame:
    item, raw = F.col("review_content_item"), F.col("review_content_raw")
    return fact.select(
        "review_sk",
        F.coalesce(F.char_length(item), F.lit(0)).cast("int").alias("chars"),
        tx.word_count(item).alias("words"),
        has_text().alias("has_text"),
        F.coalesce(F.char_length(raw), F.lit(0)).cast("int").alias("raw_chars"),
    )


def build_title_terms(fact: DataFrame, product_top_category: DataFrame, k: int = 10) -> DataFrame:
    terms = fact.select("product_id", F.explode(tx.alnum_terms("review_title")).alias("term"))
    per_product = terms.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("_n"))
    per_top = per_product.join(product_top_category, "product_id", "inner").groupBy(
        "top_category", "term"
    ).agg(F.sum("_n").cast("long").alias("occurrences"))
    w = Window.partitionBy("top_category").orderBy(F.col("occurrences").desc(), F.col("term"))
    ranked = per_top.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("top_category", "rank", "term", "occurrences")


def build_frequent_reviewers(fact: DataFrame, share: float = 0.001) -> DataFrame:
    """Reviewers with at least ``share`` of all rows that carry a user id.

    Counts are exact (a partial aggregation is as cheap as a sketch here), so
    the estimate error is zero and the threshold is applied exactly.
    """
    users = fact.where(F.col("user_id").isNotNull())
    total = users.agg(F.count(F.lit(1))).scalar()
    counts = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * F.lit(share)).select(
        "user_id", F.col("_n").cast("double").alias("approx_rows")
    )


def reviewer_sketches(fact: DataFrame) -> DataFrame:
    """(product_id, reviewers): a mergeable sketch of each product's reviewers.

    Sketches of products with few reviewers are small. They can be stored and merged for
    any group of products, without going back to the reviews.
    """
    users = fact.where(F.col("user_id").isNotNull())
    return users.groupBy("product_id").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("reviewers"))


def build_approx_reviewers(sketches: DataFrame, product_top_category: DataFrame) -> DataFrame:
    """Estimated distinct reviewers of each top category, 0 for one without reviews."""
    merged = product_top_category.join(sketches, "product_id", "left").groupBy("top_category").agg(
        F.hll_union_agg("reviewers").alias("reviewers")
    )
    estimate = F.coalesce(F.hll_sketch_estimate("reviewers"), F.lit(0))
    return merged.select("top_category", estimate.cast("double").alias("approx_reviewers"))


def build_rating_quantiles(per_product: DataFrame) -> DataFrame:
    rated = per_product.where(F.col("rating").isNotNull())
    q = rated.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("top_category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def build_stratified_sample(
    product_top_category: DataFrame, per_category: int = 50, seed: int = 42
) -> DataFrame:
    """Up to ``per_category`` products per top category, each equally likely.

    Products are ordered by a seeded hash, so a seed always gives the same
    sample; the row-number limit is applied before and after the shuffle.
    """
    key = F.xxhash64(F.lit(seed), F.col("product_id"))
    w = Window.partitionBy("top_category").orderBy(key, F.col("product_id"))
    ranked = product_top_category.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") <= per_category).select("top_category", "product_id")


# Queries over the landed tables ------------------------------------------------


def distinct_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_distinct_reviews(core.build_fact_review(staging_from_tables(spark, source_dir)))


def reviewer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    return build_reviewer_activity(core.review_rows(st), core.build_product_top_category(st))


def reviewer_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_name_conflicts(core.review_rows(staging_from_tables(spark, source_dir)))


def review_text_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_text_metrics(core.build_fact_review(staging_from_tables(spark, source_dir)))


def review_title_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    return build_title_terms(core.review_rows(st), core.build_product_top_category(st))


def frequent_reviewers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_frequent_reviewers(core.review_rows(staging_from_tables(spark, source_dir)))


def approx_distinct_reviewers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging_from_tables(spark, source_dir)
    return build_approx_reviewers(reviewer_sketches(core.review_rows(st)), core.build_product_top_category(st))


def approx_rating_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_rating_quantiles(products_with_measures(staging_from_tables(spark, source_dir)))


def stratified_product_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_stratified_sample(
        core.build_product_top_category(staging_from_tables(spark, source_dir))
    )
