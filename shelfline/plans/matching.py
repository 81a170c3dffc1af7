"""Matching reports: near-duplicate names and reviews, products linked by
shared reviews, and products reviewed by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.operators.graph import co_occurring_pairs, connected_components
from shelfline.operators.set_join import distinct_sets, set_id, similar_rows, similar_sets
from shelfline.operators.shared_tables import stored
from shelfline.plans import core
from shelfline.plans.staging import stage_listing_lines, staging_from_tables
from shelfline.sources import tables

NAME_THRESHOLD = 0.8
TEXT_THRESHOLD = 0.8
MIN_WORDS = 20
SHINGLE_WORDS = 5
#: What matching by name needs of a product.
NAMED_PRODUCT = ("product_id", "product_name", "discounted_price")


def name_token_sets(dim_product: DataFrame) -> DataFrame:
    """(product_id, tokens): distinct lower-cased letter/digit runs of the name."""
    toks = F.array_distinct(tx.alnum_terms("product_name"))
    return dim_product.select("product_id", toks.alias("tokens")).where(F.size("tokens") > 0)


def build_near_duplicate_names(dim_product: DataFrame, threshold: float = NAME_THRESHOLD) -> DataFrame:
    return similar_rows(name_token_sets(dim_product), "product_id", "tokens", threshold, "product_a", "product_b")


def build_partner_matches(
    offers: DataFrame, catalogue: DataFrame, threshold: float = NAME_THRESHOLD
) -> DataFrame:
    """The catalogue product with the most similar name for each offer of another shop.

    Both sides are product dimensions. Offers without a similar product are left out, and
    of equally similar products the smallest id counts. Products with the same words in
    their names are compared as one, so a name that many share costs no more than another.
    """
    offers, catalogue = (
        stored(side.select(*NAMED_PRODUCT), "named-products") for side in (offers, catalogue)
    )
    named = name_token_sets(catalogue).join(catalogue.select("product_id", "discounted_price"), "product_id")
    known = named.groupBy(set_id("tokens").alias("right_set")).agg(
        F.min("product_id").alias("product_id"), F.min_by("discounted_price", "product_id").alias("price")
    )
    offered = name_token_sets(offers)
    similar = similar_sets(distinct_sets(offered, "tokens"), distinct_sets(named, "tokens"), threshold)
    best = similar.join(known, "right_set").groupBy("left_set").agg(
        F.min_by(F.struct("product_id", "similarity", "price"), F.struct(-F.col("similarity"), "product_id")).alias("best")
    )
    linked = offered.select("product_id", set_id("tokens").alias("left_set")).join(best, "left_set")
    return linked.join(offers.select("product_id", "discounted_price"), "product_id").select(
        F.col("product_id").alias("partner_product_id"), "best.product_id", "best.similarity",
        (F.col("discounted_price") - F.col("best.price")).alias("price_gap"),
    )


def review_shingle_sets(review_rows: DataFrame) -> DataFrame:
    """(review_id, shingles) for each distinct review id's first text of 20+ words."""
    first = review_rows.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        F.min_by("review_content_item", F.struct("source_row_id", "review_ordinal")).alias("text")
    )
    words = F.transform(tx.words("text"), lambda w: F.lower(w))
    with_words = first.select("review_id", words.alias("_w")).where(F.size("_w") >= MIN_WORDS)
    shingles = F.transform(
        F.sequence(F.lit(1), F.size("_w") - (SHINGLE_WORDS - 1)),
        lambda i: F.array_join(F.slice("_w", i, SHINGLE_WORDS), " "),
    )
    return with_words.select("review_id", F.array_distinct(shingles).alias("shingles"))


def build_near_duplicate_reviews(review_rows: DataFrame, threshold: float = TEXT_THRESHOLD) -> DataFrame:
    return similar_rows(review_shingle_sets(review_rows), "review_id", "shingles", threshold, "review_a", "review_b")


def build_shared_review_groups(review_rows: DataFrame) -> DataFrame:
    edges = review_rows.where(F.col("review_id").isNotNull()).select("product_id", "review_id")
    comp = connected_components(edges, "product_id", "review_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        "product_id", F.col("component").alias("group_id"), "group_size"
    )


def build_co_reviewed_pairs(review_rows: DataFrame, min_shared: int = 2) -> DataFrame:
    reviewed = review_rows.where(F.col("user_id").isNotNull()).select("product_id", "user_id").distinct()
    reviewed = stored(reviewed, "reviewed-products")
    pairs = co_occurring_pairs(reviewed, "product_id", "user_id", min_shared).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("shared_users"),
    )
    sizes = reviewed.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    sa = sizes.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_na"))
    sb = sizes.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_nb"))
    out = pairs.join(sa, "product_a").join(sb, "product_b")
    union = F.col("_na") + F.col("_nb") - F.col("shared_users")
    return out.select(
        "product_a", "product_b", "shared_users", (F.col("shared_users") / union).alias("jaccard")
    )


# Queries over the landed tables ------------------------------------------------


def near_duplicate_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_near_duplicate_names(core.build_dim_product(staging_from_tables(spark, source_dir), ("product_id", "product_name")))


def match_partner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    shops = stage_listing_lines(tables.partner_feed(spark, source_dir)), staging_from_tables(spark, source_dir)
    return build_partner_matches(*(core.build_dim_product(lines, NAMED_PRODUCT) for lines in shops))


def near_duplicate_review_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_near_duplicate_reviews(core.review_rows(staging_from_tables(spark, source_dir)))


def shared_review_product_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_shared_review_groups(core.review_rows(staging_from_tables(spark, source_dir)))


def co_reviewed_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_co_reviewed_pairs(core.review_rows(staging_from_tables(spark, source_dir)))
