"""One mart over two shops, with a row for each item that either of them sells.

Variants of a listing share their reviews, and the same item goes by nearly the same name in
the other shop. Offers linked in either way, directly or through others, are one item, so its
reviews count once and the lowest price of each shop stands next to the other's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.graph import linked_components
from shelfline.operators.set_join import distinct_sets, set_id, similar_sets
from shelfline.operators.shared_tables import stored
from shelfline.plans import core
from shelfline.plans.jobs import warehouse_for
from shelfline.plans.matching import NAME_THRESHOLD, NAMED_PRODUCT, name_token_sets
from shelfline.plans.published import publish_checked
from shelfline.plans.staging import stage_listing_lines, staging_from_tables
from shelfline.sources import tables

MART = "unified_item_mart"
CATALOGUE, PARTNER = "catalogue", "partner"


def _both(catalogue: DataFrame, partner: DataFrame, *columns: str) -> DataFrame:
    """The rows of two shops, each with its offer: shop and product id in one text that sorts like the two."""
    sides = ((CATALOGUE, catalogue), (PARTNER, partner))
    named = [side.select(F.concat(F.lit(f"{shop}:"), "product_id").alias("offer"), F.lit(shop).alias("shop"), *columns) for shop, side in sides]
    return reduce(DataFrame.union, named)


def _with_first(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(a, b) linking every offer with the first one of the same ``key``, and (key, first)."""
    first = rows.groupBy(key).agg(F.min("offer").alias("first"))
    return rows.join(first, key).select(F.col("offer").alias("a"), F.col("first").alias("b")), first


def offer_items(offers: DataFrame, by_review: DataFrame, threshold: float = NAME_THRESHOLD) -> DataFrame:
    """(offer, item): the first of all offers that an offer is linked with, itself included.

    ``offers`` has (offer, product_name) and ``by_review`` (a, b) of offers that share a review.
    Names without letters and digits link nothing, and offers of one name are compared as one.
    """
    tokens = name_token_sets(offers.select(F.col("offer").alias("product_id"), "product_name"))
    named = stored(tokens.select(F.col("product_id").alias("offer"), "tokens", set_id("tokens").alias("name")), "named-offers")
    by_name, first = _with_first(named.select("offer", "name"), "name")
    sets = distinct_sets(named, "tokens")
    similar = similar_sets(sets, sets, threshold).where("left_set < right_set")
    across = similar.join(first.select(F.col("name").alias("left_set"), F.col("first").alias("a")), "left_set").join(
        first.select(F.col("name").alias("right_set"), F.col("first").alias("b")), "right_set"
    )
    alone = offers.select(F.col("offer").alias("a"), F.col("offer").alias("b"))
    links = reduce(DataFrame.union, [alone, by_review, by_name, across.select("a", "b")])
    return linked_components(links, "a", "b").select(F.col("node").alias("offer"), F.col("component").alias("item"))


def build_item_mart(
    catalogue: DataFrame, catalogue_reviews: DataFrame, partner: DataFrame, partner_reviews: DataFrame
) -> DataFrame:
    """A row for each item, from the product dimensions and review rows of both shops."""
    offers = stored(_both(catalogue, partner, "product_id", "product_name", "discounted_price"), "offers")
    reviews = _both(catalogue_reviews, partner_reviews, "review_id", "user_id").drop("shop").distinct()
    reviews = stored(reviews, "offer-reviews")
    by_review, first = _with_first(reviews.where("review_id IS NOT NULL"), "review_id")
    items = stored(offer_items(offers, by_review), "offer-items")

    shops = {shop: F.col("shop") == shop for shop in (CATALOGUE, PARTNER)}
    counts = [F.count_if(here).alias(f"{shop}_offers") for shop, here in shops.items()]
    prices = [F.min(F.when(here, F.col("discounted_price"))).alias(f"{shop}_price") for shop, here in shops.items()]
    sold = offers.join(items, "offer").groupBy("item").agg(
        F.min_by(F.struct("shop", "product_id", "product_name"), "offer").alias("lead"), *counts, *prices
    )
    # All offers with a review are one item, so it counts once with the first of them.
    written = first.groupBy(F.col("first").alias("offer")).agg(F.count(F.lit(1)).alias("reviews"))
    reviewed = written.join(items, "offer").groupBy("item").agg(F.sum("reviews").alias("review_count"))
    people = reviews.select("offer", "user_id").distinct().join(items, "offer")
    reviewers = people.groupBy("item").agg(F.count_distinct("user_id").alias("reviewer_count"))
    return sold.join(reviewed, "item", "left").join(reviewers, "item", "left").select(
        F.col("lead.shop").alias("lead_shop"), F.col("lead.product_id").alias("lead_product_id"), "lead.product_name",
        "catalogue_offers", "partner_offers", "catalogue_price", "partner_price",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("review_count", "reviewer_count")),
    )


def unified_item_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item of both shops, stored as a mart."""
    ours, theirs = staging_from_tables(spark, source_dir), stage_listing_lines(tables.partner_feed(spark, source_dir))
    products = [core.build_dim_product(lines, NAMED_PRODUCT) for lines in (ours, theirs)]
    mart = build_item_mart(products[0], core.review_rows(ours), products[1], core.review_rows(theirs))
    return publish_checked(warehouse_for(spark, source_dir), {MART: mart})[MART]
