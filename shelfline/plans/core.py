"""Core model: product and category dimensions, their bridge and the review fact.

All four are pure functions of the staging DataFrame. Relisted products are
resolved by an aggregation (no window per product), the category hierarchy by
exploding the pipe-delimited path, and the review fact by one positional
explode of the five zipped review lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.operators.keys import (
    best_row_per_key,
    dense_index,
    highest_first_nulls_last,
    prefix_offsets,
    with_mark,
    with_offsets,
)
from shelfline.plans.staging import staging_from_tables
from shelfline.schemas import DIM_PRODUCT_COLUMNS, FACT_REVIEW_COLUMNS, REVIEW_LISTS

PATH_SEP = "|"
LIST_SEP = ","


def with_product(staging: DataFrame) -> DataFrame:
    """Staging rows that carry a product id (not null, not empty)."""
    return staging.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))


def path_items(staging: DataFrame, *extra: str) -> DataFrame:
    """(extra..., category_level, category_name) for every non-empty path item.

    Levels are 1-based positions counted before empty items are dropped, so
    ``A||C`` gives levels 1 and 3; names lose only U+0020 spaces at the ends.
    """
    rows = staging.where(F.col("category").isNotNull() & (F.col("category") != ""))
    exploded = rows.select(
        *extra, F.posexplode(tx.split_items("category", PATH_SEP)).alias("_pos", "_item")
    )
    return exploded.select(
        *extra,
        (F.col("_pos") + 1).cast("int").alias("category_level"),
        tx.strip_spaces("_item").alias("category_name"),
    ).where(F.col("category_name") != "")


def top_items(staging: DataFrame) -> DataFrame:
    """(product_id, top_category) per line: the non-empty level-1 item of its path."""
    rows = with_product(staging).where(F.col("category").isNotNull() & (F.col("category") != ""))
    top = tx.strip_spaces(F.split(F.col("category"), r"\|", -1)[0])
    return rows.select("product_id", top.alias("top_category")).where(F.col("top_category") != "")


def build_dim_product(staging: DataFrame, columns: Sequence[str] = DIM_PRODUCT_COLUMNS) -> DataFrame:
    """One row per product id: its line with the highest rating count.

    A null count ranks below every number; ties go to the smallest
    source_row_id. The choice is a max aggregation, reduced map-side. Only
    ``columns`` take part in it, so leave out long texts that are not needed.
    """
    rank = highest_first_nulls_last("rating_count", "source_row_id")
    best = best_row_per_key(
        with_product(staging), ["product_id"], rank, keep=columns
    )
    return best.select(*columns)


def best_lines(staging: DataFrame) -> DataFrame:
    """(product_id, source_row_id) of the line that each product is taken from."""
    rank = highest_first_nulls_last("rating_count", "source_row_id")
    return with_product(staging).groupBy("product_id").agg(F.max_by("source_row_id", rank).alias("source_row_id"))


def pick_dim_product(staging: DataFrame) -> DataFrame:
    """The rows of :func:`build_dim_product`, picked from stored staging.

    Lines are chosen by their numbers alone, so no product text is shuffled.
    """
    picked = with_mark(with_product(staging), best_lines(staging), "source_row_id", "best")
    return picked.where("best").select(*DIM_PRODUCT_COLUMNS)


def build_dim_category(staging: DataFrame) -> DataFrame:
    """Distinct (level, name) items of all paths, numbered 1..N by level then name."""
    items = path_items(staging).distinct()
    numbered = dense_index(items, ["category_level", "category_name"], "category_id")
    return numbered.select(
        F.col("category_id").cast("long"), "category_name", "category_level"
    )


def build_bridge(staging: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Distinct (product_id, category_id) for every item of every listed path."""
    items = path_items(with_product(staging), "product_id").distinct()
    linked = items.join(dim_category, ["category_level", "category_name"], "inner")
    return linked.select("product_id", "category_id")


def _review_lists(staging: DataFrame, *extra: str) -> DataFrame:
    """Lines with a product and their five review lists as item arrays."""
    base = with_product(staging)
    arrays = {
        c: F.transform(tx.split_items(c, LIST_SEP), lambda x: F.nullif(F.trim(x), F.lit("")))
        for c in REVIEW_LISTS
    }
    return base.select(
        "source_row_id",
        "product_id",
        *extra,
        F.col("review_content").alias("review_content_raw"),
        *[arrays[c].alias(c) for c in REVIEW_LISTS],
    )


def _unpack(listed: DataFrame, *extra: str) -> DataFrame:
    # review_id decides which rows exist; prose with commas makes other lists much longer.
    others = [c for c in REVIEW_LISTS if c != "review_id"]
    listed = listed.where(F.col("review_id").isNotNull()).withColumns(
        {c: F.slice(F.coalesce(c, F.array().cast("array<string>")), 1, F.size("review_id")) for c in others}
    )
    zipped = listed.select(
        "source_row_id",
        "product_id",
        "review_content_raw",
        *extra,
        F.posexplode(F.arrays_zip(*[F.col(c) for c in REVIEW_LISTS])).alias("_pos", "_r"),
    )
    return zipped.where(F.col("_r.review_id").isNotNull()).select(
        "source_row_id",
        "product_id",
        (F.col("_pos") + 1).cast("int").alias("review_ordinal"),
        F.col("_r.review_id").alias("review_id"),
        F.col("_r.user_id").alias("user_id"),
        F.col("_r.user_name").alias("user_name"),
        F.col("_r.review_title").alias("review_title"),
        F.col("_r.review_content").alias("review_content_item"),
        "review_content_raw",
        *extra,
    )


def review_rows(staging: DataFrame) -> DataFrame:
    """Unpacked review lists without surrogate keys.

    Columns: source_row_id, product_id, review_ordinal and the fact columns.
    The five lists are split on every comma, items are space-trimmed and
    blank items nulled; review_id decides which rows exist.
    """
    return _unpack(_review_lists(staging))


def _present(ids: F.Column) -> F.Column:
    return F.size(F.filter(ids, lambda y: y.isNotNull()))


def reviews_per_line(staging: DataFrame) -> DataFrame:
    """(source_row_id, reviews) of every line that has reviews."""
    counted = _review_lists(staging).select("source_row_id", _present(F.col("review_id")).cast("long").alias("reviews"))
    return counted.where(F.col("reviews") > 0)


def build_fact_review(staging: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """One row per non-blank review id, keyed 1..N by (source_row_id, review_ordinal).

    Each line's first key is the number of reviews on earlier lines, computed
    on a narrow (line id, review count) table that is then packed and sent to the
    lines. A review's key is that offset plus its rank among the line's non-blank
    review ids. Neither the lines nor the wide review rows are shuffled.

    If ``staging`` holds only some of all lines, ``starts`` (source_row_id, start)
    tells how many reviews come before each of them.
    """
    if starts is None:
        starts = prefix_offsets(reviews_per_line(staging), "source_row_id", "reviews", "start")
    ids = F.col("review_id")
    ranks = F.transform(ids, lambda x, i: F.when(x.isNotNull(), _present(F.slice(ids, 1, i + 1))))
    # Lines meet their offset before their lists are split: split, the same text takes twice the room.
    lines = with_product(staging).select("source_row_id", "product_id", *REVIEW_LISTS)
    lines = with_offsets(lines, starts, "source_row_id", "start")
    placed = _review_lists(lines, "start").withColumn("_ranks", ranks)
    unpacked = _unpack(placed, "start", "_ranks")
    keyed = unpacked.withColumn(
        "review_sk",
        F.col("start") + F.try_element_at("_ranks", F.col("review_ordinal")).cast("long"),
    )
    return keyed.select(*FACT_REVIEW_COLUMNS)


def build_product_top_category(staging: DataFrame) -> DataFrame:
    """Distinct (product_id, top_category) pairs.

    Equal to joining the bridge with level-1 categories, because a level-1
    category is exactly a non-empty first path item; computing it from
    staging avoids waiting for the dense category ids.
    """
    return top_items(staging).distinct()


# Queries over the landed tables ------------------------------------------------


def product_top_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_product_top_category(staging_from_tables(spark, source_dir))
