"""Staging: type and clean every raw listing line, keeping every line.

One projection over the feed, with no shuffle: null words become null, text
columns lose Unicode white space at the ends, and the five measures are parsed
into numbers. Lines are never dropped or merged here; duplicates and relistings
are resolved by the core models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.schemas import FEED_COLUMNS, STAGING_COLUMNS, TEXT_COLUMNS
from shelfline.sources import tables


def stage_listing_lines(raw: DataFrame) -> DataFrame:
    """Typed staging rows from raw feed lines (``source_row_id`` .. ``product_link``).

    Extra columns of ``raw`` are dropped; a missing text column fails early,
    because every downstream model needs it.
    """
    cells = {c: tx.null_word_to_null(c) for c in FEED_COLUMNS}
    out = {}
    for c in TEXT_COLUMNS:
        out[c] = tx.strip_ws(cells[c])
    out["discounted_price"] = tx.parse_money(cells["discounted_price"])
    out["actual_price"] = tx.parse_money(cells["actual_price"])
    out["discount_percentage"] = tx.parse_percent(cells["discount_percentage"])
    out["rating"] = tx.parse_rating(cells["rating"])
    out["rating_count"] = tx.parse_count(cells["rating_count"])
    staged = raw.select(
        F.col("source_row_id").cast("long").alias("source_row_id"),
        F.col("feed_file"),
        F.col("landed_at"),
        *[out[c].alias(c) for c in FEED_COLUMNS],
    )
    staged = staged.withColumn(
        "discount_amount", F.col("actual_price") - F.col("discounted_price")
    )
    return staged.select(*STAGING_COLUMNS)


def staging_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging over the whole landed feed in ``source_dir``."""
    return stage_listing_lines(tables.listing_feed(spark, source_dir))
