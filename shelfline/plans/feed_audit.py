"""Audits of the raw landed feed: column profiles, manifest reconciliation,
copied lines, re-sent files and misaligned review lists.

Exact-copy detection groups first on a narrow fingerprint of the sixteen feed
columns and compares full text only for the few lines whose fingerprints
repeat, so the wide columns cross the network only for candidate copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.functions.time import utc_date
from shelfline.operators.shared_tables import stored
from shelfline.plans.staging import staging_from_tables
from shelfline.schemas import FEED_COLUMNS
from shelfline.sources import tables


def build_raw_profile(feed: DataFrame) -> DataFrame:
    """One row per raw feed column: nulls, null words, blank and padded cells,
    longest cell in code points and distinct raw values.

    Long values are told apart by their SHA-256, so that their texts are not shuffled. It has
    64 characters, so it equals no shorter value, which stands for itself.
    """
    cells = feed.select(*FEED_COLUMNS).unpivot([], FEED_COLUMNS, "column_name", "value")
    v = F.col("value")
    null_word = v.isin(tx.NULL_WORDS)
    blank = ~null_word & v.rlike(f"^[{tx.WS_CLASS}]+$")
    # Only the first and last characters are looked at; a pattern would search all of a long text.
    ends = [F.substring(v, place, 1).isin([*tx.WHITESPACE]) for place in (1, -1)]
    padded = ~null_word & ~blank & (ends[0] | ends[1])
    identity = F.when(F.char_length(v) < 64, v).otherwise(F.sha2(v, 256))
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNull()).alias("null_cells"),
        F.count_if(null_word).alias("null_word_cells"),
        F.count_if(blank).alias("blank_cells"),
        F.count_if(padded).alias("padded_cells"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
        F.count_distinct(identity).alias("distinct_values"),
    )


def build_manifest_reconciliation(manifest: DataFrame, feed: DataFrame) -> DataFrame:
    """Announced files against landed lines: lost, unannounced, miscounted, late."""
    actual = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("actual_rows"))
    m = manifest.select(
        "feed_file",
        "feed_date",
        F.col("declared_rows").cast("long").alias("declared_rows"),
        F.lit(True).alias("_announced"),
        F.datediff(utc_date("landed_at"), F.col("feed_date")).cast("int").alias("late_days"),
    )
    both = m.join(actual, "feed_file", "full_outer")
    n = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_announced").isNull(), "unannounced")
        .when(n == 0, "lost")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != n, "count_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "feed_file", "feed_date", "declared_rows", n.alias("actual_rows"), "late_days",
        status.alias("status"),
    )


def _fingerprint(df: DataFrame) -> DataFrame:
    """Two independent hashes of the sixteen raw columns (nulls included)."""
    cols = [F.col(c) for c in FEED_COLUMNS]
    return df.withColumn("_fp1", F.xxhash64(*cols)).withColumn(
        "_fp2", F.hash(*[F.coalesce(c, F.lit("\u0000null")) for c in cols])
    )


def build_duplicate_lines(feed: DataFrame) -> DataFrame:
    """Groups of two or more lines equal in all sixteen raw columns."""
    fp = _fingerprint(feed)
    repeated = (
        fp.groupBy("_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    candidates = fp.join(repeated.select("_fp1", "_fp2"), ["_fp1", "_fp2"], "left_semi")
    groups = candidates.groupBy(*FEED_COLUMNS).agg(
        F.min("source_row_id").alias("first_source_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("feed_file").alias("files"),
    )
    return groups.where(F.col("copies") > 1).select(
        "first_source_row_id", "copies", "files", "product_id"
    )


def _null_safe_on(left: str, right: str):
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in FEED_COLUMNS],
    )


def build_resent_files(feed: DataFrame) -> DataFrame:
    """Files whose lines repeat, as a multiset, a file that landed earlier.

    Files are first matched on an order-independent content signature (line
    count and two hash sums); candidate pairs are then confirmed by comparing
    their distinct line contents and multiplicities exactly.
    """
    fp = _fingerprint(feed)
    sig = fp.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_fp1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_fp2").cast("decimal(38,0)")).alias("_s2"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    a, b = sig.alias("a"), sig.alias("b")
    pairs = a.join(
        b,
        (F.col("a.lines") == F.col("b.lines"))
        & (F.col("a._s1") == F.col("b._s1"))
        & (F.col("a._s2") == F.col("b._s2"))
        & (F.col("a.feed_file") != F.col("b.feed_file"))
        & (F.col("a._last") < F.col("b._first")),
    ).select(
        F.col("a.feed_file").alias("original_file"),
        F.col("b.feed_file").alias("feed_file"),
        F.col("a._first").alias("_orig_landed"),
        F.col("b.lines").alias("lines"),
    )
    # Exact confirmation: equal multisets of line contents. Only lines of files in a pair are read for it.
    pairs = stored(pairs, "alike-files")
    compared = pairs.select("feed_file").union(pairs.select("original_file")).distinct()
    lines = feed.join(compared, "feed_file", "left_semi")
    content = lines.groupBy("feed_file", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    distinct_contents = content.groupBy("feed_file").agg(F.count(F.lit(1)).alias("_k"))
    in_pairs_a = content.join(
        pairs.select(F.col("original_file").alias("feed_file")).distinct(), "feed_file", "left_semi"
    ).alias("ca")
    in_pairs_b = content.join(pairs.select("feed_file").distinct(), "feed_file", "left_semi").alias(
        "cb"
    )
    matched = (
        in_pairs_a.join(in_pairs_b, _null_safe_on("ca", "cb") & (F.col("ca._n") == F.col("cb._n")))
        .groupBy(F.col("ca.feed_file").alias("original_file"), F.col("cb.feed_file").alias("feed_file"))
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    confirmed = (
        pairs.join(matched, ["original_file", "feed_file"], "inner")
        .join(distinct_contents.withColumnRenamed("feed_file", "original_file")
              .withColumnRenamed("_k", "_ka"), "original_file")
        .join(distinct_contents.withColumnRenamed("_k", "_kb"), "feed_file")
        .where((F.col("_matched") == F.col("_ka")) & (F.col("_matched") == F.col("_kb")))
    )
    best = confirmed.groupBy("feed_file").agg(
        F.min(F.struct("_orig_landed", "original_file")).alias("_o"), F.first("lines").alias("lines")
    )
    return best.select("feed_file", F.col("_o.original_file").alias("original_file"), "lines")


def build_review_list_alignment(staging: DataFrame) -> DataFrame:
    """Staged lines whose five packed review lists differ in item count."""
    counts = {
        "review_ids": tx.item_count("review_id", ","),
        "user_ids": tx.item_count("user_id", ","),
        "user_names": tx.item_count("user_name", ","),
        "review_titles": tx.item_count("review_title", ","),
        "review_contents": tx.item_count("review_content", ","),
    }
    out = staging.select(
        "source_row_id", "product_id", *[c.cast("int").alias(n) for n, c in counts.items()]
    )
    first = F.col("review_ids")
    differs = reduce(lambda x, y: x | y, [F.col(n) != first for n in list(counts)[1:]])
    return out.where(differs)


# Queries over the landed tables ------------------------------------------------


def raw_feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_raw_profile(tables.listing_feed(spark, source_dir))


def feed_manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_manifest_reconciliation(
        tables.feed_manifest(spark, source_dir), tables.listing_feed(spark, source_dir)
    )


def duplicate_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_duplicate_lines(tables.listing_feed(spark, source_dir))


def resent_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_resent_files(tables.listing_feed(spark, source_dir))


def review_list_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_review_list_alignment(staging_from_tables(spark, source_dir))
