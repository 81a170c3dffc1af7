"""Quality gates and declared table keys.

Gate one checks staging rules before anything is written, gate two checks
keys and orphans of the core tables, gate three checks the marts. Declared
key constraints are checked before a table is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import is_blank, is_null_or_empty
from shelfline.operators import checks as ck
from shelfline.plans import core, marts
from shelfline.plans.staging import staging_from_tables


def staging_rule_flags(staging: DataFrame) -> dict[str, F.Column]:
    """The four staging rules as row predicates; null measures pass every rule."""
    d, a, r = F.col("discounted_price"), F.col("actual_price"), F.col("rating")
    return {
        "null_or_blank_product_id": is_null_or_empty("product_id"),
        "rating_out_of_range": r.isNotNull() & ((r < 0) | (r > 5)),
        "negative_price": (d.isNotNull() & (d < 0)) | (a.isNotNull() & (a < 0)),
        "discounted_above_actual": d.isNotNull() & a.isNotNull() & (d > a),
    }


def build_staging_report(staging: DataFrame) -> DataFrame:
    """Gate one: rows breaking each staging rule, in one aggregation."""
    flags = staging_rule_flags(staging)
    counts = staging.agg(*[F.count_if(p).alias(n) for n, p in flags.items()])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violation_count"))
                    for n in flags
                ]
            )
        ).alias("_r")
    )
    return stacked.select("_r.check_name", "_r.violation_count")


def build_staging_profile(staging: DataFrame) -> DataFrame:
    """One-row health summary of staging."""
    d, a = F.col("discounted_price"), F.col("actual_price")
    return staging.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_blank("product_id")).cast("long").alias("null_product_id"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count_if(d.isNotNull() & a.isNotNull() & (d > a)).cast("long").alias(
            "invalid_discount_rows"
        ),
    )


def build_core_report(
    dim_product: DataFrame, dim_category: DataFrame, bridge: DataFrame, fact: DataFrame
) -> DataFrame:
    """Gate two: four duplicate-key checks and three orphan checks."""
    return ck.union_reports(
        [
            ck.duplicate_key_values(dim_product, "dim_product_duplicate_product_id", ["product_id"]),
            ck.duplicate_key_values(
                dim_category, "dim_category_duplicate_category_id", ["category_id"]
            ),
            ck.duplicate_key_values(bridge, "bridge_duplicate_pairs", ["product_id", "category_id"]),
            ck.duplicate_key_values(fact, "fact_review_duplicate_review_sk", ["review_sk"]),
            ck.orphan_rows(bridge, dim_product, "bridge_orphan_product_id", ["product_id"]),
            ck.orphan_rows(bridge, dim_category, "bridge_orphan_category_id", ["category_id"]),
            ck.orphan_rows(fact, dim_product, "fact_review_orphan_product_id", ["product_id"]),
        ]
    )


def _mart_checks(df: DataFrame, mart: str, key: str) -> DataFrame:
    """The empty and blank-key checks of one mart, in one pass over it."""
    counts = df.agg(
        (F.count(F.lit(1)) == 0).cast("long").alias("_empty"),
        F.count_if(is_blank(key)).cast("long").alias("_blank"),
    )
    rows = F.array(
        F.struct(F.lit(f"{mart}_empty").alias("check_name"), F.col("_empty").alias("violation_count")),
        F.struct(F.lit(f"{mart}_null_{key}").alias("check_name"), F.col("_blank").alias("violation_count")),
    )
    return counts.select(F.explode(rows).alias("_r")).select("_r.check_name", "_r.violation_count")


MART_KEYS = [
    ("mart_product_performance", "product_id"),
    ("mart_category_performance", "top_category"),
    ("mart_review_quality", "top_category"),
]
MART_CHECK_ORDER = [f"{m}_empty" for m, _ in MART_KEYS] + [f"{m}_null_{k}" for m, k in MART_KEYS]


def build_mart_report(
    product_mart: DataFrame, category_mart: DataFrame, review_mart: DataFrame
) -> DataFrame:
    """Gate three: every mart is non-empty and has no blank key (one pass per mart)."""
    frames = dict(zip([m for m, _ in MART_KEYS], [product_mart, category_mart, review_mart]))
    report = ck.union_reports([_mart_checks(frames[m], m, k) for m, k in MART_KEYS])
    order = F.array_position(F.array(*[F.lit(n) for n in MART_CHECK_ORDER]), F.col("check_name"))
    return report.orderBy(order)


# Declared keys of the published tables: (constraint, table, kind, columns, parent).
CONSTRAINTS = [
    ("dim_product_pk", "dim_product", "primary", ["product_id"], None),
    ("dim_category_pk", "dim_category", "primary", ["category_id"], None),
    ("bridge_product_category_pk", "bridge_product_category", "primary",
     ["product_id", "category_id"], None),
    ("fact_review_pk", "fact_review", "primary", ["review_sk"], None),
    ("mart_product_performance_pk", "mart_product_performance", "primary", ["product_id"], None),
    ("dim_category_level_name_ux", "dim_category", "unique",
     ["category_level", "category_name"], None),
    ("mart_category_performance_top_category_ux", "mart_category_performance", "unique",
     ["top_category"], None),
    ("mart_review_quality_top_category_ux", "mart_review_quality", "unique",
     ["top_category"], None),
    ("bridge_product_category_product_fk", "bridge_product_category", "foreign",
     ["product_id"], "dim_product"),
    ("fact_review_product_fk", "fact_review", "foreign", ["product_id"], "dim_product"),
    ("bridge_product_category_category_fk", "bridge_product_category", "foreign",
     ["category_id"], "dim_category"),
]


def constraint_checks(tables: dict[str, DataFrame], only: set[str] | None = None) -> list[DataFrame]:
    """Reports ``(check_name, violation_count)`` of the declared constraints
    whose table is in ``tables`` (and in ``only`` when given)."""
    out = []
    for name, table, kind, cols, parent in CONSTRAINTS:
        if table not in tables or (only is not None and table not in only):
            continue
        df = tables[table]
        if kind == "primary":
            out.append(ck.primary_key_violations(df, name, cols))
        elif kind == "unique":
            out.append(ck.non_null_duplicate_key_values(df, name, cols))
        elif parent in tables:
            out.append(ck.orphan_rows(df, tables[parent], name, cols, null_is_orphan=False))
    return out


def build_constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint: ``(constraint_name, violation_count)``."""
    report = ck.union_reports(constraint_checks(tables))
    return report.withColumnRenamed("check_name", "constraint_name")


def quarantine_flags(staging: DataFrame) -> DataFrame:
    """Staging rows with each rule's flag; ``bad`` is true if any rule breaks."""
    flags = staging_rule_flags(staging)
    cols = {
        "blank_product_id": flags["null_or_blank_product_id"],
        "rating_out_of_range": flags["rating_out_of_range"],
        "negative_price": flags["negative_price"],
        "discounted_above_actual": flags["discounted_above_actual"],
    }
    flagged = staging.select("*", *[F.coalesce(p, F.lit(False)).alias(n) for n, p in cols.items()])
    bad = cols_any(list(cols))
    return flagged.withColumn("_bad", bad)


def cols_any(names: list[str]) -> F.Column:
    out = F.lit(False)
    for n in names:
        out = out | F.col(n)
    return out


def build_quarantine(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with their rule flags, passing staging rows)."""
    flagged = quarantine_flags(staging)
    bad = flagged.where("_bad").select(
        "source_row_id",
        "feed_file",
        "blank_product_id",
        "rating_out_of_range",
        "negative_price",
        "discounted_above_actual",
    )
    good = flagged.where(~F.col("_bad")).select(*staging.columns)
    return bad, good


def _fixed(df: DataFrame, materialize: bool) -> DataFrame:
    """Checkpoint a table that several checks read, so it is built only once."""
    return df.checkpoint(eager=True) if materialize else df


def core_tables(staging: DataFrame, materialize: bool = False) -> dict[str, DataFrame]:
    """The four core tables; with ``materialize`` the review fact (the costly one,
    read by several checks) is built once and checkpointed."""
    dim_category = core.build_dim_category(staging)
    return {
        "dim_product": core.build_dim_product(staging),
        "dim_category": dim_category,
        "bridge_product_category": core.build_bridge(staging, dim_category),
        "fact_review": _fixed(core.build_fact_review(staging), materialize),
    }


def mart_tables(staging: DataFrame) -> dict[str, DataFrame]:
    ptc = core.build_product_top_category(staging)
    rows = core.review_rows(staging)
    product_mart = marts.build_product_mart(core.build_dim_product(staging), rows)
    return {
        "mart_product_performance": product_mart,
        "mart_category_performance": marts.build_category_mart(ptc, product_mart),
        "mart_review_quality": marts.build_review_quality_mart(ptc, rows),
    }


# Queries over the landed tables ------------------------------------------------


def check_staging_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_staging_report(staging_from_tables(spark, source_dir))


def profile_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_staging_profile(staging_from_tables(spark, source_dir))


def validate_core(spark: SparkSession, source_dir: str) -> DataFrame:
    t = core_tables(staging_from_tables(spark, source_dir), materialize=True)
    return build_core_report(
        t["dim_product"], t["dim_category"], t["bridge_product_category"], t["fact_review"]
    )


def validate_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = mart_tables(staging_from_tables(spark, source_dir))
    return build_mart_report(
        t["mart_product_performance"], t["mart_category_performance"], t["mart_review_quality"]
    )


def enforce_key_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_from_tables(spark, source_dir)
    return build_constraint_report(
        {**core_tables(staging, materialize=True), **mart_tables(staging)}
    )

