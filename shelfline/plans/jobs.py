"""Refresh jobs: staging, core tables and marts, behind three quality gates.

Each job writes every table to a fresh folder, checks the stored rows against
the table's declared keys, and only then publishes it (see
:mod:`shelfline.operators.store`). Tables that must agree with each other
(the four core tables, the three marts, staging and its CSV copy) are
published together in one log append, so readers never see a bridge that
points at category ids of another run.

Finished steps are recorded per run id. Running ``full_refresh`` again with
the id of a stopped run skips the finished steps, redoes the interrupted one
into new folders and ends with the same report and tables as an
uninterrupted run.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import warehouse_dir
from shelfline.operators import checks as ck
from shelfline.operators.keys import best_row_per_key, highest_first_nulls_last
from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import core, marts, quality
from shelfline.plans.staging import stage_listing_lines
from shelfline.schemas import CORE_TABLES, DIM_PRODUCT_COLUMNS, FEED_COLUMNS
from shelfline.sources import csv_feed, tables

log = logging.getLogger(__name__)

GATE_REPORT_SCHEMA = "gate int, check_name string, violation_count bigint"
TABLE_COUNT_SCHEMA = "table_name string, row_count bigint"
STEPS = ["read", "gate1", "staging", "core", "gate2", "marts", "gate3"]


class StopRequested(RuntimeError):
    """Raised after ``stop_after`` finished, to end a run early on purpose."""


@dataclass
class RefreshResult:
    run_id: str
    report: list[tuple[int, str, int]] = field(default_factory=list)
    ok: bool = True
    message: str = "ok"
    tables: dict[str, str] = field(default_factory=dict)


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The session's warehouse, namespaced by input location."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, f"{warehouse_dir(spark)}/{tag}")


def constraints_of(name: str, parents: dict[str, DataFrame]):
    """Checks of a table's declared keys, on its stored rows."""

    def run(stored: DataFrame) -> list[DataFrame]:
        return quality.constraint_checks({name: stored, **parents}, only={name})

    return run


def write_core(wh: Warehouse, staging: DataFrame, run_id: str) -> dict[str, str]:
    """Build and store the four core tables from ``staging``; not yet published.

    The bridge is built from the stored category dimension of the same run.
    """
    paths: dict[str, str] = {}
    paths["dim_product"] = wh.write_checked(
        core.pick_dim_product(staging), "dim_product", run_id, constraints_of("dim_product", {})
    )
    paths["dim_category"] = wh.write_checked(
        core.build_dim_category(staging), "dim_category", run_id,
        constraints_of("dim_category", {}),
    )
    dim_product = wh.read_path(paths["dim_product"])
    dim_category = wh.read_path(paths["dim_category"])
    paths["bridge_product_category"] = wh.write_checked(
        core.build_bridge(staging, dim_category), "bridge_product_category", run_id,
        constraints_of(
            "bridge_product_category", {"dim_product": dim_product, "dim_category": dim_category}
        ),
    )
    paths["fact_review"] = wh.write_checked(
        core.build_fact_review(staging), "fact_review", run_id,
        constraints_of("fact_review", {"dim_product": dim_product}),
    )
    return paths


def stored(wh: Warehouse, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: wh.read_path(p) for name, p in paths.items()}


def top_categories_from_core(t: dict[str, DataFrame]) -> DataFrame:
    """(product_id, top_category) from the stored bridge and level-1 categories."""
    level1 = t["dim_category"].where(F.col("category_level") == 1).select(
        "category_id", F.col("category_name").alias("top_category")
    )
    return t["bridge_product_category"].join(level1, "category_id", "inner").select(
        "product_id", "top_category"
    )


def write_marts(wh: Warehouse, core_paths: dict[str, str], run_id: str) -> dict[str, str]:
    """Build and store the three marts from the stored core tables; not yet published.

    The category mart is built from the stored product mart.
    """
    t = stored(wh, core_paths)
    ptc = top_categories_from_core(t)
    paths: dict[str, str] = {}
    paths["mart_product_performance"] = wh.write_checked(
        marts.build_product_mart(t["dim_product"], t["fact_review"]),
        "mart_product_performance", run_id, constraints_of("mart_product_performance", {}),
    )
    product_mart = wh.read_path(paths["mart_product_performance"])
    paths["mart_category_performance"] = wh.write_checked(
        marts.build_category_mart(ptc, product_mart), "mart_category_performance", run_id,
        constraints_of("mart_category_performance", {}),
    )
    paths["mart_review_quality"] = wh.write_checked(
        marts.build_review_quality_mart(ptc, t["fact_review"]), "mart_review_quality", run_id,
        constraints_of("mart_review_quality", {}),
    )
    return paths


def table_counts(wh: Warehouse, paths: dict[str, str]) -> list[tuple[str, int]]:
    return [(name, wh.read_path(p).count()) for name, p in paths.items()]


def full_refresh(
    spark: SparkSession,
    feed: DataFrame,
    wh: Warehouse,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> RefreshResult:
    """Gated refresh from raw feed lines to staging, core tables and marts.

    ``feed`` holds raw lines (source_row_id, feed_file, landed_at and the
    sixteen feed columns), e.g. from :func:`shelfline.sources.tables.listing_feed`.
    Stops at the first failed gate; later steps do not run.
    """
    run_id = run_id or new_run_id()
    done = wh.finished_steps(run_id)
    result = RefreshResult(run_id)

    def step(name: str, work) -> dict:
        if name not in done:
            done[name] = work()
            wh.record_step(run_id, name, done[name])
            if stop_after == name:
                raise StopRequested(f"run {run_id} stopped after step {name}")
        return done[name]

    staging = stage_listing_lines(feed)

    def read():
        n = feed.count()
        log.info("read %d feed lines with %d columns", n, len(FEED_COLUMNS))
        return {"lines": n, "columns": len(FEED_COLUMNS)}

    def gate(number: int, report: DataFrame) -> dict:
        rows = [(r.check_name, int(r.violation_count)) for r in report.collect()]
        return {"gate": number, "rows": rows}

    def passed(detail: dict) -> bool:
        result.report.extend((detail["gate"], n, c) for n, c in detail["rows"])
        bad = [(n, c) for n, c in detail["rows"] if c > 0]
        if bad:
            result.ok = False
            result.message = str(ck.GateFailure(f"gate {detail['gate']}", bad))
        return not bad

    step("read", read)
    if not passed(step("gate1", lambda: gate(1, quality.build_staging_report(staging)))):
        return result

    def write_staging():
        table = wh.write(staging, "stage_listing_feed", run_id)
        copy = wh.new_location("staging_csv", run_id)
        csv_feed.write_staging_csv(wh.read_path(table), copy)
        wh.publish_all({"stage_listing_feed": table, "staging_csv": copy}, run_id,
                       {"staging_csv": "csv"})
        return {"stage_listing_feed": table, "staging_csv": copy}

    staged = step("staging", write_staging)

    def write_core_step():
        paths = write_core(wh, wh.read_path(staged["stage_listing_feed"]), run_id)
        wh.publish_all(paths, run_id)
        return paths

    core_paths = step("core", write_core_step)
    result.tables.update(core_paths)
    t = stored(wh, core_paths)
    core_gate = step("gate2", lambda: gate(2, quality.build_core_report(
        t["dim_product"], t["dim_category"], t["bridge_product_category"], t["fact_review"])))
    if not passed(core_gate):
        return result

    def write_marts_step():
        paths = write_marts(wh, core_paths, run_id)
        wh.publish_all(paths, run_id)
        return paths

    mart_paths = step("marts", write_marts_step)
    result.tables.update(mart_paths)
    m = stored(wh, mart_paths)
    passed(step("gate3", lambda: gate(3, quality.build_mart_report(
        m["mart_product_performance"], m["mart_category_performance"], m["mart_review_quality"]))))
    return result


def report_frame(spark: SparkSession, result: RefreshResult) -> DataFrame:
    return spark.createDataFrame(result.report, GATE_REPORT_SCHEMA)


def build_core_job(spark: SparkSession, staging: DataFrame, wh: Warehouse) -> list[tuple[str, int]]:
    run_id = new_run_id()
    paths = write_core(wh, staging, run_id)
    wh.publish_all(paths, run_id)
    return table_counts(wh, paths)


def build_marts_job(spark: SparkSession, wh: Warehouse) -> list[tuple[str, int]]:
    """Rebuild the marts from the currently published core tables."""
    run_id = new_run_id()
    core_paths = {name: wh.current(name)[0] for name in CORE_TABLES}
    paths = write_marts(wh, core_paths, run_id)
    wh.publish_all(paths, run_id)
    return table_counts(wh, paths)


# Incremental maintenance -------------------------------------------------------

MERGED_PRODUCTS = "dim_product_merged"
MERGED_FILES_SCHEMA = "feed_file string, run_id string"


def merge_dim_product(spark: SparkSession, feed: DataFrame, wh: Warehouse) -> DataFrame:
    """Upsert the best line of each product from files not merged before.

    A line beats another with a higher rating_count (null loses), ties going
    to the smaller source_row_id. That order is total, so merging pending
    files one by one in landing order or all at once gives the same table;
    the job merges all pending files in one pass and records each file, and
    re-merging a file cannot change the table.
    """
    run_id = new_run_id()
    files_log = f"{wh.root}/_merged_files"
    merged = wh.read_log(files_log, MERGED_FILES_SCHEMA)
    pending = feed.join(merged.select("feed_file"), "feed_file", "left_anti")
    keep = DIM_PRODUCT_COLUMNS[1:] + ["source_row_id"]
    rank = highest_first_nulls_last("rating_count", "source_row_id")
    fresh = best_row_per_key(core.with_product(stage_listing_lines(pending)), ["product_id"], rank, keep)
    current = wh.current(MERGED_PRODUCTS)
    combined = fresh if current is None else wh.read_path(current[0]).unionByName(fresh)
    best = best_row_per_key(combined, ["product_id"], rank, keep).select(
        *DIM_PRODUCT_COLUMNS, "source_row_id"
    )
    path = wh.write_checked(best, MERGED_PRODUCTS, run_id, constraints_of("dim_product", {}))
    wh.publish(MERGED_PRODUCTS, path, run_id)
    pending.select("feed_file").distinct().withColumn("run_id", F.lit(run_id)).write.mode(
        "append"
    ).parquet(files_log)
    return wh.read_path(path)


# Queries over the landed tables ------------------------------------------------


def full_refresh_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query: gate report of a full refresh over the landed feed."""
    feed = tables.listing_feed(spark, source_dir)
    result = full_refresh(spark, feed, warehouse_for(spark, source_dir))
    if not result.ok:
        log.error(result.message)
    return report_frame(spark, result)


def build_core_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = stage_listing_lines(tables.listing_feed(spark, source_dir))
    counts = build_core_job(spark, staging, warehouse_for(spark, source_dir))
    return spark.createDataFrame(counts, TABLE_COUNT_SCHEMA)


def build_mart_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    staging = stage_listing_lines(tables.listing_feed(spark, source_dir))
    build_core_job(spark, staging, wh)
    return spark.createDataFrame(build_marts_job(spark, wh), TABLE_COUNT_SCHEMA)


def merge_dim_product_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge_dim_product(spark, tables.listing_feed(spark, source_dir), warehouse_for(spark, source_dir))


def quarantine_job(spark: SparkSession, staging: DataFrame, wh: Warehouse) -> dict[str, str]:
    """Write quarantined lines with their flags and publish the passing rows as staging."""
    run_id = new_run_id()
    bad, good = quality.build_quarantine(staging)
    paths = {
        "quarantined_lines": wh.write(bad, "quarantined_lines", run_id),
        "stage_listing_feed": wh.write(good, "stage_listing_feed", run_id),
    }
    wh.publish_all(paths, run_id)
    return paths


def staging_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query: write staging as a CSV copy, publish it, and read it back."""
    wh = warehouse_for(spark, source_dir)
    run_id = new_run_id()
    staging = stage_listing_lines(tables.listing_feed(spark, source_dir))
    path = wh.new_location("staging_csv", run_id)
    csv_feed.write_staging_csv(staging, path)
    wh.publish("staging_csv", path, run_id, "csv")
    return csv_feed.read_staging_csv(spark, wh.current("staging_csv")[0])


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query: quarantine rule-breaking staged lines and publish the rest."""
    wh = warehouse_for(spark, source_dir)
    staging = stage_listing_lines(tables.listing_feed(spark, source_dir))
    paths = quarantine_job(spark, staging, wh)
    return wh.read_path(paths["quarantined_lines"])
