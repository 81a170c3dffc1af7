"""Ad-hoc analyst SQL over the marts: a read-only policy and audited answers.

Requests are reduced to their distinct SQL texts. These are few next to the data, and
only Spark's driver can parse or run them, so they pass through it a batch at a time;
decisions and answers go to the shared folder and are joined to the requests there.
An allowed text runs as a Spark job of its own. Rejected texts are parsed, never run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import sql_policy
from shelfline.operators.shared_tables import new_folder, stored
from shelfline.operators.store import Warehouse
from shelfline.plans import core, jobs, marts
from shelfline.plans.staging import staging_from_tables
from shelfline.sources import tables

log = logging.getLogger(__name__)

ANSWER_ROW_CAP = 200
TEXTS_AT_A_TIME = 1000
ANSWERS_AT_ONCE = 4

#: Errors that lie in a request's SQL or in the values it reads, not in the cluster.
FAULTS_OF_REQUEST = (
    AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException,
    NumberFormatException, SparkRuntimeException,
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (a request logged twice is an identical copy)."""
    return requests.dropDuplicates(["request_id"])


def _for_each_text(texts: DataFrame, handle: Callable[[list], list[tuple]], schema: str, purpose: str) -> DataFrame:
    """The rows that ``handle`` makes of the single column of ``texts``."""
    spark = texts.sparkSession
    path = new_folder(spark, purpose)
    rows = texts.toLocalIterator()
    while True:
        batch = [r[0] for r in islice(rows, TEXTS_AT_A_TIME)]
        spark.createDataFrame(handle(batch), schema).coalesce(1).write.mode("append").parquet(path)
        if len(batch) < TEXTS_AT_A_TIME:
            return spark.read.schema(schema).parquet(path)


def build_guard(requests: DataFrame) -> DataFrame:
    """(request_id, analyst, allowed, reason) for each distinct request."""
    spark = requests.sparkSession
    reqs = distinct_requests(requests).select("request_id", "analyst", "sql_text")
    assessed = _for_each_text(
        reqs.select("sql_text").distinct(),
        lambda batch: [(text, *sql_policy.assess(spark, text)) for text in batch],
        "sql_text string, allowed boolean, reason string",
        "sql-decisions",
    )
    out = reqs.join(assessed, reqs["sql_text"].eqNullSafe(assessed["sql_text"]), "left")
    return out.select("request_id", "analyst", "allowed", "reason")


@dataclass
class AnalystAnswer:
    """An analyst's SQL with its (lazy, capped) result over the marts."""

    sql: str
    rows: DataFrame


class RejectedQuery(ValueError):
    """The SQL broke the read-only policy; it was not run."""


def ask(spark: SparkSession, sql: str, limit: int = ANSWER_ROW_CAP) -> AnalystAnswer:
    """Check ``sql`` against the read-only policy, then run it over the marts.

    The marts must be visible as ``analytics.<mart>`` (see :func:`catalog_views`).
    Raises :class:`RejectedQuery` naming the reason when the policy says no.
    """
    allowed, reason = sql_policy.assess(spark, sql)
    if not allowed:
        raise RejectedQuery(reason)
    with sql_policy.quoted_names(spark):
        return AnalystAnswer(sql, spark.sql(sql_policy.statements(spark, sql)[0]).limit(limit))


def _answers(spark: SparkSession, texts: list[str]) -> list[tuple]:
    """(text, rows up to the cap, column names); both are null where the request itself is at fault."""

    def count(answer: AnalystAnswer | None) -> int | None:
        try:
            return answer and answer.rows.count()
        except FAULTS_OF_REQUEST as exc:
            log.warning("request failed: %s", exc)
            return None

    asked = []
    for text in texts:
        try:
            asked.append(ask(spark, text))
        except AnalysisException as exc:  # an allowed query may still name a column that is not there
            log.warning("request failed: %s", exc)
            asked.append(None)
    with ThreadPoolExecutor(ANSWERS_AT_ONCE) as pool:
        counts = list(pool.map(count, asked))
    return [(t, n, None if n is None else a.rows.columns) for t, a, n in zip(texts, asked, counts)]


def build_answers(spark: SparkSession, requests: DataFrame, mart_paths: dict[str, str]) -> DataFrame:
    """Assess every request, then run each distinct allowed text once."""
    reqs = distinct_requests(requests).select("request_id", "sql_text")
    assessed = reqs.join(build_guard(requests).select("request_id", "allowed"), "request_id")
    catalog_views(spark, mart_paths)
    answers = _for_each_text(
        assessed.where("allowed").select("sql_text").distinct(),
        lambda batch: _answers(spark, batch),
        "sql_text string, result_rows long, result_columns array<string>",
        "sql-answers",
    )
    return assessed.join(answers, "sql_text", "left").select(
        "request_id", "sql_text", "allowed", "result_rows", "result_columns"
    )


def catalog_views(spark: SparkSession, mart_paths: dict[str, str]) -> None:
    """Views ``analytics.<mart>`` over the given mart folders, plus bare-name views.

    Only view definitions change; no table or data is touched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_policy.ALLOWED_SCHEMA}")
    for name, path in mart_paths.items():
        qualified = f"{sql_policy.ALLOWED_SCHEMA}.{name}"
        location = path.replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM parquet.`{location}`")
        spark.table(qualified).createOrReplaceTempView(name)


def store_marts(wh: Warehouse, staging: DataFrame, run_id: str) -> dict[str, str]:
    """Store the three marts without publishing them; review lists are unpacked once for all."""
    # Marts ask of a text only whether there is one.
    text = F.when(marts.has_text(), F.lit("text")).alias("review_content_item")
    reviews = stored(core.review_rows(staging).select("product_id", "review_id", "user_id", text), "reviews")
    in_category = stored(core.build_product_top_category(staging), "top-categories")
    products = core.build_dim_product(staging, marts.PRODUCT_MART_COLUMNS[:8])
    name = "mart_product_performance"
    paths = {name: wh.write(marts.build_product_mart(products, reviews), name, run_id)}
    rest = {
        "mart_category_performance": marts.build_category_mart(in_category, wh.read_path(paths[name])),
        "mart_review_quality": marts.build_review_quality_mart(in_category, reviews),
    }
    return paths | {name: wh.write(mart, name, run_id) for name, mart in rest.items()}


# Queries over the landed tables ------------------------------------------------


def guard_analyst_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_guard(tables.analyst_requests(spark, source_dir))


def answer_analyst_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query: answer the logged requests over marts built from the landed feed.

    The marts are stored once for this run (unpublished) so every request
    reads the same files.
    """
    wh = jobs.warehouse_for(spark, source_dir)
    mart_paths = store_marts(wh, staging_from_tables(spark, source_dir), jobs.new_run_id())
    return build_answers(spark, tables.analyst_requests(spark, source_dir), mart_paths)
