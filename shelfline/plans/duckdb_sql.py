"""DuckDB statements of what the core queries return, for cross-checking.

Each ``sql/<name>.sql`` file computes one table from the tables it names.
:func:`duckdb_statement` stitches a file and everything it reads into one
statement over the raw input tables (``listing_feed`` and friends), filling
in the shared constants (null words, white space) and two macros for exact
rounded means and ratios.
"""

from __future__ import annotations

import re
from pathlib import Path

from shelfline.functions.text import NULL_WORDS, WHITESPACE, WS_CLASS
from shelfline.schemas import FEED_COLUMNS

SQL_DIR = Path(__file__).with_name("sql")

# What each stated table reads, besides the raw input tables.
DEPENDS = {
    "stage_listing_feed_base": [],
    "stage_listing_feed": ["stage_listing_feed_base"],
    "dim_product": ["stage_listing_feed"],
    "category_items": ["stage_listing_feed"],
    "dim_category": ["category_items"],
    "bridge_product_category": ["category_items", "dim_category"],
    "fact_review": ["stage_listing_feed"],
    "mart_product_performance": ["dim_product", "fact_review"],
    "kpi_top_products": ["fact_review", "dim_product"],
    "check_staging_rules": ["stage_listing_feed"],
    "profile_staging": ["stage_listing_feed"],
    "feed_manifest_reconciliation": [],
    "duplicate_feed_lines": [],
    "review_list_alignment": ["stage_listing_feed"],
    "product_relisting_summary": ["stage_listing_feed"],
    "category_edges": ["stage_listing_feed"],
    "category_lines": ["stage_listing_feed"],
    "daily_category_discounts": ["category_lines"],
    "rolling_category_discount_7d": ["category_lines"],
    "distinct_reviews": ["fact_review"],
    "category_level_coverage": ["dim_category", "bridge_product_category", "fact_review"],
    "discount_consistency": ["dim_product"],
    "quarantine_bad_lines": ["stage_listing_feed"],
    "raw_feed_profile": [],
    "review_text_metrics": ["fact_review"],
    "reviewer_name_conflicts": ["fact_review"],
    "category_name_variants": ["dim_category"],
    "full_refresh": ["check_staging_rules"],
    "resume_after_stop": ["full_refresh"],
    "build_core_tables": ["dim_product", "dim_category", "bridge_product_category", "fact_review"],
    "frequent_reviewers_approx": ["fact_review"],
    "co_reviewed_product_pairs": ["fact_review"],
    "product_price_history": ["stage_listing_feed"],
    "read_feed_csv": [],
    "staging_csv_export": ["stage_listing_feed"],
    "stream_feed_to_staging": ["stage_listing_feed"],
    "stream_product_review_counts": ["mart_product_performance"],
    "stream_daily_feed_volume": [],
    "merge_dim_product": ["stage_listing_feed"],
    "fact_review_keyed_layout": ["fact_review"],
    "resent_files": [],
    "review_links": ["fact_review"],
    "review_reach": ["review_links"],
    "shared_review_product_groups": ["review_reach"],
}
RECURSIVE = {"review_reach"}
FILES = {
    "stage_listing_feed_base": "stage_listing_feed",
    "stage_listing_feed": "stage_listing_feed_measures",
    "resume_after_stop": "resume_after_stop",
}
HELPERS = ("stage_listing_feed_base", "category_items", "category_lines", "review_links",
           "review_reach")
STATED = [n for n in DEPENDS if n not in HELPERS]


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _round_mean(x: str, places: str) -> str:
    p = 10 ** int(places)
    s = f"sum(CAST(round(({x}) * 1000000) AS HUGEINT))"
    n = f"CAST(count({x}) AS HUGEINT)"
    q = f"((2 * abs({s}) * {p} + {n} * 1000000) // (2 * {n} * 1000000))"
    return f"(CASE WHEN count({x}) = 0 THEN NULL ELSE CAST(sign({s}) * {q} AS DOUBLE) / {p} END)"


def _round_ratio(a: str, b: str, places: str) -> str:
    p = 10 ** int(places)
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE "
            f"CAST((2 * CAST({a} AS HUGEINT) * {p} + ({b})) // (2 * ({b})) AS DOUBLE) / {p} END)")


def _split_args(body: str) -> list[str]:
    args, depth, cur = [], 0, ""
    for ch in body:
        if ch == "," and depth == 0:
            args.append(cur.strip())
            cur = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        cur += ch
    return args + [cur.strip()]


def _expand(sql: str) -> str:
    sql = sql.replace("{NULL_WORDS}", ", ".join(_quote(w) for w in NULL_WORDS))
    sql = sql.replace("{WS_CHARS}", "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")")
    sql = sql.replace("{WS}", WS_CLASS)
    # Every raw cell with NULL spelled out, so a NULL differs from any text.
    cells = ", ".join(f"coalesce('=' || {c}, '-')" for c in FEED_COLUMNS)
    sql = sql.replace("{CELLS}", cells)
    macro = re.compile(r"\{(ROUND_MEAN|ROUND_RATIO)\((.*?)\)\}", re.S)
    while True:
        m = macro.search(sql)
        if not m:
            return sql
        args = _split_args(m.group(2))
        body = _round_mean(*args) if m.group(1) == "ROUND_MEAN" else _round_ratio(*args)
        sql = sql[: m.start()] + body + sql[m.end():]


def _text(name: str) -> str:
    raw = (SQL_DIR / f"{FILES.get(name, name)}.sql").read_text()
    body = "\n".join(line for line in raw.splitlines() if not line.startswith("--"))
    return _expand(body).strip()


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS[name]:
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def duckdb_statement(name: str) -> str:
    """One DuckDB statement computing ``name`` from the raw input tables."""
    chain = _order(name, [])
    ctes = [f"{n} AS (\n{_text(n)}\n)" for n in chain[:-1]]
    final = _text(name)
    head = "WITH RECURSIVE " if RECURSIVE & set(chain) else "WITH "
    return (head + ",\n".join(ctes) + "\n" + final) if ctes else final


def all_duckdb_statements() -> dict[str, str]:
    return {name: duckdb_statement(name) for name in STATED}
