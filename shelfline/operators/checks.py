"""Data-quality checks as tiny report DataFrames.

A report has the columns ``(check_name, violation_count)``. Checks are lazy;
a gate unions all of its checks and runs them as one Spark action, and only
the few report rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GateFailure(RuntimeError):
    """A quality gate found violations; the message lists every ``name=count``."""

    def __init__(self, gate: str, failures: list[tuple[str, int]]):
        self.gate = gate
        self.failures = failures
        listed = ", ".join(f"{n}={c}" for n, c in failures)
        super().__init__(f"{gate} failed: {listed}")


def _report(name: str, count: DataFrame) -> DataFrame:
    """One report row from a one-row, one-column count DataFrame."""
    return count.select(
        F.lit(name).alias("check_name"),
        F.coalesce(F.col(count.columns[0]), F.lit(0)).cast("long").alias("violation_count"),
    )


def rows_where(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Rows that satisfy ``predicate``."""
    return _report(name, df.agg(F.count_if(predicate)))


def duplicate_key_values(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once (not surplus rows); nulls group together."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _report(name, dup.agg(F.count(F.lit(1))))


def non_null_duplicate_key_values(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Key values with no null part that occur more than once (unique constraint)."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return duplicate_key_values(df.where(cond), name, keys)


def primary_key_violations(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Rows with a null key part plus key values occurring more than once."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = df.agg(F.count_if(any_null).alias("_nulls"))
    dups = df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    dup_count = dups.agg(F.count_if(F.col("_n") > 1).alias("_dups"))
    total = nulls.select(F.col("_nulls").alias("_v")).unionByName(
        dup_count.select(F.col("_dups").alias("_v"))
    )
    return _report(name, total.agg(F.sum("_v")))


def orphan_rows(
    child: DataFrame, parent: DataFrame, name: str, keys: Sequence[str], null_is_orphan: bool = True
) -> DataFrame:
    """Child rows whose key is absent from the parent.

    With ``null_is_orphan`` a null key counts (a left join plus ``IS NULL``);
    otherwise only non-null keys are checked (a foreign key).
    """
    c = child.select(*keys)
    if not null_is_orphan:
        c = c.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    missing = c.join(parent.select(*keys).distinct(), list(keys), "left_anti")
    return _report(name, missing.agg(F.count(F.lit(1))))


def is_empty(df: DataFrame, name: str) -> DataFrame:
    """1 when the table has no rows, else 0; reads at most one row."""
    return _report(name, df.limit(1).agg((F.count(F.lit(1)) == 0).cast("long")))


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def failures(report: DataFrame) -> list[tuple[str, int]]:
    """Collect a (small) report and return the checks with positive counts."""
    return [(r.check_name, int(r.violation_count)) for r in report.collect() if r.violation_count]


def enforce(report: DataFrame, gate: str) -> list[tuple[str, int]]:
    """Run a report; raise :class:`GateFailure` if any count is positive.

    Returns every report row as ``(check_name, violation_count)`` on success.
    """
    rows = [(r.check_name, int(r.violation_count)) for r in report.collect()]
    bad = [(n, c) for n, c in rows if c > 0]
    if bad:
        raise GateFailure(gate, bad)
    return rows
