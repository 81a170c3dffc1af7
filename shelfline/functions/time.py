"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def feed_date_from_path(path: str | Column) -> Column:
    """The date written after ``feed_date=`` in a landed file's path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.to_date(F.regexp_extract(path, r"feed_date=(\d{4}-\d{2}-\d{2})", 1))
