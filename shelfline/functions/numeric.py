"""Exact rounded means and ratios.

Means over doubles depend on summation order, and rounding a double such as
1.005 can go either way. These helpers sum in decimal, divide with an exact
integral quotient and round half away from zero, so the result is the same on
every partitioning and equals what a decimal database returns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values count with up to 18 decimal places. From this size on, they leave a
# decimal sum too little room, and the mean is taken over doubles.
LARGE = 1e9
_SUM = "decimal(38,18)"


def _half_away_quotient(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places) half away from zero, as a double.

    ``num`` is an exact decimal and ``den`` a non-negative count. The whole part is
    an integral division; what is left over is below ``den``, so it can be scaled up
    without losing digits: (2 * rest * 10^places + den) div (2 * den).
    """
    scale = 10**places
    count = F.nullif(den, F.lit(0)).cast("decimal(18,0)")
    whole = F.call_function("div", F.abs(num), count)
    rest = (F.abs(num) % count).cast("decimal(30,18)")
    part = F.call_function("div", rest * F.lit(Decimal(2 * scale)) + count, count * F.lit(Decimal(2)))
    magnitude = (whole * F.lit(scale) + part).cast("double") / F.lit(float(scale))
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def rounded_ratio(part: Column, whole: Column, places: int) -> Column:
    """Exact ``part / whole`` of two counts, rounded half away from zero; null if whole is 0."""
    return _half_away_quotient(part.cast("decimal(38,0)"), whole, places)


def mean_parts(c: str | Column) -> dict[str, Column]:
    """Aggregates from which :func:`rounded_mean` gives the mean of ``c``.

    Parts of several groups add up to those of all their rows.
    """
    c = F.col(c) if isinstance(c, str) else c
    small = F.abs(c) < F.lit(LARGE)
    return {
        "total": F.sum(F.when(small, c).cast(_SUM)),
        "rough_total": F.sum(c),
        "large": F.count(F.when(~small, 1)),
        "values": F.count(c),
    }


def rounded_mean(parts: dict[str, Column], places: int) -> Column:
    """Mean rounded half away from zero; null without values."""
    exact = _half_away_quotient(parts["total"], parts["values"], places)
    rough = F.round(parts["rough_total"] / F.nullif(parts["values"], F.lit(0)), places)
    return F.when(parts["large"] > 0, rough).otherwise(exact)


def exact_avg(c: str | Column, places: int) -> Column:
    """Aggregate: exact mean of non-null values rounded to ``places``; null if none."""
    return rounded_mean(mean_parts(c), places)
