"""Report arithmetic: shares and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(part: Column, total: Column) -> Column:
    """part / total as a double, 0 when the total is 0 or null."""
    return F.coalesce(F.try_divide(part.cast("double"), total.cast("double")), F.lit(0.0))


def pct(part: Column, total: Column) -> Column:
    """part / total * 100, 0 when the total is 0 or null."""
    return share(part, total) * F.lit(100.0)


def money(c: Column) -> Column:
    """Rounded to two places; null shown as 0."""
    return F.coalesce(F.round(c, 2), F.lit(0.0))
