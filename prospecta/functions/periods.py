"""Period labels. A period is the text ``YYYY/MM``; monthly sources end in ``_YYYY_MM``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_PERIOD = "2025/01"
LAST_PERIOD = "2026/02"
EXPECTED_PERIODS = 14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_suffix(source_name: Column | str) -> Column:
    """The ``YYYY_MM`` ending of a monthly source name, or null."""
    return F.nullif(F.regexp_extract(_col(source_name), r"(\d{4}_\d{2})$", 1), F.lit(""))


def period_from_source(source_name: Column | str) -> Column:
    """``YYYY/MM`` from the ``_YYYY_MM`` ending of a monthly source name."""
    return F.regexp_replace(period_suffix(source_name), "_", "/")


def period_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY/MM`` from integer year and month columns."""
    return F.format_string("%04d/%02d", _col(year), _col(month))


def period_index(period: Column | str) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    p = _col(period)
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int") - 1


def months_between_labels(first: Column | str, last: Column | str) -> Column:
    """Calendar months from first to last, both included."""
    return period_index(last) - period_index(first) + 1


def months_in(first: str, last: str) -> list[str]:
    """All labels ``YYYY/MM`` from ``first`` to ``last``."""
    start, end = (int(label[:4]) * 12 + int(label[5:]) - 1 for label in (first, last))
    return [f"{m // 12:04d}/{m % 12 + 1:02d}" for m in range(start, end + 1)]
