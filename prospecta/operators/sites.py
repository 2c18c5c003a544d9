"""Site grain: rolling consolidated site-month rows up to one row per site.

One shuffle on ``site_id``, with a fixed number of partitions: grading a site is CPU
work on a few dozen values, so the stage keeps its full parallelism instead of letting
adaptive execution merge the (small) site-level partitions into a few tasks. The
aggregate reuses this partitioning, so it adds no second shuffle. Each site's month rows are collected into an array of at
most a few dozen structs (months times any join multiplicity), which is what the
series operators grade; attributes come from the row with the earliest period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.periods import LAST_PERIOD
from prospecta.operators.series import (
    DEFAULT_PERIODS,
    DEFAULT_TOL,
    MEASURES,
    collect_months,
    confidence_level,
    field_array,
    grade_sites,
    stability_grade,
)

SITE_ATTRIBUTES = (
    "taxpayer_id", "site_no", "legal_name", "site_name", "regime", "kind", "activity",
    "rep_id", "balance",
)

SITE_CONFIDENCE_COLUMNS = (
    "site_id", *SITE_ATTRIBUTES, "n_periods", "invoice_count", "avg_ticket", "level", "revenue",
)


def active_rows(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows that matched sales."""
    return consolidated.where(F.col("site_id").isNotNull())


def site_rollup(consolidated: DataFrame) -> DataFrame:
    """One row per active site with its ordered month list and simple totals."""
    # earliest period first; among rows of that period (which differ only when a
    # taxpayer has several balance rows) a missing balance, then the smallest one
    first_row = F.struct(F.col("period"), F.col("balance").isNotNull(), F.col("balance"))
    attrs = F.min_by(F.struct(*SITE_ATTRIBUTES), first_row).alias("_a")
    rows = active_rows(consolidated)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = rows.repartition(parts, "site_id").groupBy("site_id").agg(
        attrs,
        collect_months().alias("months"),
        F.count("period").alias("n_periods"),
        F.coalesce(F.sum("invoice_count"), F.lit(0.0)).alias("invoice_count"),
        F.avg("avg_ticket").alias("avg_ticket"),
    )
    return grouped.select(
        "site_id", *[F.col(f"_a.{c}").alias(c) for c in SITE_ATTRIBUTES],
        "months", "n_periods", "invoice_count", "avg_ticket",
    )


def site_confidence(
    consolidated: DataFrame, tol: float = DEFAULT_TOL, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Per active site: attributes, totals, confidence level 0-3 and estimated revenue."""
    graded = grade_sites(site_rollup(consolidated), tol=tol, periods=periods)
    return graded.select(*SITE_CONFIDENCE_COLUMNS)


def confidence_drift(
    consolidated: DataFrame, last: str = LAST_PERIOD, tol: float = DEFAULT_TOL, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """How each site's confidence level changes when the month ``last`` is added to its series.

    Both levels come from the same collected months: ``level_before`` leaves out the last one
    and expects one month less (null if nothing remains), ``level_after`` is the level of
    :func:`site_confidence`. A ``fragile`` site changes its level.
    """
    earlier = F.filter("months", lambda month: month["period"] != last)
    series = site_rollup(consolidated).select("site_id", "months", earlier.alias("earlier"))

    def level(months: str, expected: int) -> Column:
        grade = stability_grade([field_array(F.col(months), measure) for measure in MEASURES], tol)
        return confidence_level(grade, F.size(months), expected)

    graded = series.select(
        "site_id",
        F.size("earlier").cast("long").alias("n_before"),
        F.size("months").cast("long").alias("n_after"),
        F.when(F.size("earlier") > 0, level("earlier", periods - 1)).alias("level_before"),
        level("months", periods).alias("level_after"),
    )
    drift = F.col("level_after").cast("int") - F.col("level_before")
    return graded.withColumn("drift", drift).withColumn("fragile", F.coalesce(F.col("drift") != 0, F.lit(False)))
