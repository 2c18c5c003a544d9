"""Filling missing revenue estimates from group medians of complete sites.

Donors are sites with all expected months and a level above zero. A site whose revenue
is null takes ``N`` times the interpolated median of ``revenue / N`` over the donors of
its activity, or over all donors when its activity has none (or is null). With no
donors at all, revenue stays null.

Exact medians come from a distributed ranking (:func:`prospecta.operators.ranking.exact_medians`):
donor values are range-partitioned by (activity, value), so an activity holding a large
share of all sites is spread over many tasks, and only each group's middle rows are
kept. The per-activity medians form a table with one row per activity, and the overall
median exactly one row, which is broadcast on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta.operators.ranking import exact_medians
from prospecta.operators.series import DEFAULT_PERIODS


def donors(sites: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    return sites.where((F.col("n_periods") == periods) & (F.col("level") > 0))


def activity_medians(sites: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Interpolated median of monthly revenue per activity over donor sites."""
    monthly = (
        donors(sites, periods)
        .where(F.col("activity").isNotNull())
        .select("activity", (F.col("revenue") / F.lit(float(periods))).alias("_monthly"))
    )
    return exact_medians(monthly, ["activity"], "_monthly", "_group_median")


def overall_median(sites: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """One row: the donors' median revenue divided by the number of periods."""
    med = exact_medians(donors(sites, periods), [], "revenue", "_m")
    return med.select((F.col("_m") / F.lit(float(periods))).alias("_overall_median"))


def impute_revenue(sites: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Sites with null revenue filled from activity medians, else the overall median."""
    groups = activity_medians(sites, periods)
    overall = overall_median(sites, periods)
    overall = overall.withColumn("_one", F.lit(1))
    filled = (
        sites.join(groups, "activity", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(overall), "_one", "left")
    )
    fill = F.coalesce(F.col("_group_median"), F.col("_overall_median")) * F.lit(float(periods))
    return filled.withColumn("revenue", F.coalesce(F.col("revenue"), fill)).select(*sites.columns)


def approx_activity_medians(
    sites: DataFrame, periods: int = DEFAULT_PERIODS, accuracy: int = 10_000
) -> DataFrame:
    """Per activity (null included): donor count and approximate median monthly revenue.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    ``donors / accuracy``), so a hot activity costs a fixed amount of memory.
    """
    return donors(sites, periods).groupBy("activity").agg(
        F.count(F.lit(1)).alias("donors"),
        F.percentile_approx(F.col("revenue") / F.lit(float(periods)), 0.5, accuracy).alias("median_monthly"),
    )
