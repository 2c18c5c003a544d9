"""Reports over the prospect list: headline figures and grouped summaries with totals.

Grouped summaries stack the group rows and a TOTAL row computed over all rows; shares
divide by the TOTAL row's distinct taxpayers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospecta.functions.money import money, share
from prospecta.operators.ranking import exact_medians, row_number_by

TOTAL_LABEL = "TOTAL"
LARGE_GROUP = 100


def headline(df: DataFrame) -> DataFrame:
    """Distinct taxpayers, distinct categories (null counted as one) and rows with a balance."""
    return df.agg(
        F.count_distinct("taxpayer_id").alias("taxpayers"),
        F.count_distinct(F.struct("category")).alias("categories"),
        F.count("balance").alias("with_balance"),
    )


def summary(
    df: DataFrame,
    by: str,
    revenue: str = "revenue_2025",
    ticket: str = "avg_ticket_2025",
    with_median: bool = False,
) -> DataFrame:
    """Per value of ``by`` plus a TOTAL row: taxpayers, share, mean revenue[, median ticket].

    The group rows come from a grouped aggregate and the TOTAL row from a global one, so
    the TOTAL row exists even for an empty list and is never confused with a null group.
    The one-row total is joined to the groups on a constant key to compute shares.
    """
    aggs = [F.count_distinct("taxpayer_id").alias("taxpayers"), F.avg(revenue).alias("_mean")]
    labelled = df.withColumn("label", F.col(by).cast("string"))
    groups = labelled.groupBy("label").agg(*aggs).withColumn("is_total", F.lit(False))
    total = df.agg(*aggs).select(F.lit(TOTAL_LABEL).alias("label"), "*").withColumn("is_total", F.lit(True))
    rows = groups.unionByName(total)
    if with_median:
        both = labelled.select("label", F.lit(False).alias("is_total"), ticket).unionByName(
            df.select(F.lit(TOTAL_LABEL).alias("label"), F.lit(True).alias("is_total"), ticket)
        )
        med = exact_medians(both, ["label", "is_total"], ticket, "_median").withColumnsRenamed(
            {"label": "_m_label", "is_total": "_m_total"}
        )
        rows = rows.join(
            med, rows["label"].eqNullSafe(med["_m_label"]) & (rows["is_total"] == med["_m_total"]), "left"
        ).drop("_m_label", "_m_total")
    rows = rows.withColumn("_one", F.lit(1))
    everyone = total.select(F.col("taxpayers").alias("_all"), F.lit(1).alias("_one"))
    joined = rows.join(F.broadcast(everyone), "_one")
    cols = [
        "label",
        "is_total",
        "taxpayers",
        share(F.col("taxpayers"), F.col("_all")).alias("share"),
        money(F.col("_mean")).alias("mean_revenue"),
    ]
    if with_median:
        cols.append(money(F.col("_median")).alias("median_ticket"))
        cols.append((~F.col("is_total") & (F.col("taxpayers") >= LARGE_GROUP)).alias("is_top"))
    return joined.select(*cols)


def report_by_kind(df: DataFrame) -> DataFrame:
    return summary(df, "kind")


def report_by_category(df: DataFrame) -> DataFrame:
    return summary(df, "category", with_median=True)


def prospect_report(df: DataFrame) -> DataFrame:
    """Both summaries stacked with a section column."""
    kind = report_by_kind(df).select(
        F.lit("kind").alias("section"), "*",
        F.lit(None).cast("double").alias("median_ticket"), F.lit(False).alias("is_top"),
    )
    category = report_by_category(df).select(F.lit("category").alias("section"), "*")
    return kind.unionByName(category)


def top_groups(df: DataFrame, group: str = "category", key: str = "taxpayer_id", k: int = 10) -> DataFrame:
    """The ``k`` groups with most distinct keys, ranked; ties by group ascending, null last."""
    counts = df.groupBy(group).agg(F.count_distinct(key).alias("taxpayers"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("taxpayers").desc(), F.col(group).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("rank", group, "taxpayers")


def level_histogram(confidence: DataFrame) -> DataFrame:
    """Sites per confidence level and how many had no revenue estimate before imputation."""
    return confidence.groupBy("level").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(F.col("revenue").isNull()).alias("needs_imputation"),
    )


def activity_coverage(consolidated: DataFrame) -> DataFrame:
    """Taxpayers with sales-less sites, with active sites, and the number of active sites."""
    no_sales = F.col("site_id").isNull()
    counts = consolidated.agg(
        F.count_distinct("taxpayer_id").alias("taxpayers"),
        F.count_distinct(F.when(no_sales, F.col("taxpayer_id"))).alias("taxpayers_without_sales"),
        F.count_distinct(F.when(~no_sales, F.col("taxpayer_id"))).alias("taxpayers_active"),
        F.count_distinct("site_id").alias("active_sites"),
    )
    return counts.select(
        "taxpayers",
        "taxpayers_without_sales",
        (share(F.col("taxpayers_without_sales"), F.col("taxpayers")) * 100.0).alias("pct_without"),
        "taxpayers_active",
        "active_sites",
    )


def sales_totals(sales: DataFrame, key: str = "numero_ruc") -> DataFrame:
    """Total amount and invoice count per taxpayer (null key rows form one group)."""
    return sales.groupBy(key).agg(
        F.sum("total_facturas").alias("total_amount"),
        F.sum("numero_facturas").alias("invoice_count"),
    )


def rank_by_amount(totals: DataFrame, key: str = "numero_ruc") -> DataFrame:
    """Rank by total amount descending, null totals last, ties by key; no limit."""
    order = [F.col("total_amount").desc_nulls_last(), F.col(key).asc_nulls_last()]
    return row_number_by(totals, order, "rank")
