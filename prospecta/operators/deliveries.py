"""Checking monthly deliveries: repeats, unreadable keys, and sites that come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospecta.functions.identifiers import digits_to_long
from prospecta.functions.periods import period_from_source
from prospecta.operators.extracts import SALES_KEYS


def loaded_rows(deliveries: DataFrame) -> DataFrame:
    """Each distinct row of a delivery once, with its ``period``, number of ``copies`` and whether it is ``accepted``.

    A row is accepted if its three keys can be read as integers.
    """
    accepted = F.lit(True)
    for key in SALES_KEYS:
        accepted = accepted & digits_to_long(key).isNotNull()
    counted = deliveries.groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.withColumn("period", period_from_source("origin")).withColumn("accepted", accepted)


def delivery_report(loaded: DataFrame) -> DataFrame:
    """One row for each delivered month, to tell whether its delivery looks complete.

    ``row_count`` as delivered, surplus ``repeats``, and ``rejected`` rows; of the accepted ones
    the ``sites``, ``new_sites`` that no earlier month has, ``lost_sites`` that only the delivery
    before has, and the ``amount``.
    """
    fine = F.col("accepted")
    totals = loaded.groupBy("period").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum((~fine).cast("long")).alias("rejected"),
        F.sum(F.when(fine, F.col("total_facturas"))).cast("double").alias("amount"),
    )
    # One row for each month, so this window holds few rows.
    totals = totals.withColumn("place", F.row_number().over(Window.orderBy("period")))
    seen = loaded.where(fine).select("period", digits_to_long("id_establecimiento").alias("site")).distinct()
    seen = seen.join(totals.select("period", "place"), "period")
    of_site = Window.partitionBy("site").orderBy("place")
    seen = seen.select(
        "place",
        F.lag("place").over(of_site).isNull().alias("is_new"),
        F.coalesce(F.lead("place").over(of_site) > F.col("place") + 1, F.lead("place").over(of_site).isNull()).alias("leaves"),
    )
    sites = seen.groupBy("place").agg(
        F.count(F.lit(1)).alias("sites"), F.sum(F.col("is_new").cast("long")).alias("new_sites"),
        F.sum(F.col("leaves").cast("long")).alias("leaving"),
    )
    lost = sites.select((F.col("place") + 1).alias("place"), F.col("leaving").alias("lost_sites"))
    none = F.lit(0).cast("long")
    return totals.join(sites, "place", "left").join(lost, "place", "left").select(
        "period", "row_count", "repeats", "rejected",
        *[F.coalesce(c, none).alias(c) for c in ("sites", "new_sites", "lost_sites")], "amount",
    )
