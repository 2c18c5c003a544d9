"""Distributed row numbers and exact medians over a total order.

``Window.orderBy`` without a partition moves every row into one task, and a window
partitioned by a hot key puts that key's rows in one task. Here rows are
range-partitioned on the sort key instead (a hot key spreads over several partitions)
and sorted within partitions. Each row gets its position inside its partition; each partition's total gives its starting offset through a small table with
one row per partition, broadcast back. The partitioned rows are stored once, so both
passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospecta.sources.sinks import materialize


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _offsets(staged: DataFrame, measure: Column) -> DataFrame:
    totals = staged.groupBy("_pid").agg(F.sum(measure).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset"))


def row_number_by(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based row numbers of ``df`` in the total order ``order``."""
    staged = materialize(
        df.repartitionByRange(_partitions(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ranked",
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        staged.join(F.broadcast(_offsets(staged, F.lit(1))), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )


def exact_medians(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """Interpolated median of the non-null ``value`` per group (null groups included).

    Values are ranked in one global order (group, value); each group's first rank and
    size come from a grouped aggregate, and only the one or two middle rows per group
    are kept. No group's values are gathered into a single task.
    """
    keys = list(groups) or ["_all"]
    rows = df.where(F.col(value).isNotNull())
    if not groups:
        rows = rows.withColumn("_all", F.lit(0))
    rows = rows.select(*keys, F.col(value).cast("double").alias("_v"))
    order = [F.col(g).asc_nulls_first() for g in keys] + [F.col("_v").asc()]
    ranked = row_number_by(rows, order, "_rank")
    bounds = ranked.groupBy(*[F.col(g).alias(f"_key{i}") for i, g in enumerate(keys)]).agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    joined = ranked.join(bounds, [F.col(g).eqNullSafe(F.col(f"_key{i}")) for i, g in enumerate(keys)])
    pos = F.col("_rank") - F.col("_first")
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    middle = joined.where((pos == lo) | (pos == hi)).select(
        *keys, "_v", (pos == lo).alias("_is_lo"), (pos == hi).alias("_is_hi")
    )
    agg = middle.groupBy(*keys).agg(
        F.max(F.when(F.col("_is_lo"), F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_is_hi"), F.col("_v"))).alias("_b"),
    )
    median = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(F.col("_a") * 0.5 + F.col("_b") * 0.5)
    return agg.select(*groups, median.alias(name))
