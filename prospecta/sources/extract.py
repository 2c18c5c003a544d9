"""Landing source data as Parquet datasets.

* :func:`jdbc_source` reads a database query in parallel: the query becomes a ``dbtable``
  subquery, split into ranges of a numeric column so each executor holds one
  connection and fetches its slice in batches (``fetchsize``).
* :func:`land` writes any DataFrame as a dataset, widening decimals to double; an empty
  result writes nothing and a rerun replaces the earlier dataset.
* :func:`write_by_period` writes one output per month in a single pass
  (``partitionBy``), named by a prefix and the month.
* :func:`refresh_periods` keeps a month-partitioned dataset and replaces only the months
  being loaded (dynamic partition overwrite), so reruns and restarts are idempotent.
* :func:`scan_family` selects a family of monthly sources by a name pattern.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from prospecta.functions.periods import months_in, period_from_source


def jdbc_source(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
    properties: dict | None = None,
) -> DataFrame:
    """A database query as a DataFrame, read in ``num_partitions`` parallel ranges."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract_source")
        .option("fetchsize", str(fetch_size))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def widen_decimals(df: DataFrame) -> DataFrame:
    """Every decimal column cast to double (the nearest value); others unchanged."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _is_dataset(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def land(df: DataFrame, path: str) -> DataFrame | None:
    """Write ``df`` with decimals widened as the dataset at ``path`` and read it back.

    An empty result returns None. It creates no dataset, but an earlier one loses its rows.
    """
    out = widen_decimals(df)
    if out.isEmpty():
        if _is_dataset(df.sparkSession, path):
            out.limit(0).write.mode("overwrite").parquet(path)
        return None
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_by_period(
    df: DataFrame, path: str, period: Column, prefix: str, name_column: str = "output"
) -> DataFrame:
    """Write one output per month, named ``prefix + YYYY_MM``, and read everything back.

    ``period`` yields the month as ``YYYY_MM``. Months without rows write nothing; a
    rerun replaces all earlier outputs.
    """
    named = df.withColumn(name_column, F.concat(F.lit(prefix), period))
    named.write.mode("overwrite").partitionBy(name_column).parquet(path)
    return df.sparkSession.read.schema(named.schema).parquet(path).drop(name_column)


def month_key(period_label: Column) -> Column:
    """``YYYY/MM`` as ``YYYY-MM``, safe as a partition directory name."""
    return F.regexp_replace(period_label, "/", "-")


def refresh_periods(
    df: DataFrame,
    path: str,
    span: tuple[str, str] | None = None,
    period: str = "periodo",
    partition: str = "month",
) -> None:
    """Replace the stored months of ``span``, or those present in ``df``, and keep every other month.

    A month of the span without rows in ``df`` is replaced too: one row of nulls marks it as
    empty, and :func:`read_periods` leaves such rows out.

    Each written month is staged and swapped in as a whole directory, so a failed run
    leaves earlier months untouched, and repeating a run writes the same content.
    """
    out = df.withColumn(partition, month_key(F.col(period)))
    if span:
        months = df.sparkSession.createDataFrame([(m,) for m in months_in(*span)], "_month string")
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]
        out = out.unionByName(months.select(*nulls, month_key(F.col("_month")).alias(partition)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def read_periods(spark: SparkSession, path: str, schema: StructType, period: str = "periodo") -> DataFrame:
    rows = spark.read.parquet(path).where(F.col(period).isNotNull())
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def glob_to_regex(pattern: str) -> str:
    """A ``*`` wildcard pattern (case-sensitive, whole text) as a Java regex."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + r"\z"


def scan_family(df: DataFrame, source_column: str, pattern: str) -> DataFrame:
    """Rows whose source name matches ``pattern``, with origin and period label first."""
    source = F.col(source_column)
    # The fixed start is a filter that the Parquet scan can use to skip row groups.
    picked = df.where(source.startswith(pattern.split("*")[0]) & source.rlike(glob_to_regex(pattern)))
    rest = [c for c in df.columns if c != source_column]
    return picked.select(
        F.col(source_column).alias("origin"), period_from_source(source_column).alias("periodo"), *rest
    )


def read_key_file(spark: SparkSession, path: str, column: str, sep: str = "|") -> DataFrame:
    """Keys from a named column of a delimited file with a header; nulls dropped."""
    df = spark.read.option("header", True).option("sep", sep).csv(path)
    return df.select(F.col(column)).where(F.col(column).isNotNull()).distinct()


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A UTF-8 CSV lookup with a header row and quoted values that may contain commas."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )



def staged_results(df: DataFrame, view: str, statements: dict[str, str]) -> dict[str, DataFrame]:
    """Build ``df`` once as a temporary view and derive several results from it with SQL.

    ``df`` is persisted (memory, spilling to disk) so every statement reads the staged
    rows instead of recomputing them; each statement refers to the view by ``view``.
    """
    staged = df.persist()
    staged.createOrReplaceTempView(view)
    return {name: df.sparkSession.sql(sql) for name, sql in statements.items()}
