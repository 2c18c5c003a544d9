"""Streaming jobs over invoices as they load.

Invoices land as files in a folder, in load order, possibly months after issue and
possibly re-sent. A Structured Streaming query reads the folder and hands every
micro-batch to a :class:`~prospecta.streaming.keyed_log.KeyedLog` keyed by invoice
identity, so each invoice is stored once with its first-loaded row (or, for the upsert
table, its last-loaded row). The stream's checkpoint records which files were consumed
and which batches committed; together with the per-batch folders this gives
exactly-once results across stops and restarts.

Views over the log:

* :func:`site_month` rebuilds site-month billing, counting each invoice once in its
  issue month however late it arrived;
* :func:`delay_buckets` counts invoices by issue month and load delay (on time, late,
  very late), using each invoice's first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prospecta.operators.invoices import IDENTITY, issue_date, monthly_rollup
from prospecta.sources.tables import INVOICES
from prospecta.streaming.keyed_log import KeyedLog

LOAD_TIME = "cargado_en"
ON_TIME_DAYS = 2
LATE_DAYS = 30


def first_load_log(path: str) -> KeyedLog:
    return KeyedLog(path, IDENTITY, LOAD_TIME, keep="first")


def last_load_log(path: str) -> KeyedLog:
    return KeyedLog(path, IDENTITY, LOAD_TIME, keep="last")


def invoice_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INVOICES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_into_log(
    stream: DataFrame, log: KeyedLog, checkpoint: str, available_now: bool = True, compact_every: int = 16
) -> StreamingQuery:
    """Start the query that merges every micro-batch of ``stream`` into ``log``.

    Every ``compact_every`` batches the log is folded into a new snapshot, so reads
    stay proportional to the table rather than to the number of batches.
    """
    schema = stream.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.merge(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(batch.sparkSession, schema)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def site_month(first_loads: DataFrame) -> DataFrame:
    """Site-month invoice count, amount and mean ticket from first-loaded invoices."""
    return monthly_rollup(first_loads)


def delay_buckets(first_loads: DataFrame) -> DataFrame:
    """Invoices and amount per issue month and load-delay bucket (first load counts)."""
    day = issue_date()
    delay_us = F.unix_micros(F.col(LOAD_TIME)) - F.unix_date(day).cast("long") * F.lit(86_400_000_000)
    day_us = 86_400_000_000
    bucket = (
        F.when(delay_us < ON_TIME_DAYS * day_us, "on_time")
        .when(delay_us <= LATE_DAYS * day_us, "late")
        .otherwise("very_late")
    )
    rows = first_loads.where(day.isNotNull()).select("anio", "mes", bucket.alias("bucket"), "total")
    return rows.groupBy("anio", "mes", "bucket").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("double").alias("amount")
    )
