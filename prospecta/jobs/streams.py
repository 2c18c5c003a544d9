"""Jobs that read the invoices as a stream.

Each run streams the files of the invoices table into a log of its own, so its result always
shows the table as it is. A standing stream keeps one log and one checkpoint instead and
resumes from them (:mod:`prospecta.streaming.invoices`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from prospecta.session import scratch_dir
from prospecta.sources.tables import INVOICES
from prospecta.streaming import invoices
from prospecta.streaming.keyed_log import KeyedLog


def _streamed(spark: SparkSession, data_dir: str, new_log: Callable[[str], KeyedLog]) -> DataFrame:
    run = scratch_dir(spark, "invoice-stream")
    log = new_log(f"{run}/log")
    # As a pattern, the path may lead to a single file as well as to a folder of files.
    stream = invoices.invoice_stream(spark, f"{data_dir.rstrip('/')}/invoices.parquet*")
    invoices.run_into_log(stream, log, f"{run}/checkpoint").awaitTermination()
    return log.read(spark, INVOICES)


def invoice_stream_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-month billing from the invoice stream, each invoice counted once by its first load."""
    return invoices.site_month(_streamed(spark, data_dir, invoices.first_load_log))


def late_invoice_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and amount per issue month that were loaded on time, late and very late."""
    return invoices.delay_buckets(_streamed(spark, data_dir, invoices.first_load_log))


def invoice_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice table after all loads: one row per invoice, as its last load left it."""
    return _streamed(spark, data_dir, invoices.last_load_log)
