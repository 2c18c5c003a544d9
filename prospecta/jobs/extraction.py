"""Extraction jobs of the three projects: prospecting, withholding and categories.

Each lands its datasets under the job's folder in the session workspace and returns the
main dataset read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.operators import contacts, deliveries, extracts, quality
from prospecta.operators.extracts import NoKeysError
from prospecta.plans import reports
from prospecta.session import job_dir
from prospecta.sources import extract
from prospecta.sources.monthly_files import read_monthly_files
from prospecta.sources.sinks import write_stage
from prospecta.sources.tables import SITE_MONTH_SUMMARY, Tables

WITHHOLDING_LIST = "withholding"
PROSPECTING_LIST = "prospecting"
SALES_PREFIX = "facturacion_"


def _sales(t: Tables) -> DataFrame:
    return extracts.monthly_sales(t.site_month_summary)


def _month_of(period_label: str = "periodo"):
    return F.regexp_replace(F.col(period_label), "/", "_")


def _listed_keys(t: Tables, name: str) -> DataFrame:
    keys = extracts.keys_of(t.key_list, name)
    if keys.isEmpty():
        raise NoKeysError(f"the {name} key list holds no valid key")
    return keys


def withholding_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of the withholding-list taxpayers, one dataset per month, plus the
    registry and cadastre attribute profiles. Refuses to run without a valid key."""
    t = Tables(spark, data_dir)
    keys = _listed_keys(t, WITHHOLDING_LIST)
    out = job_dir(spark, "withholding_extract", data_dir)
    rows = extracts.monthly_sales(extracts.filter_by_keys(t.site_month_summary, "ruc", keys))
    extract.land(quality.registry_profile(t.taxpayer_registry), f"{out}/registry_profile")
    extract.land(quality.cadastre_profile(t.cadastre), f"{out}/cadastre_profile")
    return extract.write_by_period(rows, f"{out}/sales", _month_of(), SALES_PREFIX)


def taxpayer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withholding-list taxpayers ranked by total billed amount, no limit."""
    t = Tables(spark, data_dir)
    listed = extracts.filter_by_keys(t.site_month_summary, "ruc", _listed_keys(t, WITHHOLDING_LIST))
    rows = extracts.monthly_sales(listed)
    return reports.rank_by_amount(reports.sales_totals(rows))


def prospect_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the prospecting inputs and returns one row per dataset with its row count.

    Refuses to run without a valid key on the prospecting list."""
    t = Tables(spark, data_dir)
    keys = _listed_keys(t, PROSPECTING_LIST)
    out = job_dir(spark, "prospect_extract", data_dir)
    datasets = {
        "informacion_general": extracts.live_registry(t.taxpayer_registry),
        "balances": extracts.balance_account_rows(t.balance_accounts),
        "contactabilidad": contacts.contact_lookup(t.payroll_affiliates, t.taxpayer_registry),
        "cedula_representantes": contacts.representative_lookup(t.payroll_affiliates, t.taxpayer_registry, keys),
    }
    counts = []
    for name, df in datasets.items():
        landed = extract.land(df, f"{out}/{name}")
        rows = df.limit(0) if landed is None else landed  # an empty dataset is listed with 0
        counts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    sales = extract.write_by_period(_sales(t), f"{out}/facturacion", _month_of(), SALES_PREFIX)
    counts.append(sales.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("facturacion").alias("dataset"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def category_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-level commercial category list."""
    cats = Tables(spark, data_dir).category_list
    return cats.select(
        F.col("categoria_principal").alias("main_category"), F.col("subcategoria").alias("subcategory")
    )


def registry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole registry, unfiltered, landed next to the category list."""
    t = Tables(spark, data_dir)
    out = job_dir(spark, "registry_snapshot", data_dir)
    extract.land(category_list_load(spark, data_dir), f"{out}/categorias")
    t.taxpayer_registry.write.mode("overwrite").parquet(f"{out}/base_rucs")
    return spark.read.parquet(f"{out}/base_rucs")


def invoice_extract(spark: SparkSession, data_dir: str, site_ids: DataFrame | None = None) -> DataFrame:
    """Invoice rows of 2025 for listed sites (all sites without a list), ids as text and
    totals as double, landed one dataset per month. Refuses a list without a valid key."""
    inv = Tables(spark, data_dir).invoices.where((F.col("anio") == 2025) & F.col("mes").between(1, 12))
    if site_ids is not None:
        inv = extracts.filter_by_keys(inv, "id_establecimiento", site_ids)
    rows = extract.widen_decimals(inv.drop("cargado_en"))
    out = job_dir(spark, "invoice_extract", data_dir)
    month = F.format_string("%04d_%02d", F.col("anio"), F.col("mes"))
    return extract.write_by_period(rows, f"{out}/facturas", month, "")


def source_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary landed as a dataset with decimals widened."""
    src = Tables(spark, data_dir).site_month_summary
    landed = extract.land(src, f"{job_dir(spark, 'source_landing', data_dir)}/site_month_summary")
    return landed if landed is not None else extract.widen_decimals(src).limit(0)


def period_family_scan(
    spark: SparkSession, data_dir: str, pattern: str = "resumen_establecimiento_2025_*"
) -> DataFrame:
    """The monthly summaries whose source name matches ``pattern``, by default those of 2025."""
    src = Tables(spark, data_dir).site_month_summary
    return extract.scan_family(src, "tabla_origen", pattern)


def sales_by_period_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales written as one output per month and read back."""
    rows = _sales(Tables(spark, data_dir))
    out = job_dir(spark, "sales_by_period_sink", data_dir)
    return extract.write_by_period(rows, f"{out}/sales", _month_of(), SALES_PREFIX)


# Load ranges used to show that split and repeated loads give one clean result.
REFRESH_RANGES = (("2025/01", "2025/06"), ("2025/07", "2025/12"), ("2026/01", "2026/02"), ("2025/04", "2025/09"))


def period_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the monthly sales in ranges into a month-partitioned dataset (one range
    twice) and returns the stored content."""
    t = Tables(spark, data_dir)
    path = f"{job_dir(spark, 'period_partition_refresh', data_dir)}/sales"
    for first, last in REFRESH_RANGES:
        extract.refresh_periods(extracts.monthly_sales(t.site_month_summary, first, last), path, (first, last))
    schema = extracts.monthly_sales(t.site_month_summary).schema
    return extract.read_periods(spark, path, schema)


def monthly_files_load(spark: SparkSession, data_dir: str, name: str = "*") -> DataFrame:
    """Load the monthly billing files of a folder, one for each month, and report on each month.

    The files are read once into a stage table. From it come the accepted rows, the rejected
    ones, and the report, each a dataset in the job's folder that a rerun replaces. ``name``
    picks files by the part of their name before the month.
    """
    out = job_dir(spark, "monthly_files_load", data_dir)
    files = read_monthly_files(spark, data_dir, SITE_MONTH_SUMMARY, name)
    loaded = write_stage(deliveries.loaded_rows(files), f"{out}/loaded")
    rows = loaded.drop("copies", "accepted")
    write_stage(rows.where(loaded["accepted"]), f"{out}/accepted")
    write_stage(rows.where(~loaded["accepted"]), f"{out}/rejected")
    return write_stage(deliveries.delivery_report(loaded), f"{out}/report")
