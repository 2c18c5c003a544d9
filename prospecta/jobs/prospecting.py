"""Prospecting jobs: extraction selections, the build's stages and its reports.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over the source
tables in ``data_dir``. Jobs whose output is a stored stage write it under the job's
folder in the session workspace (see :mod:`prospecta.session`) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.functions.identifiers import representative_id
from prospecta.functions.periods import FIRST_PERIOD, LAST_PERIOD
from prospecta.operators import contacts, extracts, impute, names, segment, series, sites
from prospecta.plans import reports
from prospecta.plans.prospect import ProspectBuild, funnel as funnel_table
from prospecta.session import job_dir
from prospecta.sources.sinks import write_stage
from prospecta.sources.tables import Tables


def _build(spark: SparkSession, data_dir: str, job: str | None = None) -> ProspectBuild:
    out = job_dir(spark, job, data_dir) if job else None
    return ProspectBuild(Tables(spark, data_dir), out_dir=out)


# extraction selections -------------------------------------------------------------

def live_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of taxpayers that are not suspended, seven columns."""
    return extracts.live_registry(Tables(spark, data_dir).taxpayer_registry)


def monthly_sales_extract(
    spark: SparkSession, data_dir: str, first: str = FIRST_PERIOD, last: str = LAST_PERIOD
) -> DataFrame:
    """Monthly site billing summaries of ``first`` to ``last`` (``YYYY/MM``) with integer keys.

    Rows whose keys do not read as integers stay (with null keys); they are also stored
    as a quarantine table, one row per bad key column, for follow-up.
    """
    summary = Tables(spark, data_dir).site_month_summary
    out = job_dir(spark, "monthly_sales_extract", data_dir)
    extracts.key_cast_quarantine(summary).write.mode("overwrite").parquet(f"{out}/key_quarantine")
    return extracts.monthly_sales(summary, first, last)


def balance_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main balance-sheet account rows of the yearly balances."""
    return extracts.balance_account_rows(Tables(spark, data_dir).balance_accounts)


def representative_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry representative ids normalised to ten digits (individuals derive theirs)."""
    reg = Tables(spark, data_dir).taxpayer_registry
    rows = reg.select(
        "numero_ruc", "tipo_contribuyente",
        F.col("identificacion_representante_legal").alias("raw_id"),
    ).distinct()
    return rows.withColumn(
        "rep_id", representative_id("tipo_contribuyente", "numero_ruc", "raw_id")
    )


def key_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integer keys per list of the key list."""
    return extracts.read_keys(Tables(spark, data_dir).key_list)


def contact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One contact row per employer with a representative found in the payroll."""
    t = Tables(spark, data_dir)
    return contacts.contact_lookup(t.payroll_affiliates, t.taxpayer_registry)


def representative_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative id and address of the prospecting-list taxpayers."""
    return _build(spark, data_dir).representatives


# the build's stages ------------------------------------------------------------------

def consolidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated site-month table, written as a dataset."""
    return _build(spark, data_dir, "consolidate_sites").consolidated


def site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active site: attributes, ordered month list, period count and totals."""
    return sites.site_rollup(_build(spark, data_dir).consolidated)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = extracts.monthly_sales(Tables(spark, data_dir).site_month_summary)
    return sales.where(F.col("id_establecimiento").isNotNull()).withColumnsRenamed(
        {"id_establecimiento": "site_id", "periodo": "period", "numero_facturas": "invoice_count",
         "total_facturas": "amount", "ticket_promedio": "avg_ticket"}
    )


def stable_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable mean per site and billing measure."""
    source_names = {"invoice_count": "numero_facturas", "amount": "total_facturas",
                    "avg_ticket": "ticket_promedio"}
    grouped = _series(spark, data_dir).groupBy("site_id").agg(
        *[series.sorted_non_null(F.collect_list(m)).alias(m) for m in series.MEASURES]
    )
    stacked = grouped.select(
        "site_id",
        F.explode(F.array(*[
            F.struct(F.lit(source_names[m]).alias("measure"), F.col(m).alias("values"))
            for m in series.MEASURES
        ])).alias("_m"),
    )
    return stacked.select(
        "site_id",
        F.col("_m.measure").alias("measure"),
        F.size("_m.values").cast("long").alias("n_values"),
        series.stable_mean(F.col("_m.values")).alias("stable_mean"),
    )


def series_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability grade 0/1/2 of each site's monthly series."""
    grouped = _series(spark, data_dir).groupBy("site_id").agg(
        series.collect_months().alias("months"), F.count(F.lit(1)).alias("n_rows")
    )
    arrays = [series.field_array(F.col("months"), m) for m in series.MEASURES]
    return grouped.select("site_id", "n_rows", series.stability_grade(arrays).alias("grade"))


def site_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active site: totals, confidence level and lifted revenue estimate."""
    return _build(spark, data_dir).confidence


def site_revenue_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed site table with missing revenue imputed, written as a dataset."""
    return _build(spark, data_dir, "site_revenue_imputed").processed


def trade_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade name of each taxpayer with a selling site."""
    return names.trade_names(_build(spark, data_dir).confidence)


def trade_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and first positions of each taxpayer's selling-site names."""
    return names.name_token_counts(_build(spark, data_dir).confidence)


def taxpayer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed sites rolled up to taxpayers with trade name and category."""
    return _build(spark, data_dir).taxpayers


def level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites per confidence level and how many needed imputation."""
    return reports.level_histogram(_build(spark, data_dir).confidence)


def segment_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented taxpayers, written as a dataset."""
    return _build(spark, data_dir, "segment_taxpayers").segmented


def presentable_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented taxpayers outside excluded categories, presentation columns."""
    return _build(spark, data_dir, "presentable_base").presentable


def prospect_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build, writing every stage; returns the contactable prospect list."""
    return _build(spark, data_dir, "prospect_base").run()


def contact_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax id and representative id of every contactable taxpayer, written."""
    return _build(spark, data_dir, "contact_handoff").handoff


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxpayers at each of the six stages of the build."""
    return funnel_table(_build(spark, data_dir).stage_keys())


def rimpe_lost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplified-regime taxpayers the segmentation lost; the counts before, after and
    lost are stored next to the list."""
    b = _build(spark, data_dir)
    out = job_dir(spark, "rimpe_lost_audit", data_dir)
    lost = write_stage(segment.rimpe_lost(b.processed, b.segmented), f"{out}/lost")
    segment.rimpe_counts(b.processed, b.segmented, lost).write.mode("overwrite").parquet(f"{out}/counts")
    return lost


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with most segmented taxpayers."""
    return reports.top_groups(_build(spark, data_dir).segmented)


def report_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the prospect list: taxpayers, categories, taxpayers with a balance."""
    return reports.headline(_build(spark, data_dir).contactable)


def report_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospect report by taxpayer kind: taxpayers, share, mean revenue, total row."""
    return reports.report_by_kind(_build(spark, data_dir).contactable)


def report_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospect report by category: taxpayers, share, mean revenue, median ticket, total row."""
    return reports.report_by_category(_build(spark, data_dir).contactable)


def prospect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and category sections of the prospect report, with totals; the headline
    figures are stored next to it."""
    final = _build(spark, data_dir).contactable
    out = job_dir(spark, "prospect_report", data_dir)
    reports.headline(final).write.mode("overwrite").parquet(f"{out}/headline")
    return reports.prospect_report(final)


def activity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxpayers with sales-less sites, with active sites, and the number of active sites."""
    return reports.activity_coverage(_build(spark, data_dir).consolidated)


def sales_by_taxpayer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount and invoice count per taxpayer over all months."""
    return reports.sales_totals(extracts.monthly_sales(Tables(spark, data_dir).site_month_summary))


def approx_activity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median monthly revenue of donor sites per activity (for large data)."""
    conf = _build(spark, data_dir).confidence
    return impute.approx_activity_medians(conf)

