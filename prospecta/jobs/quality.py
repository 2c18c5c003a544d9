"""Data-quality, profiling and payroll jobs over the source tables and build stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prospecta.operators import extracts, quality
from prospecta.plans.prospect import ProspectBuild
from prospecta.session import job_dir
from prospecta.sources.sinks import write_stage
from prospecta.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.monthly_sales(_t(spark, data_dir).site_month_summary)


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry sites breaking a validation rule, written as a quarantine table."""
    out = job_dir(spark, "registry_validation", data_dir)
    return write_stage(quality.registry_violations(_t(spark, data_dir).taxpayer_registry), f"{out}/quarantine")


def registry_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct status, activity, kind, regime and tax-flag combinations of the registry."""
    return quality.registry_profile(_t(spark, data_dir).taxpayer_registry)


def cadastre_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attribute combinations of the cadastre."""
    return quality.cadastre_profile(_t(spark, data_dir).cadastre)


def registry_cadastre_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and normalised status of each tax id in the registry and the cadastre."""
    t = _t(spark, data_dir)
    return quality.registry_cadastre_status(t.taxpayer_registry, t.cadastre)


def balance_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxpayer-years with more than one main-account balance row."""
    return quality.balance_duplicates(_t(spark, data_dir).balance_accounts)


def suspended_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspended taxpayers that still report monthly sales."""
    return quality.suspended_with_sales(_t(spark, data_dir).taxpayer_registry, _sales(spark, data_dir))


def key_list_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed key text: copies, integer value and whether it is invalid, unknown or matched."""
    t = _t(spark, data_dir)
    return extracts.key_list_match(t.key_list, t.taxpayer_registry)


def key_cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with unreadable keys, written as a quarantine table; rows whose keys
    all read as integers are written unchanged next to it."""
    summary = _t(spark, data_dir).site_month_summary
    out = job_dir(spark, "key_cast_quarantine", data_dir)
    extracts.key_cast_valid(summary).write.mode("overwrite").parquet(f"{out}/valid")
    return write_stage(extracts.key_cast_quarantine(summary), f"{out}/quarantine")


def summary_duplicate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated summary rows with their copies; also writes the summary with one copy each."""
    summary = _t(spark, data_dir).site_month_summary
    out = job_dir(spark, "summary_duplicate_quarantine", data_dir)
    summary.distinct().write.mode("overwrite").parquet(f"{out}/summary_unique")
    return write_stage(quality.summary_duplicates(summary), f"{out}/quarantine")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: reported amounts against ticket times invoice count."""
    return quality.revenue_reconciliation(_sales(spark, data_dir))


def site_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: first and last billed month, months billed and missing, completeness."""
    return quality.site_lifecycle(_sales(spark, data_dir))


def site_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and month: amount against the previous billed month."""
    return quality.site_month_over_month(_sales(spark, data_dir))


def taxpayer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered taxpayer: attributes, sites, billing, balance, contact, payroll."""
    t = _t(spark, data_dir)
    return quality.taxpayer_profile(
        t.taxpayer_registry, _sales(spark, data_dir), t.balance_accounts, t.contact_reload, t.payroll_affiliates
    )


def employer_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: payroll rows, distinct affiliates and affiliates with an email."""
    return quality.employer_headcount(_t(spark, data_dir).payroll_affiliates)


def multi_employer_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons affiliated with two or more employers, with the employers."""
    return quality.multi_employer_affiliates(_t(spark, data_dir).payroll_affiliates)


def taxonomy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the activity lookup: repeats, blank categories, uncovered activities."""
    t = _t(spark, data_dir)
    return quality.taxonomy_check(t.activity_lookup, extracts.live_registry(t.taxpayer_registry))


# checks over the build's stages ----------------------------------------------------------

def _build(spark: SparkSession, data_dir: str) -> ProspectBuild:
    return ProspectBuild(_t(spark, data_dir))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of consolidated sites with a value in each column, by column group."""
    return quality.column_coverage(_build(spark, data_dir).consolidated)


def positive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated site-month rows with each billing measure present and above zero."""
    return quality.positive_coverage(_build(spark, data_dir).consolidated)


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regime and kind values of the consolidated table, with row counts."""
    return quality.value_domains(_build(spark, data_dir).consolidated)


def activity_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling sites, invoices and amount per activity and month of the consolidated table."""
    return quality.activity_monthly_trend(_build(spark, data_dir).consolidated)


def coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and means of taxpayer variables per activity category."""
    return quality.coverage_by_category(_build(spark, data_dir).taxpayers)


def site_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the processed site table."""
    return quality.site_invariants(_build(spark, data_dir).processed)


def segment_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the segmented table."""
    return quality.segment_conformity(_build(spark, data_dir).segmented)


