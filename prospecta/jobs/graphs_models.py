"""Groups, learned fills, and what has become of each taxpayer and site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prospecta.operators import contacts, declarations, extracts, forecast, graph, models, sites
from prospecta.plans import prospect
from prospecta.plans.prospect import ProspectBuild
from prospecta.sources.tables import Tables


def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxpayers grouped through shared or employed legal representatives."""
    t = Tables(spark, data_dir)
    return graph.corporate_groups(t.taxpayer_registry, t.payroll_affiliates)


def revenue_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted monthly revenue of sites graded zero, learned from complete sites."""
    return models.impute_with_model(ProspectBuild(Tables(spark, data_dir)).confidence)


def activity_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted categories for live registry activities missing from the lookup."""
    t = Tables(spark, data_dir)
    return models.classify_missing_activities(t.activity_lookup, extracts.live_registry(t.taxpayer_registry))


def site_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each site will probably bill in the month after the last known one, with a backtest on that one."""
    return forecast.forecast_revenue(extracts.monthly_sales(Tables(spark, data_dir).site_month_summary))


def declared_activity_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared activity with its category: filed by a clerk or learned from its words."""
    return declarations.categorize_declarations(Tables(spark, data_dir).activity_declarations)


def declared_category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category of declared activities, how reliably their words tell it."""
    return declarations.category_agreement(Tables(spark, data_dir).activity_declarations)


def corporate_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and prospect segment of each corporate group, with and without links by employment."""
    build = ProspectBuild(Tables(spark, data_dir))
    t = build.tables
    return graph.group_revenue(t.taxpayer_registry, t.payroll_affiliates, build.taxpayers, build.segmented)


def site_confidence_stability_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, its confidence level without and with the last month."""
    return sites.confidence_drift(ProspectBuild(Tables(spark, data_dir)).consolidated)


def prospect_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every taxpayer, whether it is a prospect now, what ruled it out, and what changed since the earlier list."""
    return prospect.prospect_decisions(ProspectBuild(Tables(spark, data_dir)))


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All known phones and emails of each registered taxpayer in one normal form."""
    t = Tables(spark, data_dir)
    return contacts.contact_directory(t.taxpayer_registry, t.contact_reload, t.payroll_affiliates)
