"""The prospecting build: from raw extracts to the contactable prospect list.

Stages (each a DataFrame, built lazily and at most once per build):

    consolidated   site-month rows: live registry + sales + balance + representative
    confidence     one row per active site: totals, confidence level, revenue
    processed      confidence with missing revenue imputed
    trade_names    one trade name per taxpayer
    taxpayers      per-taxpayer roll-up with trade name and activity category
    segmented      prospect segments, one row per taxpayer
    presentable    excluded categories dropped, presentation columns
    contactable    individuals, plus companies present in the contact table
    handoff        (taxpayer, representative) of the contactable list

The heavy stages (consolidated, confidence, processed, taxpayers, segmented,
contactable) are materialised once per build. With ``out_dir`` set they are written as
Parquet under it and read back, so a rerun replaces every output; without it they are
written to a fresh scratch folder of the session workspace. Either way later stages start from
stored files: the plan of each stage stays small, the series expressions are evaluated
once, and recovery after a lost executor does not replay the whole upstream chain.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospecta.functions.identifiers import digits_to_long
from prospecta.operators import contacts, extracts, impute, names, segment, sites
from prospecta.operators.series import DEFAULT_PERIODS, DEFAULT_TOL
from prospecta.plans.consolidate import consolidate
from prospecta.sources.sinks import materialize, write_stage
from prospecta.sources.tables import Tables

PROSPECTING_LIST = "prospecting"

@dataclass(frozen=True)
class BuildParams:
    tol: float = DEFAULT_TOL
    periods: int = DEFAULT_PERIODS
    first_period: str = "2025/01"
    last_period: str = "2026/02"
    company_bands: tuple = segment.COMPANY_BANDS
    excluded_categories: tuple = segment.EXCLUDED_CATEGORIES
    key_list_name: str = PROSPECTING_LIST
    balance_account: str = extracts.MAIN_ACCOUNT


@dataclass
class ProspectBuild:
    tables: Tables
    params: BuildParams = field(default_factory=BuildParams)
    out_dir: str | None = None

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if self.out_dir is None:
            return materialize(df, name)
        return write_stage(df, f"{self.out_dir}/{name}")

    # inputs -------------------------------------------------------------------------
    @cached_property
    def live_registry(self) -> DataFrame:
        return extracts.live_registry(self.tables.taxpayer_registry)

    @cached_property
    def sales(self) -> DataFrame:
        p = self.params
        return extracts.monthly_sales(self.tables.site_month_summary, p.first_period, p.last_period)

    @cached_property
    def balance_rows(self) -> DataFrame:
        return extracts.balance_account_rows(self.tables.balance_accounts, self.params.balance_account)

    @cached_property
    def listed_keys(self) -> DataFrame:
        return extracts.keys_of(self.tables.key_list, self.params.key_list_name)

    @cached_property
    def representatives(self) -> DataFrame:
        t = self.tables
        return contacts.representative_lookup(t.payroll_affiliates, t.taxpayer_registry, self.listed_keys)

    # stages -------------------------------------------------------------------------
    @cached_property
    def consolidated(self) -> DataFrame:
        df = consolidate(self.live_registry, self.sales, self.balance_rows, self.representatives)
        return self._stage("consolidated", df)

    @cached_property
    def confidence(self) -> DataFrame:
        df = sites.site_confidence(self.consolidated, self.params.tol, self.params.periods)
        return self._stage("confidence", df)

    @cached_property
    def processed(self) -> DataFrame:
        df = impute.impute_revenue(self.confidence, self.params.periods)
        return self._stage("processed", df)

    @cached_property
    def trade_names(self) -> DataFrame:
        return names.trade_names(self.processed)

    @cached_property
    def taxpayers(self) -> DataFrame:
        df = segment.taxpayer_rollup(self.processed, self.trade_names, self.tables.activity_lookup)
        return self._stage("taxpayers", df)

    @cached_property
    def segmented(self) -> DataFrame:
        df = segment.segment_taxpayers(self.taxpayers, self.params.company_bands)
        return self._stage("segmented", df)

    @cached_property
    def presentable(self) -> DataFrame:
        df = segment.presentable_base(self.segmented, self.params.excluded_categories)
        return df if self.out_dir is None else self._stage("presentable", df)

    @cached_property
    def contactable(self) -> DataFrame:
        df = segment.contactable(self.presentable, self.tables.contact_reload)
        return self._stage("contactable", df)

    @cached_property
    def handoff(self) -> DataFrame:
        df = segment.contact_handoff(self.segmented, self.contactable)
        return df if self.out_dir is None else self._stage("handoff", df)

    def stage_keys(self) -> dict[str, DataFrame]:
        """Taxpayer ids of each funnel stage."""
        return {
            "consolidated": self.consolidated.select("taxpayer_id"),
            "active": sites.active_rows(self.consolidated).select("taxpayer_id"),
            "processed": self.processed.select("taxpayer_id"),
            "segmented": self.segmented.select("taxpayer_id"),
            "presentable": self.presentable.select("taxpayer_id"),
            "contactable": self.contactable.select("taxpayer_id"),
        }

    def run(self) -> DataFrame:
        """Build and write every stage and the funnel; returns the contactable list."""
        _ = self.handoff
        if self.out_dir is not None:
            funnel(self.stage_keys()).write.mode("overwrite").parquet(f"{self.out_dir}/funnel")
        return self.contactable


def marks_of(parts: dict[str, DataFrame]) -> DataFrame:
    """``taxpayer_id`` and, for each named part, whether it holds the taxpayer: one shuffle for all parts."""
    rows = None
    for name, keys in parts.items():
        marked = keys.select("taxpayer_id", *[F.lit(name == other).alias(other) for other in parts])
        rows = marked if rows is None else rows.unionByName(marked)
    return rows.where("taxpayer_id IS NOT NULL").groupBy("taxpayer_id").agg(*[F.bool_or(name).alias(name) for name in parts])


def prospect_decisions(build: ProspectBuild) -> DataFrame:
    """For every registered or earlier listed taxpayer, whether it is a prospect and what spoke against it.

    ``outcome`` is ``prospect`` or the first thing that rules it out: ``unregistered``, ``not_live``,
    ``no_sales``, ``outside_segment``, ``excluded_category`` or ``no_contact``. ``was_listed`` tells
    whether the key list holds it, and ``change`` whether it was ``kept``, ``dropped`` or is ``new``.
    """
    t = build.tables
    excluded = t.activity_lookup.where(F.col("tipo_actividad").isin(*build.params.excluded_categories))
    excluded = excluded.select(F.col("actividad_economica").alias("activity"))
    companies = build.segmented.where(F.col("kind") == segment.COMPANY)
    marks = marks_of({
        "listed": build.listed_keys.select(F.col("key").alias("taxpayer_id")),
        "registered": t.taxpayer_registry.select(F.col("numero_ruc").alias("taxpayer_id")),
        "live": build.live_registry.select(F.col("numero_ruc").alias("taxpayer_id")),
        "selling": sites.active_rows(build.consolidated),
        "segmented": build.segmented,
        "excluded": build.segmented.join(excluded, "activity", "left_semi"),
        "company": companies,
        "contact": t.contact_reload.select(digits_to_long("numero_ruc").alias("taxpayer_id")),
    })
    outcome = (
        F.when(~F.col("registered"), "unregistered")
        .when(~F.col("live"), "not_live")
        .when(~F.col("selling"), "no_sales")
        .when(~F.col("segmented"), "outside_segment")
        .when(F.col("excluded"), "excluded_category")
        .when(F.col("company") & ~F.col("contact"), "no_contact")
        .otherwise("prospect")
    )
    chosen = F.col("outcome") == "prospect"
    change = F.when(F.col("was_listed"), F.when(chosen, "kept").otherwise("dropped")).when(chosen, "new")
    return (
        marks.where("registered OR listed")
        .select("taxpayer_id", F.col("listed").alias("was_listed"), outcome.alias("outcome"))
        .withColumn("change", change)
    )


def funnel(stage_keys: dict[str, DataFrame]) -> DataFrame:
    """Distinct taxpayers per stage, drops between stages and share of the first stage.

    One shuffle tells for each taxpayer which stages hold it; only one row for each stage
    reaches the window that computes the drops.
    """
    sums = marks_of(stage_keys).agg(*[F.count_if(name).alias(name) for name in stage_keys])
    stages = [
        F.struct(F.lit(name).alias("stage"), F.lit(order).alias("stage_order"), F.col(name).alias("taxpayers"))
        for order, name in enumerate(stage_keys, start=1)
    ]
    counts = sums.select(F.inline(F.array(*stages)))
    w = Window.orderBy("stage_order")
    start = F.first("taxpayers").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select(
        "stage",
        "stage_order",
        "taxpayers",
        (F.lag("taxpayers").over(w) - F.col("taxpayers")).alias("dropped"),
        F.coalesce(F.try_divide(F.col("taxpayers").cast("double"), start) * 100.0, F.lit(0.0)).alias("pct_of_start"),
    )
