"""Taxpayer grain: roll-up, segmentation, exclusion, presentation and the contact gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.identifiers import COMPANY, INDIVIDUAL, digits_to_long

SIMPLIFIED_REGIME = "RIMPE"

# Company revenue bands kept by the segmentation, both ends included; the gap between
# them is left out.
COMPANY_BANDS = ((500_000.0, 990_000.0), (1_000_000.0, 5_000_000.0))

# Activity categories whose taxpayers are not prospected.
EXCLUDED_CATEGORIES = (
    "CONSTRUCCION",
    "SERVICIOS PROFESIONALES Y CIENTIFICOS",
    "ACTIVIDADES INMOBILIARIAS",
    "ASOCIACIONES Y ORGANIZACIONES",
    "ELECTRICIDAD, GAS Y AGUA",
    "ADMINISTRACION PUBLICA",
    "SERVICIOS ADMINISTRATIVOS Y DE APOYO",
    "ALQUILER DE BIENES",
    "MINERIA Y EXTRACCION",
    "GESTION DE RESIDUOS",
    "SERVICIOS PERSONALES",
    "SERVICIOS HOSPITALARIOS",
)

TAXPAYER_ATTRIBUTES = ("legal_name", "regime", "kind", "activity", "rep_id", "balance")

TAXPAYER_COLUMNS = (
    "taxpayer_id", *TAXPAYER_ATTRIBUTES, "level", "invoice_count", "revenue", "avg_ticket",
    "trade_name", "category", "short_desc",
)

PRESENTATION_COLUMNS = (
    ("taxpayer_id", "taxpayer_id"), ("legal_name", "legal_name"), ("trade_name", "trade_name"),
    ("regime", "regime"), ("kind", "kind"), ("activity", "activity"), ("balance", "balance"),
    ("avg_ticket", "avg_ticket_2025"), ("revenue", "revenue_2025"),
    ("category", "category"), ("short_desc", "short_desc"),
)


def taxpayer_rollup(sites: DataFrame, names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Processed sites rolled up per taxpayer, with trade name and activity category.

    Attributes come from the site with the lowest site number. The lookup is joined on
    the exact activity text; an activity listed twice gives two rows.
    """
    rolled = sites.groupBy("taxpayer_id").agg(
        F.min_by(F.struct(*TAXPAYER_ATTRIBUTES), F.struct("site_no", "site_id")).alias("_a"),
        F.floor(F.avg("level")).cast("tinyint").alias("level"),
        F.sum("invoice_count").alias("invoice_count"),
        F.sum("revenue").alias("revenue"),
        F.avg("avg_ticket").alias("avg_ticket"),
    )
    rolled = rolled.select(
        "taxpayer_id", *[F.col(f"_a.{c}").alias(c) for c in TAXPAYER_ATTRIBUTES],
        "level", "invoice_count", "revenue", "avg_ticket",
    ).join(names, "taxpayer_id", "left")
    lk = lookup.select(
        F.col("actividad_economica").alias("_activity"),
        F.col("tipo_actividad").alias("category"),
        F.col("descripcion_corta").alias("short_desc"),
    )
    joined = rolled.join(lk, rolled["activity"] == lk["_activity"], "left")
    return joined.select(*TAXPAYER_COLUMNS)


def in_bands(c: Column, bands=COMPANY_BANDS) -> Column:
    cond = F.lit(False)
    for lo, hi in bands:
        cond = cond | c.between(lo, hi)
    return F.coalesce(cond, F.lit(False))


def segment_rule(bands=COMPANY_BANDS) -> Column:
    individuals = (F.col("kind") == INDIVIDUAL) & (F.col("regime") == SIMPLIFIED_REGIME)
    companies = (F.col("kind") == COMPANY) & in_bands(F.col("revenue"), bands)
    return F.coalesce(individuals, F.lit(False)) | F.coalesce(companies, F.lit(False))


def segment_taxpayers(taxpayers: DataFrame, bands=COMPANY_BANDS) -> DataFrame:
    """Individuals in the simplified regime and companies in the revenue bands, one row
    per taxpayer: when its activity has several lookup rows, the row with the smallest
    (category, short label) is kept, a missing value counting as smallest."""
    kept = taxpayers.where(segment_rule(bands))
    others = [c for c in TAXPAYER_COLUMNS if c != "taxpayer_id"]
    one = kept.groupBy("taxpayer_id").agg(
        F.min_by(
            F.struct(*others),
            F.struct(F.col("category").isNotNull(), F.col("category"), F.col("short_desc").isNotNull(), F.col("short_desc")),
        ).alias("_r")
    )
    return one.select("taxpayer_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def exclude_categories(df: DataFrame, categories=EXCLUDED_CATEGORIES, column: str = "category") -> DataFrame:
    """Drop rows in an excluded category; a null category stays."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(*categories))


def present(df: DataFrame) -> DataFrame:
    """The eleven columns shown to sales staff."""
    return df.select(*[F.col(src).alias(dst) for src, dst in PRESENTATION_COLUMNS])


def presentable_base(segmented: DataFrame, categories=EXCLUDED_CATEGORIES) -> DataFrame:
    return present(exclude_categories(segmented, categories))


def contactable(presentable: DataFrame, contacts: DataFrame) -> DataFrame:
    """Individuals pass; companies need a row in the contact table; other kinds drop.

    The contact side is reduced to distinct integer tax ids and used in a semi join, so
    it never multiplies rows.
    """
    ids = (
        contacts.select(digits_to_long("numero_ruc").alias("_cid"))
        .where(F.col("_cid").isNotNull())
    )
    people = presentable.where(F.col("kind") == INDIVIDUAL)
    companies = presentable.where(F.col("kind") == COMPANY).join(
        ids, presentable["taxpayer_id"] == ids["_cid"], "left_semi"
    )
    return people.unionByName(companies)


def contact_handoff(segmented: DataFrame, final: DataFrame) -> DataFrame:
    """(taxpayer_id, rep_id) of segmented taxpayers that reached the final list."""
    return segmented.join(final.select("taxpayer_id"), "taxpayer_id", "left_semi").select(
        "taxpayer_id", "rep_id"
    )


def rimpe_lost(sites: DataFrame, segmented: DataFrame) -> DataFrame:
    """Taxpayers with a simplified-regime site that are not segmented individuals."""
    rimpe = sites.where(F.col("regime") == SIMPLIFIED_REGIME).select("taxpayer_id").distinct()
    kept = segmented.where(F.col("kind") == INDIVIDUAL).select("taxpayer_id")
    lost = rimpe.join(kept, "taxpayer_id", "left_anti")
    first_site = sites.groupBy("taxpayer_id").agg(
        F.min_by(F.col("kind"), F.struct("site_no", "site_id")).alias("kind")
    )
    return lost.join(first_site, "taxpayer_id", "inner")


def rimpe_counts(sites: DataFrame, segmented: DataFrame, lost: DataFrame) -> DataFrame:
    """One row: simplified-regime taxpayers before segmentation, segmented individuals
    among them after it, and those lost."""
    rimpe = sites.where(F.col("regime") == SIMPLIFIED_REGIME).select("taxpayer_id").distinct()
    kept = segmented.where(F.col("kind") == INDIVIDUAL).select("taxpayer_id")
    before = rimpe.agg(F.count(F.lit(1)).alias("before")).withColumn("_one", F.lit(1))
    after = rimpe.join(kept, "taxpayer_id", "left_semi").agg(F.count(F.lit(1)).alias("after"))
    gone = lost.agg(F.count(F.lit(1)).alias("lost"))
    return (
        before.join(after.withColumn("_one", F.lit(1)), "_one")
        .join(gone.withColumn("_one", F.lit(1)), "_one")
        .drop("_one")
    )
