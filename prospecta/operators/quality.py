"""Data-quality checks, coverage profiles and validation quarantines.

Checks return one row per rule (or per rule and offending key) so that they can be
stored next to the data they describe and compared between runs. Every count is a
single aggregate pass; per-row rules are evaluated row-locally and exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.identifiers import COMPANY, INDIVIDUAL, digits_to_long
from prospecta.functions.money import pct
from prospecta.operators.extracts import MAIN_ACCOUNT, is_suspended
from prospecta.operators.segment import SIMPLIFIED_REGIME, in_bands

KNOWN_STATUSES = ("ACTIVO", "SUSPENDIDO", "PASIVO")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def registry_violations(registry: DataFrame) -> DataFrame:
    """One row per (tax id, site number, rule) broken by some registry row of the site."""
    status = F.col("estado_contribuyente")
    rep = F.col("identificacion_representante_legal")
    row_rules = [
        ("null_status", status.isNull()),
        ("unknown_status", status.isNotNull() & ~F.upper(F.trim(status)).isin(*KNOWN_STATUSES)),
        ("blank_kind", _blank(F.col("tipo_contribuyente"))),
        ("blank_site_name", _blank(F.col("nombre_fantasia_comercial"))),
        (
            "bad_representative",
            (F.col("tipo_contribuyente") == COMPANY)
            & (rep.isNull() | ~F.coalesce(rep.rlike(r"^[0-9]{10}$"), F.lit(False))),
        ),
    ]
    flags = F.array(*[F.when(F.coalesce(expr, F.lit(False)), F.lit(name)) for name, expr in row_rules])
    per_row = registry.select(
        "numero_ruc", "numero_establecimiento",
        F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"),
    )
    repeated = (
        registry.groupBy("numero_ruc", "numero_establecimiento")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("numero_ruc", "numero_establecimiento", F.lit("repeated_row").alias("rule"))
    )
    return per_row.unionByName(repeated).distinct()


def registry_profile(registry: DataFrame) -> DataFrame:
    cols = (
        "cod_estado_contribuyente", "estado_contribuyente", "cod_estado_establecimiento",
        "estado_establecimiento", "actividad_economica", "cod_tipo_contribuyente",
        "tipo_contribuyente", "cod_clase_contribuyente", "clase_contribuyente", "categoria",
        "obligado_llevar_contabilidad", "agente_retencion", "contribuyente_especial",
    )
    return registry.select(*cols).distinct()


def cadastre_profile(cadastre: DataFrame) -> DataFrame:
    cols = (
        "cod_estado_contribuyente", "estado_contribuyente", "cod_clase_contribuyente",
        "clase_contribuyente", "obligado", "cod_tipo_contribuyente", "tipo_contribuyente",
        "codigo_ciiu", "actividad_economica", "agente_retencion", "especial",
    )
    return cadastre.select(*cols).distinct()


def _status_labels(df: DataFrame, name: str) -> DataFrame:
    label = F.upper(F.trim(F.col("estado_contribuyente")))
    joined = F.array_join(F.array_sort(F.collect_set(label)), "|")
    return df.groupBy("numero_ruc").agg(
        F.when(F.count(label) > 0, joined).alias(f"{name}_status")
    ).withColumn(f"in_{name}", F.lit(True))


def registry_cadastre_status(registry: DataFrame, cadastre: DataFrame) -> DataFrame:
    """Presence and normalised status labels of each tax id in both sources."""
    r = _status_labels(registry, "registry")
    c = _status_labels(cadastre, "cadastre")
    j = r.join(c, "numero_ruc", "full")
    rs, cs = F.col("registry_status"), F.col("cadastre_status")
    return j.select(
        "numero_ruc",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce("in_cadastre", F.lit(False)).alias("in_cadastre"),
        "registry_status",
        "cadastre_status",
        F.when(rs.isNotNull() & cs.isNotNull(), rs == cs).alias("status_agrees"),
    )


def suspended_with_sales(registry: DataFrame, sales: DataFrame) -> DataFrame:
    """Suspended taxpayers that still have monthly sales rows."""
    suspended = registry.where(is_suspended(F.col("estado_contribuyente"))).select("numero_ruc")
    rows = sales.distinct().join(suspended, "numero_ruc", "left_semi")
    return rows.groupBy("numero_ruc").agg(
        F.count_distinct("periodo").alias("periods"),
        F.sum("total_facturas").alias("total_amount"),
    )


def taxpayer_profile(
    registry: DataFrame, sales: DataFrame, balances: DataFrame, contacts: DataFrame, payroll: DataFrame
) -> DataFrame:
    """One row per registered taxpayer: attributes, sites, billing, balance, contacts, payroll.

    Every side is aggregated to one row per tax id before joining, so the joins are
    one-to-one and co-partitioned on the tax id.
    """
    base = registry.groupBy("numero_ruc").agg(
        F.min_by(
            F.struct(
                F.col("razon_social").alias("legal_name"), F.col("tipo_contribuyente").alias("kind"),
                F.col("clase_contribuyente").alias("regime"), F.col("estado_contribuyente").alias("status"),
            ),
            F.col("numero_establecimiento"),
        ).alias("_a"),
        F.count_distinct("numero_establecimiento").alias("sites"),
        F.count_distinct(
            F.when(F.col("estado_establecimiento") == "ABIERTO", F.col("numero_establecimiento"))
        ).alias("open_sites"),
    )
    sites = registry.select("numero_ruc", "numero_establecimiento").distinct()
    s = sales.distinct()
    billed = s.join(
        sites,
        (s["numero_ruc"] == sites["numero_ruc"]) & (s["codigo_establecimiento"] == sites["numero_establecimiento"]),
        "left_semi",
    ).groupBy("numero_ruc").agg(
        F.count_distinct("codigo_establecimiento").alias("selling_sites"),
        F.count_distinct("periodo").alias("months_billed"),
        F.sum("total_facturas").alias("total_amount"),
    )
    bal = balances.where(F.col("cuenta") == MAIN_ACCOUNT).select(F.col("ruc").alias("numero_ruc")).distinct()
    bal = bal.withColumn("_bal", F.lit(True))
    con = (
        contacts.select(digits_to_long("numero_ruc").alias("numero_ruc"))
        .where(F.col("numero_ruc").isNotNull()).distinct().withColumn("_con", F.lit(True))
    )
    aff = payroll.groupBy(F.col("ruc_empleador").alias("numero_ruc")).agg(
        F.count_distinct("cedula_afiliado").alias("_aff")
    )
    j = base.join(billed, "numero_ruc", "left").join(bal, "numero_ruc", "left")
    j = j.join(con, "numero_ruc", "left").join(aff, "numero_ruc", "left")
    return j.select(
        "numero_ruc",
        *[F.col(f"_a.{c}").alias(c) for c in ("legal_name", "kind", "regime", "status")],
        "sites", "open_sites",
        F.coalesce("selling_sites", F.lit(0)).cast("long").alias("selling_sites"),
        F.coalesce("months_billed", F.lit(0)).cast("long").alias("months_billed"),
        "total_amount",
        F.coalesce("_bal", F.lit(False)).alias("has_balance_401"),
        F.coalesce("_con", F.lit(False)).alias("has_contact"),
        F.coalesce("_aff", F.lit(0)).cast("long").alias("affiliates"),
    )


# key lists and balances --------------------------------------------------------------

def balance_duplicates(balances: DataFrame, account: str = MAIN_ACCOUNT) -> DataFrame:
    """(tax id, year) groups holding more than one row of the main account."""
    return (
        balances.where(F.col("cuenta") == account)
        .groupBy("ruc", "anio")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("valor").alias("distinct_values"),
            F.min("valor").alias("min_value"),
            F.max("valor").alias("max_value"),
        )
        .where(F.col("rows") > 1)
    )


# sales series --------------------------------------------------------------------------

def summary_duplicates(summary: DataFrame) -> DataFrame:
    """Row contents occurring more than once, with their number of copies."""
    cols = summary.columns
    return (
        summary.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def revenue_reconciliation(sales: DataFrame, eps: float = 0.01) -> DataFrame:
    """Per site: reported (sum of amounts) against implied (sum of ticket x count)."""
    both = F.col("ticket_promedio").isNotNull() & F.col("numero_facturas").isNotNull()
    per_site = (
        sales.where(F.col("id_establecimiento").isNotNull())
        .groupBy(F.col("id_establecimiento").alias("site_id"))
        .agg(
            F.coalesce(F.sum("total_facturas"), F.lit(0.0)).alias("reported"),
            F.coalesce(
                F.sum(F.when(both, F.col("ticket_promedio") * F.col("numero_facturas"))), F.lit(0.0)
            ).alias("implied"),
        )
    )
    diff = F.abs(F.col("reported") - F.col("implied"))
    return per_site.withColumn("diff", diff).withColumn("within", F.col("diff") <= eps)


def site_lifecycle(sales: DataFrame, expected: int = 14) -> DataFrame:
    from prospecta.functions.periods import months_between_labels

    per_site = (
        sales.where(F.col("id_establecimiento").isNotNull())
        .groupBy(F.col("id_establecimiento").alias("site_id"))
        .agg(
            F.min("periodo").alias("first_period"),
            F.max("periodo").alias("last_period"),
            F.count_distinct("periodo").alias("n_periods"),
        )
    )
    span = months_between_labels(F.col("first_period"), F.col("last_period"))
    return per_site.select(
        "site_id", "first_period", "last_period", "n_periods",
        (span - F.col("n_periods")).cast("long").alias("missing_between"),
        (F.col("n_periods") == expected).alias("complete"),
    )


def monthly_amounts(sales: DataFrame) -> DataFrame:
    """``site_id``, ``period`` and billed ``amount``; repeated rows count once, no known amount gives null."""
    return (
        sales.where(F.col("id_establecimiento").isNotNull())
        .distinct()
        .groupBy(F.col("id_establecimiento").alias("site_id"), F.col("periodo").alias("period"))
        .agg(F.sum("total_facturas").alias("amount"))
    )


def site_month_over_month(sales: DataFrame) -> DataFrame:
    """Per site and month: amount, previous billed month's amount and change in percent.

    The window is partitioned by site, so each task holds at most one site's months.
    """
    from pyspark.sql import Window

    monthly = monthly_amounts(sales)
    w = Window.partitionBy("site_id").orderBy("period")
    prev_amount = F.lag("amount").over(w)
    out = monthly.select(
        "site_id", "period", "amount",
        F.lag("period").over(w).alias("prev_period"),
        prev_amount.alias("prev_amount"),
    )
    change = F.when(
        F.col("amount").isNotNull() & F.col("prev_amount").isNotNull() & (F.col("prev_amount") != 0),
        (F.col("amount") - F.col("prev_amount")) / F.abs(F.col("prev_amount")) * 100.0,
    )
    return out.withColumn("change_pct", change)


# consolidated-table profiles -------------------------------------------------------------

COVERAGE_GROUPS = (
    ("identity", ("legal_name", "site_name", "regime", "kind", "activity", "rep_id")),
    ("sales", ("site_id", "period", "invoice_count", "amount", "avg_ticket")),
    ("balance", ("filer_name", "sector", "balance")),
)


def column_coverage(consolidated: DataFrame, groups=COVERAGE_GROUPS) -> DataFrame:
    """Share of sites (distinct tax id, site number) with a value in each column."""
    cols = [c for _, cs in groups for c in cs]
    per_site = consolidated.groupBy("taxpayer_id", "site_no").agg(
        *[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in cols]
    )
    totals = per_site.agg(F.count(F.lit(1)).alias("sites"), *[F.sum(c).alias(c) for c in cols])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(g).alias("column_group"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("non_null"))
        for g, cs in groups for c in cs
    ]
    out = totals.select("sites", F.explode(F.array(*entries)).alias("_e"))
    return out.select(
        "_e.column_name", "_e.column_group", "sites", "_e.non_null",
        pct(F.col("_e.non_null"), F.col("sites")).alias("pct"),
    )


def positive_coverage(consolidated: DataFrame, measures=("invoice_count", "amount", "avg_ticket")) -> DataFrame:
    rows = consolidated.where(F.col("period").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        aggs += [F.count(m).alias(f"{m}_nn"), F.count_if(F.col(m) > 0).alias(f"{m}_pos")]
    t = rows.agg(*aggs)
    entries = [
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_nn").alias("non_null"), F.col(f"{m}_pos").alias("positive"))
        for m in measures
    ]
    out = t.select("rows", F.explode(F.array(*entries)).alias("_e"))
    return out.select(
        "_e.measure", "rows", "_e.non_null", "_e.positive",
        pct(F.col("_e.non_null"), F.col("rows")).alias("pct_non_null"),
        pct(F.col("_e.positive"), F.col("rows")).alias("pct_positive"),
    )


def value_domains(consolidated: DataFrame, columns=("regime", "kind")) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return (
        consolidated.select(F.explode(F.array(*entries)).alias("_e"))
        .groupBy("_e.column_name", "_e.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def activity_monthly_trend(consolidated: DataFrame) -> DataFrame:
    return (
        consolidated.where(F.col("period").isNotNull())
        .groupBy("activity", "period")
        .agg(
            F.count_distinct("site_id").alias("sites"),
            F.sum("invoice_count").alias("invoice_count"),
            F.sum("amount").alias("amount"),
        )
    )


def coverage_by_category(
    taxpayers: DataFrame,
    numeric=("balance", "revenue", "avg_ticket"),
    text=("rep_id", "trade_name"),
) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for v in (*numeric, *text):
        aggs.append(F.count(v).alias(f"{v}_nn"))
    for v in numeric:
        aggs.append(F.avg(v).alias(f"{v}_mean"))
    g = taxpayers.groupBy("category").agg(*aggs)
    entries = [
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}_nn").alias("non_null"),
                 (F.col(f"{v}_mean") if v in numeric else F.lit(None).cast("double")).alias("mean"))
        for v in (*numeric, *text)
    ]
    out = g.select("category", "rows", F.explode(F.array(*entries)).alias("_e"))
    return out.select(
        "category", "_e.variable", "rows", "_e.non_null",
        pct(F.col("_e.non_null"), F.col("rows")).alias("pct"), "_e.mean",
    )


# stage checks ------------------------------------------------------------------------------

PROCESSED_COLUMNS = (
    "site_id", "taxpayer_id", "site_no", "legal_name", "site_name", "regime", "kind", "activity",
    "rep_id", "balance", "n_periods", "invoice_count", "avg_ticket", "level", "revenue",
)


def site_invariants(processed: DataFrame, expected_columns=PROCESSED_COLUMNS, periods: int = 14) -> DataFrame:
    missing = int(any(c not in processed.columns for c in expected_columns))
    counts = processed.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("site_id").alias("_ids"),
        F.count_if(F.col("level").isNull() | ~F.col("level").between(0, 3)).alias("level_range"),
        F.count_if(F.col("revenue") < 0).alias("revenue_non_negative"),
        F.count_if((F.col("n_periods") < 1) | (F.col("n_periods") > periods)).alias("periods_range"),
    )
    entries = [
        ("columns", F.lit(missing).cast("long")),
        ("unique_site_id", (F.col("_rows") - F.col("_ids")).cast("long")),
        ("level_range", F.col("level_range").cast("long")),
        ("revenue_non_negative", F.col("revenue_non_negative").cast("long")),
        ("periods_range", F.col("periods_range").cast("long")),
    ]
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), e.alias("violations")) for n, e in entries])).alias("_e")
    ).select("_e.*")


def segment_conformity(segmented: DataFrame) -> DataFrame:
    kind = F.col("kind")
    counts = segmented.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("taxpayer_id").alias("_ids"),
        F.count_if((kind == INDIVIDUAL) & ~F.coalesce(F.col("regime") == SIMPLIFIED_REGIME, F.lit(False))).alias("_ind"),
        F.count_if((kind == COMPANY) & ~in_bands(F.col("revenue"))).alias("_band"),
        F.count_if(kind.isNull() | ~kind.isin(INDIVIDUAL, COMPANY)).alias("_other"),
    )
    entries = [
        ("non_empty", F.when(F.col("_rows") == 0, 1).otherwise(0).cast("long")),
        ("individual_rimpe", F.col("_ind").cast("long")),
        ("company_band", F.col("_band").cast("long")),
        ("other_kind", F.col("_other").cast("long")),
        ("unique_taxpayer", (F.col("_rows") - F.col("_ids")).cast("long")),
    ]
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), e.alias("violations")) for n, e in entries])).alias("_e")
    ).select("_e.*")


def taxonomy_check(lookup: DataFrame, live_registry: DataFrame) -> DataFrame:
    act = "actividad_economica"
    dup = (
        lookup.groupBy(act).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(F.lit("duplicate_activity").alias("problem"), act)
    )
    blank = (
        lookup.where(_blank(F.col("tipo_actividad"))).select(F.lit("blank_category").alias("problem"), act)
    )
    used = live_registry.select(act).where(F.col(act).isNotNull()).distinct()
    missing = used.join(lookup.select(act), act, "left_anti").select(
        F.lit("missing_activity").alias("problem"), act
    )
    return dup.unionByName(blank).unionByName(missing).distinct()


# payroll ----------------------------------------------------------------------------------

def employer_headcount(payroll: DataFrame) -> DataFrame:
    person = digits_to_long("cedula_afiliado")
    has_email = F.coalesce(F.trim(F.col("email_afiliado")) != "", F.lit(False))
    return payroll.groupBy("ruc_empleador").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(person).alias("affiliates"),
        F.count_distinct(F.when(has_email, person)).alias("with_email"),
    )


def multi_employer_affiliates(payroll: DataFrame) -> DataFrame:
    pairs = (
        payroll.select(digits_to_long("cedula_afiliado").alias("person_id"), "ruc_empleador")
        .where(F.col("person_id").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("employers"),
            F.array_sort(F.collect_list("ruc_empleador")).alias("employer_list"),
        )
        .where(F.col("employers") >= 2)
    )
