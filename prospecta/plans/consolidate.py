"""Consolidation: the site-month table of the prospecting build.

Live registry rows are left-joined to monthly sales on (tax id, site number), then to
the main balance account and to the representative lookup on the tax id. Every match
combination gives one row; a registry site without sales gives one null-padded row.
Repeated rows on any side multiply, as in a plain relational join.

The registry-sales join is the one large shuffle (both sides grow with the data). The
balance and representative sides hold at most a few rows per taxpayer; with adaptive
execution Spark broadcasts them when their measured size is small and otherwise keeps
a sort-merge join, so no side is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta.functions.identifiers import INDIVIDUAL, digits_to_long, pad_id, person_id_from_tax_id

CONSOLIDATED_COLUMNS = (
    "taxpayer_id", "site_no", "legal_name", "site_name", "regime", "kind", "activity",
    "site_id", "period", "invoice_count", "amount", "avg_ticket",
    "filer_name", "sector", "balance", "rep_id",
)


def consolidate(
    live_registry: DataFrame, sales: DataFrame, balance_rows: DataFrame, representatives: DataFrame
) -> DataFrame:
    reg = live_registry.select(
        F.col("numero_ruc").alias("taxpayer_id"),
        F.col("numero_establecimiento").alias("site_no"),
        F.col("razon_social").alias("legal_name"),
        F.col("nombre_fantasia_comercial").alias("site_name"),
        F.col("clase_contribuyente").alias("regime"),
        F.col("tipo_contribuyente").alias("kind"),
        F.col("actividad_economica").alias("activity"),
    )
    s = sales.select(
        F.col("numero_ruc").alias("_s_ruc"),
        F.col("codigo_establecimiento").alias("_s_site"),
        F.col("id_establecimiento").alias("site_id"),
        F.col("periodo").alias("period"),
        F.col("numero_facturas").alias("invoice_count"),
        F.col("total_facturas").alias("amount"),
        F.col("ticket_promedio").alias("avg_ticket"),
    )
    b = balance_rows.select(
        F.col("ruc").alias("_b_ruc"),
        F.col("nombre").alias("filer_name"),
        F.col("descripcion_rama").alias("sector"),
        F.col("valor").alias("balance"),
    )
    r = representatives.select(
        F.col("numero_ruc").alias("_r_ruc"), F.col("cedula_representante_legal").alias("_rep_raw")
    )
    joined = (
        reg.join(s, (reg["taxpayer_id"] == s["_s_ruc"]) & (reg["site_no"] == s["_s_site"]), "left")
        .join(b, F.col("taxpayer_id") == b["_b_ruc"], "left")
        .join(r, F.col("taxpayer_id") == r["_r_ruc"], "left")
    )
    rep = pad_id(digits_to_long("_rep_raw"), 10)
    rep = F.when((F.col("kind") == INDIVIDUAL) & rep.isNull(), person_id_from_tax_id("taxpayer_id")).otherwise(rep)
    return joined.withColumn("rep_id", rep).select(*CONSOLIDATED_COLUMNS)
