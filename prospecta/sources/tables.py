"""Declared schemas of the source tables and a reader that applies them.

Each source is stored as Parquet under ``<data_dir>/<name>.parquet``. Reading with a
declared schema keeps types stable across extracts and lets Spark prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()

REGISTRY = _schema(
    ("numero_ruc", L), ("numero_establecimiento", L), ("razon_social", S),
    ("nombre_fantasia_comercial", S), ("clase_contribuyente", S), ("tipo_contribuyente", S),
    ("actividad_economica", S), ("estado_contribuyente", S), ("direccion_completa", S),
    ("identificacion_representante_legal", S), ("cod_estado_contribuyente", S),
    ("cod_estado_establecimiento", S), ("estado_establecimiento", S),
    ("cod_tipo_contribuyente", S), ("cod_clase_contribuyente", S), ("categoria", S),
    ("obligado_llevar_contabilidad", S), ("agente_retencion", S), ("contribuyente_especial", S),
)

CADASTRE = _schema(
    ("numero_ruc", L), ("cod_estado_contribuyente", S), ("estado_contribuyente", S),
    ("cod_clase_contribuyente", S), ("clase_contribuyente", S), ("obligado", S),
    ("cod_tipo_contribuyente", S), ("tipo_contribuyente", S), ("codigo_ciiu", S),
    ("actividad_economica", S), ("agente_retencion", S), ("especial", S),
)

SITE_MONTH_SUMMARY = _schema(
    ("tabla_origen", S), ("ruc", S), ("codigo_establecimiento", S), ("id_establecimiento", S),
    ("numero_facturas", D), ("total_facturas", DecimalType(16, 2)),
    ("ticket_promedio", DecimalType(18, 4)),
)

INVOICES = _schema(
    ("dia", I), ("mes", I), ("anio", I), ("numero_comprobante", S),
    ("codigo_establecimiento", S), ("tipo_id_comprador", S), ("id_comprador", S),
    ("id_establecimiento", S), ("ruc_vendedor", S), ("total", DecimalType(14, 2)),
    ("cargado_en", TimestampType()),
)

BALANCE_ACCOUNTS = _schema(
    ("ruc", L), ("anio", I), ("cuenta", S), ("cuenta_numero", S), ("nombre", S),
    ("descripcion_rama", S), ("rama_actividad", S), ("ciiu", S), ("expediente", S), ("valor", D),
)

PAYROLL_AFFILIATES = _schema(
    ("ruc_empleador", L), ("cedula_afiliado", S), ("email_afiliado", S),
    ("telefono_sucursal", S), ("telefono_afiliado", S),
)

CONTACT_RELOAD = _schema(
    ("numero_ruc", S), ("direccion_completa", S), ("email", S), ("cedula_representante_legal", S),
    ("telefono", S), ("telefono_representante", S), ("email_representante", S),
)

KEY_LIST = _schema(("lista", S), ("numero_ruc", S))

ACTIVITY_DECLARATIONS = _schema(("id_declaracion", L), ("actividad_declarada", S), ("tipo_actividad", S))

ACTIVITY_LOOKUP = _schema(("actividad_economica", S), ("tipo_actividad", S), ("descripcion_corta", S))

CATEGORY_LIST = _schema(("categoria_principal", S), ("subcategoria", S))

SCHEMAS: dict[str, StructType] = {
    "taxpayer_registry": REGISTRY,
    "cadastre": CADASTRE,
    "site_month_summary": SITE_MONTH_SUMMARY,
    "invoices": INVOICES,
    "balance_accounts": BALANCE_ACCOUNTS,
    "payroll_affiliates": PAYROLL_AFFILIATES,
    "contact_reload": CONTACT_RELOAD,
    "key_list": KEY_LIST,
    "activity_declarations": ACTIVITY_DECLARATIONS,
    "activity_lookup": ACTIVITY_LOOKUP,
    "category_list": CATEGORY_LIST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the source tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
