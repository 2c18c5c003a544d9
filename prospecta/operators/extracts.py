"""Source-level selections: live registry, monthly sales, balance accounts, key lists.

These are the row-level steps of the extraction jobs. They are plain projections and
filters, so Spark pushes them into the Parquet (or JDBC) scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from prospecta.functions.identifiers import digits_to_long
from prospecta.functions.periods import FIRST_PERIOD, LAST_PERIOD, months_in, period_from_source

SUSPENDED = "SUSPENDIDO"
MAIN_ACCOUNT = "CUENTA_401"

LIVE_REGISTRY_COLUMNS = (
    "numero_ruc", "numero_establecimiento", "razon_social", "nombre_fantasia_comercial",
    "clase_contribuyente", "tipo_contribuyente", "actividad_economica",
)

SALES_KEYS = ("ruc", "codigo_establecimiento", "id_establecimiento")

#: Up to this many keys are sent to the source as a condition; more are joined.
SHORT_LIST = 500
#: The same for keys that the source holds as text, because each one is searched in it.
SHORT_TEXT_LIST = 50
#: Up to this many months are named in the condition that the source checks.
NAMED_MONTHS = 36


class NoKeysError(ValueError):
    """A keyed extraction was asked to run without any valid key."""


def is_suspended(status: Column) -> Column:
    """Status equals SUSPENDIDO ignoring case and trailing spaces (null stays null)."""
    return F.upper(F.rtrim(status)) == F.lit(SUSPENDED)


def live_registry(registry: DataFrame) -> DataFrame:
    """Registry rows whose status is known and not suspended, with the build's columns."""
    status = F.col("estado_contribuyente")
    return registry.where(status.isNotNull() & ~is_suspended(status)).select(*LIVE_REGISTRY_COLUMNS)


def from_months(source: Column, first: str, last: str) -> Column:
    """Whether a monthly source name ends in a month from ``first`` to ``last``.

    Endings are compared as they are, so that the scan can skip files and row groups of
    other months.
    """
    inside = period_from_source(source).between(first, last)
    months = months_in(first, last)
    if not 0 < len(months) <= NAMED_MONTHS:
        return inside
    named = F.lit(False)
    for month in months:
        named = named | source.endswith(month.replace("/", "_"))
    return named & inside


def monthly_sales(
    summary: DataFrame, first: str = FIRST_PERIOD, last: str = LAST_PERIOD
) -> DataFrame:
    """Site-month sales with integer keys, a ``YYYY/MM`` period and double measures.

    Rows whose month lies in ``[first, last]`` are kept, repeats included; a key that
    is not all digits becomes null and the row stays.
    """
    return (
        summary.where(from_months(F.col("tabla_origen"), first, last))
        .select(
            digits_to_long("ruc").alias("numero_ruc"),
            digits_to_long("codigo_establecimiento").alias("codigo_establecimiento"),
            digits_to_long("id_establecimiento").alias("id_establecimiento"),
            period_from_source("tabla_origen").alias("periodo"),
            F.col("numero_facturas").cast("double").alias("numero_facturas"),
            F.col("total_facturas").cast("double").alias("total_facturas"),
            F.col("ticket_promedio").cast("double").alias("ticket_promedio"),
        )
    )


def key_cast_quarantine(summary: DataFrame, keys=SALES_KEYS) -> DataFrame:
    """One row per source row and key column that cannot be read as a 64-bit integer."""
    bad = F.array(
        *[F.when(digits_to_long(k).isNull(), F.lit(k)) for k in keys]
    )
    return summary.select(
        "tabla_origen", *keys, F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("bad_column")
    )


def key_cast_valid(summary: DataFrame, keys=SALES_KEYS) -> DataFrame:
    """Source rows whose key columns all read as integers, unchanged."""
    ok = F.lit(True)
    for k in keys:
        ok = ok & digits_to_long(k).isNotNull()
    return summary.where(ok)


def balance_account_rows(balances: DataFrame, account: str = MAIN_ACCOUNT) -> DataFrame:
    """Rows of one balance-sheet account, all columns, every year and repeat kept."""
    return balances.where(F.col("cuenta") == F.lit(account))


def read_keys(key_list: DataFrame, column: str = "numero_ruc", list_column: str = "lista") -> DataFrame:
    """Distinct (list, integer key) pairs; null, empty and non-digit keys are dropped."""
    return (
        key_list.select(F.col(list_column).alias("lista"), digits_to_long(column).alias("numero_ruc"))
        .where(F.col("numero_ruc").isNotNull())
        .distinct()
    )


def keys_of(key_list: DataFrame, name: str, column: str = "numero_ruc") -> DataFrame:
    """Distinct integer keys of one named list, as a one-column DataFrame ``key``."""
    return (
        key_list.where(F.col("lista") == F.lit(name))
        .select(digits_to_long(column).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def key_list_match(key_list: DataFrame, registry: DataFrame) -> DataFrame:
    """Status of each distinct listed key text: invalid, unknown to the registry, matched."""
    keys = (
        key_list.where(F.col("numero_ruc").isNotNull())
        .groupBy("lista", F.trim("numero_ruc").alias("key_text"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("numero_ruc", digits_to_long("key_text"))
    )
    known = registry.select(F.col("numero_ruc").alias("_known")).distinct()
    joined = keys.join(known, keys["numero_ruc"] == known["_known"], "left")
    status = (
        F.when(F.col("numero_ruc").isNull(), "invalid")
        .when(F.col("_known").isNull(), "unknown")
        .otherwise("matched")
    )
    return joined.select("lista", "key_text", "copies", "numero_ruc", status.alias("status"))


def filter_by_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str = "key") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of the keys; a text column is read as an integer.

    A short list becomes a condition that the source itself checks, so that a database or a
    Parquet scan sends only what can match. A long one stays distributed: Spark joins it, and
    broadcasts it only if its measured size is small. No key at all raises ``NoKeysError``.
    """
    is_text = isinstance(df.schema[column].dataType, StringType)
    value = digits_to_long(column) if is_text else F.col(column)
    listed = keys.select(F.col(key_column).cast("long").alias("_key")).where("_key IS NOT NULL").distinct()
    short = SHORT_TEXT_LIST if is_text else SHORT_LIST
    first = [row["_key"] for row in listed.limit(short + 1).collect()]
    if not first:
        raise NoKeysError("the key list holds no valid key")
    if len(first) > short:
        return df.join(listed, value == F.col("_key"), "left_semi")
    if not is_text:
        return df.where(value.isin(first))
    # White space and leading zeros may surround a key in a text, but the text contains it.
    possible = F.lit(False)
    for key in first:
        possible = possible | F.col(column).contains(str(key))
    return df.where(possible & value.isin(first))
