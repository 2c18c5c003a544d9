"""Contact and representative lookups through the payroll.

A taxpayer's legal representative is usually an affiliate of the payroll. A contact row
for employer E combines one payroll row of E (branch phone), a registry row R of E
(address, representative id) and the payroll row A of the representative (own phone and
email), matched by exact id text.

The naive three-way join fans out as employees x sites x the representative's jobs.
Each side is first reduced to one row per join key (one affiliate row per person id,
one phone per employer), so the joins stay linear in the input and a large employer or
a person with many jobs cannot blow up a task. When several combinations exist the
smallest value tuple is taken, which makes the choice deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.identifiers import digits_to_long, trim_all


def _affiliate_by_person(payroll: DataFrame) -> DataFrame:
    """One row per affiliate id text: the smallest (phone, email) among its rows."""
    return payroll.groupBy(F.col("cedula_afiliado").alias("_person")).agg(
        F.min(F.struct(F.col("telefono_afiliado").alias("phone"), F.col("email_afiliado").alias("email"))).alias("_aff")
    )


def _representatives(registry: DataFrame, affiliates: DataFrame, employers: DataFrame) -> DataFrame:
    """Per employer listed in ``employers`` (column ``_employer``): the smallest matching
    (address, representative id, phone, email) over its registry rows."""
    reg = registry.select(
        F.col("numero_ruc").alias("_employer"),
        "direccion_completa",
        F.col("identificacion_representante_legal").alias("_person"),
    ).where(F.col("_person").isNotNull())
    reg = reg.join(employers, "_employer", "left_semi")
    matched = reg.join(affiliates, "_person", "inner")
    return matched.groupBy("_employer").agg(
        F.min(
            F.struct(
                "direccion_completa",
                F.col("_person").alias("rep"),
                F.col("_aff.phone").alias("phone"),
                F.col("_aff.email").alias("email"),
            )
        ).alias("_best")
    )


def contact_lookup(payroll: DataFrame, registry: DataFrame) -> DataFrame:
    """One contact row per employer that has a registry row whose representative is an
    affiliate in the payroll. Registry status is not checked."""
    branch = payroll.groupBy(F.col("ruc_empleador").alias("_employer")).agg(
        F.min("telefono_sucursal").alias("telefono")
    )
    reps = _representatives(registry, _affiliate_by_person(payroll), branch.select("_employer"))
    joined = branch.join(reps, "_employer", "inner")
    return joined.select(
        F.col("_employer").alias("numero_ruc"),
        F.col("_best.direccion_completa").alias("direccion_completa"),
        F.lit("").alias("email"),
        F.col("_best.rep").alias("cedula_representante_legal"),
        "telefono",
        F.col("_best.phone").alias("telefono_representante"),
        F.col("_best.email").alias("email_representante"),
    )


def representative_lookup(payroll: DataFrame, registry: DataFrame, keys: DataFrame) -> DataFrame:
    """Representative id and address for listed taxpayers (``keys`` has column ``key``)
    that employ staff and whose registry representative is a payroll affiliate."""
    employers = (
        payroll.select(F.col("ruc_empleador").alias("_employer"))
        .join(keys.select(F.col("key").alias("_employer")), "_employer", "left_semi")
        .distinct()
    )
    reps = _representatives(registry, _affiliate_by_person(payroll), employers)
    return reps.select(
        F.col("_employer").alias("numero_ruc"),
        F.col("_best.direccion_completa").alias("direccion_completa"),
        F.col("_best.rep").alias("cedula_representante_legal"),
    )


def phone_number(text: Column | str) -> Column:
    """A phone as nine or ten digits with the leading zero of national numbers, else null."""
    digits = F.regexp_replace(F.regexp_replace(text, "[^0-9]", ""), "^593", "0")
    return F.when(digits.rlike(r"^0[0-9]{8,9}\z"), digits)


def email_address(text: Column | str) -> Column:
    """An email without white space around it, in lower case; null if blank."""
    return F.nullif(F.lower(trim_all(text)), F.lit(""))


def contact_directory(registry: DataFrame, contacts: DataFrame, payroll: DataFrame) -> DataFrame:
    """``numero_ruc``, ``phones`` and ``emails`` of every registered taxpayer, each value once, in order.

    They come from the taxpayer's contact rows, the branch phones of its payroll, and the payroll
    rows of its legal representatives at any employer. Ids are compared as integers.
    """

    def values(rows: DataFrame, owner: Column, phones: list[str], emails: list[str]) -> DataFrame:
        found = [F.struct(F.lit("phone").alias("kind"), phone_number(c).alias("value")) for c in phones]
        found += [F.struct(F.lit("email").alias("kind"), email_address(c).alias("value")) for c in emails]
        rows = rows.select(owner.alias("owner"), F.explode(F.array(*found)).alias("found"))
        # An employer repeats its branch phone for each affiliate.
        return rows.where("owner IS NOT NULL AND found.value IS NOT NULL").select("owner", "found.*").distinct()

    own = values(
        contacts, digits_to_long("numero_ruc"), ["telefono", "telefono_representante"], ["email", "email_representante"]
    )
    branches = values(payroll, F.col("ruc_empleador"), ["telefono_sucursal"], [])
    people = values(payroll, digits_to_long("cedula_afiliado"), ["telefono_afiliado"], ["email_afiliado"])
    representatives = registry.select(
        "numero_ruc", digits_to_long("identificacion_representante_legal").alias("owner")
    ).distinct()
    theirs = representatives.join(people, "owner").select(F.col("numero_ruc").alias("owner"), "kind", "value")
    known = own.unionByName(branches).unionByName(theirs)

    def listed(kind: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))

    lists = known.groupBy("owner").agg(listed("phone").alias("phones"), listed("email").alias("emails"))
    taxpayers = registry.select("numero_ruc").distinct()
    none = F.array().cast("array<string>")
    return taxpayers.join(lists, taxpayers["numero_ruc"] == lists["owner"], "left").select(
        "numero_ruc", F.coalesce("phones", none).alias("phones"), F.coalesce("emails", none).alias("emails")
    )
