"""Identifier expressions: reading text ids as integers, padding and deriving ids.

Tax ids (13 digits) and person ids (10 digits) arrive as text with stray spaces,
placeholders such as ``S/N`` and dropped leading zeros. Keys are compared as integers,
so every reader goes through :func:`digits_to_long`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDIVIDUAL = "PERSONA NATURAL"
COMPANY = "SOCIEDAD"

_DIGITS = r"^[0-9]+\z"
# White space of any kind at the start or end, no-break spaces and line breaks included.
_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def is_digit_text(c: Column | str) -> Column:
    """True when the value, trimmed of white space, is one or more digits 0-9."""
    return F.coalesce(trim_all(c).rlike(_DIGITS), F.lit(False))


def digits_to_long(c: Column | str) -> Column:
    """Trimmed all-digit text as a long; null for empty, non-digit or out-of-range text."""
    t = trim_all(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("long"))


def pad_id(c: Column | str, width: int = 10) -> Column:
    """Integer id written as text and left-padded with zeros; longer values stay whole."""
    t = _col(c).cast("long").cast("string")
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def person_id_from_tax_id(tax_id: Column | str) -> Column:
    """First ten characters of the tax id written with zeros to 13 digits."""
    t = _col(tax_id).cast("long").cast("string")
    padded = F.when(F.length(t) < 13, F.lpad(t, 13, "0")).otherwise(t)
    return F.substring(padded, 1, 10)


def representative_id(kind: Column | str, tax_id: Column | str, raw_rep: Column | str) -> Column:
    """Ten-digit representative id; individuals without one take it from their tax id."""
    rep = pad_id(digits_to_long(raw_rep), 10)
    return F.when(
        (_col(kind) == F.lit(INDIVIDUAL)) & rep.isNull(), person_id_from_tax_id(tax_id)
    ).otherwise(rep)

