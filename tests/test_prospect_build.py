"""The prospecting build against a plain-Python model of its rules."""

import math

import pytest

from pyspark.sql import functions as F

from prospecta.jobs import prospecting
from prospecta.operators import sites
from prospecta.plans.consolidate import CONSOLIDATED_COLUMNS


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_confidence_of_sites_that_start_in_the_last_month(spark):
    columns = [c for c in CONSOLIDATED_COLUMNS if c not in ("site_id", "period", "invoice_count", "amount", "avg_ticket")]
    rows = spark.createDataFrame([(1, "2026/02"), (2, "2026/01")], "site_id long, period string").select(
        "*", *[F.lit(2.0).alias(c) for c in ("invoice_count", "amount", "avg_ticket")], *[F.lit(None).cast("double").alias(c) for c in columns]
    )
    found = {tuple(r) for r in sites.confidence_drift(rows).collect()}
    assert found == {(1, 0, 1, None, 1, None, False), (2, 1, 1, 1, 1, 0, False)}


def union_find(links):
    """The smallest taxpayer of each one's group; ``links`` are lists of linked taxpayers."""
    root = {}

    def top(i):
        while root.setdefault(i, i) != i:
            i = root[i]
        return i

    for linked in links:
        for other in linked:
            a, b = sorted((top(linked[0]), top(other)))
            root[b] = a
    return {i: top(i) for i in root}
