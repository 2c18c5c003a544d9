"""Stable mean, stability grade, confidence level and revenue on literal and random series."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prospecta.operators import series

STABLE_MEAN_CASES = [
    ([], None),
    ([42.5], 42.5),
    ([10.0, 10.0, 10.0], 10.0),
    ([10.0, 11.0, 10.0, 100.0], 31.0 / 3.0),
    ([10.0, 11.0, 100.0, 101.0], 10.5),
    ([80.0, 120.0], 100.0),
    ([1.0, 10.0, 100.0, 1000.0], 100.0),
    ([1.0, 100.0], 100.0),
    ([0.0, 0.0], 0.0),
    ([-10.0, -10.0], -10.0),
]


def _stable_means(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "id int, v array<double>")
    rows = df.select("id", series.stable_mean(F.array_sort("v")).alias("m")).collect()
    return {r.id: r.m for r in rows}


def test_stable_mean_literal_cases(spark):
    got = _stable_means(spark, [c for c, _ in STABLE_MEAN_CASES])
    for i, (_, want) in enumerate(STABLE_MEAN_CASES):
        assert got[i] == want, STABLE_MEAN_CASES[i]


def _steady(run):
    """The run's mean if every value lies within a fifth of it, else None."""
    mean = sum(run) / len(run)
    return mean if mean > 0 and all(abs(v - mean) <= mean * 0.2 + 1e-9 for v in run) else None


def _check(values, got):
    """``got`` is the mean of a longest steady run of sorted values, and of the lowest such run."""
    ordered = sorted(values)
    by_length = {}
    for first in range(len(ordered)):
        for last in range(first + 2, len(ordered) + 1):
            mean = _steady(ordered[first:last])
            if mean is not None:
                by_length.setdefault(last - first, []).append(mean)
    if by_length:
        assert got == pytest.approx(min(by_length[max(by_length)])), values
    else:
        assert got in ordered, values


def test_stable_mean_is_that_of_the_longest_lowest_run(spark):
    rng = random.Random(11)
    arrays = [
        [round(rng.choice([5, 100, 100, 100, 300]) * rng.uniform(0.9, 1.1), 2) for _ in range(rng.randint(1, 16))]
        for _ in range(400)
    ]
    got = _stable_means(spark, arrays)
    for i, values in enumerate(arrays):
        _check(values, got[i])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10**6).map(float), min_size=1, max_size=10))
def test_stable_mean_property(spark, values):
    _check(values, _stable_means(spark, [values])[0])


GRADE_CASES = [
    ([(10, 0, 5), (10, 100, 10)], 0),
    ([(None, 100, 10), (10, 100, 10)], 0),
    ([(10, 100, 10), (11, 105, 9.5), (10, 98, 9.8)], 2),
    ([(10, 100, 10), (10, 100, 10), (50, 500, 10)], 1),
]


def test_stability_grade_literal_cases(spark):
    rows = []
    for i, (months, _) in enumerate(GRADE_CASES):
        rows.append((i, [float(m[0]) if m[0] is not None else None for m in months],
                     [float(m[1]) for m in months], [float(m[2]) for m in months]))
    df = spark.createDataFrame(rows, "id int, a array<double>, b array<double>, c array<double>")
    got = {r.id: r.g for r in df.select("id", series.stability_grade([F.col("a"), F.col("b"), F.col("c")]).alias("g")).collect()}
    for i, (_, want) in enumerate(GRADE_CASES):
        assert got[i] == want


def _months(amounts, count=10.0, ticket=5.0):
    return [(f"2025/{i + 1:02d}" if i < 12 else f"2026/{i - 11:02d}", count, a, ticket) for i, a in enumerate(amounts)]


@pytest.mark.parametrize(
    "amounts,level,revenue",
    [
        ([100.0, 100.0, 10.0], 1, 300.0),
        ([100.0, 100.0, 500.0], 1, 700.0),
        ([100.0] * 13 + [10.0], 2, 1400.0),
        ([100.0] * 14, 3, 1400.0),
        ([100.0, 0.0, 100.0], 0, None),
    ],
)
def test_confidence_level_and_revenue(spark, amounts, level, revenue):
    months = _months(amounts)
    df = spark.createDataFrame(
        [(1, months, len(months))],
        "site_id long, months array<struct<period:string,invoice_count:double,amount:double,avg_ticket:double>>, n_periods long",
    )
    r = series.grade_sites(df).collect()[0]
    assert r.level == level
    assert r.revenue == revenue
