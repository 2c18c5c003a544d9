"""Grading monthly billing series and estimating revenue from them.

A site's series is its monthly rows (invoice count, amount, average ticket). The
operators here run per group entirely in the JVM: rows are collected per site into a
small array (one element per month row) and evaluated with Spark's higher-order
functions, so no Python runs per row and the plan stays in Catalyst.

Stable mean
    Sort the non-null values. Try contiguous runs from the longest down to length two,
    leftmost first; a run qualifies when its mean ``m`` is non-zero and every value lies
    within ``m * tol`` of it (a negative mean never qualifies). The first qualifying
    mean is the result; otherwise the sorted value at zero-based index ``n // 2``.
    Runs are summed left to right in sorted order, so results are reproducible bit for
    bit. Evaluation stops at the first qualifying run, so a stable series costs one pass;
    an erratic series of ``n`` values costs O(n^3) additions, fine for monthly series.

Stability grade
    0 when any month has a measure null or exactly zero; 1 when some value of some
    measure lies strictly outside ``[m * (1 - tol), m * (1 + tol)]`` of that measure's
    stable mean; 2 otherwise.

Confidence level and revenue
    level 0 for grade 0 (revenue left null for imputation); level 1 when the site has
    fewer than ``N`` month rows; level 2 for grade 1; level 3 otherwise. Revenue at
    levels 1 and 2 lifts amounts below ``m * (1 - tol)`` to ``m`` (``m`` the stable mean
    of the amounts, when positive); level 3 is the plain sum. High outliers stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOL = 0.2
DEFAULT_PERIODS = 14

MEASURES = ("invoice_count", "amount", "avg_ticket")


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _run_mean(values: Column, start: Column, length: Column) -> Column:
    total = F.aggregate(F.slice(values, start + 1, length), F.lit(0.0), lambda acc, x: acc + x)
    return total / length


def _qualifying_mean(values: Column, start: Column, length: Column, tol: float) -> Column:
    """Mean of the run if it qualifies, else null. The mean is bound once via a 1-array."""

    def check(m: Column) -> Column:
        lo = F.get(values, start)
        hi = F.get(values, start + length - 1)
        spread = F.greatest(F.abs(lo - m), F.abs(hi - m))
        return F.when((m != 0.0) & (spread <= m * F.lit(tol)), m)

    return F.get(F.transform(F.array(_run_mean(values, start, length)), check), 0)


def stable_mean(sorted_values: Column, tol: float = DEFAULT_TOL) -> Column:
    """Stable mean of an ascending array of non-null doubles (null for an empty array)."""
    s = sorted_values
    n = F.size(s)

    def best_of_length(acc: Column, length: Column) -> Column:
        def try_start(acc2: Column, start: Column) -> Column:
            return F.when(acc2.isNotNull(), acc2).otherwise(_qualifying_mean(s, start, length, tol))

        found = F.aggregate(F.sequence(F.lit(0), n - length), _null_double(), try_start)
        return F.when(acc.isNotNull(), acc).otherwise(found)

    search = F.aggregate(F.sequence(n, F.lit(2), F.lit(-1)), _null_double(), best_of_length)
    fallback = F.get(s, F.floor(n / 2).cast("int"))
    return (
        F.when(n == 0, _null_double())
        .when(n == 1, F.get(s, 0))
        .otherwise(F.coalesce(search, fallback))
    )


def sorted_non_null(values: Column) -> Column:
    return F.array_sort(F.filter(values, lambda x: x.isNotNull()))


def _bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and apply ``fn`` to it (a lambda over a one-element array).

    Spark does not share a sub-expression that is used inside a lambda, so an expensive
    value referenced per element would be recomputed for every element.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def _stable_means(measure_arrays: list[Column], tol: float) -> Column:
    return F.struct(
        *[stable_mean(sorted_non_null(a), tol).alias(f"m{i}") for i, a in enumerate(measure_arrays)]
    )


def _grade_from_means(measure_arrays: list[Column], means: Column, tol: float) -> Column:
    has_gap = F.lit(False)
    for arr in measure_arrays:
        has_gap = has_gap | F.exists(arr, lambda v: v.isNull() | (v == 0.0))
    unstable = F.lit(False)
    for i, arr in enumerate(measure_arrays):
        m = means[f"m{i}"]
        lo = m * (F.lit(1.0) - F.lit(tol))
        hi = m * (F.lit(1.0) + F.lit(tol))
        unstable = unstable | F.exists(arr, lambda v: (v < lo) | (v > hi))
    empty = F.size(measure_arrays[0]) == 0
    return (
        F.when(empty | has_gap, F.lit(0))
        .when(unstable, F.lit(1))
        .otherwise(F.lit(2))
        .cast("tinyint")
    )


def stability_grade(measure_arrays: list[Column], tol: float = DEFAULT_TOL) -> Column:
    """Grade 0/1/2 of a series given one array per measure (nulls kept, same length)."""
    return _bind(_stable_means(measure_arrays, tol), lambda ms: _grade_from_means(measure_arrays, ms, tol))


def confidence_level(grade: Column, n_periods: Column, periods: int = DEFAULT_PERIODS) -> Column:
    return (
        F.when(grade == 0, F.lit(0))
        .when(n_periods < periods, F.lit(1))
        .when(grade == 1, F.lit(2))
        .otherwise(F.lit(3))
        .cast("tinyint")
    )


def plain_sum(values: Column) -> Column:
    """Left-to-right sum of an array (nulls would make it null)."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def lifted_sum_with(amounts: Column, m: Column, tol: float = DEFAULT_TOL) -> Column:
    """Sum of amounts with values below ``m * (1 - tol)`` raised to ``m``; plain if m <= 0."""
    lo = m * (F.lit(1.0) - F.lit(tol))
    raised = F.aggregate(amounts, F.lit(0.0), lambda acc, v: acc + F.when(v < lo, m).otherwise(v))
    return F.when(m.isNotNull() & (m > 0.0), raised).otherwise(plain_sum(amounts))


def lifted_sum(amounts: Column, tol: float = DEFAULT_TOL) -> Column:
    """Lifted sum with ``m`` the stable mean of the amounts themselves."""
    return _bind(stable_mean(sorted_non_null(amounts), tol), lambda m: lifted_sum_with(amounts, m, tol))


def month_struct(period: str = "period", measures=MEASURES) -> Column:
    return F.struct(F.col(period).alias("period"), *[F.col(m).alias(m) for m in measures])


def collect_months(period: str = "period", measures=MEASURES) -> Column:
    """Aggregate: the group's month rows as an array of structs ordered by period.

    Rows without a period are left out; null measures are kept inside the structs.
    """
    rows = F.collect_list(F.when(F.col(period).isNotNull(), month_struct(period, measures)))
    return F.array_sort(rows)


def field_array(months: Column, field: str) -> Column:
    return F.transform(months, lambda m: m[field])


def grade_sites(
    series: DataFrame,
    months: str = "months",
    n_periods: str = "n_periods",
    measures=MEASURES,
    amount: str = "amount",
    tol: float = DEFAULT_TOL,
    periods: int = DEFAULT_PERIODS,
) -> DataFrame:
    """Add ``level`` and ``revenue`` to a table holding one ``months`` array per site.

    The three stable means are computed once per site and shared by the grade and the
    revenue estimate (the amount's stable mean is the lifting threshold).
    """
    arrays = [field_array(F.col(months), m) for m in measures]
    amounts = field_array(F.col(months), amount)
    k = list(measures).index(amount)

    def level_and_revenue(ms: Column) -> Column:
        level = confidence_level(_grade_from_means(arrays, ms, tol), F.col(n_periods), periods)
        revenue = (
            F.when(level == 0, _null_double())
            .when(level == 3, plain_sum(amounts))
            .otherwise(lifted_sum_with(amounts, ms[f"m{k}"], tol))
        )
        return F.struct(level.alias("level"), revenue.alias("revenue"))

    graded = series.withColumn("_lr", _bind(_stable_means(arrays, tol), level_and_revenue))
    return graded.select(
        *[c for c in series.columns], F.col("_lr.level").alias("level"), F.col("_lr.revenue").alias("revenue")
    )
