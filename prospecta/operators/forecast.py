"""What each site will bill next month, predicted the way that has served similar sites best.

A series of a year is too short to fit a model of its own, but all sites together show which
simple summary of the past predicts best: the latest amount for steady sites, a median for
erratic ones. Every known amount is therefore also a test: the amounts before it give one
guess for each summary, and the errors are added up by class of series (how many amounts
were known, and how much they vary). A site's forecast is the guess that had the smallest
error in its class.

The backtest repeats this for the last known month, with errors of earlier months only, so
nothing of that month can reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.periods import LAST_PERIOD
from prospecta.operators.quality import monthly_amounts
from prospecta.sources.sinks import materialize

#: Series are told apart up to this many known amounts, and by spread in steps up to the last one.
LONGEST = 6
SPREAD_STEPS = (0.05, 0.1, 0.2, 0.4, 0.8)


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, F.floor(at / 2).cast("int")) for at in (n - 1, n))
    return low / 2 + high / 2


def _latest(values: Column, count: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def guesses(known: Column) -> Column:
    """One guess for the next amount from each summary of the known ones, oldest first."""
    latest, median = F.element_at(known, -1), _median(known)
    return F.array(median, latest, (median + latest) / 2, _median(_latest(known, 5)), _mean(_latest(known, 3)), _mean(known))


N_GUESSES = 6


def series_class(known: Column) -> Column:
    """Class of a series: number of known amounts, and their mean distance from the median."""
    median = _median(known)
    spread = F.try_divide(_mean(F.transform(known, lambda x: F.abs(x - median))), F.abs(median))
    step = sum(F.coalesce(spread > s, F.lit(True)).cast("int") for s in SPREAD_STEPS)
    return F.least(F.size(known), F.lit(LONGEST)) * (len(SPREAD_STEPS) + 1) + step


def _with_guesses(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with a ``known`` array as their class and guesses."""
    return rows.select(*columns, series_class(F.col("known")).alias("class"), guesses(F.col("known")).alias("guesses"))


def best_guess(tests: DataFrame, last: str) -> DataFrame:
    """For each class, the place of the best guess: by all tests, and by those before ``last``.

    A class that has no test before ``last`` has no ``best_before``.
    """

    def errors(row: Column) -> list[Column]:
        # In parts of the median, so that no single large site decides for its class.
        scale = F.abs(F.get("guesses", F.lit(0))) + 1
        return [F.sum(F.when(row, F.abs(F.get("guesses", F.lit(i)) - F.col("amount")) / scale)) for i in range(N_GUESSES)]

    def smallest(name: str) -> Column:
        return F.array_position(name, F.array_min(name)).cast("int") - 1

    summed = tests.groupBy("class").agg(
        F.array(*errors(F.lit(True))).alias("all"), F.array(*errors(F.col("period") < last)).alias("before")
    )
    return summed.select("class", smallest("all").alias("best"), smallest("before").alias("best_before"))


def forecast_revenue(sales: DataFrame, last: str = LAST_PERIOD) -> DataFrame:
    """``site_id``, ``forecast`` for the month after ``last``, ``last_amount`` and ``backtest``.

    One row for each site with a known amount up to ``last``. ``last_amount`` is what it billed
    in ``last``, and ``backtest`` what this method would have expected for that month; it is
    null for sites without an earlier amount.
    """
    amounts = monthly_amounts(sales).where(F.col("amount").isNotNull() & (F.col("period") <= last))
    series = materialize(
        amounts.groupBy("site_id").agg(F.array_sort(F.collect_list(F.struct("period", "amount"))).alias("months")),
        "amount-series",
    )
    known = F.transform("months", lambda m: m["amount"])
    places = F.sequence(F.lit(1), F.size("months") - 1)
    tests = series.where(F.size("months") > 1).select("months", F.explode(places).alias("n"))
    tests = tests.select(
        F.get("months", F.col("n"))["period"].alias("period"),
        F.get("months", F.col("n"))["amount"].alias("amount"),
        F.slice(known, F.lit(1), F.col("n")).alias("known"),
    )
    best = materialize(best_guess(_with_guesses(tests, "period", "amount"), last), "best-guesses")

    def expected(rows: DataFrame, choice: str, name: str) -> DataFrame:
        # There are at most a few dozen classes.
        chosen = F.broadcast(best.select("class", F.col(choice).alias("_best")))
        place = F.coalesce("_best", F.lit(0))
        return _with_guesses(rows, "site_id").join(chosen, "class", "left").select("site_id", F.get("guesses", place).alias(name))

    is_last = F.element_at("months", -1)["period"] == last
    earlier = F.when(is_last, F.slice(known, F.lit(1), F.size("months") - 1)).otherwise(known)
    forecasts = expected(series.select("site_id", known.alias("known")), "best", "forecast")
    backtests = expected(
        series.select("site_id", earlier.alias("known")).where(F.size("known") > 0), "best_before", "backtest"
    )
    last_amounts = series.select("site_id", F.when(is_last, F.element_at("months", -1)["amount"]).alias("last_amount"))
    return (
        forecasts.join(last_amounts, "site_id")
        .join(backtests, "site_id", "left")
        .select("site_id", "forecast", "last_amount", "backtest")
    )
