"""Learned fills against held-out amounts and categories, and their defined results on odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from prospecta.operators import declarations, extracts, forecast
from prospecta.sources.tables import ACTIVITY_DECLARATIONS, Tables

SALES = "id_establecimiento long, periodo string, total_facturas double"


def sales_of(spark, data_dir):
    return extracts.monthly_sales(Tables(spark, data_dir).site_month_summary)


def by_site(df):
    return {r["site_id"]: r for r in df.collect()}


def amounts_in(sales, period):
    rows = sales.where((F.col("periodo") == period) & F.col("total_facturas").isNotNull()).dropDuplicates()
    return {r[0]: r[1] for r in rows.groupBy("id_establecimiento").agg(F.sum("total_facturas")).collect()}


def test_backtest_beats_the_last_known_amount(spark, sf001):
    sales = sales_of(spark, sf001)
    found = by_site(forecast.forecast_revenue(sales))
    before = amounts_in(sales, "2026/01")
    held_out = [(r["backtest"], before[s], r["last_amount"]) for s, r in found.items()
                if s in before and None not in (r["backtest"], r["last_amount"])]
    assert len(held_out) > 100
    ours = sum(abs(b - a) for b, _, a in held_out)
    last_known = sum(abs(b - a) for _, b, a in held_out)
    assert ours < 0.9 * last_known


def test_backtest_knows_nothing_of_the_last_month(spark, odd_dir):
    sales = sales_of(spark, odd_dir)
    changed = F.when(F.col("periodo") == "2026/02", F.col("total_facturas") * 17 + F.col("id_establecimiento") % 1000)
    other = sales.withColumn("total_facturas", F.coalesce(changed, "total_facturas"))
    first, second = (by_site(forecast.forecast_revenue(s)) for s in (sales, other))
    assert {s: r["backtest"] for s, r in first.items()} == {s: r["backtest"] for s, r in second.items()}
    assert {s: r["forecast"] for s, r in first.items()} != {s: r["forecast"] for s, r in second.items()}


def test_sites_with_one_month_no_amount_or_a_gap(spark):
    rows = [
        (1, "2026/02", 10.0), (2, "2025/03", 0.0), (3, "2026/02", None), (4, "2025/01", 5.0), (4, "2025/01", 5.0),
        (4, "2026/02", None), (None, "2026/02", 7.0), (5, "2025/12", -3.0), (5, "2026/02", 8.0), (6, "2026/03", 9.0),
    ]
    found = by_site(forecast.forecast_revenue(spark.createDataFrame(rows, SALES)))
    assert {s: tuple(r)[1:] for s, r in found.items() if s != 5} == {
        1: (10.0, 10.0, None), 2: (0.0, None, 0.0), 4: (5.0, None, 5.0)
    }
    assert found[5]["last_amount"] == 8.0 and found[5]["backtest"] == -3.0 and found[5]["forecast"] is not None
    assert forecast.forecast_revenue(spark.createDataFrame([], SALES)).collect() == []


def test_each_class_takes_the_guess_with_the_smallest_error(spark):
    rng = random.Random(2)
    months = [f"2025/{m:02d}" for m in range(1, 13)] + ["2026/01", "2026/02"]
    # Steps that last: the latest amount is right, medians are late.
    rows = [(site, m, 100.0 * site * (1 + i // 3)) for site in range(1, 40) for i, m in enumerate(months)]
    # Made-up single outliers in every third month: medians are right.
    rows += [(site, m, 1000.0 * (rng.uniform(3, 9) if i % 3 == 1 else 1)) for site in range(100, 140) for i, m in enumerate(months)]
    found = by_site(forecast.forecast_revenue(spark.createDataFrame(rows, SALES)))
    assert all(found[site]["forecast"] == pytest.approx(500.0 * site) for site in range(1, 40))
    assert all(found[site]["forecast"] == 1000.0 for site in range(100, 140))


def test_hidden_categories_are_found_again(spark, sf001):
    rows = Tables(spark, sf001).activity_declarations
    hidden = F.col("id_declaracion") % 5 == 0
    table = rows.withColumn("tipo_actividad", F.when(~hidden, F.col("tipo_actividad")))
    learned = declarations.categorize_declarations(table).where("origin = 'learned'")
    checked = learned.join(
        rows.where(hidden & (F.trim("tipo_actividad") != "")), learned["declaration_id"] == rows["id_declaracion"]
    ).select("category", "tipo_actividad").collect()
    right = sum(a == b for a, b in checked)
    largest = max(sum(b == name for _, b in checked) for name in {b for _, b in checked})
    assert len(checked) > 400
    assert right > 0.8 * len(checked) > 4 * largest


def test_wrong_categories_are_doubted_and_do_not_spread(spark):
    words = {"FOOD": ["bread", "cheese", "fish", "rice"], "CARS": ["tyres", "engine", "brakes", "oil"]}
    rng = random.Random(6)
    rows = [(i, " and ".join(rng.sample(words[c], 2)) + f" number{i}", c) for i, c in enumerate(["FOOD", "CARS"] * 60)]
    wrong = (900, "Bread, rice, fish and cheese", "CARS")  # deliberately filed wrongly
    odd = [(901, "BREAD and  fish ", None), (902, "engine oil", " "), (903, None, None), (904, " ¡! ", ""), (905, None, "CARS")]
    table = spark.createDataFrame([*rows, wrong, *odd], ACTIVITY_DECLARATIONS)
    found = {r["declaration_id"]: r for r in declarations.categorize_declarations(table).collect()}
    assert len(found) == len(rows) + 6
    assert [i for i, r in found.items() if r["doubtful"]] == [900]
    assert found[900]["category"] == "CARS" and found[900]["suggested"] == "FOOD"
    assert (found[901]["category"], found[901]["origin"]) == ("FOOD", "learned")
    assert found[902]["category"] == "CARS"
    assert {(found[i]["category"], found[i]["origin"]) for i in (903, 904)} == {(None, "unknown")}
    assert (found[905]["category"], found[905]["origin"]) == ("CARS", "filed")


@pytest.mark.parametrize("rows", [[], [(1, "bread", None)], [(1, "bread", "FOOD"), (2, "Bread", None)]])
def test_declarations_with_little_to_learn_from(spark, rows):
    table = spark.createDataFrame(rows, ACTIVITY_DECLARATIONS)
    found = declarations.categorize_declarations(table).collect()
    assert [r["category"] for r in found] == (["FOOD"] * 2 if len(rows) == 2 else [None] * len(rows))
    assert declarations.category_agreement(table).count() == 0
