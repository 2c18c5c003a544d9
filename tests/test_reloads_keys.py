"""Reloads that replace empty months and datasets, keys with odd white space, and model features."""

from prospecta.functions.identifiers import digits_to_long
from prospecta.operators import graph, models
from prospecta.sources import extract

SALES = "numero_ruc long, periodo string, total double"


def test_range_reload_clears_months_without_rows(spark, scratch_dir):
    path = f"{scratch_dir}/sales"
    rows = [(1, "2025/01", 1.0), (2, "2025/02", 2.0), (3, "2025/03", 3.0)]
    extract.refresh_periods(spark.createDataFrame(rows, SALES), path, ("2025/01", "2025/03"))
    extract.refresh_periods(spark.createDataFrame(rows[:1], SALES), path, ("2025/01", "2025/02"))
    stored = extract.read_periods(spark, path, spark.createDataFrame([], SALES).schema)
    assert sorted(map(tuple, stored.collect())) == [rows[0], rows[2]]


def test_empty_landing_replaces_earlier_rows(spark, scratch_dir):
    df = spark.createDataFrame([(1, "2025/01", 1.0)], SALES)
    extract.land(df, f"{scratch_dir}/landed")
    assert extract.land(df.limit(0), f"{scratch_dir}/landed") is None
    assert spark.read.parquet(f"{scratch_dir}/landed").count() == 0


def test_keys_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("\t12",), ("\u00a012\u00a0",), ("12\n",), ("1 2",), ("",), (None,)], "k string")
    assert [r[0] for r in df.select(digits_to_long("k")).collect()] == [12, 12, 12, None, None, None]


def test_groups_with_very_long_person_ids(spark):
    # made-up ids of 19 digits near the largest long
    person = str(2**63 - 1)
    registry = spark.createDataFrame(
        [(10, 1, person), (11, 1, person), (12, 1, None)],
        "numero_ruc long, numero_establecimiento long, identificacion_representante_legal string",
    )
    payroll = spark.createDataFrame([], "ruc_empleador long, cedula_afiliado string")
    got = {r.numero_ruc: r.group_id for r in graph.corporate_groups(registry, payroll).collect()}
    assert got == {10: 10, 11: 10, 12: 12}


def test_revenue_model_takes_any_number_of_activities_and_counts_all_sites(spark):
    rows = [
        (i, i // 2, f"activity {i % 1000}", "SOCIEDAD", "GENERAL", None, 14, i % 2 * 3, 1000.0 + i) for i in range(2400)
    ]
    sites = spark.createDataFrame(
        rows,
        "site_id long, taxpayer_id long, activity string, kind string, regime string, balance double, "
        "n_periods long, level int, revenue double",
    )
    model = models.fit_revenue_model(sites)
    scored = models.predict_monthly_revenue(model, sites, "level = 0")
    assert scored.count() == 1200
    assert {r.site_count for r in scored.select("site_count").distinct().collect()} == {2.0}
