"""Short key lists and months reach the scan, and monthly files are read as they are."""

import os

import pytest
from pyspark.sql import functions as F

from prospecta.jobs import extraction
from prospecta.operators import extracts
from prospecta.sources.monthly_files import read_monthly_files
from prospecta.sources.sinks import write_stage
from prospecta.sources.tables import SITE_MONTH_SUMMARY, Tables

SUMMARY = SITE_MONTH_SUMMARY


def scan_of(df):
    """The part of the plan that says what the Parquet reader filters."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("PushedFilters"):]


def scanned_rows(df):
    """Rows that the reader handed on when ``df`` was computed."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def keys(spark):
    return spark.createDataFrame([(12,), (12,), (30,), (None,)], "key long")


def test_short_lists_reach_the_scan_and_long_ones_are_joined(spark, scratch_dir, keys, monkeypatch):
    rows = [(i, f" 0{i}" if i % 2 else str(i), i) for i in range(100)] + [(None, None, 1), (12, "120", 2), (30, "x30", 3)]
    table = write_stage(spark.createDataFrame(rows, "number long, text string, key int"), f"{scratch_dir}/rows")
    short = {c: extracts.filter_by_keys(table, c, keys) for c in ("number", "text")}
    assert "In(number, [12,30])" in scan_of(short["number"])
    assert "StringContains(text,12)" in scan_of(short["text"])
    monkeypatch.setattr(extracts, "SHORT_LIST", 1)
    monkeypatch.setattr(extracts, "SHORT_TEXT_LIST", 1)
    for column, want in (("number", [2, 3, 12, 30]), ("text", [12, 30])):
        joined = extracts.filter_by_keys(table, column, keys)
        assert "Join" in joined._jdf.queryExecution().executedPlan().toString()
        for df in (short[column], joined):
            assert df.columns == table.columns and sorted(r["key"] for r in df.collect()) == want


def test_an_empty_list_is_refused(spark, keys, sf0001):
    none = keys.where("key IS NULL")
    with pytest.raises(extracts.NoKeysError):
        extracts.filter_by_keys(spark.range(3), "id", none)
    with pytest.raises(extracts.NoKeysError):
        extraction.invoice_extract(spark, sf0001, none)


def test_only_the_chosen_months_are_read(spark, scratch_dir, sf001):
    source = Tables(spark, sf001).site_month_summary
    stored = write_stage(source.repartitionByRange(14, "tabla_origen").sortWithinPartitions("tabla_origen"), f"{scratch_dir}/s")
    chosen = extracts.monthly_sales(stored, "2025/12", "2026/01")
    pushed = scan_of(chosen)
    assert "StringEndsWith(tabla_origen,2025_12)" in pushed and "StringEndsWith(tabla_origen,2026_01)" in pushed
    assert pushed.count("StringEndsWith") == 2
    assert scanned_rows(chosen) == source.where("tabla_origen RLIKE '2025_12|2026_01'").count() == chosen.count()
    assert extracts.monthly_sales(source, "1900/01", "2100/12").count() == source.count()
    assert extracts.monthly_sales(source, "2025/03", "2025/02").count() == 0


def test_monthly_files_keep_every_value(spark, scratch_dir):
    # Made-up rows with the characters that text files treat specially.
    texts = [("a,b", ' "q" '), ("", None), (None, ""), ("l1\nl2", "\\"), ("\\\"", "ñ,\n\"\"")]
    with open(f"{scratch_dir}/sales_2025_01.csv", "w", encoding="utf-8") as file:
        file.write("a,b\n")
        for row in texts:
            file.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + "\n")
    for other in ("notes.txt", "sales.csv", "other_2025_02.csv", "sales_2025_3.csv"):
        with open(f"{scratch_dir}/{other}", "w") as file:
            file.write("a,b\nnot,ours\n")
    schema = spark.createDataFrame([], "a string, b string").schema
    spark.createDataFrame(texts, schema).write.parquet(f"{scratch_dir}/sales_2026_01.parquet")
    rows = [tuple(r) for r in read_monthly_files(spark, scratch_dir, schema, "sales").collect()]
    assert sorted(map(repr, rows)) == sorted(repr((f"sales_{m}", *t)) for m in ("2025_01", "2026_01") for t in texts)
    assert read_monthly_files(spark, f"{scratch_dir}/none", schema).count() == 0


def test_load_reports_each_month_and_replaces_its_outputs(spark, scratch_dir):
    def deliver(month, rows):
        table = spark.createDataFrame([("", *r, 1.0, None, None) for r in rows], SUMMARY)
        table.write.mode("overwrite").parquet(f"{scratch_dir}/resumen_{month}.parquet")

    deliver("2025_01", [("1", "1", "10"), ("1", "1", "10"), ("1", "2", " 011 "), ("S/N", "1", "12")])
    deliver("2025_03", [("1", "2", "11"), ("1", "3", "13")])
    deliver("2025_04", [("x", "2", "11")])
    deliver("2025_05", [("1", "1", "10")])
    report = {r["period"]: tuple(r)[1:] for r in extraction.monthly_files_load(spark, scratch_dir).collect()}
    assert report == {
        "2025/01": (4, 1, 1, 2, 2, 0, None),
        "2025/03": (2, 0, 0, 2, 1, 1, None),
        "2025/04": (1, 0, 1, 0, 0, 2, None),
        "2025/05": (1, 0, 0, 1, 0, 0, None),
    }
    out = extraction.job_dir(spark, "monthly_files_load", scratch_dir)
    assert sorted(os.listdir(out)) == ["accepted", "loaded", "rejected", "report"]
    deliver("2025_04", [("1", "2", "11")])
    assert extraction.monthly_files_load(spark, scratch_dir).agg(F.sum("rejected")).first()[0] == 1
    assert spark.read.parquet(f"{out}/rejected").count() == 1 and spark.read.parquet(f"{out}/accepted").count() == 6
