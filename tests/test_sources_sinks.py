"""Landing, per-period outputs, partition refresh, family scans, CSV lookups and JDBC."""

import os
import time

import pytest
from pyspark.sql import functions as F

from prospecta.jobs import prospecting
from prospecta.sources import extract, sinks
from prospecta.sources.tables import CATEGORY_LIST


def _sales(spark, rows):
    return spark.createDataFrame(rows, "numero_ruc long, periodo string, total_facturas double")


def test_write_by_period_round_trip_and_rerun(spark, scratch_dir):
    df = _sales(spark, [(1, "2025/01", 1.0), (1, "2025/01", 1.0), (2, "2025/03", None)])
    month = F.regexp_replace("periodo", "/", "_")
    back = extract.write_by_period(df, f"{scratch_dir}/out", month, "facturacion_")
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(os.listdir(f"{scratch_dir}/out"))[-2:] == ["output=facturacion_2025_01", "output=facturacion_2025_03"]
    again = extract.write_by_period(df.where("numero_ruc = 2"), f"{scratch_dir}/out", month, "facturacion_")
    assert again.count() == 1


def test_refresh_replaces_only_loaded_months(spark, scratch_dir):
    path = f"{scratch_dir}/sales"
    extract.refresh_periods(_sales(spark, [(1, "2025/01", 1.0), (2, "2025/02", 2.0)]), path)
    extract.refresh_periods(_sales(spark, [(3, "2025/02", 3.0)]), path)
    extract.refresh_periods(_sales(spark, [(3, "2025/02", 3.0)]), path)
    schema = _sales(spark, []).schema
    got = sorted(tuple(r) for r in extract.read_periods(spark, path, schema).collect())
    assert got == [(1, "2025/01", 1.0), (3, "2025/02", 3.0)]


def test_land_widens_decimals_and_skips_empty(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1.25)], "k string, v double").select("k", F.col("v").cast("decimal(16,2)").alias("v"))
    landed = extract.land(df, f"{scratch_dir}/landed")
    assert dict(landed.dtypes)["v"] == "double" and landed.collect()[0].v == 1.25
    assert extract.land(df.limit(0), f"{scratch_dir}/empty") is None
    assert not os.path.exists(f"{scratch_dir}/empty")


def test_family_scan_pattern(spark):
    df = spark.createDataFrame([("resumen_2025_01", 1), ("resumen_2026_01", 2), ("RESUMEN_2025_02", 3)], "src string, v int")
    got = extract.scan_family(df, "src", "resumen_2025_*").collect()
    assert [(r.origin, r.periodo, r.v) for r in got] == [("resumen_2025_01", "2025/01", 1)]


def test_csv_lookup_keeps_quoted_commas_and_empty_values(spark, scratch_dir):
    path = f"{scratch_dir}/cats.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('categoria_principal,subcategoria\n"Alimentos, bebidas",Panadería\nServicios,""\n')
    rows = extract.read_lookup_csv(spark, path, CATEGORY_LIST).collect()
    assert rows[0].categoria_principal == "Alimentos, bebidas" and rows[0].subcategoria == "Panadería"
    assert rows[1].subcategoria in ("", None)


def test_key_file(spark, scratch_dir):
    path = f"{scratch_dir}/keys.psv"
    with open(path, "w") as f:
        f.write("numero_ruc|otro\n100|a\n200|b\n300|c\n100|d\n|e\n")
    assert sorted(r.numero_ruc for r in extract.read_key_file(spark, path, "numero_ruc").collect()) == ["100", "200", "300"]


def test_jdbc_source_reads_in_parallel_ranges(spark):
    url = "jdbc:derby:memory:prospecta_test;create=true"
    df = spark.range(0, 1000).select(F.col("id").alias("ID"), (F.col("id") * 2).alias("V"))
    df.write.mode("overwrite").jdbc(url, "SALES", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    src = extract.jdbc_source(
        spark, url, "SELECT ID, V FROM SALES WHERE V >= 10", partition_column="ID",
        lower_bound=0, upper_bound=1000, num_partitions=4,
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    assert src.rdd.getNumPartitions() == 4
    assert src.count() == 995


def test_staged_results_share_one_view(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "a", 3.0), (3, "b", None)], "k long, g string, v double")
    out = extract.staged_results(df, "staged_rows", {
        "per_group": "SELECT g, sum(v) AS total FROM staged_rows GROUP BY g",
        "count": "SELECT count(*) AS n FROM staged_rows",
    })
    assert sorted(tuple(r) for r in out["per_group"].collect()) == [("a", 5.0), ("b", None)]
    assert out["count"].collect()[0].n == 3


def test_withholding_extract_refuses_without_valid_keys(spark, scratch_dir):
    import pytest

    from prospecta.jobs.extraction import NoKeysError, withholding_extract
    from prospecta.session import job_dir

    # made-up key list: only malformed withholding keys and one prospecting key
    keys = spark.createDataFrame(
        [("withholding", None), ("withholding", "N/A"), ("withholding", " "), ("prospecting", "100")],
        "lista string, numero_ruc string",
    )
    keys.write.parquet(f"{scratch_dir}/key_list.parquet")
    with pytest.raises(NoKeysError):
        withholding_extract(spark, scratch_dir)
    assert not os.path.exists(job_dir(spark, "withholding_extract", scratch_dir))


def test_sales_of_a_chosen_range(spark, sf001):
    rows = prospecting.monthly_sales_extract(spark, sf001, first="2025/03", last="2025/04")
    assert {r.periodo for r in rows.select("periodo").distinct().collect()} == {"2025/03", "2025/04"}


def test_scan_of_a_source_family(spark):
    names = ["ventas_2025_01", "ventas_2025_02", "ventas_2024_12", "otras_2025_01", "ventas_2025_01\n"]
    rows = spark.createDataFrame([(n, 1) for n in names], "tabla string, n int")
    found = extract.scan_family(rows, "tabla", "ventas_2025_*1").collect()
    assert [r.origin for r in found] == ["ventas_2025_01"]


def test_tables_stored_on_the_way_are_deleted(spark):
    import glob

    from prospecta.session import workspace
    from prospecta.sources.sinks import materialize, passing_tables, settled

    def stored():
        return {os.path.basename(p).rsplit("-", 1)[0] for p in glob.glob(f"{workspace(spark)}/scratch/way-*")}

    def inner():
        return settled(spark, "way-inner", lambda: materialize(spark.range(4), "way-first").where("id > 0"))

    with passing_tables(spark) as keep:
        found = keep(inner().where("id > 1"), "way-result")
        assert stored() == {"way-inner", "way-result"}
    assert stored() == {"way-result"} and found.count() == 2
    with pytest.raises(ZeroDivisionError):
        settled(spark, "way-failed", lambda: materialize(spark.range(1), "way-lost").limit(1 // 0))
    assert stored() == {"way-result"}


def test_stored_table_leaves_no_shuffle_files(spark):
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    stored = sinks.materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert len(stored.collect()) == 7
    end = time.time() + 20
    while shuffle_files() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files() - before
