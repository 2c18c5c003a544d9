"""Report summaries with totals, contact lookups, and held-out checks of the learned fills."""

import os
import statistics

from pyspark.sql import functions as F

from prospecta.jobs import prospecting
from prospecta.operators import models
from prospecta.plans import reports
from prospecta.sources.tables import Tables

BASE = ("taxpayer_id long, kind string, category string, revenue_2025 double, avg_ticket_2025 double, balance double")


def test_summary_rows_total_and_null_group(spark):
    rows = [(1, "A", "X", 100.0, 10.0, None), (2, "A", None, None, 20.0, 1.0), (3, "B", None, 300.0, None, 2.0),
            (3, "B", None, 300.0, None, 2.0)]
    df = spark.createDataFrame(rows, BASE)
    cat = {(r.label, r.is_total): r for r in reports.report_by_category(df).collect()}
    assert set(cat) == {("X", False), (None, False), ("TOTAL", True)}
    assert cat[(None, False)].taxpayers == 2 and cat[(None, False)].share == 2 / 3
    assert cat[(None, False)].mean_revenue == 300.0 and cat[(None, False)].median_ticket == 20.0
    assert cat[("TOTAL", True)].taxpayers == 3 and cat[("TOTAL", True)].median_ticket == 15.0
    assert cat[("TOTAL", True)].mean_revenue == round(statistics.mean([100.0, 300.0, 300.0]), 2)
    kind = {(r.label, r.is_total): r for r in reports.report_by_kind(df).collect()}
    assert kind[("A", False)].mean_revenue == 100.0 and kind[("B", False)].share == 1 / 3
    head = reports.headline(df).collect()[0]
    assert (head.taxpayers, head.categories, head.with_balance) == (3, 2, 3)


def test_summary_of_empty_list(spark):
    df = spark.createDataFrame([], BASE)
    rows = reports.report_by_kind(df).collect()
    assert [(r.label, r.is_total, r.taxpayers, r.share, r.mean_revenue) for r in rows] == [("TOTAL", True, 0, 0.0, 0.0)]


def test_contact_lookup_rows_come_from_one_matching_combination(spark, sf001):
    t = Tables(spark, sf001)
    got = prospecting.contact_lookup(spark, sf001).collect()
    reg = {}
    for r in t.taxpayer_registry.select("numero_ruc", "direccion_completa", "identificacion_representante_legal").collect():
        reg.setdefault(r.numero_ruc, []).append(r)
    pay = t.payroll_affiliates.collect()
    by_employer, by_person = {}, {}
    for p in pay:
        by_employer.setdefault(p.ruc_empleador, []).append(p)
        by_person.setdefault(p.cedula_afiliado, []).append(p)
    expected = {
        e for e in by_employer
        if any(r.identificacion_representante_legal in by_person for r in reg.get(e, []))
    }
    assert {r.numero_ruc for r in got} == expected
    for row in got:
        assert row.email == ""
        assert row.telefono in {p.telefono_sucursal for p in by_employer[row.numero_ruc]}
        assert any(r.direccion_completa == row.direccion_completa
                   and r.identificacion_representante_legal == row.cedula_representante_legal
                   for r in reg[row.numero_ruc])
        assert any(a.telefono_afiliado == row.telefono_representante and a.email_afiliado == row.email_representante
                   for a in by_person[row.cedula_representante_legal])


def test_revenue_model_beats_the_median_on_held_out_sites(spark):
    sites = prospecting.site_confidence(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    train_sites, test_sites = sites.randomSplit([0.8, 0.2], seed=4)
    model = models.fit_revenue_model(train_sites)
    donors = models.donor_training_set(test_sites)
    scored = models.predict_monthly_revenue(model, donors.drop("label")).join(
        donors.select("site_id", "label"), "site_id")
    median = models.donor_training_set(train_sites).agg(F.percentile("label", 0.5)).collect()[0][0]
    errs = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("median"),
    ).collect()[0]
    assert errs.model < errs.median


def test_activity_classifier_recovers_held_out_variants(spark, sf001):
    """Variants of listed activities (lower case, padded) get their listed category."""
    lookup = Tables(spark, sf001).activity_lookup
    train = models.category_training_set(lookup)
    single = train.groupBy("text").agg(F.count(F.lit(1)).alias("n"), F.min("category").alias("category")).where("n = 1")
    variants = single.select(F.concat(F.lower("text"), F.lit(" ")).alias("actividad_economica"), "category")
    got = models.classify_missing_activities(lookup, variants.select("actividad_economica"))
    joined = got.join(variants, got["text"] == variants["actividad_economica"])
    acc = joined.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).collect()[0][0]
    assert joined.count() == variants.count()
    assert acc == 1.0


def test_activity_classifier_model_covers_unmatched_texts(spark, sf001):
    lookup = Tables(spark, sf001).activity_lookup
    unseen = spark.createDataFrame([("SERVICIOS DE PANADERIA Y COMIDAS",), ("xyz",)], "actividad_economica string")
    got = models.classify_missing_activities(lookup, unseen).collect()
    assert {r.method for r in got} == {"model"} and len(got) == 2
    labels = {r.category for r in models.category_training_set(lookup).collect()}
    assert all(r.predicted_category in labels and 0.0 < r.confidence <= 1.0 for r in got)
