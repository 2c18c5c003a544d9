"""Segment bands, exclusions, the contact gate and the funnel."""

from pyspark.sql import functions as F

from prospecta.operators import segment
from prospecta.plans.prospect import funnel

COLS = ("taxpayer_id long, legal_name string, regime string, kind string, activity string, rep_id string, "
        "balance double, level tinyint, invoice_count double, revenue double, avg_ticket double, "
        "trade_name string, category string, short_desc string")


def _tp(spark, rows):
    full = [(i, "N", reg, kind, "A", None, None, 1, 1.0, rev, 1.0, "", cat, None) for i, reg, kind, rev, cat in rows]
    return spark.createDataFrame(full, COLS)


def test_company_bands_are_inclusive_with_a_gap(spark):
    revs = [499_999.0, 500_000.0, 990_000.0, 995_000.0, 1_000_000.0, 5_000_000.0, 5_000_001.0, None]
    df = _tp(spark, [(i, "GENERAL", "SOCIEDAD", r, "X") for i, r in enumerate(revs)])
    kept = {r.taxpayer_id for r in segment.segment_taxpayers(df).collect()}
    assert kept == {1, 2, 4, 5}


def test_individuals_need_the_simplified_regime(spark):
    df = _tp(spark, [(1, "RIMPE", "PERSONA NATURAL", None, "X"), (2, "GENERAL", "PERSONA NATURAL", 1e6, "X"),
                     (3, "RIMPE", "", 1e6, "X"), (4, "rimpe", "PERSONA NATURAL", 1.0, "X")])
    assert {r.taxpayer_id for r in segment.segment_taxpayers(df).collect()} == {1}


def test_one_row_per_taxpayer_and_exclusions_keep_null_category(spark):
    df = _tp(spark, [(1, "RIMPE", "PERSONA NATURAL", 1.0, "CONSTRUCCION"), (1, "RIMPE", "PERSONA NATURAL", 1.0, "COMERCIO"),
                     (2, "RIMPE", "PERSONA NATURAL", 1.0, None), (3, "RIMPE", "PERSONA NATURAL", 1.0, "CONSTRUCCION")])
    seg = segment.segment_taxpayers(df)
    assert seg.count() == 3
    present = {r.taxpayer_id for r in segment.presentable_base(seg).collect()}
    assert 2 in present and 3 not in present


def test_contact_gate(spark):
    df = _tp(spark, [(1, "RIMPE", "PERSONA NATURAL", 1.0, None), (2, "GENERAL", "SOCIEDAD", 6e5, None),
                     (3, "GENERAL", "SOCIEDAD", 6e5, None), (4, "GENERAL", "", 6e5, None)])
    pres = segment.present(df)
    contacts = spark.createDataFrame([(" 2 ",), ("N/A",), ("0003x",)], "numero_ruc string")
    assert {r.taxpayer_id for r in segment.contactable(pres, contacts).collect()} == {1, 2}


def test_funnel_drops_and_shares(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,)], "taxpayer_id long")
    b = a.where(F.col("taxpayer_id") <= 2)
    rows = {r.stage: r for r in funnel({"consolidated": a, "active": b, "final": b.limit(0)}).collect()}
    assert rows["consolidated"].taxpayers == 4 and rows["consolidated"].dropped is None
    assert rows["active"].dropped == 2 and rows["active"].pct_of_start == 50.0
    assert rows["final"].taxpayers == 0 and rows["final"].pct_of_start == 0.0
