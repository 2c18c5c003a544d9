"""Trade names, name tokens, identifier padding and derived representative ids."""

from pyspark.sql import functions as F

from prospecta.functions.identifiers import digits_to_long, pad_id, representative_id
from prospecta.operators import names


def _sites(spark, rows):
    return spark.createDataFrame(rows, "taxpayer_id long, site_no long, site_id long, site_name string")


def test_trade_name_counts_words_across_sites(spark):
    sites = _sites(spark, [
        (1, 1, 11, "FARMACIA LA LUZ"), (1, 2, 12, "FARMACIA SOL NORTE"), (1, 3, 13, "Farmacia 24H"),
        (2, 1, 21, None), (2, 2, 22, "DE LA"), (2, 3, 23, "PINGÜINO"),
    ])
    got = {r.taxpayer_id: r.trade_name for r in names.trade_names(sites).collect()}
    assert got == {1: "FARMACIA LUZ SOL", 2: ""}


def test_trade_name_ties_follow_site_order_and_unicode_spaces(spark):
    # made-up site names for the test; one uses a no-break space between words
    sites = _sites(spark, [
        (5, 2, 52, "BETA ALFA"), (5, 1, 51, "GAMMA DELTA"), (5, 3, 53, "  delta ÑANDU S.A."),
    ])
    got = names.trade_names(sites).collect()[0].trade_name
    assert got == "GAMMA DELTA BETA"
    tokens = {r.token: (r.occurrences, r.first_pos) for r in names.name_token_counts(sites).collect()}
    assert tokens == {"GAMMA": (1, 1), "DELTA": (1, 2), "BETA": (1, 3), "ALFA": (1, 4), "ÑANDU": (1, 5)}


def test_id_padding_and_derivation(spark):
    df = spark.createDataFrame(
        [("PERSONA NATURAL", 12345001, None), ("SOCIEDAD", 1790000000001, "12345"),
         ("SOCIEDAD", 1790000000001, "12345678901"), ("SOCIEDAD", 1, " 0912345678 "), ("SOCIEDAD", 1, "N/A")],
        "kind string, ruc long, rep string",
    )
    got = [r.rep for r in df.select(representative_id("kind", "ruc", "rep").alias("rep")).collect()]
    assert got == ["0000012345", "0000012345", "12345678901", "0912345678", None]
    vals = spark.createDataFrame([(" 0012 ",), ("S/N",), ("",), ("99999999999999999999",), (None,)], "v string")
    assert [r.x for r in vals.select(digits_to_long("v").alias("x")).collect()] == [12, None, None, None, None]
    longs = spark.createDataFrame([(12345,), (12345678901,), (None,)], "v long")
    assert [r.x for r in longs.select(pad_id(F.col("v")).alias("x")).collect()] == ["0000012345", "12345678901", None]
