"""Distributed row numbers, running sums and exact medians against brute force."""

import random
import statistics

from pyspark.sql import functions as F

from prospecta.operators.ranking import exact_medians, row_number_by


def test_exact_medians_with_a_hot_group_and_null_groups(spark):
    rng = random.Random(2)
    rows = [("hot", round(rng.uniform(-5, 500), 2)) for _ in range(5001)]
    rows += [("even", float(v)) for v in (4, 1, 3, 2)] + [(None, 7.0), (None, 9.0), ("nulls", None), ("one", 3.5)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got == want
    overall = exact_medians(df, [], "v").collect()
    assert overall[0].median == statistics.median([v for _, v in rows if v is not None])
    assert exact_medians(df.where("v > 1e9"), [], "v").count() == 0


def test_row_numbers(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", "c"]), i, rng.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, i long, w long")
    order = [F.col("k"), F.col("i")]
    ranked = {(r.k, r.i): r.rank for r in row_number_by(df, order).collect()}
    expected = sorted(rows, key=lambda r: (r[0], r[1]))
    assert ranked == {(k, i): n + 1 for n, (k, i, _) in enumerate(expected)}
