"""Quality rules: fixed limits on counts, then robust outliers of each language and source.

The second step describes every text by a few transformed statistics and estimates, for
each language and source, the centre and covariance of the half or more of its texts that
lie closest together (minimum covariance determinant). Junk cannot shift these
estimates, so texts far from the centre by Mahalanobis distance stand out and go.

The estimates come from concentration steps: distances from the last estimate choose the
closest share of each group, whose means and covariances are the next estimate, until the
determinants stop falling. Each step is a grouped aggregate over the stored statistics,
so a source that holds a third of all texts is no special case. Groups of fewer than
LEAST_TEXTS texts are judged by the estimate of their language, or of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.sources.sinks import materialize

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
FEATURES = ("word_length", "symbols", "upper", "marks", "dup_lines", "repeats")
#: Share of each group that the estimates rest on.
CORE = 0.75
#: Smaller groups say too little about what is normal in them.
LEAST_TEXTS = 30
#: Smallest standard deviation of a feature, so that features that hardly vary don't reject.
LEAST_DEVIATION = 0.05
#: Squared distance, in units of a normal text's, beyond which a text is rejected.
CUTOFF = 600.0


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of WINDOW words that the text holds twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(n, dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, np.flatnonzero(found), 1)
    np.add.at(covered, np.flatnonzero(found) + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def statistics_of(text: str | None) -> tuple[int, ...]:
    """STATISTICS of one text; zeros if it is null or empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes are split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = sum(map(data.count, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        letters,
        sum(map(text.count, "!?.,;:-")),
    )


def text_statistics(text: Column | str) -> Column:
    """STATISTICS of a text column as a struct of longs."""
    ship_package()

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([statistics_of(v.as_py()) for v in batch], dtype=np.int64).reshape(-1, len(STATISTICS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(STATISTICS))

    return F.arrow_udf(count, "struct<" + ", ".join(f"{s}: long" for s in STATISTICS) + ">")(text)


def features() -> list[Column]:
    """FEATURES of the statistics: smoothed shares, so that short texts don't stand out by chance."""
    words = F.col("n_words") + 50.0
    chars = F.col("word_chars") + 250.0
    return [
        F.log((F.col("word_chars") + 250.0) / words).alias("word_length"),
        F.log1p(100 * F.col("n_symbols") / chars).alias("symbols"),
        F.log1p(20 * F.col("n_upper") / chars).alias("upper"),
        F.log1p(20 * F.col("n_marks") / chars).alias("marks"),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5.0)).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
    ]


def _precision(estimates: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, inverse covariance and log determinant of each group from its sums."""
    p = len(FEATURES)
    for batch in estimates:
        rows = []
        for n, sums, products in zip(batch["n"], batch["sums"], batch["products"]):
            centre = np.array(sums) / n
            moments = np.zeros((p, p))
            moments[np.triu_indices(p)] = np.array(products) / n
            spread = moments + np.triu(moments, 1).T - np.outer(centre, centre)
            spread += np.eye(p) * LEAST_DEVIATION**2
            rows.append((centre, np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
        out = batch[["cell"]].copy()
        out["centre"], out["inverse"], out["log_det"] = (list(c) for c in zip(*rows)) if rows else ([], [], [])
        yield out


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    p = len(FEATURES)
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    terms = [
        (1 if i == j else 2) * F.col("inverse")[i * p + j] * off[i] * off[j] for i in range(p) for j in range(i, p)
    ]
    return sum(terms[1:], terms[0])


def _estimate(rows: DataFrame) -> DataFrame:
    sums = F.array(*[F.sum(f) for f in FEATURES])
    products = F.array(
        *[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    )
    grouped = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), sums.alias("sums"), products.alias("products"))
    schema = f"cell {rows.schema['cell'].dataType.simpleString()}, centre array<double>, inverse array<double>, log_det double"
    return materialize(grouped.mapInPandas(_precision, schema), "estimates")


def outlier_distances(rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """``rows`` with ``distance``, the squared distance from the centre of the row's ``cell``.

    It is scaled so that the median of a cell is that of normal data. ``rows`` has ``cell``
    and FEATURES. The steps end when no determinant falls by more than ``tolerance``.
    """
    # Start from the rows that no single feature sets far apart.
    middle = materialize(
        rows.groupBy("cell").agg(F.array(*[F.percentile_approx(f, 0.5, 1000) for f in FEATURES]).alias("middle")),
        "medians",
    )
    off = [F.abs(F.col(f) - F.col("middle")[i]) for i, f in enumerate(FEATURES)]
    estimate = _estimate(_closest(rows.join(middle, "cell").withColumn("distance", sum(off[1:], off[0]))))
    falling = True
    while falling:
        following = _estimate(_closest(rows.join(estimate, "cell").withColumn("distance", _distance())))
        before = estimate.select("cell", F.col("log_det").alias("before"))
        fall = following.join(before, "cell").agg(F.max(F.col("before") - F.col("log_det"))).first()[0]
        falling = fall is not None and fall > tolerance
        estimate = following
    measured = rows.join(estimate, "cell").withColumn("distance", _distance()).drop("centre", "inverse", "log_det")
    medians = measured.groupBy("cell").agg(F.percentile_approx("distance", 0.5, 1000).alias("median"))
    p = len(FEATURES)
    normal = p * (1 - 2 / (9 * p)) ** 3  # median of the chi-squared distribution
    # A cell of equal texts has a median near zero: its scale stays that of the least deviation.
    scale = normal / F.greatest(F.col("median"), F.lit(normal / 4))
    return measured.join(medians, "cell").withColumn("distance", F.col("distance") * scale).drop("median")


def _closest(measured: DataFrame) -> DataFrame:
    """The CORE share of each cell with the smallest distances."""
    limits = measured.groupBy("cell").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
    return measured.join(limits, "cell").where("distance <= limit").select("cell", *FEATURES)


def _in_judging_groups(rows: DataFrame, cells: int) -> DataFrame:
    """``rows`` with the ``cell`` that judges them, and again, not ``judged``, where they only shape an estimate.

    A row is judged in the narrowest group of LEAST_TEXTS texts: its cell, or one that agrees in fewer of the first fields.
    """

    def at(depth: int) -> Column:
        fields = [F.col(f"cell.c{i}") if i < depth else F.lit(None).cast("string") for i in range(cells)]
        return F.struct(F.lit(depth).alias("depth"), *[f.alias(f"c{i}") for i, f in enumerate(fields)])

    depths = rows.select("cell").distinct().withColumn("judge", F.lit(0))
    for depth in range(1, cells + 1):
        enough = rows.groupBy(at(depth).alias("wide")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TEXTS)
        depths = depths.withColumn("wide", at(depth)).join(enough, "wide", "left").select(
            "cell", F.when(F.col("n").isNotNull(), depth).otherwise(F.col("judge")).alias("judge")
        )
    depths = materialize(depths, "judging-groups")
    needed = depths.select(F.explode(F.array(*[F.when(F.col("judge") == d, at(d)) for d in range(cells + 1)])).alias("wide"))
    needed = needed.where("wide is not null").distinct()
    placed = rows.join(depths, "cell").withColumn("wide", F.explode(F.array(*[at(d) for d in range(cells + 1)])))
    placed = placed.join(needed, "wide", "left_semi").withColumn("judged", F.col("wide.depth") == F.col("judge"))
    return materialize(placed.drop("cell", "judge").withColumnRenamed("wide", "cell"), "judged-texts")


def quality_verdicts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    cells: tuple[str, ...] = ("lang", "source"),
    least_words: int = 10,
    most_repeated_percent: int = 20,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """One row for each row of ``documents`` with its counts and whether it is kept.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` count over the
    whole text. ``base_failed`` is true under ``least_words`` words, or if more than
    ``most_repeated_percent`` of the words are in repeated runs of five. Of the others, those are
    ``kept`` whose ``distance`` is within ``cutoff``. Null texts have no words and fail. Null
    cells form a group of their own; repeated rows each count.
    """
    counted = materialize(
        documents.select(
            F.col(id_column).alias("id"),
            F.struct(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cells)]).alias("cell"),
            text_statistics(text_column).alias("s"),
        ).select("id", "cell", "s.*"),
        "text-statistics",
    ).withColumn(
        "base_failed",
        (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")),
    )
    out = [F.col("id").alias(id_column), *STATISTICS[:5], "base_failed"]
    passed = counted.where("not base_failed").select("*", *features())
    judged = outlier_distances(_in_judging_groups(passed, len(cells))).where("judged")
    return judged.select(*out, (F.col("distance") <= cutoff).alias("kept"), "distance").unionByName(
        counted.where("base_failed").select(
            *out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")
        )
    )
