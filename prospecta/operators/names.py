"""Trade names: the most frequent words across a taxpayer's selling-site names.

Tokens follow :mod:`prospecta.functions.text`. Positions are counted over the kept
tokens of all the taxpayer's sites read by site number, then word by word, so ties in
frequency go to the word seen first.

Trade names only need the order of words: a partial-then-final aggregate per (taxpayer,
token) keeps the count and the first place. To number positions, every kept occurrence is
numbered in one global order (taxpayer, site number, site id, word position) over
range partitions, so a taxpayer with a very large number of sites is spread over
several tasks; word counts and first numbers are a partial-then-final hash aggregate
per (taxpayer, token), and a token's position is its first number minus the taxpayer's
first number. The top three per taxpayer use a ranked window that Spark limits before
the shuffle. Nothing collects a taxpayer's whole vocabulary into one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospecta.functions.text import TRADE_NAME_STOPWORDS, name_tokens
from prospecta.operators.ranking import row_number_by


def name_token_counts(
    sites: DataFrame,
    key: str = "taxpayer_id",
    name: str = "site_name",
    order: tuple[str, ...] = ("site_no", "site_id"),
    stopwords=TRADE_NAME_STOPWORDS,
) -> DataFrame:
    """One row per (key, token): occurrences and 1-based first position."""
    occurrences = sites.select(
        key, *order, F.posexplode(name_tokens(name, stopwords)).alias("_pos", "token")
    )
    sort = [F.col(c).asc_nulls_first() for c in (key, *order)] + [F.col("_pos")]
    ranked = row_number_by(occurrences, sort, "_rank")
    counts = ranked.groupBy(key, "token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("_rank").alias("_first")
    )
    starts = ranked.groupBy(key).agg(F.min("_rank").alias("_start"))
    return counts.join(starts, key).select(
        key, "token", "occurrences", (F.col("_first") - F.col("_start") + 1).cast("long").alias("first_pos")
    )


def trade_names(
    sites: DataFrame,
    key: str = "taxpayer_id",
    name: str = "site_name",
    top_n: int = 3,
    order: tuple[str, ...] = ("site_no", "site_id"),
    stopwords=TRADE_NAME_STOPWORDS,
) -> DataFrame:
    """One row per key present in ``sites``: the top words joined by spaces ("" if none)."""
    place = F.struct(*[F.col(c) for c in order], F.col("_pos"))
    counts = (
        sites.select(key, *order, F.posexplode(name_tokens(name, stopwords)).alias("_pos", "token"))
        .groupBy(key, "token")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min(place).alias("_first"))
    )
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("occurrences").desc(), F.col("_first")))
    top = counts.withColumn("_rank", rank).where(F.col("_rank") <= top_n)
    words = top.groupBy(key).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_rank", "token"))), lambda x: x["token"]),
            " ",
        ).alias("trade_name")
    )
    keys = sites.select(key).distinct()
    return keys.join(words, key, "left").select(key, F.coalesce("trade_name", F.lit("")).alias("trade_name"))
