"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted, and each
gets an integer name by its place in that order. Then adjacent names are paired, the
distinct pairs are sorted and named the same way, and so on, until each text has one
name left. Texts of the same number of blocks have the same last name exactly when they
are equal: no hash stands in for a text, so no collision can join two texts.

Equal values are counted before they are shuffled, and a text finds the names of repeated
blocks through a join whose skewed partitions Spark can split, so a block that many
copies share does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.sources.sinks import materialize

BLOCK_CHARS = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column | str) -> Column:
    """The text without ASCII white space; null gives an empty text."""
    out = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def _name(values: DataFrame, columns: list[str]) -> DataFrame:
    """``key``, ``n_blocks``, ``place`` and the integer ``name`` of what ``columns`` hold.

    Distinct values are sorted within their partitions and numbered there. A value that
    occurs once takes its row along, so only repeated values are joined back.
    """
    where = F.struct("key", "n_blocks", "place")
    named = materialize(
        values.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("times"), F.min(where).alias("row"))
        .sortWithinPartitions(*columns)
        .withColumn("name", F.monotonically_increasing_id())
        .select("name", "times", "row", *[F.when(F.col("times") > 1, F.col(c)).alias(c) for c in columns]),
        "block-names",
    )
    repeated = named.where("times > 1").select("name", *columns)
    return (
        named.where("times = 1")
        .select("row.*", "name")
        .unionByName(values.join(repeated, columns).select("key", "n_blocks", "place", "name"))
    )


def identities(texts: DataFrame, key: str, text: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``key``, ``n_blocks`` and ``identity`` of each text; equal exactly for equal texts.

    ``key`` must be unique and ``text`` not null. An empty text is one empty block.
    """
    n_blocks = F.greatest(F.lit(1), F.ceil(F.char_length(text) / block_chars)).cast("int")
    blocks = texts.select(
        F.col(key).alias("key"),
        n_blocks.alias("n_blocks"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), n_blocks - 1),
                lambda i: F.substring(F.col(text), i * block_chars + 1, F.lit(block_chars)),
            )
        ).alias("place", "block"),
    )
    named = materialize(_name(blocks, ["block"]), "names")
    finished = named.where("n_blocks = 1").select("key", "n_blocks", F.col("name").alias("identity"))
    # The number of names left in each text halves in every round.
    left, open_names = 1, named.where("n_blocks > 1")
    longest = open_names.agg(F.max("n_blocks")).first()[0] or 1
    while left < longest:
        left *= 2
        pairs = open_names.groupBy("key", "n_blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.min(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        named = materialize(_name(pairs, ["first", "second"]), "names")
        finished = finished.unionByName(
            named.where(F.col("n_blocks") <= left).select("key", "n_blocks", F.col("name").alias("identity"))
        )
        open_names = named.where(F.col("n_blocks") > left)
    return finished


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``documents`` with the row that stays of its equal texts.

    Texts are equal when they are identical without ASCII white space; null counts as
    empty. Of equal texts, the one with the most characters stays, then the one with the
    smallest id (a null id comes last). Returns the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space. Repeated rows each
    count, and of rows that tie in everything the id says which stays, so all of them do.
    """
    bare = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.char_length(text_column), F.lit(0)).alias("chars"),
        without_white_space(text_column).alias("bare"),
    ).withColumn("text_sha256", F.sha2(F.encode("bare", "UTF-8"), 256))
    # A repeated id is told apart by its text, so that each key has one text.
    bare = bare.withColumn("key", F.struct("id", "text_sha256"))
    rows = bare.select("id", "chars", "text_sha256", "key")
    named = materialize(identities(bare, "key", "bare").distinct(), "identities")
    placed = materialize(rows.join(named, "key").drop("key"), "identified")
    best = F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    groups = placed.groupBy("n_blocks", "identity").agg(
        F.min(best)["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return placed.join(groups, ["n_blocks", "identity"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
