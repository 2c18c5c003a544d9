"""Mixing sources to target weights by budgets that run down a tree.

The levels (say domain, language, source) form a tree whose leaves hold documents. Every
node has a weight among its siblings. The token budget of a node is divided among its
children by weight, but none gets more than its documents can give in the allowed number
of epochs. What a child cannot use goes to its siblings first; only what a whole branch cannot use
reaches the siblings of its ancestor.

Each leaf fills its budget from epochs: every epoch has all documents of the leaf in an
order of its own, drawn by a seed. Whole epochs are taken first, then the beginning of the next one. That beginning is found without sorting a leaf: tokens are summed by
slices of the order, and only the slice in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospecta.sources.sinks import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 16


def weight_of(path: list[str], weights: dict[str, float]) -> Column:
    """The weight given for a node's path, names joined by ``/``; 1 if there is none."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    name = F.concat_ws("/", *[F.coalesce(F.col(c), F.lit("")) for c in path])
    return F.coalesce(table[name], F.lit(1.0)).cast("double")


def _divide(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Divide ``budget`` of each parent among its ``nodes`` by ``weight`` up to ``capacity``.

    In order of capacity for each unit of weight, nodes are filled as long as an even share
    of what is left exceeds them; the others get that share.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = siblings.orderBy("need", "node")
    ranked = (
        nodes.withColumn("need", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
        .where("need is not null")
        .withColumn("used", F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("used") + F.col("need") * F.col("open") <= F.col("budget"))
    )
    given = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    wanting = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    share = F.when(F.col("full"), F.col("capacity")).otherwise((F.col("budget") - given) * F.col("weight") / wanting)
    return ranked.withColumn("share", share)


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, float], budget: float, epochs: int
) -> DataFrame:
    """``levels``, ``tokens`` and ``share``, the tokens that each leaf has to give.

    ``leaves`` has one row for each leaf with its ``tokens``.
    """
    for depth in range(1, len(levels) + 1):  # what is left out gives no capacity to those above it
        leaves = leaves.where(weight_of(levels[:depth], weights) > 0)
    shares = None
    for depth in range(1, len(levels) + 1):
        path, parents = levels[:depth], levels[: depth - 1]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * F.lit(float(epochs))).alias("capacity"))
        nodes = nodes.withColumn("weight", weight_of(path, weights)).withColumn("node", F.col(path[-1]))
        if shares is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(shares.withColumnRenamed("share", "budget"), parents)
        shares = _divide(nodes, parents).select(*path, "share")
    return leaves.join(shares, levels).select(*levels, "tokens", "share")


def mix_sources(
    documents: DataFrame,
    levels: dict[str, Column],
    budget: float | None = None,
    weights: dict[str, float] | None = None,
    epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents of a mixture, with how often each is used.

    ``levels`` names the tree's levels from the top and how to read them from a document;
    null counts as a name of its own, the empty one. ``weights`` holds weights by path
    (``"web/en"``), 1 where none is given, and 0 leaves a node out. ``budget`` is in words, by
    default all words there are. Returns the id, the levels, ``n_tokens``, ``passes`` (how
    often the whole text is used) and ``rest`` (words used from its beginning in one more
    pass). Texts without words are in no mixture. Repeated rows each count.
    """
    names = [f"level{i}" for i in range(len(levels))]
    rows = materialize(
        documents.select(
            F.col(id_column).alias("id"),
            *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())],
            F.regexp_count(text_column, F.lit(WORD)).cast("long").alias("n_tokens"),
            F.xxhash64(text_column).alias("content"),
        ).where("n_tokens > 0"),
        "mix-rows",
    )
    leaves = materialize(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), "leaves")
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = leaf_budgets(leaves, names, weights or {}, budget, epochs).select(
        *names,
        F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("long").alias("full"),
        "tokens",
        "share",
    )
    shares = materialize(
        shares.select(
            *names, "full", F.greatest(F.lit(0), F.round(F.col("share") - F.col("full") * F.col("tokens"))).cast("long").alias("extra")
        ),
        "shares",
    )
    # The order of the epoch after the whole ones, cut into slices.
    drawn = rows.join(shares, names).withColumn("draw", F.xxhash64("id", "content", "full", F.lit(seed)))
    drawn = drawn.withColumn("slice", F.shiftrightunsigned("draw", 64 - SLICE_BITS))
    slices = drawn.groupBy(*names, "slice", "extra").agg(F.sum("n_tokens").alias("in_slice"))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("in_slice").over(before), F.lit(0)))
    ends = slices.where("before < extra and before + in_slice >= extra").select(
        *names, F.col("slice").alias("last"), "before"
    )
    drawn = drawn.join(ends, names, "left")
    taken = drawn.where("slice < last").withColumn("rest", F.col("n_tokens"))
    within = Window.partitionBy(*names).orderBy(F.shiftleft("draw", SLICE_BITS), "draw", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.col("extra") - F.col("before") - F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    split = drawn.where("slice = last").withColumn("rest", F.greatest(F.lit(0), F.least("n_tokens", left)).cast("long"))
    others = drawn.where("last is null or slice > last").withColumn("rest", F.lit(0).cast("long"))
    whole = F.col("rest") == F.col("n_tokens")
    mixed = taken.unionByName(split).unionByName(others).where("full > 0 or rest > 0")
    return mixed.select(
        F.col("id").alias(id_column),
        *[F.col(n).alias(name) for n, name in zip(names, levels)],
        "n_tokens",
        (F.col("full") + whole.cast("long")).alias("passes"),
        F.when(whole, 0).otherwise(F.col("rest")).cast("long").alias("rest"),
    )
