"""Connected components of a large graph by repeated contraction.

In each round every node hooks onto the neighbour (or itself) with the smallest hash, and
the edges are rewritten between the nodes hooked onto, without loops and repeats. The
graph shrinks by a constant factor on average, whatever the order of the node ids, so
long chains take few rounds. The loop ends when no edge is left. Then the hooks are
followed from the last round back to the first.

A hub's neighbours are reduced by partial aggregation, and its edges meet in joins whose
skewed partitions Spark can split. Each round is stored, which cuts the lineage. When few
edges are left, a round is one short task without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta.sources.sinks import materialize, settled


#: Up to so many edges are handled without dealing them out to partitions.
FEW_EDGES = 10_000


def _both_ways(edges: DataFrame) -> DataFrame:
    # A union of both directions would compute the edges twice.
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ways = edges.where("src <> dst").select(F.explode(F.array(F.struct("src", "dst"), back)).alias("edge"))
    return ways.select("edge.*").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node of an edge.

    ``edges`` has ``src`` and ``dst`` of one orderable type. Loops, repeated and reversed
    edges are allowed; a node that has only a loop is not in the result.
    """
    return settled(edges.sparkSession, "components", lambda: _contracted(edges))


def _contracted(edges: DataFrame) -> DataFrame:
    rest = materialize(_both_ways(edges.where("src is not null and dst is not null")), "edges")
    hooks: list[DataFrame] = []
    while left := rest.count():
        if left <= FEW_EDGES:
            rest = rest.coalesce(1)
        ordered = F.struct(F.xxhash64("dst").alias("rank"), F.col("dst").alias("node"))
        own = F.struct(F.xxhash64("src").alias("rank"), F.col("src").alias("node"))
        hook = materialize(
            rest.groupBy("src")
            .agg(F.min(ordered).alias("near"))
            .select(F.col("src").alias("node"), F.least("near", own)["node"].alias("hook")),
            "hooks",
        )
        hooks.append(hook)
        # One direction is enough here: the other one is added again afterwards.
        moved = (
            rest.where("src < dst")
            .join(hook.select(F.col("node").alias("src"), F.col("hook").alias("a")), "src")
            .join(hook.select(F.col("node").alias("dst"), F.col("hook").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        )
        rest = materialize(_both_ways(moved), "edges")
    if not hooks:
        return rest.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    roots = hooks[-1]
    for hook in reversed(hooks[:-1]):
        later = roots.select(F.col("node").alias("hook"), F.col("hook").alias("root"))
        roots = materialize(
            hook.join(later, "hook", "left").select("node", F.coalesce("root", "hook").alias("hook")), "hooks"
        )
    smallest = roots.groupBy("hook").agg(F.min("node").alias("label"))
    return roots.join(smallest, "hook").select("node", "label")
