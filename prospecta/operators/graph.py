"""Corporate groups: taxpayers connected through legal representatives.

Taxpayers sharing a representative, or whose representative is employed by another
taxpayer, belong to one group. Instead of emitting every pair of taxpayers that share a
person (quadratic in the size of a group), the graph is bipartite: taxpayer nodes link
to person nodes (their representative, and representatives they employ). Components of
this graph, restricted to taxpayers, are the corporate groups. A node is its kind and
id, so a person's and a taxpayer's id never mix, whatever their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.identifiers import digits_to_long
from prospecta.operators import segment
from prospecta.operators.components import connected_components

TAXPAYER, PERSON = 0, 1


def _node(kind: int, number: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(number).alias("id"))


def representative_edges(registry: DataFrame, payroll: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the taxpayer-person graph.

    nodes: ``node`` ids of all registry taxpayers. edges: undirected ``src``/``dst``. Without
    a payroll only representatives link taxpayers, not their employment.
    """
    taxpayers = registry.select(F.col("numero_ruc").alias("node")).distinct()
    reps = (
        registry.select(
            F.col("numero_ruc").alias("taxpayer"),
            digits_to_long("identificacion_representante_legal").alias("person"),
        )
        .where(F.col("person").isNotNull())
        .distinct()
    )
    if payroll is None:
        return taxpayers, _edges(reps)
    rep_people = reps.select("person").distinct()
    employed = (
        payroll.select(
            F.col("ruc_empleador").alias("taxpayer"), digits_to_long("cedula_afiliado").alias("person")
        )
        .where(F.col("person").isNotNull())
        .join(rep_people, "person", "left_semi")
        .join(taxpayers.select(F.col("node").alias("taxpayer")), "taxpayer", "left_semi")
        .distinct()
    )
    return taxpayers, _edges(reps.unionByName(employed).distinct())


def _edges(links: DataFrame) -> DataFrame:
    return links.select(_node(TAXPAYER, "taxpayer").alias("src"), _node(PERSON, "person").alias("dst"))


def corporate_groups(registry: DataFrame, payroll: DataFrame | None) -> DataFrame:
    """One row per registry taxpayer: group id (smallest tax id in it) and group size."""
    nodes, edges = representative_edges(registry, payroll)
    # Taxpayers sort before persons, so the smallest node of a component is a taxpayer.
    labels = connected_components(edges).where(F.col("node.kind") == TAXPAYER)
    labels = labels.select(F.col("node.id").alias("node"), F.col("label.id").alias("label"))
    taxpayers = nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = taxpayers.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return taxpayers.join(sizes, "label").select(
        F.col("node").alias("numero_ruc"), F.col("label").alias("group_id"), "group_size"
    )


def group_revenue(registry: DataFrame, payroll: DataFrame, taxpayers: DataFrame, segmented: DataFrame) -> DataFrame:
    """Size, revenue and prospect segment of each group of taxpayers, for two kinds of links.

    ``link`` is ``any`` for the groups of :func:`corporate_groups`, and ``representative`` for those
    that only shared representatives form, so that a large employer doesn't join unrelated
    companies. Besides ``group_id`` and ``group_size``: ``earning_members`` with a known
    ``revenue`` and its sum, ``segmented_members`` that are prospects by themselves, and the
    ``segment`` of the group as a whole: ``small`` or ``medium`` with a company and a revenue in
    that band, ``individual`` with an individual in the simplified regime and no company, else ``none``.
    """
    members = None
    for link, rows in (("any", payroll), ("representative", None)):
        groups = corporate_groups(registry, rows).select(F.lit(link).alias("link"), "numero_ruc", "group_id", "group_size")
        members = groups if members is None else members.unionByName(groups)
    # An activity listed twice gives a taxpayer two equal rows here.
    figures = taxpayers.select("taxpayer_id", "kind", "regime", "revenue").dropDuplicates(["taxpayer_id"])
    prospects = segmented.select("taxpayer_id", F.lit(1).alias("prospect"))
    known = figures.join(prospects, "taxpayer_id", "left")
    company = F.col("kind") == segment.COMPANY
    individual = (F.col("kind") == segment.INDIVIDUAL) & (F.col("regime") == segment.SIMPLIFIED_REGIME)
    totals = (
        members.join(known, members["numero_ruc"] == known["taxpayer_id"], "left")
        .groupBy("link", "group_id")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.count("revenue").alias("earning_members"),
            F.sum("revenue").alias("revenue"),
            F.count("prospect").alias("segmented_members"),
            F.coalesce(F.bool_or(company), F.lit(False)).alias("has_company"),
            F.coalesce(F.bool_or(individual), F.lit(False)).alias("has_individual"),
        )
    )
    small, medium = (F.col("revenue").between(*band) for band in segment.COMPANY_BANDS)
    kind = (
        F.when(F.col("has_company"), F.when(small, "small").when(medium, "medium").otherwise("none"))
        .when(F.col("has_individual"), "individual")
        .otherwise("none")
    )
    return totals.select(
        "link", "group_id", "group_size", "earning_members", "revenue", "segmented_members", kind.alias("segment")
    )
