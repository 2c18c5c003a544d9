"""Approximate aggregates against exact answers, and corporate groups against union-find."""

import math
import random
from collections import Counter

from prospecta.operators import graph


def _union_find(nodes, pairs):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in nodes}


def test_corporate_groups_match_union_find(spark):
    rng = random.Random(9)
    # made-up tax ids and representative ids for the test
    registry = []
    for ruc in range(100, 400):
        rep = rng.choice([None, "N/A"] + [f"{p:010d}" for p in range(1, 120)])
        registry.append((ruc, 1, rep))
        if rng.random() < 0.2:
            registry.append((ruc, 2, rep))
    payroll = [(rng.randint(100, 450), f"{rng.randint(1, 200):010d}") for _ in range(300)]
    reg_df = spark.createDataFrame(registry, "numero_ruc long, numero_establecimiento long, identificacion_representante_legal string")
    pay_df = spark.createDataFrame(payroll, "ruc_empleador long, cedula_afiliado string")
    got = {r.numero_ruc: (r.group_id, r.group_size) for r in graph.corporate_groups(reg_df, pay_df).collect()}

    nodes = {r for r, _, _ in registry}
    rep_of = {}
    for ruc, _, rep in registry:
        if rep is not None and rep.strip().isdigit():
            rep_of.setdefault(int(rep), set()).add(ruc)
    pairs = []
    for holders in rep_of.values():
        h = sorted(holders)
        pairs += [(h[0], x) for x in h[1:]]
    for employer, person in payroll:
        p = int(person)
        if employer in nodes and p in rep_of:
            pairs += [(a, employer) for a in rep_of[p] if a != employer]
    root = _union_find(nodes, pairs)
    sizes = Counter(root.values())
    assert got == {x: (root[x], sizes[root[x]]) for x in nodes}


def test_corporate_groups_long_chain(spark):
    # made-up chain: taxpayer i's representative works for taxpayer i + 1
    n = 60
    registry = [(1000 + i, 1, f"{500 + i:010d}") for i in range(n)] + [(5, 1, None)]
    payroll = [(1000 + i + 1, f"{500 + i:010d}") for i in range(n - 1)]
    reg_df = spark.createDataFrame(registry, "numero_ruc long, numero_establecimiento long, identificacion_representante_legal string")
    pay_df = spark.createDataFrame(payroll, "ruc_empleador long, cedula_afiliado string")
    got = {r.numero_ruc: (r.group_id, r.group_size) for r in graph.corporate_groups(reg_df, pay_df).collect()}
    assert got[5] == (5, 1)
    assert all(got[1000 + i] == (1000, n) for i in range(n))
