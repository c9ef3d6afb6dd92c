"""Verse and mail indexes against their DuckDB statements; components against a union-find."""

import pytest


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_components_of_long_paths_and_isolated_nodes(spark):
    import random
    from ridgeline.operators.graph import connected_components
    rng = random.Random(5)
    names = [f"n{i:04d}" for i in range(600)]
    rng.shuffle(names)
    path_a, path_b, alone = names[:400], names[400:590], names[590:]
    edges = [(x, y) for p in (path_a, path_b) for x, y in zip(p, p[1:])]
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame([(n,) for n in names], "node string")).collect()}
    assert got == _union_find_components(edges, names)
