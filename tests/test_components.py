"""Connected components on chains and random graphs."""

from __future__ import annotations

import random

from quarry.operators import graph, hot_keys


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, contract = [], graph._contract
    monkeypatch.setattr(graph, "_contract", lambda *given: rounds.append(1) or contract(*given))
    edges = spark.createDataFrame([(i, i + 1) for i in range(1000)], "src long, dst long")
    found = graph.component_of(edges).collect()
    assert len(found) == 1000 and {r["component"] for r in found} == {0} and len(rounds) <= 12


def test_random_graph_equals_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    parent = list(range(300))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    nodes = spark.range(300).toDF("node")
    got = graph.connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in got} == {i: root(i) for i in range(300)}


def test_hubs_are_joined_apart(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "LEAST_HOT", 5)
    monkeypatch.setattr(hot_keys, "MOST_HOT", 20)
    edges = [(0, i) for i in range(2, 90)] + [(1000, i) for i in range(80, 150)] + [(i, i + 1) for i in range(300, 320)] + [(320, 149)]
    got = {r["node"]: r["component"] for r in graph.component_of(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in [*range(2, 150), 1000, *range(300, 321)]}}
