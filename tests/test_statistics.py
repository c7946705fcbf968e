"""Statistics operators checked against known answers and brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.stats import student_t_two_sided
from quarry.operators.correlation import collect_series, entity_pairs, keep_adjacent, pair_correlation
from quarry.operators.graph import connected_components
from quarry.operators.ttest import paired_t_test


def test_t_distribution_known_answers():
    assert student_t_two_sided(7.873268773415871, 23) == pytest.approx(5.6347920786656e-08, rel=1e-6)
    assert student_t_two_sided(3.464102, 2) == pytest.approx(0.0741799, rel=1e-5)
    assert student_t_two_sided(0.0, 10) == pytest.approx(1.0)
    # symmetric in t, decreasing in |t|
    assert student_t_two_sided(-2.0, 5) == pytest.approx(student_t_two_sided(2.0, 5))
    assert student_t_two_sided(3.0, 5) < student_t_two_sided(2.0, 5)


def test_paired_t_test_known_answer_and_swap(spark):
    df = spark.createDataFrame([(10, 9), (12, 10), (14, 11)], "a long, b long")
    r = paired_t_test(df, "a", "b").first()
    assert (r["n"], r["df"]) == (3, 2)
    assert r["t"] == pytest.approx(3.464102, abs=1e-6) and r["p"] == pytest.approx(0.0741799, rel=1e-5)
    s = paired_t_test(df, "b", "a").first()
    assert s["t"] == pytest.approx(-r["t"]) and s["p"] == pytest.approx(r["p"])


def test_paired_t_test_degenerate(spark):
    one = spark.createDataFrame([(5, 1)], "a long, b long")
    assert paired_t_test(one, "a", "b").first()["t"] is None
    flat = spark.createDataFrame([(5, 1), (6, 2), (7, 3)], "a long, b long")
    r = paired_t_test(flat, "a", "b").first()
    assert r["t"] is None and r["p"] is None and r["n"] == 3
    empty = spark.createDataFrame([], "a long, b long")
    assert paired_t_test(empty, "a", "b").count() == 1


def _pearson(xs, ys):
    if len(xs) < 2 or len(set(xs)) < 2 or len(set(ys)) < 2:
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_pair_correlation_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for b in range(25):
        for y in range(2016, 2021):
            if rnd.random() < 0.8:
                rows.append((f"{b:04d}", y, rnd.randint(0, 30) if b % 7 else 4))  # some constant series
    counts = spark.createDataFrame(rows, "beat string, year int, n long")
    series = collect_series(counts, "beat", "year", "n")
    got = {(r["beat_a"], r["beat_b"]): (r["n_years"], r["corr"]) for r in pair_correlation(series, "beat", blocks=4).collect()}
    by = {}
    for b, y, n in rows:
        by.setdefault(b, {})[y] = n
    beats = sorted(by)
    assert len(got) == len(beats) * (len(beats) - 1) // 2
    for a, b in itertools.combinations(beats, 2):
        shared = sorted(set(by[a]) & set(by[b]))
        exp = _pearson([by[a][y] for y in shared], [by[b][y] for y in shared])
        n, r = got[(a, b)]
        assert n == len(shared)
        assert (r is None and exp is None) or r == pytest.approx(exp, abs=1e-12)


@pytest.mark.parametrize("blocks", [1, 2, 3, 8])
def test_entity_pairs_gives_every_pair_once(spark, blocks):
    keys = [f"k{i:03d}" for i in range(37)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    pairs = [(r["a_key"], r["b_key"]) for r in entity_pairs(df, "key", blocks).collect()]
    assert sorted(pairs) == list(itertools.combinations(keys, 2))


def _union_find(nodes, edges):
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
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"{i:04d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    # a long chain, to need many rounds
    edges += [(nodes[i], nodes[i + 1]) for i in range(40, 59)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


def test_connected_components_without_edges(spark):
    ndf = spark.createDataFrame([("b",), ("a",)], "node string")
    edf = spark.createDataFrame([], "src string, dst string")
    assert {r["node"]: r["component"] for r in connected_components(ndf, edf).collect()} == {"a": "a", "b": "b"}


def test_keep_adjacent_equals_scoring_only_the_edges(spark):
    rows = [(f"{b:04d}", y, (b * 7 + y * 3) % 11) for b in range(12) for y in range(2016, 2021)]
    series = collect_series(spark.createDataFrame(rows, "beat string, year int, n long"), "beat", "year", "n")
    # listed in both orders, repeated, and with a self-pair
    edges = spark.createDataFrame([("0001", "0002"), ("0002", "0001"), ("0003", "0003"), ("0005", "0004"),
                                   ("0005", "0004"), ("0011", "0000")], "beat_a string, beat_b string")
    filtered = keep_adjacent(pair_correlation(series, "beat"), edges)
    direct = pair_correlation(series, "beat", pairs=edges.selectExpr(
        "least(beat_a, beat_b) AS beat_a", "greatest(beat_a, beat_b) AS beat_b").where("beat_a <> beat_b").distinct())
    assert sorted(map(tuple, filtered.collect())) == sorted(map(tuple, direct.collect()))
    assert filtered.count() == 3
