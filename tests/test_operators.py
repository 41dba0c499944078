"""Operators checked against brute-force versions on small, deliberately awkward inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.graph import connected_components, pagerank
from shoplens.operators.ranking import top_counts_with_total
from shoplens.operators.sampling import split_by_key
from shoplens.operators.sessions import local_sessions, stitch_sessions
from shoplens.plans.weblogs import sessions_of


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for key, ts, path in events:
        by_key.setdefault(key, []).append((ts, path))
    for key, hits in by_key.items():
        hits.sort()
        current = None
        for ts, path in hits:
            if current is None or (ts - current["end"]).total_seconds() > gap:
                current = {"start": ts, "end": ts, "hits": 0, "paths": set()}
                out.append((key, current))
            current["end"] = ts
            current["hits"] += 1
            current["paths"].add(path)
    return sorted((k, s["start"], s["end"], s["hits"], len(s["paths"])) for k, s in out)


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2011, 3, 13, 0, 0)
    events = []
    # Exactly 30 minutes apart stays one visit; one second more splits it.
    events += [("a", base, "/x"), ("a", base + dt.timedelta(minutes=30), "/y"),
               ("a", base + dt.timedelta(minutes=60, seconds=1), "/x")]
    # A visit that runs across several hour boundaries.
    events += [("b", base + dt.timedelta(minutes=50 + 20 * i), f"/p{i % 3}") for i in range(10)]
    # Repeated hits at the same moment.
    events += [("c", base + dt.timedelta(hours=5), "/z")] * 3
    # A busy key with many visits, random gaps.
    rng = random.Random(7)
    t = base
    for _ in range(400):
        t += dt.timedelta(seconds=rng.choice([5, 60, 1700, 1800, 1801, 4000]))
        events.append(("hot", t, f"/h{rng.randint(0, 9)}"))
    df = spark.createDataFrame(events, "ip string, ts timestamp_ntz, path string").repartition(5)
    got = sorted(tuple(r) for r in sessions_of(df, 1800).collect())
    assert got == _brute_sessions(events, 1800)


def test_stitched_pieces_start_sessions_correctly(spark):
    base = dt.datetime(2024, 1, 1, 0, 50)
    events = [("k", base + dt.timedelta(minutes=m), "/") for m in (0, 15, 29, 70)]
    df = spark.createDataFrame(events, "ip string, ts timestamp_ntz, path string")
    pieces = stitch_sessions(local_sessions(df, "ip", "ts", 1800), "ip", "ts", 1800).collect()
    starts = sorted({r.session_start for r in pieces})
    assert starts == [base, base + dt.timedelta(minutes=70)]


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
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    names = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(70)]
    # A long chain, the slowest shape for label propagation, and a self-loop.
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(40)] + [("solo", "solo")]
    nodes = {n for e in edges for n in e}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == _union_find(nodes, edges)


def test_pagerank_with_dangling_nodes_and_cycles(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "a", 1.0), ("d", "c", 3.0), ("e", "e", 1.0)]
    names = ["a", "b", "c", "d", "e", "lonely"]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r.node: r.rank for r in pagerank(nodes, spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    m = np.array([w[i] / w[i].sum() if w[i].sum() else np.full(len(names), 1 / len(names)) for i in range(len(names))])
    r = np.linalg.solve(np.eye(len(names)) - 0.85 * m.T, np.full(len(names), 0.15 / len(names)))
    for n, i in idx.items():
        assert got[n] == pytest.approx(r[i], abs=1e-11)


def test_top_counts_keep_null_group_and_total(spark):
    rows = [("x",)] * 5 + [(None,)] * 5 + [("y",)] * 2 + [("z",)]
    df = spark.createDataFrame(rows, "k string")
    got = [tuple(r) for r in top_counts_with_total(df, "k", 2).collect()]
    assert got == [(1, None, 5, 13), (2, "x", 5, 13)]


def test_split_rejects_bad_weights(spark):
    df = spark.createDataFrame([("1",)], "k string")
    with pytest.raises(ValueError):
        split_by_key(df, "k", [])
    with pytest.raises(ValueError):
        split_by_key(df, "k", [0.5, -0.1])
    assert split_by_key(df, "k", [1.0]).select("part").first()[0] == 0


def test_select_where_matches_a_filter(spark):
    from shoplens.operators.rows import select_where

    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "n int, s string")
    cond = (F.col("n") > 1) & F.col("s").isNotNull()
    got = sorted(tuple(r) for r in select_where(df, cond, F.col("s").alias("s"), (F.col("n") * 10).alias("m")).collect())
    want = sorted(tuple(r) for r in df.where(cond).select("s", (F.col("n") * 10).alias("m")).collect())
    assert got == want == [("c", 30)]
