"""Thread roots, PageRank, components, sessions and near-duplicates on built rows and tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

import brute
from moodline.operators import graph as G
from moodline.operators.sessions import sessions


def test_resolve_roots_with_loop(spark):
    # 1 <- 2 <- 3 <- 4 ; 5 alone ; 6 <-> 7 loop ; 8 -> 6 hangs off the loop.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 7), (7, 6), (8, 6)]
    nodes = spark.createDataFrame(rows, "id long, parent long")
    got = {r["id"]: (r["root"], r["depth"]) for r in G.resolve_roots(nodes).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (None, None), 7: (None, None), 8: (None, None)}


def numpy_pagerank(n, edges):
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[u, v] += x
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        c = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        nr = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-14:
            return nr
        r = nr
    return r


def test_pagerank_matches_numpy(spark):
    edges = [(0, 1, 2.0), (1, 2, 1.0), (2, 0, 1.0), (3, 2, 5.0), (0, 2, 1.0)]
    nodes = spark.createDataFrame([(i,) for i in range(5)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r["id"]: r["rank"] for r in G.pagerank(nodes, e).collect()}
    exp = numpy_pagerank(5, edges)
    assert np.abs(np.array([got[i] for i in range(5)]) - exp).sum() < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-12


def test_connected_components(spark):
    links = [("b", "a"), ("c", "b"), ("x", "y"), ("d", "c"), ("z", "z")]
    df = spark.createDataFrame(links, "x string, y string")
    got = {r["id"]: r["component"] for r in G.connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_sessions_split_hot_account_across_buckets(spark):
    t0 = datetime(2026, 3, 1, 23, 40)
    # Made-up posts: one account posting every 20 minutes across midnight and hour borders.
    rows = [(1, i, t0 + timedelta(minutes=20 * i)) for i in range(10)]
    rows += [(1, 100, t0 + timedelta(hours=10)), (1, 101, t0 + timedelta(hours=10))]
    rows += [(2, 200, t0)]
    df = spark.createDataFrame(rows, "user_id long, post_id long, created_at timestamp")
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["posts"]) for r in sessions(df).collect())
    assert got == [
        (1, t0, t0 + timedelta(minutes=180), 10),
        (1, t0 + timedelta(hours=10), t0 + timedelta(hours=10), 2),
        (2, t0, t0, 1),
    ]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_pagerank_rounds_leave_the_edges_in_place(spark, monkeypatch):
    seen = []

    def rounds(ranks, norm, *others):
        norm.count()
        seen.append(shuffles(norm.groupBy("src").count()) - shuffles(norm))
        return ranks

    monkeypatch.setattr(G, "_pagerank_rounds", rounds)
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "src long, dst long, weight double")
    G.pagerank(spark.range(1, 4), edges)
    assert seen == [0]
