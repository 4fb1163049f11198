"""Graph loops against direct computations on small graphs."""

from __future__ import annotations

import numpy as np

from contextlens.operators.graph import connected_components, page_rank


def _power_iteration(nodes, edges, damping=0.85):
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[d], index[s]] += w
        out[index[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            return dict(zip(nodes, new))
        r = new
    return dict(zip(nodes, r))


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0), ("e", "a", 1.0)]
    got = {r["node"]: r["rank"] for r in page_rank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    want = _power_iteration(sorted({x for e in edges for x in e[:2]}), edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, rank in want.items():
        assert abs(got[node] - rank) < 1e-9


def test_connected_components(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "y"), ("a", "d")], "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}
