"""Graph jobs against plain-Python versions of the same algorithms."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pytest

from dyadflow.plans import graph as plans
from tests.compare import assert_same, duck


def _pairs(base):
    return duck(base).execute(f"WITH {plans.PAIRS_CTE} SELECT src, dst FROM pairs").fetchall()


@pytest.fixture(scope="module")
def pairs(small_dir):
    return _pairs(small_dir)


def test_pagerank_ten_rounds(spark, small_dir, pairs):
    out = defaultdict(set)
    for s, d in pairs:
        out[s].add(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(10):
        recv = defaultdict(float)
        for s, r in ranks.items():
            for d in out.get(s, ()):
                recv[d] += r / len(out[s])
        ranks = {n: 0.15 + 0.85 * v for n, v in recv.items()}
    got = {r["country"]: r["rank"] for r in plans.dyad_pagerank(spark, small_dir).collect()}
    assert set(got) == set(ranks)
    assert all(math.isclose(got[n], ranks[n], rel_tol=1e-9) for n in ranks)


def test_pagerank_converged(spark, small_dir, pairs):
    out = defaultdict(set)
    nodes = set()
    for s, d in pairs:
        out[s].add(d)
        nodes |= {s, d}
    ranks = {n: 1.0 for n in nodes}
    for _ in range(100):
        recv = defaultdict(float)
        for s in out:
            for d in out[s]:
                recv[d] += ranks[s] / len(out[s])
        new = {n: 0.15 + 0.85 * recv[n] for n in nodes}
        done = max(abs(new[n] - ranks[n]) for n in nodes) <= 1e-6
        ranks = new
        if done:
            break
    got = {r["country"]: r["rank"] for r in plans.dyad_pagerank_converged(spark, small_dir).collect()}
    assert set(got) == nodes
    assert all(abs(got[n] - ranks[n]) < 1e-9 for n in nodes)


def test_components(spark, small_dir, pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["country"]: (r["component"], r["size"]) for r in plans.country_components(spark, small_dir).collect()}
    assert got == want


def test_triangles_and_reachability_match_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same(plans.country_triangles(spark, small_dir), con, plans.COUNTRY_TRIANGLES_SQL)
    assert_same(plans.country_reachability(spark, small_dir), con, plans.COUNTRY_REACHABILITY_SQL)


def test_hops(spark, small_dir):
    from dyadflow.plans.archive import DYADS_CTE

    rows = duck(small_dir).execute(
        f"WITH {DYADS_CTE} SELECT source, target, count(*) FROM dy WHERE source <> target GROUP BY ALL"
    ).fetchall()
    adj = defaultdict(list)
    nodes = set()
    for s, t, n in rows:
        adj[s].append((t, 1.0 / n))
        nodes |= {s, t}
    dist = {"Varland": (0.0, 0)}
    heap = [(0.0, 0, "Varland")]
    while heap:
        d, h, u = heapq.heappop(heap)
        if (d, h) != dist.get(u):
            continue
        for v, w in adj[u]:
            cand = (d + w, h + 1)
            old = dist.get(v)
            if old is None or cand[0] < old[0] - 1e-12 or (abs(cand[0] - old[0]) <= 1e-12 and cand[1] < old[1]):
                dist[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    got = {r["country"]: (r["distance"], r["hops"]) for r in plans.country_hops(spark, small_dir).collect()}
    assert set(got) == nodes
    for n in nodes:
        if n in dist:
            assert math.isclose(got[n][0], dist[n][0], rel_tol=1e-9, abs_tol=1e-12) and got[n][1] == dist[n][1]
        else:
            assert got[n] == (math.inf, None)
