"""Profile matrices against DuckDB and NumPy; k-means against its fixed-point laws."""

from __future__ import annotations

import numpy as np
import pytest

from dyadflow.plans import profiles as plans
from dyadflow.plans.archive import country_root_profiles
from tests.compare import assert_same, duck

CASES = [
    (plans.country_profile_correlation, plans.COUNTRY_PROFILE_CORRELATION_SQL),
    (plans.profile_matrix_product, plans.PROFILE_MATRIX_PRODUCT_SQL),
    (plans.country_profile_similarity, plans.COUNTRY_PROFILE_SIMILARITY_SQL),
    (plans.profile_gram_covariance, plans.PROFILE_GRAM_COVARIANCE_SQL),
    (plans.country_profile_scaled, plans.COUNTRY_PROFILE_SCALED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def _dense(base):
    rows = duck(base).execute(f"WITH {plans.ENTRIES_CTE} SELECT source, i, value FROM e").fetchall()
    sources = sorted({r[0] for r in rows})
    idx = {s: k for k, s in enumerate(sources)}
    a = np.zeros((len(sources), plans.DIMS))
    for s, i, v in rows:
        a[idx[s], i] = v
    return sources, a


def test_svd_matches_numpy(spark, small_dir):
    _, a = _dense(small_dir)
    want = np.linalg.svd(a, compute_uv=False)[:5]
    got = [r["sigma"] for r in sorted(plans.profile_svd(spark, small_dir).collect(), key=lambda r: r["k"])]
    assert np.allclose(got, want, rtol=1e-9)


def test_pca_matches_numpy(spark, small_dir):
    sources, a = _dense(small_dir)
    p = a / a.sum(axis=1, keepdims=True)
    centred = p - p.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(p, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    comps = []
    for k in order:
        v = vecs[:, k]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    want = centred @ np.array(comps).T
    got = {r["source"]: r["projection"] for r in plans.country_profile_pca(spark, small_dir).collect()}
    for s, row in zip(sources, want):
        assert np.allclose(got[s], row, atol=1e-9)


def test_kmeans_fixed_point(spark, small_dir):
    rows = plans.country_kmeans(spark, small_dir).collect()
    prof = {r["source"]: np.array(r["profile"]) for r in country_root_profiles(spark, small_dir).collect()}
    clusters = {}
    for r in rows:
        clusters.setdefault(r["cluster"], []).append(r["source"])
    assert len(clusters) == 5
    centres = {c: np.array(next(r["centre"] for r in rows if r["cluster"] == c)) for c in clusters}
    for c, members in clusters.items():
        assert np.allclose(np.mean([prof[m] for m in members], axis=0), centres[c], atol=1e-12)
    for r in rows:
        d = {c: np.sum((prof[r["source"]] - centres[c]) ** 2) for c in centres}
        assert d[r["cluster"]] <= min(d.values()) + 1e-12
