"""The orthonormal basis of monthly dyad activity."""

from __future__ import annotations

import numpy as np
import pytest

from dyadflow.operators.basis import store_matrix, with_basis
from dyadflow.plans.profiles import dyad_month_basis
from tests.compare import duck


def laws(a: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Check the factorisation and return R."""
    r = q.T @ a
    assert np.allclose(np.tril(r, -1), 0, atol=1e-9 * max(1, np.abs(a).max())) and (np.diag(r) >= 0).all()
    assert np.allclose(q @ r, a, rtol=0, atol=1e-9 * max(1, np.abs(a).max()))
    used = np.abs(q).sum(axis=0) > 0
    assert np.allclose(q.T @ q, np.diag(used.astype(float)), rtol=0, atol=1e-9)
    return r


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dyad_months(spark, request, which):
    base = request.getfixturevalue(which)
    rows = dyad_month_basis(spark, base).collect()
    total = duck(base).execute("SELECT count(DISTINCT event_id) FROM (SELECT * FROM coded_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1) "
                               "WHERE substr(cameo_code, 1, 2) BETWEEN '01' AND '20' AND length(substr(cameo_code, 1, 2)) = 2").fetchone()[0]
    assert sum(sum(r["counts"]) for r in rows) == total and len({r[:3] for r in rows}) == len(rows)
    laws(np.array([r["counts"] for r in rows], float), np.array([r["q"] for r in rows]))


def test_dependent_empty_and_close_columns(spark, tmp_path):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1000, (300, 6))
    a[:, 2], a[:, 3] = 2 * a[:, 0] + a[:, 1], 0
    a[:, 5] = a[:, 4] * 100_000  # nearly the same direction
    a[0, 5] += 1000
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(a)], "i int, v array<bigint>").repartition(4)
    rows, factor = with_basis(table, "v", 6)
    q = np.array([r["q"] for r in rows.orderBy("i").collect()])
    assert not q[:, 2].any() and not q[:, 3].any()
    plain = np.linalg.qr(a[:, [0, 1, 4, 5]].astype(float))
    signs = np.sign(np.diag(plain.R))
    assert np.allclose(q[:, [0, 1, 4, 5]], plain.Q * signs, atol=1e-8)
    assert np.allclose(q @ factor, a, rtol=1e-9, atol=1e-6)
    store_matrix(spark, factor, str(tmp_path / "r"))
    assert {(r[0], r[1]): r[2] for r in spark.read.parquet(str(tmp_path / "r")).collect()} == {(i, j): factor[i, j] for i, j in zip(*np.nonzero(factor))}
    none, _ = with_basis(table.limit(0), "v", 6)
    assert none.collect() == []
