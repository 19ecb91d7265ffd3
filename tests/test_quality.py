"""Profiles and statistics checked against DuckDB statements; tests checked by known values."""

from __future__ import annotations

import math

import pytest

from dyadflow.functions import distributions as dist
from dyadflow.plans import quality as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.column_null_profile, plans.COLUMN_NULL_PROFILE_SQL),
    (plans.numeric_describe, plans.NUMERIC_DESCRIBE_SQL),
    (plans.intensity_stats_by_root, plans.INTENSITY_STATS_BY_ROOT_SQL),
    (plans.intensity_score_correlation, plans.INTENSITY_SCORE_CORRELATION_SQL),
    (plans.intensity_error_eval, plans.INTENSITY_ERROR_EVAL_SQL),
    (plans.intensity_histogram, plans.INTENSITY_HISTOGRAM_SQL),
    (plans.intensity_density, plans.INTENSITY_DENSITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, places=5)


def test_chi_square_statistic_and_dof(spark, small_dir):
    got = plans.chi_square_region_root(spark, small_dir).first()
    want = duck(small_dir).execute(plans.CHI_SQUARE_REGION_ROOT_SQL).fetchone()
    assert math.isclose(got["statistic"], want[0], rel_tol=1e-9)
    assert got["dof"] == want[1]
    assert math.isclose(got["p_value"], dist.chi2_sf(want[0], want[1]), rel_tol=1e-9)


def test_tail_probabilities_known_values():
    assert math.isclose(dist.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(dist.chi2_sf(10.0, 5), 0.07523524614651217, rel_tol=1e-9)
    assert math.isclose(dist.student_t_two_sided(2.0, 10), 0.07338803477074031, rel_tol=1e-9)
    assert math.isclose(dist.kolmogorov_sf(1.36), 0.0494858767, rel_tol=1e-6)
    assert math.isclose(dist.kolmogorov_sf(1.0), 0.2699996716735, rel_tol=1e-9)


def test_ks_statistic_brute_force(spark, small_dir):
    con = duck(small_dir)
    xs = sorted(
        r[0]
        for r in con.execute(
            f"WITH {plans.CURRENT_CTE} SELECT intensity FROM cur WHERE intensity IS NOT NULL"
        ).fetchall()
    )
    n = len(xs)
    mu = sum(xs) / n
    sigma = math.sqrt(sum((x - mu) ** 2 for x in xs) / (n - 1))
    d = 0.0
    i = 0
    while i < n:
        j = i
        while j < n and xs[j] == xs[i]:
            j += 1
        f = dist.normal_cdf((xs[i] - mu) / sigma)
        d = max(d, abs(f - i / n), abs(f - j / n))
        i = j
    got = plans.ks_intensity_normal(spark, small_dir).first()
    assert got["n"] == n
    assert math.isclose(got["statistic"], d, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(got["p_value"], dist.kolmogorov_sf(math.sqrt(n) * d), rel_tol=1e-6, abs_tol=1e-300)
