"""Evaluations against DuckDB; samples, splits and quantiles against their laws."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pytest

from dyadflow.plans import evaluation as ev_plans
from dyadflow.plans import sampling as sp
from dyadflow.plans.archive import CURRENT_CTE
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (ev_plans.conflict_score_auc, ev_plans.CONFLICT_SCORE_AUC_SQL),
    (ev_plans.coder_consistency_eval, ev_plans.CODER_CONSISTENCY_EVAL_SQL),
    (ev_plans.partner_ranking_eval, ev_plans.PARTNER_RANKING_EVAL_SQL),
    (sp.root_index_encoding, sp.ROOT_INDEX_ENCODING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def test_sector_selection_matches_sql(spark, small_dir):
    got = [r[:2] + r[3:] for r in rows_of_spark(sp.sector_feature_selection(spark, small_dir))]
    assert got == rows_of_duck(duck(small_dir), sp.SECTOR_FEATURE_SELECTION_SQL)


def _current_intensity(base):
    con = duck(base)
    return con.execute(
        f"WITH {CURRENT_CTE} SELECT event_id, substr(cameo_code, 1, 2), intensity, cameo_code FROM cur"
    ).fetchall()


def test_quantiles_within_rank_error(spark, small_dir):
    values = defaultdict(list)
    for _, root, x, _ in _current_intensity(small_dir):
        if x is not None:
            values[root].append(x)
    for r in sp.intensity_quantiles(spark, small_dir).collect():
        xs = sorted(values[r["root"]])
        n = len(xs)
        lo = bisect.bisect_left(xs, r["value"]) + 1
        hi = bisect.bisect_right(xs, r["value"])
        assert lo <= hi, "value must occur in the data"
        target = r["p"] * n
        best = min(abs(k - target) for k in (lo, hi, min(max(round(target), lo), hi)))
        assert best <= 0.01 * n + 1


def test_quantile_buckets_monotone(spark, small_dir):
    rows = sp.intensity_quantile_buckets(spark, small_dir).collect()
    by_value = defaultdict(set)
    for r in rows:
        by_value[r["intensity"]].add(r["bucket"])
    assert all(len(b) == 1 for b in by_value.values())
    ordered = [next(iter(by_value[v])) for v in sorted(by_value)]
    assert ordered == sorted(ordered)


def test_sample_and_split_laws(spark, small_dir):
    events = {e[0]: e for e in _current_intensity(small_dir)}
    sample = sp.stratified_event_sample(spark, small_dir).collect()
    ids = [r["event_id"] for r in sample]
    assert len(ids) == len(set(ids)) and set(ids) <= set(events)
    per_root = Counter(e[1] for e in events.values())
    kept = Counter(events[i][1] for i in ids)
    for root, n in per_root.items():
        f = 0.1 if root in sp.CONFLICT_ROOTS else 0.01
        assert abs(kept[root] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    split = sp.train_test_split(spark, small_dir).collect()
    assert {r["event_id"] for r in split} == set(events) and len(split) == len(events)
    n = len(events)
    train = sum(r["split"] == "train" for r in split)
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1
    again = {r["event_id"]: r["split"] for r in sp.train_test_split(spark, small_dir).collect()}
    assert again == {r["event_id"]: r["split"] for r in split}


def test_conflict_estimate_bounds(spark, small_dir):
    for r in sp.conflict_total_estimate(spark, small_dir).collect():
        assert r["low"] <= r["estimate"] <= r["high"]
