"""Samples of an exact size."""

from __future__ import annotations

from collections import Counter

import pytest

from dyadflow.operators.samples import sample_keys, sample_rows
from dyadflow.plans.sampling import coder_review_sample
from tests.compare import duck


def test_size_repeats_and_seeds(spark):
    rows = spark.createDataFrame([(i % 40, i) for i in range(4000)] + [(7, -1)] * 2000 + [(None, 0)], "k int, v int")
    drawn = lambda size, seed: sorted(r["k"] for r in sample_keys(rows, "k", size, seed).collect())
    assert drawn(10, 1) == drawn(10, 1) != drawn(10, 2)
    assert [len(set(drawn(n, 3))) for n in (0, 1, 39, 40, 41, 500)] == [0, 1, 39, 40, 40, 40]
    assert sample_rows(rows, "k", 40, 5).count() == 6000
    with pytest.raises(ValueError):
        sample_keys(rows, "k", -1, 1)


def test_keys_are_equally_likely(spark):
    # 20 seeds x 500 of 5,000 keys: a key is drawn twice on average, whether it occurs once or 50 times
    rows = spark.range(5000).selectExpr("id as k", "explode(sequence(1, if(id < 100, 50, 1))) as copy")
    seen = Counter(r["k"] for seed in range(20) for r in sample_keys(rows, "k", 500, seed).collect())
    assert sum(seen.values()) == 10_000
    assert 140 < sum(seen[k] for k in range(100)) < 260
    assert 0.10 < sum(1 for k in range(5000) if k not in seen) / 5000 < 0.145  # 0.9 ** 20 is 0.122


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_review_sample_holds_current_events(spark, request, which):
    base = request.getfixturevalue(which)
    got = [tuple(r) for r in coder_review_sample(spark, base).collect()]
    current = duck(base).execute(
        "SELECT event_id, event_date, source_name, target_name, event_text, cameo_code, intensity FROM coded_events "
        "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1"
    ).fetchall()
    assert len(got) == len(set(got)) == min(500, len(current)) and set(got) <= set(current)
