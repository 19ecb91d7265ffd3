"""Evaluation of predicted sets of labels."""

from __future__ import annotations

import pytest

from dyadflow.operators.multilabel import multilabel_scores
from dyadflow.plans import evaluation
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sectors_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(evaluation.actor_sector_eval(spark, base), duck(base), evaluation.ACTOR_SECTOR_EVAL_SQL)


def test_small_sets(spark):
    rows = [(["a", "b", "a"], ["a"]), ([None], None), (["c"], ["a", None]), ([], ["d"])]
    got = {r["label"]: tuple(r) for r in multilabel_scores(spark.createDataFrame(rows, "predicted array<string>, truth array<string>")).collect()}
    # a: 1 right, 1 missed; b and c: predicted only; d: missed
    assert got["a"][2:] == (1.0, 0.5, pytest.approx(2 / 3), None, None)
    assert got["b"][2:] == got["c"][2:] == (0.0, None, 0.0, None, None) and got["d"][2:] == (None, 0.0, 0.0, None, None)
    assert got[""] == ("all", "", pytest.approx(1 / 3), pytest.approx(1 / 3), pytest.approx(1 / 3), pytest.approx(4 / (4 * 2)), 0.25)
