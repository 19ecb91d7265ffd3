"""Effects of a category, against least squares over one column per level."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dyadflow.functions.distributions import student_t_two_sided
from dyadflow.operators.effects import category_effects
from dyadflow.plans.archive import current
from dyadflow.plans.models import publisher_intensity_effects


def plain(rows: list[tuple[str, str, float]]) -> dict:
    names, controls = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    count = {x: sum(r[0] == x for r in rows) for x in names}
    base = min(names, key=lambda x: (-count[x], x))
    x = np.array([[float(r[0] == p) for p in names] + [float(r[1] == c) for c in controls] for r in rows])
    y = np.array([r[2] for r in rows])
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-10, hermitian=True)
    fit = inverse @ x.T @ y
    spare = len(y) - np.linalg.matrix_rank(x)
    noise = ((y - x @ fit) ** 2).sum() / spare if spare else 0
    out = {}
    for name in names:
        c = np.zeros(x.shape[1])
        c[names.index(name)] += 1
        c[names.index(base)] -= 1
        known = np.allclose(inverse @ (x.T @ x) @ c, c, atol=1e-7)
        error = math.sqrt(noise * (c @ inverse @ c)) if known and name != base and noise > 1e-20 else None
        effect = float(c @ fit) if known else None
        out[name] = (count[name], effect, error, error and student_t_two_sided(effect / error, float(spare)))
    return out


def same(df, rows) -> None:
    got, want = {r[0]: tuple(r)[1:] for r in df.collect()}, plain(rows)
    assert got.keys() == want.keys()
    for name, values in want.items():
        assert [v is None for v in got[name]] == [v is None for v in values], name
        assert [v for v in got[name] if v is not None] == pytest.approx([v for v in values if v is not None], rel=1e-6, abs=1e-8)


def test_small_tables(spark):
    rng = np.random.default_rng(1)
    mixed = [(f"p{rng.integers(5)}", f"{rng.integers(4)}", float(rng.normal())) for _ in range(80)]
    apart = mixed + [("q1", "x", 1.0), ("q2", "x", 2.0), ("q2", "y", 4.0)]
    exact = [(p, c, float(i + 10 * k)) for i, p in enumerate("abc") for k, c in enumerate("uv") for _ in range(2)]
    for rows in (mixed, apart, exact, [("a", "u", 1.0)], [("a", "u", 1.0), ("b", "v", 2.0)]):
        same(category_effects(spark.createDataFrame(rows, "who string, what string, score double"), "score ~ who + what"), rows)


def test_odd_rows(spark):
    schema = "who string, what string, score double"
    assert category_effects(spark.createDataFrame([], schema), "score ~ who + what").count() == 0
    df = spark.createDataFrame([("a", "u", 1.0), ("a", "u", float("nan")), (None, "u", 1.0), ("b", None, 1.0), ("a", "u", None)], schema)
    assert [tuple(r) for r in category_effects(df, "score ~ who + what").collect()] == [("a", 1, 0.0, None, None)]
    with pytest.raises(ValueError, match="formula"):
        category_effects(df, "score ~ who")


def test_publishers(spark, small_dir):
    events = current(spark, small_dir, ["event_id", "publisher", "cameo_code", "intensity"]).collect()
    rows = [(r["publisher"], r["cameo_code"][:2], r["intensity"]) for r in events if r["intensity"] is not None and not math.isnan(r["intensity"])]
    same(publisher_intensity_effects(spark, small_dir), rows)
