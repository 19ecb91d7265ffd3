"""The conflict forecast knows nothing of the months that it predicts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dyadflow.plans.forecast import conflict_panel, dyad_conflict_forecast, fit_conflict_model, forecast_conflict
from tests.compare import duck

PANEL_SQL = """
WITH cur AS (SELECT * FROM coded_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1),
e AS (SELECT date_trunc('month', event_date)::DATE AS m, intensity,
             replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ') AS s,
             replace(CASE WHEN target_country = '' THEN 'Unknown' ELSE target_country END, ',', ' ') AS t FROM cur),
p AS (SELECT s, t, min(m) AS first FROM e GROUP BY ALL), g AS (SELECT make_date(2004, CAST(i AS INT), 1) AS m FROM range(1, 13) r(i))
SELECT g.m, p.s, p.t, CAST(EXISTS (SELECT 1 FROM e WHERE e.s = p.s AND e.t = p.t AND e.m = g.m AND e.intensity < 0) AS INT) FROM p JOIN g ON p.first < g.m"""


def test_rows_labels_and_ranking(spark, small_dir):
    got = dyad_conflict_forecast(spark, small_dir).collect()
    assert {tuple(r[:4]) for r in got} == set(duck(small_dir).execute(PANEL_SQL).fetchall()) and len({tuple(r[:3]) for r in got}) == len(got)
    hits, others = [r[4] for r in got if r[3]], [r[4] for r in got if not r[3]]
    assert all(0 <= p <= 1 for p in hits + others)
    area = sum((h > o) + (h == o) / 2 for h in hits for o in others[:: max(1, len(others) // 2000)]) / len(hits) / len(others[:: max(1, len(others) // 2000)])
    assert area > 0.65


def test_later_events_change_no_earlier_chance(spark, tmp_path):
    # events made up for the test: a hostile pair, a calm one and one that turns hostile late
    days = [dt.date(2002 + i // 12, i % 12 + 1, 1) for i in range(36)]
    rows = [(m, a, b, x) for i, m in enumerate(days) for a, b, x in (("A", "B", -5.0), ("A", "C", 3.0 if i % 7 else -1.0), ("C", "B", None if i < 30 else -9.0))]
    schema = "month date, source string, target string, intensity double"
    panel = conflict_panel(spark.createDataFrame(rows, schema))
    fit_conflict_model(panel, "2004-01-01", str(tmp_path / "m"))
    run = lambda p: {tuple(r[:3]): r[4] for r in forecast_conflict(p, str(tmp_path / "m"), "2004-01-01", "2004-12-01").collect()}
    before = run(panel)
    changed = [r if r[0] < dt.date(2004, 6, 1) else (*r[:3], -7.0) for r in rows if r[0] != dt.date(2004, 8, 1)]
    after = run(conflict_panel(spark.createDataFrame(changed, schema)))
    assert len(before) == 36 and before.keys() == after.keys()
    assert all(after[k] == pytest.approx(p, abs=1e-12) for k, p in before.items() if k[0] <= dt.date(2004, 6, 1))
    assert any(abs(after[k] - p) > 1e-6 for k, p in before.items())
    assert before[(dt.date(2004, 3, 1), "A", "B")] > 0.9 > 0.3 > before[(dt.date(2004, 3, 1), "C", "B")]
