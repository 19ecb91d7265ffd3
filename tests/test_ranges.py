"""Answers to month ranges, exact and estimated."""

from __future__ import annotations

import datetime as dt

import pytest

from dyadflow.operators.ranges import asked_ranges, range_actors, store_actor_summaries
from dyadflow.plans import logs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_answers_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(logs.report_range_answers(spark, base), duck(base), logs.REPORT_RANGE_ANSWERS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_actor_estimates_are_close(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {tuple(r[:3]): r[3] for r in duck(base).execute(logs.REPORT_RANGE_ACTORS_SQL).fetchall()}
    got = {tuple(r[:3]): r[3] for r in logs.report_range_actors(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(2, 0.15 * n) and (n or not got[k]) for k, n in exact.items())
    assert sum(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items()) >= 0.95 * len(exact)


def test_parameters_of_a_request(spark):
    # log lines made up for the test
    queries = ["from=1995-01&to=1996-02&source=Kesh%2C+North", "to=1996-02&from=1995-01&source=Kesh,+North&from=x", "from=1995-13&to=1996-01", "from=1995-01",
               "from=1995-01&to=1994-12&source=100%", "from=1995-01&to=1994-12&source=S%C3%A5l&source=b", "xfrom=1995-01&to=1995-01"]
    lines = [(f'h - - [x] "GET /any?{q} HTTP/1.1" 404 1',) for q in queries] + [("no log line",)]
    got = {tuple(r) for r in asked_ranges(spark.createDataFrame(lines, "line string")).collect()}
    assert got == {("1995-01", "1996-02", "Kesh  North", 2), ("1995-01", "1994-12", "100%", 1), ("1995-01", "1994-12", "Sål", 1)}


def test_every_range_from_summaries_added_by_month(spark, tmp_path):
    # month i has the actors 5i to 5i + 9, so neighbours share five
    months = [dt.date(1999 + i // 12, i % 12 + 1, 1) for i in range(40)]
    rows = [(m, "AB"[a % 2], a) for i, m in enumerate(months) for a in range(5 * i, 5 * i + 10)] * 2
    for part in (rows[: len(rows) // 2], [r for r in rows if r[0].year == 2001]):
        store_actor_summaries(spark.createDataFrame(part, "month date, source string, actor bigint"), str(tmp_path / "s"))
    text = [f"{m:%Y-%m}" for m in months]
    asked = [(a, b, s) for a in ["0001-01", *text[::3]] for b in [*text[::2], "9999-12"] for s in ("", "A", "C")]
    got = range_actors(spark, spark.createDataFrame(asked, "from_month string, to_month string, source string"), str(tmp_path / "s")).collect()
    assert len(got) == len(asked)
    for r in got:
        exact = len({a for m, s, a in rows if r["from_month"] <= f"{m:%Y-%m}" <= r["to_month"] and r["source"] in ("", s)})
        assert abs(r["approx_actors"] - exact) <= max(1, 0.05 * exact), r
