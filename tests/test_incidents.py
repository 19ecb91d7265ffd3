"""Chains of close points, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from dyadflow.operators.incidents import close_chains, linked_groups
from dyadflow.plans.archive import current
from dyadflow.plans.linkage import violence_incidents

SCHEMA = "id bigint, day date, latitude double, longitude double"


def plain(rows: list[tuple]) -> dict[int, int]:
    rows = sorted(rows)
    ids, day = np.array([r[0] for r in rows]), np.array([r[1].toordinal() for r in rows])
    lat, lon = np.radians([r[2] for r in rows]), np.radians([r[3] for r in rows])
    chain = ids.copy()
    for i in range(len(rows)):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        near = (2 * 6371 * np.arcsin(np.sqrt(h.clip(0, 1))) <= 50) & (abs(day - day[i]) <= 3)
        joined = np.isin(chain, chain[near])
        chain[joined] = chain[joined].min()
    return dict(zip(ids.tolist(), chain.tolist()))


@pytest.mark.parametrize("place", [(10.0, 20.0), (0.0, 180.0), (89.9, 0.0)])
def test_equal_all_pairs(spark, place):
    rng = np.random.default_rng(5)
    rows = []
    for i in rng.permutation(500).tolist():
        lat, lon = place[0] + rng.normal() * 1.5, place[1] + rng.normal() * 2
        lat, lon = (180 - lat, lon + 180) if lat > 90 else (lat, lon)
        rows.append((i, dt.date(1970, 1, 1) + dt.timedelta(int(rng.integers(-20, 20))), lat, (lon + 180) % 360 - 180))
    got = {r["id"]: r["chain"] for r in close_chains(spark.createDataFrame(rows, SCHEMA), 50, 3).collect()}
    assert got == plain(rows)
    assert 5 < len(set(got.values())) < 450


def test_a_long_chain_is_one_group(spark):
    order = np.random.default_rng(6).permutation(3000).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    assert {r["root"] for r in linked_groups(edges).collect()} == {0}


def test_incidents_of_the_archive(spark, small_dir):
    kept = {}
    for r in current(spark, small_dir, ["event_id", "event_date", "cameo_code", "latitude", "longitude", "publisher"]).collect():
        if r["cameo_code"][:2] in ("18", "19", "20") and r["latitude"] is not None and r["longitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            kept[r["event_id"]] = r
    want = {}
    for i, chain in plain([(i, r["event_date"], r["latitude"], r["longitude"]) for i, r in kept.items()]).items():
        want.setdefault(chain, []).append(kept[i])
    got = {r["incident_id"]: tuple(r)[1:] for r in violence_incidents(spark, small_dir).collect()}
    day = lambda rows: [r["event_date"] for r in rows]
    assert got == {c: (min(day(rows)), max(day(rows)), len(rows), len({r["publisher"] for r in rows})) for c, rows in want.items()}
