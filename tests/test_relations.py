"""Relations between countries, checked against SQL."""

from __future__ import annotations

import pytest

from dyadflow.plans import linkage
from dyadflow.plans import relations as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.counts_as_known, plans.COUNTS_AS_KNOWN_SQL),
    (plans.dyad_relation_turns, plans.DYAD_RELATION_TURNS_SQL),
    (plans.hostile_response_times, plans.HOSTILE_RESPONSE_TIMES_SQL),
    (plans.dyad_year_panel, plans.DYAD_YEAR_PANEL_SQL),
    (plans.conflict_surge_alerts, plans.CONFLICT_SURGE_ALERTS_SQL),
    (linkage.actor_id_backfill, linkage.ACTOR_ID_BACKFILL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)
