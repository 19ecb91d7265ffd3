"""Raw feed → monthly counts → scored report, checked against DuckDB."""

from __future__ import annotations

import pytest

from dyadflow.plans import feed as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.feed_monthly_counts, plans.FEED_MONTHLY_COUNTS_SQL),
    (plans.feed_header_tally, plans.FEED_HEADER_TALLY_SQL),
    (plans.feed_rejected_lines, plans.FEED_REJECTED_LINES_SQL),
    (plans.feed_file_inventory, plans.FEED_FILE_INVENTORY_SQL),
    (plans.lookup_tables_load, plans.LOOKUP_TABLES_LOAD_SQL),
    (plans.dyad_report, plans.DYAD_REPORT_SQL),
    (plans.dyad_report_no_descriptions, plans.DYAD_REPORT_NO_DESCRIPTIONS_SQL),
    (plans.dyad_report_unbounded, plans.DYAD_REPORT_UNBOUNDED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)
