"""Archive queries checked against DuckDB statements of the same answers."""

from __future__ import annotations

import pytest

from dyadflow.plans import archive as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.archive_monthly_counts, plans.ARCHIVE_MONTHLY_COUNTS_SQL),
    (plans.archive_dyad_report, plans.ARCHIVE_DYAD_REPORT_SQL),
    (plans.revision_summary, plans.REVISION_SUMMARY_SQL),
    (plans.top_dyads_per_month, plans.TOP_DYADS_PER_MONTH_SQL),
    (plans.dyad_month_change, plans.DYAD_MONTH_CHANGE_SQL),
    (plans.dyad_rolling_quarter, plans.DYAD_ROLLING_QUARTER_SQL),
    (plans.country_conflict_quartiles, plans.COUNTRY_CONFLICT_QUARTILES_SQL),
    (plans.region_rollup, plans.REGION_ROLLUP_SQL),
    (plans.root_cube, plans.ROOT_CUBE_SQL),
    (plans.region_crosstab, plans.REGION_CROSSTAB_SQL),
    (plans.root_year_pivot, plans.ROOT_YEAR_PIVOT_SQL),
    (plans.reciprocal_dyads, plans.RECIPROCAL_DYADS_SQL),
    (plans.one_way_dyads, plans.ONE_WAY_DYADS_SQL),
    (plans.events_without_story, plans.EVENTS_WITHOUT_STORY_SQL),
    (plans.story_event_coverage, plans.STORY_EVENT_COVERAGE_SQL),
    (plans.story_language_pairs, plans.STORY_LANGUAGE_PAIRS_SQL),
    (plans.publisher_share_by_root, plans.PUBLISHER_SHARE_BY_ROOT_SQL),
    (plans.distinct_targets_exact, plans.DISTINCT_TARGETS_EXACT_SQL),
    (plans.geo_grid_counts, plans.GEO_GRID_COUNTS_SQL),
    (plans.event_text_word_count, plans.EVENT_TEXT_WORD_COUNT_SQL),
    (plans.duplicate_deliveries_by_file, plans.DUPLICATE_DELIVERIES_BY_FILE_SQL),
    (plans.country_root_profiles, plans.COUNTRY_ROOT_PROFILES_SQL),
    (plans.frequent_codes, plans.FREQUENT_CODES_SQL),
    (plans.code_histogram, plans.CODE_HISTOGRAM_SQL),
    (plans.feed_archive_reconciliation, plans.FEED_ARCHIVE_RECONCILIATION_SQL),
    (plans.dyad_cogroup_lists, plans.DYAD_COGROUP_LISTS_SQL),
    (plans.archive_change_log, plans.ARCHIVE_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def test_distinct_targets_approx_within_error(spark, small_dir):
    exact = {r["source"]: r["targets"] for r in plans.distinct_targets_exact(spark, small_dir).collect()}
    approx = {r["source"]: r["approx_targets"] for r in plans.distinct_targets_approx(spark, small_dir).collect()}
    positive = [s for s, n in exact.items() if n > 0]
    assert set(approx) == set(positive)
    close = sum(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in positive)
    assert close >= 0.95 * len(positive)
    assert all(approx[s] >= 1 for s in positive)


@pytest.mark.parametrize("edges", [(1,), (1, 1), (5, 2)])
def test_code_histogram_refuses_wrong_edges(spark, tiny_dir, edges):
    with pytest.raises(ValueError, match="edges"):
        plans.code_histogram(spark, tiny_dir, edges)


def test_current_versions_sort_at_most_once(spark, tiny_dir):
    plan = lambda columns: plans.current(spark, tiny_dir, columns)._jdf.queryExecution().executedPlan().toString()
    assert " Sort " not in plan(["event_id", "event_date", "intensity"]) and "HashAggregate" in plan(["event_id", "event_date", "intensity"])
    assert plan(["event_id", "cameo_code"]).count(" Sort ") == 1 == plan(["event_id", "cameo_code"]).count("Exchange ")


def test_change_log_compares_null_safe_and_skips_copies(spark):
    # versions made up for the test
    from dyadflow.operators.events import version_changes

    rows = [(1, 1, None, [], "a"), (1, 1, None, [], "a"), (1, 2, None, None, "A"), (1, 3, None, None, "A"), (1, 3, None, None, "A"), (1, 9, 0.5, None, "A "), (2, 1, 1.0, [], "b")]
    events = spark.createDataFrame(rows, "event_id bigint, ingested_at bigint, n double, tags array<string>, t string").repartition(3)
    got = sorted(tuple(r) for r in version_changes(events).collect())
    assert got == [(1, 2, 1, ["t", "tags"]), (1, 3, 2, []), (1, 9, 3, ["n", "t"])]
