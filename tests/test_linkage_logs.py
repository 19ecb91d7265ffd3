"""Dimension joins and access-log queries against DuckDB; name pairs against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dyadflow.operators.names import close_name_pairs
from dyadflow.plans import linkage, logs
from tests.compare import assert_same, duck

CASES = [
    (linkage.actor_affiliation_asof, linkage.ACTOR_AFFILIATION_ASOF_SQL),
    (linkage.actor_mismatch_by_country, linkage.ACTOR_MISMATCH_BY_COUNTRY_SQL),
    (linkage.events_near_capitals, linkage.EVENTS_NEAR_CAPITALS_SQL),
    (linkage.partner_summary, linkage.PARTNER_SUMMARY_SQL),
    (linkage.conflict_subgraph_top, linkage.CONFLICT_SUBGRAPH_TOP_SQL),
    (logs.access_log_summary, logs.ACCESS_LOG_SUMMARY_SQL),
    (logs.report_query_ranges, logs.REPORT_QUERY_RANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def ascii_fold(s: str) -> str:
    return "".join(ch for ch in s if ord(ch) < 128)


def brute_force_pairs(names):
    out = set()
    for a in names:
        for b in names:
            if a < b:
                d = levenshtein(a, b)
                eq = ascii_fold(a) == ascii_fold(b)
                if d <= 2 or eq:
                    out.add((a, b, d, eq))
    return out


def test_name_pairs_match_brute_force_on_made_up_names(spark):
    # Made-up spellings for the test: short names, accents, edits at both ends.
    names = ["Sålvik", "Salvik", "Salvika", "alvik", "Curaçavia", "Curaavia", "Kesh  North", "Kesh North", "ab", "b", "",
             "Oskaria", "Oskarai", "Xy", "Xyz", "Mendara", "Wendar", "Ö", "O"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {tuple(r) for r in close_name_pairs(df, 2).collect()}
    assert got == brute_force_pairs(names)


def test_country_name_variants_brute_force(spark, small_dir):
    con = duck(small_dir)
    raw = con.execute(
        "SELECT DISTINCT regexp_replace(n, '^\\s+|\\s+$', '', 'g') FROM "
        "(SELECT source_country AS n FROM coded_events UNION ALL SELECT target_country FROM coded_events) WHERE n IS NOT NULL"
    ).fetchall()
    names = sorted({r[0] for r in raw if r[0] != ""})
    got = {tuple(r) for r in linkage.country_name_variants(spark, small_dir).collect()}
    assert got == brute_force_pairs(names)
