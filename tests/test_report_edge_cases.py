"""The counting and report rules on small hand-built feeds with awkward rows."""

from __future__ import annotations

import datetime as dt

from dyadflow.operators import feed, lookups, report

# Conflict/cooperation scores of the event codes used below, as published
# in the standard event-code scale (code, score).
SCORES = [
    ("01", "0.0"), ("010", "0.0"), ("02", "3.0"), ("020", "3.0"), ("03", "4.0"), ("032", "4.5"), ("036", "4.0"),
    ("04", "1.0"), ("040", "1.0"), ("046", "7.0"), ("08", "5.0"), ("080", "5.0"), ("0874", "10.0"), ("10", "-5.0"),
    ("11", "-2.0"), ("111", "-2.0"), ("12", "-4.0"), ("120", "-4.0"), ("13", "-6.0"), ("130", "-4.4"), ("138", "-7.0"),
    ("16", "-4.0"), ("160", "-4.0"), ("18", "-9.0"), ("1823", "-10.0"), ("19", "-10.0"), ("190", "-10.0"),
]
# Category labels of the event roots used below (root, label).
LABELS = [
    ("01", "MAKE PUBLIC STATEMENT"), ("02", "APPEAL"), ("03", "EXPRESS INTENT TO COOPERATE"), ("04", "CONSULT"),
    ("08", "YIELD"), ("10", "DEMAND"), ("11", "DISAPPROVE"), ("12", "REJECT"), ("13", "THREATEN"),
    ("16", "REDUCE RELATIONS"), ("18", "ASSAULT"), ("19", "FIGHT"),
]

HEADER = "\t".join(["Event ID", "Event Date", "Source Name", "Source Sectors", "Source Country", "Event Text", "CAMEO Code",
                    "Intensity", "Target Name", "Target Sectors", "Target Country", "Story ID", "Sentence Number",
                    "Publisher", "City", "District", "Province", "Country", "Latitude", "Longitude"])


def line(date, source, code, target):
    fields = ["1", date, "x", 'a "quoted', source, "text", code, "0.0", "y", "", target] + ["z"] * 9
    return "\t".join(fields)


# Made-up feed rows for the test: two files, each under a header.
FILE_A = [HEADER, line("1995-07-04", "Russian Federation", "040", "Germany"), line("1995-7-9", "Russian Federation", "040", "Germany"),
          line("1995-09-30", "Iran", "046", "Syria"), line("1995-01-01", "", "010", ""), line("1996-01-31", "Korea, South", "106", "Japan")]
FILE_B = [HEADER, line("1996-02-01", "Iran", "190", "Iraq"), line("1994-12-31", "Iran", "190", "Iraq"),
          line("1995-03-01", "Curaçao", "13", "Aruba"), line("1995-03-02", "Curaao", "13", "Aruba")]


def _lines(spark, extra_b=()):
    rows = [("a.tab", i + 1, t) for i, t in enumerate(FILE_A)] + [("b.tab", i + 1, t) for i, t in enumerate(list(FILE_B) + list(extra_b))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _lookups(spark, descriptions=None):
    score_lines = spark.createDataFrame(
        [(1, "#CODE SCORE\r")] + [(i + 2, f"{c} {s}\r") for i, (c, s) in enumerate(SCORES)] + [(99, "\r")], "line_no bigint, line string"
    )
    label_lines = spark.createDataFrame([(i + 1, f"{r},{label}") for i, (r, label) in enumerate(LABELS)] + [(50, "")], "line_no bigint, line string")
    desc = None
    if descriptions is not None:
        desc = spark.createDataFrame([(i + 1, f"{c},event {c}") for i, c in enumerate(descriptions)], "line_no bigint, line string")
    return lookups.load_lookups(score_lines, label_lines, desc)


def test_text_export_lines(spark):
    classified = feed.classify_lines(_lines(spark))
    got = sorted(r["line"] for r in feed.text_export_lines(feed.monthly_counts(classified), feed.header_tally(classified)).collect())
    want = sorted([
        "1994-12,Iran,Iraq,190,1", "1995-01,Unknown,Unknown,010,1", "1995-03,Curaao,Aruba,13,1", "1995-03,Curaao,Aruba,13,1",
        "1995-07,Russian Federation,Germany,040,2", "1995-09,Iran,Syria,046,1", "1996-01,Korea  South,Japan,106,1",
        "1996-02,Iran,Iraq,190,1", "File count,2",
    ])
    assert got == want


def _report(spark, descriptions=None, start="1995-01", end="1996-01", extra_b=()):
    counts = feed.monthly_counts(feed.classify_lines(_lines(spark, extra_b)))
    res = report.build_report(counts, _lookups(spark, descriptions), start, end, use_descriptions=descriptions is not None)
    return sorted(tuple(r) for r in res.report.collect()), sorted(tuple(r) for r in res.rejects.collect())


def test_report_without_descriptions(spark):
    rows, rejects = _report(spark)
    assert rows == sorted([
        ("1995-01", "Unknown", "Unknown", 0.0, "MAKE PUBLIC STATEMENT", 1),
        ("1995-03", "Curaao", "Aruba", -6.0, "THREATEN", 1),
        ("1995-03", "Curaçao", "Aruba", -6.0, "THREATEN", 1),
        ("1995-07", "Russian Federation", "Germany", 1.0, "CONSULT", 2),
        ("1995-09", "Iran", "Syria", 7.0, "CONSULT", 1),
        ("1996-01", "Korea  South", "Japan", -5.0, "DEMAND", 1),
    ])
    assert rejects == []


def test_missing_description_falls_back_to_root_score(spark):
    described = [c for c, _ in SCORES if c != "046"] + ["106"]
    rows, _ = _report(spark, descriptions=described)
    assert ("1995-09", "Iran", "Syria", 1.0, "CONSULT", 1) in rows
    assert ("1995-07", "Russian Federation", "Germany", 1.0, "CONSULT", 2) in rows


def test_unknown_roots_rejected_only_inside_the_range(spark):
    odd = [line("1995-05-05", "Iran", "99", "Iraq"), line("1995-05-06", "Iran", "", "Iraq"), line("1999-01-01", "Iran", "46", "Iraq")]
    rows, rejects = _report(spark, extra_b=odd)
    assert len(rows) == 6
    assert sorted((r[0].isoformat()[:7], r[3], r[5]) for r in rejects) == [("1995-05", "", "unknown_root"), ("1995-05", "99", "unknown_root")]


def test_bounds(spark):
    assert _report(spark, start="1996-01", end="1995-01")[0] == []
    assert len(_report(spark, start=None, end=None)[0]) == 8


def test_rejected_lines_have_reasons(spark):
    # Made-up damaged lines for the test.
    bad = ["", "1\t1995-02-30\tx\ty\tIran\tt\t040\t0\tz\t\tIraq", "1\t1995-02-03\tshort"]
    classified = feed.classify_lines(_lines(spark, bad))
    got = sorted((r["line_no"], r["reason"]) for r in feed.rejected_lines(classified).collect())
    assert got == [(6, "short"), (7, "bad_date"), (8, "short")]
    kinds = {r["kind"]: r["count"] for r in classified.groupBy("kind").count().collect()}
    assert kinds == {"header": 2, "data": 9, "short": 2, "bad_date": 1}


def test_published_sample_rows(spark):
    # The twelve published report rows, rebuilt from one event each with a code of the right score and label.
    sample = [
        ("1995-07-01", "Russian Federation", "Germany", "040", 1, 1.0, "CONSULT"),
        ("1995-12-01", "Indonesia", "Cambodia", "032", 1, 4.5, "EXPRESS INTENT TO COOPERATE"),
        ("1995-12-01", "United Arab Emirates", "Iran", "111", 2, -2.0, "DISAPPROVE"),
        ("1995-12-01", "United States", "China", "080", 1, 5.0, "YIELD"),
        ("1995-10-01", "United States", "Lebanon", "120", 2, -4.0, "REJECT"),
        ("1995-09-01", "Iran", "Syria", "046", 1, 7.0, "CONSULT"),
        ("1995-12-01", "Egypt", "Israel", "040", 1, 1.0, "CONSULT"),
        ("1995-01-01", "Jordan", "Jordan", "010", 3, 0.0, "MAKE PUBLIC STATEMENT"),
        ("1995-11-01", "India", "India", "138", 1, -7.0, "THREATEN"),
        ("1996-01-01", "Angola", "Angola", "036", 6, 4.0, "EXPRESS INTENT TO COOPERATE"),
        ("1995-07-01", "Occupied Palestinian Territory", "Kuwait", "020", 1, 3.0, "APPEAL"),
        ("1995-08-01", "China", "United States", "160", 1, -4.0, "REDUCE RELATIONS"),
    ]
    counts = spark.createDataFrame(
        [(dt.date.fromisoformat(d), s, t, c, n) for d, s, t, c, n, _, _ in sample],
        "month date, source string, target string, cameo string, event_count bigint",
    )
    got = sorted(tuple(r) for r in report.build_report(counts, _lookups(spark), "1995-01", "1996-01", use_descriptions=False).report.collect())
    want = sorted((d[:7], s, t, score, label, n) for d, s, t, _, n, score, label in sample)
    assert got == want
