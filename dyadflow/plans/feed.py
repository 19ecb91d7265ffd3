"""Queries over the raw tab-separated feed (table ``event_lines``) and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.operators import feed, feed_events, lookups, report
from dyadflow.sources.tables import read_table

REPORT_START = "1995-01"
REPORT_END = "1996-01"


def feed_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.classify_lines(read_table(spark, base_dir, "event_lines"))


def load_lookup_tables(spark: SparkSession, base_dir: str, with_descriptions: bool = True) -> DataFrame:
    return lookups.load_lookups(
        read_table(spark, base_dir, "score_lines"),
        read_table(spark, base_dir, "label_lines"),
        read_table(spark, base_dir, "description_lines") if with_descriptions else None,
    )


def feed_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly event counts per source, target and code from the raw feed."""
    return feed.monthly_counts(feed_classified(spark, base_dir))


def feed_header_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of header lines over all feed files (the 'File count' tally)."""
    return feed.header_tally(feed_classified(spark, base_dir))


def feed_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines that cannot be counted, with the reason."""
    return feed.rejected_lines(feed_classified(spark, base_dir))


def feed_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed file: lines, headers, counted and rejected lines, month span."""
    return feed.file_inventory(feed_classified(spark, base_dir))


def lookup_tables_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, label and description lookups as one keyed table."""
    return load_lookup_tables(spark, base_dir)


def dyad_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: scored, labelled monthly dyad counts for 1995-01 to 1996-01."""
    counts = feed_monthly_counts(spark, base_dir)
    return report.build_report(counts, load_lookup_tables(spark, base_dir), REPORT_START, REPORT_END).report


def feed_events_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed as typed events with every field, one row per event id; unreadable lines are left out."""
    return feed_events.last_delivered(feed_events.parse_events(read_table(spark, base_dir, "event_lines")))


def dyad_report_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-range monthly rows that the flagship report rejects (unknown root)."""
    counts = feed_monthly_counts(spark, base_dir)
    return report.build_report(counts, load_lookup_tables(spark, base_dir), REPORT_START, REPORT_END).rejects


def dyad_report_no_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship report when no description lookup is supplied."""
    counts = feed_monthly_counts(spark, base_dir)
    lk = load_lookup_tables(spark, base_dir, with_descriptions=False)
    return report.build_report(counts, lk, REPORT_START, REPORT_END, use_descriptions=False).report


def dyad_report_unbounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship report over every month (no bounds)."""
    counts = feed_monthly_counts(spark, base_dir)
    return report.build_report(counts, load_lookup_tables(spark, base_dir)).report


def dyad_report_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship report as (dyad, value) pairs."""
    return report.keyed(dyad_report(spark, base_dir))


# DuckDB statements of the same answers, over views named like the tables.

FEED_CLASSIFIED_CTE = """
feed_parsed AS (
    SELECT file_name, line_no, line, string_split(line, chr(9)) AS f FROM event_lines
), feed_typed AS (
    SELECT *, len(f) AS n, CASE WHEN len(f) >= 2 THEN f[2] END AS d FROM feed_parsed
), feed_classified AS (
    SELECT *,
        CASE WHEN n >= 2 AND d = 'Event Date' THEN 'header'
             WHEN n < 11 THEN 'short'
             WHEN NOT regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  OR try_strptime(d, '%Y-%m-%d') IS NULL THEN 'bad_date'
             ELSE 'data' END AS kind
    FROM feed_typed
), feed_counts AS (
    SELECT CAST(date_trunc('month', try_strptime(d, '%Y-%m-%d')) AS DATE) AS month,
           replace(CASE WHEN f[5] = '' THEN 'Unknown' ELSE f[5] END, ',', ' ') AS source,
           replace(CASE WHEN f[11] = '' THEN 'Unknown' ELSE f[11] END, ',', ' ') AS target,
           f[7] AS cameo,
           count(*) AS event_count
    FROM feed_classified WHERE kind = 'data'
    GROUP BY ALL
)"""

FEED_MONTHLY_COUNTS_SQL = f"WITH {FEED_CLASSIFIED_CTE} SELECT * FROM feed_counts"

FEED_HEADER_TALLY_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT count(*) FILTER (WHERE kind = 'header') AS header_count FROM feed_classified"""

FEED_REJECTED_LINES_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT file_name, line_no, line, kind AS reason FROM feed_classified WHERE kind IN ('short', 'bad_date')"""

FEED_FILE_INVENTORY_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'data') AS counted,
       count(*) FILTER (WHERE kind IN ('short', 'bad_date')) AS rejected,
       CAST(min(CASE WHEN kind = 'data' THEN date_trunc('month', try_strptime(d, '%Y-%m-%d')) END) AS DATE) AS first_month,
       CAST(max(CASE WHEN kind = 'data' THEN date_trunc('month', try_strptime(d, '%Y-%m-%d')) END) AS DATE) AS last_month
FROM feed_classified GROUP BY file_name"""

LOOKUPS_CTE = """
lookup_lines AS (
    SELECT 'score' AS lookup, ' ' AS delim, line_no, line FROM score_lines
    UNION ALL SELECT 'label', ',', line_no, line FROM label_lines
    UNION ALL SELECT 'description', ',', line_no, line FROM description_lines
), lookup_trimmed AS (
    SELECT lookup, delim, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM lookup_lines
), lookups AS (
    SELECT lookup, substr(t, 1, strpos(t, delim) - 1) AS code,
           arg_max(substr(t, strpos(t, delim) + 1), line_no) AS value
    FROM lookup_trimmed WHERE t <> '' AND NOT starts_with(t, '#')
    GROUP BY ALL
)"""

LOOKUP_TABLES_LOAD_SQL = f"WITH {LOOKUPS_CTE} SELECT lookup, code, value FROM lookups"


def report_sql(bounds: str, use_descriptions: bool = True, counts_ctes: str = FEED_CLASSIFIED_CTE) -> str:
    """The report over a CTE named ``feed_counts`` defined by ``counts_ctes``."""
    described = "dsc.code IS NOT NULL AND " if use_descriptions else ""
    return f"""WITH {counts_ctes}, {LOOKUPS_CTE},
sc AS (SELECT code, TRY_CAST(value AS DOUBLE) AS score FROM lookups WHERE lookup = 'score'),
lb AS (SELECT code AS root, value AS qclass FROM lookups WHERE lookup = 'label'),
dsc AS (SELECT code FROM lookups WHERE lookup = 'description')
SELECT strftime(c.month, '%Y-%m') AS month, c.source, c.target,
       CASE WHEN {described}ex.score IS NOT NULL THEN ex.score ELSE rs.score END AS goldstein,
       lb.qclass, c.event_count
FROM feed_counts c
JOIN lb ON lb.root = substr(c.cameo, 1, 2)
LEFT JOIN sc ex ON ex.code = c.cameo
LEFT JOIN sc rs ON rs.code = substr(c.cameo, 1, 2)
LEFT JOIN dsc ON dsc.code = c.cameo
WHERE {bounds}"""


DYAD_REPORT_SQL = report_sql("c.month BETWEEN DATE '1995-01-01' AND DATE '1996-01-01'")
DYAD_REPORT_NO_DESCRIPTIONS_SQL = report_sql(
    "c.month BETWEEN DATE '1995-01-01' AND DATE '1996-01-01'", use_descriptions=False
)
DYAD_REPORT_UNBOUNDED_SQL = report_sql("TRUE")


def preaggregate_files(
    spark: SparkSession, input_path: str, output_dir: str, pattern: str = "*.tab", mode: str = "errorifexists"
) -> dict[str, object]:
    """Count every feed file under ``input_path`` into tables under ``output_dir``.

    Writes ``counts`` (partitioned by month), ``rejects`` (lines set aside
    with their reason) and ``header_tally``; returns their paths and the
    line tallies observed while the counts were written (no extra pass).
    Lines are numbered only if some are rejected, in a second pass.
    Existing outputs are an error unless ``mode`` says otherwise.
    """
    from pyspark.sql import Observation
    from dyadflow.sources.feed_files import read_feed_files, read_unnumbered_feed

    classified = feed.classify_lines(read_unnumbered_feed(spark, input_path, pattern))
    out: dict[str, object] = {name: f"{output_dir.rstrip('/')}/{name}" for name in ("counts", "rejects", "header_tally")}
    seen = Observation("feed_lines")
    observed = classified.observe(
        seen,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == feed.HEADER).alias("headers"),
        F.count_if(F.col("kind") == feed.DATA).alias("counted"),
        F.count_if(F.col("kind").isin(feed.SHORT, feed.BAD_DATE)).alias("rejected"),
    )
    feed.monthly_counts(observed).hint("rebalance", F.col("month")).write.mode(mode).partitionBy("month").parquet(out["counts"])
    out["tallies"] = seen.get
    if out["tallies"]["rejected"]:
        classified = feed.classify_lines(read_feed_files(spark, input_path, pattern))
    else:
        classified = classified.limit(0)
    feed.rejected_lines(classified).write.mode(mode).parquet(out["rejects"])
    spark.createDataFrame([(out["tallies"]["headers"],)], "header_count bigint").write.mode(mode).parquet(out["header_tally"])
    return out


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """A lookup file as numbered lines (``line_no``, ``line``)."""
    from dyadflow.sources.feed_files import split_file_lines

    whole = spark.read.option("wholetext", True).text(path).select(F.lit(path).alias("file_name"), "value")
    return split_file_lines(whole).select("line_no", "line")


def report_from_files(
    spark: SparkSession,
    counts_path: str,
    score_path: str,
    label_path: str,
    description_path: str | None = None,
    start: str | None = REPORT_START,
    end: str | None = REPORT_END,
) -> report.ReportResult:
    """The scored dyad report over stored counts and lookup files (descriptions optional)."""
    lk = lookups.load_lookups(
        read_lookup_files(spark, score_path),
        read_lookup_files(spark, label_path),
        read_lookup_files(spark, description_path) if description_path else None,
    )
    counts = spark.read.parquet(counts_path)
    return report.build_report(counts, lk, start, end, use_descriptions=description_path is not None)
