"""Streaming queries over the project tables.

Each query streams its table (all of it, as the files present now, or in
order of arrival where the result depends on it), runs
its job to completion under a fresh folder below the shared folder, and
returns the job's result.  ``dyadflow.streaming.jobs`` holds the jobs; they
accept any streaming DataFrame of the same shape, such as a landing folder
that receives new delivery files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.operators.lookups import scores
from dyadflow.plans.feed import FEED_CLASSIFIED_CTE, load_lookup_tables
from dyadflow.plans.logs import PARSED_LOG_CTE
from dyadflow.session import work_path
from dyadflow.sources.tables import read_table, table_path
from dyadflow.streaming import jobs
from dyadflow.streaming.io import parquet_stream

BLOCKED_PUBLISHERS = ["Redline Report", "Pulse Agency"]
WELCH_GROUPS = ("Daily Lantern", "Coastal Wire")
# Files that the events are dealt to by arrival: at least so many, of at most about so many rows.
ARRIVAL_FILES = 12
ARRIVAL_ROWS = 500_000


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return parquet_stream(spark, table_path(base_dir, "coded_events"))


def arrival_files(spark: SparkSession, base_dir: str) -> str:
    """Write the events as files in order of ``ingested_at``; returns their folder.

    A file stream takes the oldest file first, so the files are added one after another.
    """
    events = read_table(spark, base_dir, "coded_events")
    parts = max(ARRIVAL_FILES, -(-events.count() // ARRIVAL_ROWS))
    staged, landing = work_path(spark, "arrivals-staged"), work_path(spark, "arrivals")
    events.repartitionByRange(parts, "ingested_at").withColumn("_part", F.spark_partition_id()).write.partitionBy("_part").parquet(staged)
    rows = spark.read.parquet(staged)
    for part in sorted(r["_part"] for r in rows.select("_part").distinct().collect()):
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    return landing


def _events_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events in order of arrival, one file per micro-batch."""
    return parquet_stream(spark, arrival_files(spark, base_dir), 1)


def event_stream_latest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly dyad counts kept current as event revisions stream in."""
    return jobs.run_latest_counts(spark, _events(spark, base_dir), work_path(spark, "latest-counts"))


def stream_running_dyad_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of delivered rows per directed country pair."""
    return jobs.run_running_dyad_totals(spark, _events(spark, base_dir), work_path(spark, "dyad-totals"))


def stream_daily_root_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival-day counts of delivered rows per root."""
    return jobs.run_daily_root_counts(spark, _events(spark, base_dir), work_path(spark, "daily-roots"))


def stream_sliding_conflict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day sliding counts of negative-intensity rows per source, advancing daily."""
    return jobs.run_sliding_conflict(spark, _events(spark, base_dir), work_path(spark, "sliding-conflict"))


def stream_dyad_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per directed pair: first and last event day, distinct events, latest arrival."""
    return jobs.run_dyad_first_last(spark, _events(spark, base_dir), work_path(spark, "dyad-first-last"))


def stream_actor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions per source actor (gaps under three days)."""
    return jobs.run_actor_sessions(spark, _events(spark, base_dir), work_path(spark, "actor-sessions"))


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival month: rows, late rows (over 30 days), largest delay."""
    return jobs.run_late_arrivals(spark, _events(spark, base_dir), work_path(spark, "late-arrivals"))


def stream_watermark_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily event-date counts in append mode behind a 30-day watermark."""
    return jobs.run_watermark_daily_counts(spark, _events_by_arrival(spark, base_dir), work_path(spark, "watermark-days"))


def stream_publisher_blocklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop blocklisted publishers and count kept/dropped rows per day."""
    return jobs.run_publisher_blocklist(
        spark, _events(spark, base_dir), work_path(spark, "blocklist"), BLOCKED_PUBLISHERS
    )


def stream_score_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming code counts joined to static scores and ranked by score × count."""
    table = scores(load_lookup_tables(spark, base_dir))
    return jobs.run_score_rank(spark, _events(spark, base_dir), table, work_path(spark, "score-rank"))


def stream_query_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report-service metrics per path from the streamed access log."""
    log = parquet_stream(spark, table_path(base_dir, "query_log"))
    return jobs.run_query_metrics(spark, log, work_path(spark, "query-metrics"))


def stream_event_story_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event stream joined to the story stream within 30 days of publication."""
    stories = parquet_stream(spark, table_path(base_dir, "stories"))
    return jobs.run_event_story_join(spark, _events(spark, base_dir), stories, work_path(spark, "event-story"))


def event_feed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-feed and archive streams merged into monthly counts per root."""
    lines = parquet_stream(spark, table_path(base_dir, "event_lines"))
    return jobs.run_feed_union(spark, lines, _events(spark, base_dir), work_path(spark, "feed-union"))


def publisher_welch_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running Welch t-test of intensity between the two largest publishers."""
    a, b = WELCH_GROUPS
    return jobs.run_welch(spark, _events(spark, base_dir), a, b, work_path(spark, "welch"))


def stream_intensity_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-code linear model of intensity, warm-started and updated on every arriving batch."""
    return jobs.run_code_regression(spark, _events(spark, base_dir), work_path(spark, "code-regression"))


def stream_location_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming k-means of event locations with decay; the current centres."""
    return jobs.run_location_kmeans(spark, _events_by_arrival(spark, base_dir), work_path(spark, "location-kmeans"))


# DuckDB statements of the final results, over views named like the tables.

CLEAN_SOURCE = "replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ')"
CLEAN_TARGET = "replace(CASE WHEN target_country IS NULL OR target_country = '' THEN 'Unknown' ELSE target_country END, ',', ' ')"
DEFAULT_SOURCE = "CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END"
UTC_DAY = "CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)"

STREAM_RUNNING_DYAD_TOTALS_SQL = f"""
SELECT {CLEAN_SOURCE} AS source, {CLEAN_TARGET} AS target, count(*) AS total FROM coded_events GROUP BY ALL"""

STREAM_DAILY_ROOT_COUNTS_SQL = f"""
SELECT CAST({UTC_DAY} AS TIMESTAMP) AS window_start, CAST({UTC_DAY} AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       substr(cameo_code, 1, 2) AS root, count(*) AS event_count
FROM coded_events GROUP BY ALL"""

STREAM_SLIDING_CONFLICT_SQL = f"""
SELECT CAST({UTC_DAY} AS TIMESTAMP) - k * INTERVAL 1 DAY AS window_start,
       CAST({UTC_DAY} AS TIMESTAMP) - k * INTERVAL 1 DAY + INTERVAL 7 DAY AS window_end,
       {DEFAULT_SOURCE} AS source, count(*) AS conflict_count
FROM coded_events, range(7) r(k) WHERE intensity < 0 GROUP BY ALL"""

STREAM_DYAD_FIRST_LAST_SQL = f"""
SELECT {CLEAN_SOURCE} AS source, {CLEAN_TARGET} AS target, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_id) AS events, max(ingested_at) AS last_arrival
FROM coded_events GROUP BY ALL"""

STREAM_ACTOR_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT source_actor_id, event_id, CAST(event_date AS TIMESTAMP) AS t FROM coded_events
           WHERE source_actor_id IS NOT NULL),
d AS (SELECT DISTINCT source_actor_id, t FROM r),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w >= INTERVAL 3 DAY THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY source_actor_id ORDER BY t)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY source_actor_id ORDER BY t) AS sid FROM g),
b AS (SELECT source_actor_id, sid, min(t) AS session_start, max(t) + INTERVAL 3 DAY AS session_end FROM s GROUP BY ALL)
SELECT b.source_actor_id, b.session_start, b.session_end, count(DISTINCT r.event_id) AS events
FROM b JOIN r ON r.source_actor_id = b.source_actor_id AND r.t >= b.session_start AND r.t < b.session_end
GROUP BY ALL"""

STREAM_LATE_ARRIVALS_SQL = f"""
SELECT CAST(date_trunc('month', {UTC_DAY}) AS DATE) AS arrival_month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(CAST(event_date AS TIMESTAMP)) > 30 * 86400000000) AS late_rows,
       max(floor((epoch_us(ingested_at) - epoch_us(CAST(event_date AS TIMESTAMP))) / 86400000000)) AS max_delay_days
FROM coded_events GROUP BY 1"""

STREAM_PUBLISHER_BLOCKLIST_SQL = f"""
SELECT {UTC_DAY} AS day, count(*) FILTER (WHERE publisher NOT IN ('Redline Report', 'Pulse Agency')) AS kept,
       count(*) FILTER (WHERE publisher IN ('Redline Report', 'Pulse Agency')) AS dropped
FROM coded_events GROUP BY 1"""

STREAM_SCORE_RANK_SQL = """
WITH sc AS (
    SELECT code, arg_max(TRY_CAST(substr(t, strpos(t, ' ') + 1) AS DOUBLE), line_no) AS score FROM (
        SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM score_lines
    ) x, LATERAL (SELECT substr(t, 1, strpos(t, ' ') - 1) AS code)
    WHERE t <> '' AND NOT starts_with(t, '#') GROUP BY code
), c AS (
    SELECT e.cameo_code, coalesce(a.score, b.score) AS score, count(*) AS event_count
    FROM coded_events e LEFT JOIN sc a ON a.code = e.cameo_code LEFT JOIN sc b ON b.code = substr(e.cameo_code, 1, 2)
    WHERE coalesce(a.score, b.score) IS NOT NULL GROUP BY ALL
)
SELECT cameo_code, event_count, score, score * event_count AS weight,
       CAST(rank() OVER (ORDER BY score * event_count DESC) AS INT) AS rank FROM c"""

STREAM_EVENT_STORY_JOIN_SQL = """
SELECT e.event_id, e.ingested_at, s.story_id, s.publisher,
       (epoch_us(e.ingested_at) - epoch_us(s.published_at)) / 3600000000.0 AS lag_hours
FROM coded_events e JOIN stories s ON s.story_id = e.story_id
 AND e.ingested_at >= s.published_at AND e.ingested_at < s.published_at + INTERVAL 30 DAY"""

PUBLISHER_WELCH_TEST_SQL = """
WITH g AS (
    SELECT publisher, count(*) AS n, avg(intensity) AS m, var_samp(intensity) AS v FROM coded_events
    WHERE intensity IS NOT NULL AND publisher IN ('Daily Lantern', 'Coastal Wire') GROUP BY publisher
), a AS (SELECT * FROM g WHERE publisher = 'Daily Lantern'), b AS (SELECT * FROM g WHERE publisher = 'Coastal Wire')
SELECT a.n AS n_a, b.n AS n_b, a.m AS mean_a, b.m AS mean_b,
       (a.m - b.m) / sqrt(a.v / a.n + b.v / b.n) AS t,
       power(a.v / a.n + b.v / b.n, 2) / (power(a.v / a.n, 2) / (a.n - 1) + power(b.v / b.n, 2) / (b.n - 1)) AS dof
FROM a, b"""

EVENT_FEED_UNION_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
f AS (SELECT CAST(date_trunc('month', try_strptime(d, '%Y-%m-%d')) AS DATE) AS month, substr(f[7], 1, 2) AS root,
             1 AS fe, 0 AS ae FROM feed_classified WHERE kind = 'data'
      UNION ALL
      SELECT CAST(date_trunc('month', event_date) AS DATE), substr(cameo_code, 1, 2), 0, 1 FROM coded_events)
SELECT month, root, sum(fe) AS feed_events, sum(ae) AS archive_events, count(*) AS total FROM f GROUP BY ALL"""

STREAM_QUERY_METRICS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT split_part(m.target, '?', 1) AS path, count(*) AS requests,
       count(*) FILTER (WHERE CAST(m.status AS INT) <> 200) AS errors,
       count(*) FILTER (WHERE CAST(m.status AS INT) <> 200) / count(*) AS error_rate,
       count(*) FILTER (WHERE CAST(m.status AS INT) <> 200) / count(*) > 0.05 AS flagged,
       count(DISTINCT m.user) FILTER (WHERE m.user <> '-') AS active_users
FROM pl WHERE ok GROUP BY 1"""

STREAM_INTENSITY_REGRESSION_SQL = """
SELECT cameo_code, count(*) AS n, avg(intensity) AS coefficient FROM coded_events WHERE intensity IS NOT NULL GROUP BY 1"""
