"""Queries over the report service's access log (table ``query_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.functions.columns import clean_country, month_start, utc_date
from dyadflow.functions.logs import parsed_log_fields, query_param
from dyadflow.operators.ranges import RANGE, asked_ranges, range_actors, range_totals, store_actor_summaries
from dyadflow.plans.archive import CURRENT_CTE, current
from dyadflow.plans.feed import FEED_CLASSIFIED_CTE, feed_monthly_counts
from dyadflow.session import work_path
from dyadflow.sources.tables import read_table


def parsed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "query_log")
    return log.select("logged_at", *parsed_log_fields("line"))


def access_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and bytes per client host, user and query; unparsed lines share one NULL group."""
    log = parsed_log(spark, base_dir)
    return log.groupBy("host", "user", "query").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")
    )


def report_query_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month ranges asked for per path and UTC day; reversed ranges flagged."""
    log = parsed_log(spark, base_dir).where(F.col("parsed"))
    month = r"^[0-9]{4}-[0-9]{2}$"
    lo, hi = query_param("query", "from"), query_param("query", "to")
    ranged = log.select("logged_at", "path", lo.alias("lo"), hi.alias("hi")).where(
        F.col("lo").rlike(month) & F.col("hi").rlike(month)
    )

    def months(c: str) -> F.Column:
        return F.substr(F.col(c), F.lit(1), F.lit(4)).cast("int") * 12 + F.substr(F.col(c), F.lit(6), F.lit(2)).cast("int")

    reversed_ = months("lo") > months("hi")
    span = months("hi") - months("lo") + 1
    return ranged.groupBy("path", utc_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(reversed_).cast("long").alias("reversed"),
        F.avg(F.when(~reversed_, span)).alias("mean_span_months"),
    )


def report_range_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month range that was asked for: how often, and the monthly rows and events in it."""
    return range_totals(asked_ranges(read_table(spark, base_dir, "query_log")), feed_monthly_counts(spark, base_dir))


def report_range_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct source actors in every month range that was asked for."""
    events = current(spark, base_dir, ["event_id", "event_date", "source_country", "source_actor_id"])
    path = work_path(spark, "actor-summaries")
    store_actor_summaries(events.select(month_start("event_date").alias("month"), clean_country("source_country").alias("source"), F.col("source_actor_id").alias("actor")), path)
    return range_actors(spark, asked_ranges(read_table(spark, base_dir, "query_log")).select(*RANGE), path)


# DuckDB statements of the same answers, over views named like the tables.

PARSED_LOG_CTE = r"""
pl AS (
    SELECT logged_at, line,
           regexp_matches(line, '^(\S+) - (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" (\d+) (\d+)') AS ok,
           regexp_extract(line, '^(\S+) - (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" (\d+) (\d+)',
                          ['host', 'user', 'ts', 'method', 'target', 'proto', 'status', 'bytes']) AS m
    FROM query_log
), pq AS (
    SELECT logged_at, ok,
           CASE WHEN ok THEN m.host END AS host, CASE WHEN ok THEN m.user END AS "user",
           CASE WHEN ok THEN split_part(m.target, '?', 1) END AS path,
           CASE WHEN ok THEN CASE WHEN strpos(m.target, '?') > 0 THEN substr(m.target, strpos(m.target, '?') + 1) ELSE '' END END AS query,
           CASE WHEN ok THEN TRY_CAST(m.bytes AS BIGINT) END AS bytes
    FROM pl
)"""

ACCESS_LOG_SUMMARY_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT host, "user", query, count(*) AS requests, coalesce(sum(bytes), 0) AS bytes FROM pq GROUP BY ALL"""

REPORT_QUERY_RANGES_SQL = f"""WITH {PARSED_LOG_CTE},
r AS (
    SELECT logged_at, path,
           regexp_extract(query, '(?:^|&)from=([^&]*)', 1) AS lo, regexp_extract(query, '(?:^|&)to=([^&]*)', 1) AS hi
    FROM pq WHERE ok AND regexp_matches(query, '(?:^|&)from=') AND regexp_matches(query, '(?:^|&)to=')
), m AS (
    SELECT path, CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS day,
           CAST(substr(lo, 1, 4) AS INT) * 12 + CAST(substr(lo, 6, 2) AS INT) AS a,
           CAST(substr(hi, 1, 4) AS INT) * 12 + CAST(substr(hi, 6, 2) AS INT) AS b
    FROM r WHERE regexp_full_match(lo, '[0-9]{{4}}-[0-9]{{2}}') AND regexp_full_match(hi, '[0-9]{{4}}-[0-9]{{2}}')
)
SELECT path, day, count(*) AS queries, count(*) FILTER (WHERE a > b) AS reversed,
       avg(CASE WHEN a <= b THEN b - a + 1 END) AS mean_span_months
FROM m GROUP BY ALL"""

ASKED_RANGES_CTE = PARSED_LOG_CTE + r""",
q0 AS (
    SELECT regexp_extract(query, '(?:^|&)from=([^&]*)', 1) AS from_month, regexp_extract(query, '(?:^|&)to=([^&]*)', 1) AS to_month,
           replace(url_decode(replace(regexp_extract(query, '(?:^|&)source=([^&]*)', 1), '+', ' ')), ',', ' ') AS source
    FROM pq WHERE ok
), asked AS (
    SELECT from_month, to_month, source, count(*) AS requests FROM q0
    WHERE regexp_full_match(from_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND regexp_full_match(to_month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY ALL
)"""

REPORT_RANGE_ANSWERS_SQL = f"""WITH {ASKED_RANGES_CTE}, {FEED_CLASSIFIED_CTE}
SELECT a.from_month, a.to_month, a.source, a.requests, count(c.source) AS monthly_rows, CAST(coalesce(sum(c.event_count), 0) AS BIGINT) AS event_count
FROM asked a LEFT JOIN feed_counts c ON strftime(c.month, '%Y-%m') BETWEEN a.from_month AND a.to_month AND (a.source = '' OR a.source = c.source)
GROUP BY ALL"""

#: The exact numbers that the estimates are measured against.
REPORT_RANGE_ACTORS_SQL = f"""WITH {ASKED_RANGES_CTE}, {CURRENT_CTE},
e AS (
    SELECT DISTINCT strftime(event_date, '%Y-%m') AS month, source_actor_id AS actor,
           replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ') AS source
    FROM cur WHERE source_actor_id IS NOT NULL
)
SELECT a.from_month, a.to_month, a.source, count(DISTINCT e.actor) AS actors
FROM asked a LEFT JOIN e ON e.month BETWEEN a.from_month AND a.to_month AND (a.source = '' OR a.source = e.source) GROUP BY ALL"""
