"""Queries over the typed event archive (table ``coded_events``).

Most queries first take the current version of each event (its row with the
greatest ``ingested_at``); the helper below carries only the columns each
query needs through that shuffle.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import KNOWN_ROOTS, clean_country, default_country, event_root, exact_mean, month_start
from dyadflow.operators import report
from dyadflow.operators.events import latest_versions, monthly_counts_from_events, version_changes
from dyadflow.operators.places import with_region
from dyadflow.plans.feed import FEED_CLASSIFIED_CTE, REPORT_END, REPORT_START, load_lookup_tables, report_sql
from dyadflow.sources.tables import read_table

PIVOT_YEARS = list(range(1995, 2005))

CODE_COUNT_EDGES = (1, 2, 5, 10, 100, 1000, 10_000, 100_000, 1_000_000_000_000)


def archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "coded_events")


def current(spark: SparkSession, base_dir: str, columns: list[str] | None = None, per_task: int | None = None) -> DataFrame:
    """Current version of every event, with only ``columns``.

    With ``per_task``, a partition holds about so many rows at most, however many
    there are; a share for each core that is no larger stays as it is.
    """
    events = archive(spark, base_dir)
    tasks = math.ceil(events.count() / per_task) if per_task else 0
    return latest_versions(events, columns, tasks if tasks > spark.sparkContext.defaultParallelism else None)


def dyad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events with cleaned ``source``/``target`` and ``month``."""
    ev = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country"])
    return ev.select(
        "event_id",
        month_start("event_date").alias("month"),
        clean_country("source_country").alias("source"),
        clean_country("target_country").alias("target"),
    )


def archive_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly counts per dyad and code, each event counted once."""
    ev = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "cameo_code"])
    return monthly_counts_from_events(ev)


def archive_dyad_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored, labelled monthly dyad report from the archive, 1995-01 to 1996-01."""
    counts = archive_monthly_counts(spark, base_dir)
    return report.build_report(counts, load_lookup_tables(spark, base_dir), REPORT_START, REPORT_END).report


def revision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events delivered more than once: deliveries, versions, codes, arrival span."""
    ev = archive(spark, base_dir)
    return (
        ev.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("ingested_at").alias("versions"),
            F.count_distinct("cameo_code").alias("codes"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
            F.min_by("cameo_code", "ingested_at").alias("first_code"),
            F.max_by("cameo_code", "ingested_at").alias("last_code"),
        )
        .where(F.col("deliveries") >= 2)
        .withColumn("code_changed", F.col("first_code") != F.col("last_code"))
    )


def _dyad_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dyad_events(spark, base_dir).groupBy("month", "source", "target").agg(F.count(F.lit(1)).alias("event_count"))


def archive_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields each revision of an event changed."""
    return version_changes(archive(spark, base_dir))


def top_dyads_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most active directed pairs of each month, ties kept."""
    counts = _dyad_month_counts(spark, base_dir)
    w = Window.partitionBy("month").orderBy(F.col("event_count").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= 3)


def dyad_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dyad-month next to the dyad's previous active month and its count."""
    counts = _dyad_month_counts(spark, base_dir)
    w = Window.partitionBy("source", "target").orderBy("month")
    return counts.select(
        "source",
        "target",
        "month",
        "event_count",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("event_count").over(w).alias("prev_count"),
    ).withColumn("change", F.col("event_count") - F.col("prev_count"))


def dyad_rolling_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the same pair in the month and the two calendar months before."""
    counts = _dyad_month_counts(spark, base_dir)
    month_no = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("source", "target").orderBy("month_no").rangeBetween(-2, 0)
    return (
        counts.withColumn("month_no", month_no)
        .withColumn("quarter_count", F.sum("event_count").over(w))
        .select("source", "target", "month", "event_count", "quarter_count")
    )


def country_conflict_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source countries ranked each year by mean intensity, in quartiles."""
    ev = current(spark, base_dir, ["event_id", "event_date", "source_country", "intensity"])
    means = (
        ev.where(F.col("intensity").isNotNull())
        .groupBy(F.year("event_date").alias("year"), default_country("source_country").alias("source"))
        .agg(exact_mean("intensity").alias("mean_intensity"))
    )
    w = Window.partitionBy("year").orderBy("mean_intensity", "source")
    return means.select(
        "year",
        "source",
        "mean_intensity",
        F.ntile(4).over(w).alias("quartile"),
        F.percent_rank().over(w).alias("pct_rank"),
    )


def _regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "countries")


def region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts with subtotals by region, then country, then year."""
    ev = current(spark, base_dir, ["event_id", "event_date", "source_country"])
    ev = with_region(ev, _regions(spark, base_dir), "source_country", "region").withColumn("year", F.year("event_date"))
    level = F.grouping("region") + F.grouping("source_country") + F.grouping("year")
    return ev.rollup("region", "source_country", "year").agg(
        level.cast("int").alias("level"), F.count(F.lit(1)).alias("event_count")
    ).select("region", "source_country", "year", "level", "event_count")


def _regioned_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = current(spark, base_dir, ["event_id", "source_country", "target_country", "cameo_code"])
    countries = _regions(spark, base_dir)
    ev = with_region(ev, countries, "source_country", "source_region")
    ev = with_region(ev, countries, "target_country", "target_region")
    return ev.withColumn("root", event_root("cameo_code"))


def root_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts for every subset of (source region, target region, root), with grouping ids."""
    ev = _regioned_roots(spark, base_dir)
    return ev.cube("source_region", "target_region", "root").agg(
        F.grouping_id().cast("int").alias("gid"), F.count(F.lit(1)).alias("event_count")
    ).select("source_region", "target_region", "root", "gid", "event_count")


def region_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts for every ordered pair of occurring regions, zero where none."""
    ev = _regioned_roots(spark, base_dir)
    counts = ev.groupBy("source_region", "target_region").agg(F.count(F.lit(1)).alias("event_count"))
    # The occurring regions form one small array (bounded by the country
    # dimension); exploding it twice lists every ordered pair of them.
    regions = counts.select(F.array_distinct(F.flatten(F.collect_set(F.array("source_region", "target_region")))).alias("r"))
    grid = regions.select(F.explode("r").alias("source_region"), "r").select(
        "source_region", F.explode("r").alias("target_region")
    )
    return grid.join(counts, ["source_region", "target_region"], "left").select(
        "source_region", "target_region", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")
    )


def root_year_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per root, one count column per year 1995-2004."""
    ev = current(spark, base_dir, ["event_id", "event_date", "cameo_code"])
    pivoted = (
        ev.select(event_root("cameo_code").alias("root"), F.year("event_date").alias("year"))
        .groupBy("root")
        .pivot("year", PIVOT_YEARS)
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select("root", *[F.coalesce(F.col(str(y)), F.lit(0)).cast("long").alias(f"y{y}") for y in PIVOT_YEARS])


def _distinct_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        dyad_events(spark, base_dir)
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def reciprocal_dyads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs with events in both directions."""
    pairs = _distinct_pairs(spark, base_dir)
    reverse = pairs.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return pairs.join(reverse, ["source", "target"], "left_semi").select("source", "target")


def one_way_dyads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs with events in one direction only, and how many."""
    pairs = _distinct_pairs(spark, base_dir)
    reverse = pairs.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return pairs.join(reverse, ["source", "target"], "left_anti")


def events_without_story(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows whose story reference matches no story."""
    ev = archive(spark, base_dir).select("event_id", "ingested_at", "story_id", "file_name")
    stories = read_table(spark, base_dir, "stories").select("story_id")
    return ev.join(stories, "story_id", "left_anti").select("event_id", "ingested_at", "story_id", "file_name")


def story_event_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every story id known from either side, with publisher and citing events."""
    cites = current(spark, base_dir, ["event_id", "story_id"]).groupBy("story_id").agg(F.count(F.lit(1)).alias("event_count"))
    stories = read_table(spark, base_dir, "stories").select("story_id", "publisher", F.lit(True).alias("in_stories"))
    return stories.join(cites, "story_id", "full").select(
        "story_id",
        F.coalesce("in_stories", F.lit(False)).alias("in_stories"),
        "publisher",
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
    )


def story_language_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: events, sorted languages of cited stories, events without a story."""
    ev = current(spark, base_dir, ["event_id", "source_country", "story_id"])
    stories = read_table(spark, base_dir, "stories").select("story_id", "language")
    joined = ev.join(stories, "story_id", "left")
    return joined.groupBy(default_country("source_country").alias("source")).agg(
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set("language")).alias("languages"),
        F.count_if(F.col("language").isNull()).cast("long").alias("unmatched"),
    )


def publisher_share_by_root(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each publisher's share of events per root."""
    ev = current(spark, base_dir, ["event_id", "cameo_code", "publisher"])
    counts = ev.groupBy(event_root("cameo_code").alias("root"), "publisher").agg(F.count(F.lit(1)).alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy("root"))
    return counts.withColumn("share", F.col("event_count") / total)


def distinct_targets_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct target actors and codes per source country, over all rows."""
    return archive(spark, base_dir).groupBy(default_country("source_country").alias("source")).agg(
        F.count_distinct("target_actor_id").alias("targets"),
        F.count_distinct("cameo_code").alias("codes"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_targets_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct target actors per source country."""
    ev = archive(spark, base_dir).where(F.col("target_actor_id").isNotNull())
    return ev.groupBy(default_country("source_country").alias("source")).agg(
        F.approx_count_distinct("target_actor_id", rsd=0.01).alias("approx_targets")
    )


def frequent_codes(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Codes in at least ``support`` of delivered rows, with their exact share."""
    counts = archive(spark, base_dir).groupBy("cameo_code").agg(F.count(F.lit(1)).alias("n"))
    # one row per code, so the total over all codes is a short sum
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select("cameo_code", share.alias("share")).where(F.col("share") >= support)


def code_histogram(spark: SparkSession, base_dir: str, edges: tuple[int, ...] = CODE_COUNT_EDGES) -> DataFrame:
    """Number of codes by how many current events they have, in buckets with the given edges.

    A bucket holds counts from its lower edge up to, not including, its upper
    edge; the last one also holds its upper edge.  Empty buckets are kept.
    """
    if len(edges) < 2 or any(a >= b for a, b in pairwise(edges)):
        raise ValueError("edges must be two or more numbers in ascending order")
    per_code = current(spark, base_dir, ["event_id", "cameo_code"]).groupBy("cameo_code").agg(F.count(F.lit(1)).alias("n"))
    inside = lambda a, b: (F.col("n") >= a) & ((F.col("n") < b) | F.lit(b == edges[-1]) & (F.col("n") == b))
    buckets = [F.struct(F.lit(a).cast("long").alias("lower"), F.lit(b).cast("long").alias("upper"), F.count_if(inside(a, b)).alias("codes")) for a, b in pairwise(edges)]
    return per_code.agg(F.array(*buckets).alias("b")).select(F.inline("b"))


def geo_grid_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per one-degree cell, with mean intensity."""
    ev = current(spark, base_dir, ["event_id", "latitude", "longitude", "intensity"])
    return (
        ev.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.avg("intensity").alias("mean_intensity"))
    )


def event_text_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of event sentences split on single spaces, empty tokens included."""
    ev = archive(spark, base_dir).select(F.explode(F.split("event_text", " ", -1)).alias("token"))
    return ev.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_deliveries_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery file: rows, distinct rows, and exact repeats."""
    ev = archive(spark, base_dir)
    per_row = ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("file_name").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


def country_root_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, the share of its events in each root 01-20, as a vector."""
    ev = current(spark, base_dir, ["event_id", "source_country", "cameo_code"])
    rooted = ev.select(default_country("source_country").alias("source"), event_root("cameo_code").alias("root")).where(
        F.col("root").isin(KNOWN_ROOTS)
    )
    per_root = rooted.groupBy("source", "root").agg(F.count(F.lit(1)).alias("n"))
    per_source = per_root.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("root", "n"))).alias("m"), F.sum("n").alias("events")
    )
    roots = F.array(*[F.lit(r) for r in KNOWN_ROOTS])
    profile = F.transform(roots, lambda r: F.coalesce(F.col("m")[r], F.lit(0)) / F.col("events"))
    return per_source.select("source", F.col("events").cast("long").alias("events"), profile.cast("array<double>").alias("profile"))


def feed_archive_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly groups compared between the raw feed and the typed archive.

    One row per (month, source, target, code) seen in either: its count in
    each (0 when absent) and whether it is in both, the feed only or the
    archive only.  Both sides are aggregated first, so the full outer join
    moves only group rows.
    """
    from dyadflow.plans.feed import feed_monthly_counts

    f = feed_monthly_counts(spark, base_dir).withColumnRenamed("event_count", "feed_count")
    a = archive_monthly_counts(spark, base_dir).withColumnRenamed("event_count", "archive_count")
    joined = f.join(a, ["month", "source", "target", "cameo"], "full")
    status = (
        F.when(F.col("feed_count").isNotNull() & F.col("archive_count").isNotNull(), "both")
        .when(F.col("feed_count").isNotNull(), "feed_only")
        .otherwise("archive_only")
    )
    return joined.select(
        "month",
        "source",
        "target",
        "cameo",
        F.coalesce("feed_count", F.lit(0)).cast("long").alias("feed_count"),
        F.coalesce("archive_count", F.lit(0)).cast("long").alias("archive_count"),
        status.alias("status"),
    )


def dyad_cogroup_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per directed dyad, its monthly counts in the raw feed and in the archive, side by side.

    A cogroup: both sides are tagged and unioned, then grouped once by dyad;
    each list is sorted by month and bounded by the number of months.
    """
    from dyadflow.plans.feed import feed_monthly_counts

    def monthly(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("month", "source", "target").agg(F.sum("event_count").alias("n")).withColumn("side", F.lit(tag))

    both = monthly(feed_monthly_counts(spark, base_dir), "feed").unionByName(monthly(archive_monthly_counts(spark, base_dir), "archive"))
    entry = F.struct(F.col("month"), F.col("n").cast("long").alias("event_count"))

    def side(tag: str) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("side") == tag, entry))).alias(tag)

    return both.groupBy("source", "target").agg(side("feed"), side("archive"))


# DuckDB statements of the same answers, over views named like the tables.

CURRENT_CTE = """
cur AS (
    SELECT * FROM coded_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
)"""

DYADS_CTE = CURRENT_CTE + """,
dy AS (
    SELECT event_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
           replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ') AS source,
           replace(CASE WHEN target_country IS NULL OR target_country = '' THEN 'Unknown' ELSE target_country END, ',', ' ') AS target
    FROM cur
), dm AS (
    SELECT month, source, target, count(*) AS event_count FROM dy GROUP BY ALL
)"""

REGIONS_CTE = CURRENT_CTE + """,
rg AS (
    SELECT c.*, coalesce(s.region, 'Unassigned') AS source_region, coalesce(t.region, 'Unassigned') AS target_region,
           substr(c.cameo_code, 1, 2) AS root
    FROM cur c
    LEFT JOIN countries s ON s.name = c.source_country
    LEFT JOIN countries t ON t.name = c.target_country
)"""

ARCHIVE_MONTHLY_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
       replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ') AS source,
       replace(CASE WHEN target_country IS NULL OR target_country = '' THEN 'Unknown' ELSE target_country END, ',', ' ') AS target,
       cameo_code AS cameo, count(*) AS event_count
FROM cur GROUP BY ALL"""

REVISION_SUMMARY_SQL = """
SELECT event_id, count(*) AS deliveries, count(DISTINCT ingested_at) AS versions, count(DISTINCT cameo_code) AS codes,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       arg_min(cameo_code, ingested_at) AS first_code, arg_max(cameo_code, ingested_at) AS last_code,
       arg_min(cameo_code, ingested_at) <> arg_max(cameo_code, ingested_at) AS code_changed
FROM coded_events GROUP BY event_id HAVING count(*) >= 2"""

TOP_DYADS_PER_MONTH_SQL = f"""WITH {DYADS_CTE}
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY event_count DESC) AS INT) AS rank FROM dm)
WHERE rank <= 3"""

DYAD_MONTH_CHANGE_SQL = f"""WITH {DYADS_CTE}
SELECT source, target, month, event_count,
       lag(month) OVER w AS prev_month, lag(event_count) OVER w AS prev_count,
       event_count - lag(event_count) OVER w AS change
FROM dm WINDOW w AS (PARTITION BY source, target ORDER BY month)"""

DYAD_ROLLING_QUARTER_SQL = f"""WITH {DYADS_CTE}
SELECT a.source, a.target, a.month, a.event_count, sum(b.event_count) AS quarter_count
FROM dm a JOIN dm b ON a.source = b.source AND a.target = b.target
 AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.source, a.target, a.month, a.event_count"""

COUNTRY_CONFLICT_QUARTILES_SQL = f"""WITH {CURRENT_CTE},
m AS (
    SELECT CAST(year(event_date) AS INT) AS year,
           CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END AS source,
           CAST(avg(CAST(intensity AS DECIMAL(30,12))) AS DOUBLE) AS mean_intensity
    FROM cur WHERE intensity IS NOT NULL GROUP BY ALL
)
SELECT year, source, mean_intensity,
       CAST(ntile(4) OVER w AS INT) AS quartile,
       CASE WHEN count(*) OVER (PARTITION BY year) = 1 THEN 0.0 ELSE percent_rank() OVER w END AS pct_rank
FROM m WINDOW w AS (PARTITION BY year ORDER BY mean_intensity, source)"""

REGION_ROLLUP_SQL = f"""WITH {REGIONS_CTE}
SELECT source_region AS region, source_country, CAST(year(event_date) AS INT) AS year,
       CAST(grouping(source_region) + grouping(source_country) + grouping(year(event_date)) AS INT) AS level,
       count(*) AS event_count
FROM rg GROUP BY ROLLUP (source_region, source_country, year(event_date))"""

ROOT_CUBE_SQL = f"""WITH {REGIONS_CTE}
SELECT source_region, target_region, root, CAST(grouping(source_region, target_region, root) AS INT) AS gid,
       count(*) AS event_count
FROM rg GROUP BY CUBE (source_region, target_region, root)"""

REGION_CROSSTAB_SQL = f"""WITH {REGIONS_CTE},
r AS (SELECT source_region AS region FROM rg UNION SELECT target_region FROM rg),
c AS (SELECT source_region, target_region, count(*) AS n FROM rg GROUP BY ALL)
SELECT a.region AS source_region, b.region AS target_region, coalesce(c.n, 0) AS event_count
FROM r a, r b LEFT JOIN c ON c.source_region = a.region AND c.target_region = b.region"""

ROOT_YEAR_PIVOT_SQL = f"""WITH {CURRENT_CTE}
SELECT substr(cameo_code, 1, 2) AS root,
""" + ",\n".join(f"       count(*) FILTER (WHERE year(event_date) = {y}) AS y{y}" for y in PIVOT_YEARS) + """
FROM cur GROUP BY 1"""

PAIRS_CTE = DYADS_CTE + """,
pr AS (SELECT source, target, count(*) AS event_count FROM dy WHERE source <> target GROUP BY ALL)"""

RECIPROCAL_DYADS_SQL = f"""WITH {PAIRS_CTE}
SELECT a.source, a.target FROM pr a JOIN pr b ON a.source = b.target AND a.target = b.source"""

ONE_WAY_DYADS_SQL = f"""WITH {PAIRS_CTE}
SELECT a.* FROM pr a ANTI JOIN pr b ON a.source = b.target AND a.target = b.source"""

EVENTS_WITHOUT_STORY_SQL = """
SELECT event_id, ingested_at, story_id, file_name FROM coded_events e
WHERE NOT EXISTS (SELECT 1 FROM stories s WHERE s.story_id = e.story_id)"""

STORY_EVENT_COVERAGE_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT story_id, count(*) AS n FROM cur GROUP BY 1)
SELECT coalesce(s.story_id, c.story_id) AS story_id, s.story_id IS NOT NULL AS in_stories, s.publisher,
       coalesce(c.n, 0) AS event_count
FROM stories s FULL JOIN c ON s.story_id = c.story_id"""

STORY_LANGUAGE_PAIRS_SQL = f"""WITH {CURRENT_CTE}
SELECT CASE WHEN e.source_country IS NULL OR e.source_country = '' THEN 'Unknown' ELSE e.source_country END AS source,
       count(*) AS events,
       list_sort(list_distinct(list(s.language) FILTER (WHERE s.language IS NOT NULL))) AS languages,
       count(*) FILTER (WHERE s.language IS NULL) AS unmatched
FROM cur e LEFT JOIN stories s ON s.story_id = e.story_id GROUP BY 1"""

PUBLISHER_SHARE_BY_ROOT_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT substr(cameo_code, 1, 2) AS root, publisher, count(*) AS event_count FROM cur GROUP BY ALL)
SELECT root, publisher, event_count, event_count / sum(event_count) OVER (PARTITION BY root) AS share FROM c"""

DISTINCT_TARGETS_EXACT_SQL = """
SELECT CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END AS source,
       count(DISTINCT target_actor_id) AS targets, count(DISTINCT cameo_code) AS codes, count(*) AS rows
FROM coded_events GROUP BY 1"""

GEO_GRID_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT CAST(floor(latitude) AS INT) AS cell_lat, CAST(floor(longitude) AS INT) AS cell_lon,
       count(*) AS event_count, avg(intensity) AS mean_intensity
FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""

EVENT_TEXT_WORD_COUNT_SQL = """
SELECT token, count(*) AS occurrences FROM (SELECT unnest(string_split(event_text, ' ')) AS token FROM coded_events)
GROUP BY token"""

DUPLICATE_DELIVERIES_BY_FILE_SQL = """
SELECT file_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeats
FROM (SELECT *, count(*) AS n FROM coded_events GROUP BY ALL) GROUP BY file_name"""

COUNTRY_ROOT_PROFILES_SQL = f"""WITH {CURRENT_CTE},
r AS (
    SELECT CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END AS source,
           substr(cameo_code, 1, 2) AS root
    FROM cur WHERE substr(cameo_code, 1, 2) IN ({", ".join(repr(r) for r in KNOWN_ROOTS)})
)
SELECT source, count(*) AS events,
       [""" + ", ".join(f"count(*) FILTER (WHERE root = '{r}') / count(*)" for r in KNOWN_ROOTS) + """] AS profile
FROM r GROUP BY source"""

FREQUENT_CODES_SQL = """
SELECT cameo_code, count(*) / (SELECT count(*) FROM coded_events) AS share FROM coded_events
GROUP BY cameo_code HAVING count(*) / (SELECT count(*) FROM coded_events) >= 0.01"""

ARCHIVE_DYAD_REPORT_SQL = report_sql(
    "c.month BETWEEN DATE '1995-01-01' AND DATE '1996-01-01'",
    counts_ctes=f"{CURRENT_CTE}, feed_counts AS ({ARCHIVE_MONTHLY_COUNTS_SQL.split(CURRENT_CTE, 1)[1]})",
)

FEED_ARCHIVE_RECONCILIATION_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
ar AS ({ARCHIVE_MONTHLY_COUNTS_SQL})
SELECT coalesce(f.month, a.month) AS month, coalesce(f.source, a.source) AS source, coalesce(f.target, a.target) AS target,
       coalesce(f.cameo, a.cameo) AS cameo, coalesce(f.event_count, 0) AS feed_count, coalesce(a.event_count, 0) AS archive_count,
       CASE WHEN f.event_count IS NOT NULL AND a.event_count IS NOT NULL THEN 'both'
            WHEN f.event_count IS NOT NULL THEN 'feed_only' ELSE 'archive_only' END AS status
FROM feed_counts f FULL JOIN ar a ON f.month = a.month AND f.source = a.source AND f.target = a.target AND f.cameo = a.cameo"""

DYAD_COGROUP_LISTS_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
ar AS ({ARCHIVE_MONTHLY_COUNTS_SQL}),
b AS (
    SELECT month, source, target, sum(event_count) AS n, 'feed' AS side FROM feed_counts GROUP BY ALL
    UNION ALL
    SELECT month, source, target, sum(event_count) AS n, 'archive' AS side FROM ar GROUP BY ALL
)
SELECT source, target,
       coalesce(list({{'month': month, 'event_count': n}} ORDER BY month) FILTER (WHERE side = 'feed'), []) AS feed,
       coalesce(list({{'month': month, 'event_count': n}} ORDER BY month) FILTER (WHERE side = 'archive'), []) AS archive
FROM b GROUP BY source, target"""

CODE_HISTOGRAM_SQL = f"""WITH c AS (
    SELECT count(*) AS n FROM (SELECT cameo_code FROM coded_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1)
    GROUP BY cameo_code),
e AS (SELECT unnest({list(CODE_COUNT_EDGES[:-1])}) AS lower, unnest({list(CODE_COUNT_EDGES[1:])}) AS upper)
SELECT lower, upper, (SELECT count(*) FROM c WHERE n >= lower AND (n < upper OR n = upper AND upper = {CODE_COUNT_EDGES[-1]})) AS codes FROM e"""

CHANGED_FIELDS = [
    "cameo_code", "city", "event_date", "event_text", "file_name", "intensity", "latitude", "location_country", "longitude", "publisher",
    "sentence_number", "source_actor_id", "source_country", "source_name", "source_sectors", "story_id", "target_actor_id", "target_country",
    "target_name", "target_sectors",
]
ARCHIVE_CHANGE_LOG_SQL = f"""WITH v AS (SELECT * FROM coded_events QUALIFY row_number() OVER (PARTITION BY event_id, ingested_at) = 1)
SELECT b.event_id, b.ingested_at, a.ingested_at AS previous_ingested_at,
       list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in CHANGED_FIELDS)}], lambda x: x IS NOT NULL) AS changed_fields
FROM v b JOIN v a ON a.event_id = b.event_id AND a.ingested_at < b.ingested_at
WHERE NOT EXISTS (SELECT 1 FROM v m WHERE m.event_id = a.event_id AND m.ingested_at > a.ingested_at AND m.ingested_at < b.ingested_at)"""
