"""Queries that link events to dimensions: actors by validity period, capitals
by distance, countries by name and population, and spellings to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import event_root, exact_mean
from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.operators.incidents import close_chains
from dyadflow.operators.names import close_name_pairs
from dyadflow.operators.temporal import asof_period_join, within_box_join
from dyadflow.plans.archive import CURRENT_CTE, archive, current
from dyadflow.sources.tables import read_table

CONFLICT_MEAN_BELOW = -3.0
TOP_TARGETED = 10
#: Roots of assault, fighting and mass violence.
VIOLENT_ROOTS = ["18", "19", "20"]


def actor_affiliation_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current event with a source actor, joined to the actor's affiliation valid that day."""
    ev = current(spark, base_dir, ["event_id", "event_date", "source_actor_id", "source_country"]).where(
        F.col("source_actor_id").isNotNull()
    )
    actors = read_table(spark, base_dir, "actors").select(
        F.col("actor_id"), F.col("country").alias("actor_country"), "valid_from", "valid_to"
    )
    joined = asof_period_join(ev, actors, "source_actor_id", "event_date", "actor_id")
    return joined.select(
        "event_id",
        "event_date",
        "source_actor_id",
        "source_country",
        "actor_country",
        (F.col("actor_country") == F.col("source_country")).alias("agrees"),
    )


def actor_mismatch_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of events whose stated source country disagrees with the actor's affiliation."""
    aff = actor_affiliation_asof(spark, base_dir).where(F.col("agrees").isNotNull())
    return aff.groupBy("actor_country", F.year("event_date").alias("year")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(~F.col("agrees")).cast("long").alias("mismatches")
    ).withColumn("mismatch_share", F.col("mismatches") / F.col("events"))


def _plain_name(name: str) -> Column:
    """A name in lower case with single spaces, none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def actor_id_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The actor behind each name that an event gives without an id, where the dictionary of that day has exactly one.

    Each name carries the list of its actors and their periods, so an event joins
    one row at most and its candidates are counted in place.
    """
    events = current(spark, base_dir, ["event_id", "event_date", "source_name", "source_actor_id", "target_name", "target_actor_id"])
    roles = [F.struct(F.lit(r).alias("role"), F.col(f"{r}_actor_id").alias("known"), _plain_name(f"{r}_name").alias("name")) for r in ("source", "target")]
    gaps = events.select("event_id", "event_date", F.inline(F.array(*roles))).where("known is null")
    listed = read_table(spark, base_dir, "actors").groupBy(_plain_name("actor_name").alias("name")).agg(
        F.collect_set(F.struct("actor_id", "valid_from", "valid_to")).alias("actors")
    )
    valid = F.filter("actors", lambda a: (a["valid_from"] <= F.col("event_date")) & (a["valid_to"].isNull() | (F.col("event_date") < a["valid_to"])))
    ids = F.coalesce(F.array_distinct(F.transform(valid, lambda a: a["actor_id"])), F.array().cast("array<bigint>"))
    found = gaps.join(broadcast_if_small(listed), "name", "left").select("event_id", "role", ids.alias("ids"))
    return found.select("event_id", "role", F.when(F.size("ids") == 1, F.get("ids", F.lit(0))).alias("actor_id"), F.size("ids").cast("long").alias("candidates"))


def events_near_capitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events within one degree (both axes) of a country's capital."""
    ev = current(spark, base_dir, ["event_id", "latitude", "longitude", "location_country"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    caps = read_table(spark, base_dir, "countries").select("country_id", "name", "capital_lat", "capital_lon")
    pairs = within_box_join(ev, caps, "latitude", "longitude", "capital_lat", "capital_lon", 1.0)
    return pairs.select(
        "event_id", "country_id", F.coalesce(F.col("location_country") == F.col("name"), F.lit(False)).alias("same_country")
    )


def violence_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports of violence within 50 km and 3 days of each other, chained into incidents."""
    events = current(spark, base_dir, ["event_id", "event_date", "cameo_code", "latitude", "longitude", "publisher"])
    events = events.where(event_root("cameo_code").isin(VIOLENT_ROOTS) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    chains = close_chains(events.select(F.col("event_id").alias("id"), F.col("event_date").alias("day"), "latitude", "longitude"), km=50, days=3)
    return events.join(chains, events["event_id"] == chains["id"]).groupBy(F.col("chain").alias("incident_id")).agg(
        F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"), F.count(F.lit(1)).alias("events"), F.count_distinct("publisher").alias("publishers")
    )


def partner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target country: distinct more-populous sources acting on it and their mean population."""
    pairs = (
        archive(spark, base_dir)
        .select("source_country", "target_country")
        .where(F.col("source_country") != F.col("target_country"))
        .distinct()
    )
    pop = broadcast_if_small(
        read_table(spark, base_dir, "countries").select("name", "population").where(F.col("population").isNotNull())
    )
    s = pop.select(F.col("name").alias("source_country"), F.col("population").alias("sp"))
    t = pop.select(F.col("name").alias("target_country"), F.col("population").alias("tp"))
    linked = pairs.join(s, "source_country").join(t, "target_country").where(F.col("sp") > F.col("tp"))
    return linked.groupBy(F.col("target_country").alias("country")).agg(
        F.count(F.lit(1)).alias("larger_partners"), exact_mean("sp").alias("mean_population")
    )


def conflict_subgraph_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most targeted countries of the conflict subgraph (pairs of known countries, mean intensity < -3)."""
    ev = current(spark, base_dir, ["event_id", "source_country", "target_country", "intensity"])
    names = broadcast_if_small(read_table(spark, base_dir, "countries").select("name"))
    known = (
        ev.where(F.col("source_country") != F.col("target_country"))
        .join(names.select(F.col("name").alias("source_country")), "source_country", "left_semi")
        .join(names.select(F.col("name").alias("target_country")), "target_country", "left_semi")
    )
    links = (
        known.groupBy("source_country", "target_country")
        .agg(exact_mean("intensity").alias("m"))
        .where(F.col("m") < CONFLICT_MEAN_BELOW)
    )
    in_links = links.groupBy(F.col("target_country").alias("country")).agg(F.count(F.lit(1)).alias("in_links"))
    # One row per targeted country: the ranking window sees at most the
    # country dimension, never event-sized data.
    ranked = in_links.withColumn("rank", F.rank().over(Window.orderBy(F.col("in_links").desc())).cast("int"))
    return ranked.where(F.col("rank") <= TOP_TARGETED)


def country_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country spellings within two edits of each other or equal without non-ASCII letters."""
    ev = archive(spark, base_dir)
    raw = ev.select(F.col("source_country").alias("n")).unionByName(ev.select(F.col("target_country").alias("n")))
    names = (
        raw.where(F.col("n").isNotNull())
        .select(F.regexp_replace("n", r"^\s+|\s+$", "").alias("name"))
        .where(F.col("name") != "")
        .distinct()
    )
    return close_name_pairs(names, 2)


# DuckDB statements of the same answers, over views named like the tables.

ACTOR_AFFILIATION_ASOF_SQL = f"""WITH {CURRENT_CTE}
SELECT e.event_id, e.event_date, e.source_actor_id, e.source_country, a.country AS actor_country,
       a.country = e.source_country AS agrees
FROM cur e LEFT JOIN actors a ON a.actor_id = e.source_actor_id AND a.valid_from <= e.event_date
     AND (a.valid_to IS NULL OR e.event_date < a.valid_to)
WHERE e.source_actor_id IS NOT NULL"""

ACTOR_MISMATCH_BY_COUNTRY_SQL = f"""WITH a AS ({ACTOR_AFFILIATION_ASOF_SQL})
SELECT actor_country, CAST(year(event_date) AS INT) AS year, count(*) AS events,
       count(*) FILTER (WHERE NOT agrees) AS mismatches, count(*) FILTER (WHERE NOT agrees) / count(*) AS mismatch_share
FROM a WHERE agrees IS NOT NULL GROUP BY ALL"""

ACTOR_ID_BACKFILL_SQL = f"""WITH {CURRENT_CTE},
gaps AS (SELECT event_id, event_date, 'source' AS role, source_name AS name FROM cur WHERE source_actor_id IS NULL
         UNION ALL SELECT event_id, event_date, 'target', target_name FROM cur WHERE target_actor_id IS NULL),
plain AS (SELECT *, trim(regexp_replace(lower(actor_name), '[ \\t\\r\\n]+', ' ', 'g')) AS name FROM actors)
SELECT event_id, role, CASE WHEN count(DISTINCT actor_id) = 1 THEN min(actor_id) END AS actor_id, count(DISTINCT actor_id) AS candidates
FROM gaps g LEFT JOIN plain p ON p.name = trim(regexp_replace(lower(g.name), '[ \\t\\r\\n]+', ' ', 'g'))
    AND p.valid_from <= g.event_date AND (p.valid_to IS NULL OR g.event_date < p.valid_to)
GROUP BY event_id, role"""

EVENTS_NEAR_CAPITALS_SQL = f"""WITH {CURRENT_CTE}
SELECT e.event_id, c.country_id, coalesce(e.location_country = c.name, false) AS same_country
FROM cur e JOIN countries c ON abs(e.latitude - c.capital_lat) <= 1.0 AND abs(e.longitude - c.capital_lon) <= 1.0
WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL"""

PARTNER_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT source_country, target_country FROM coded_events WHERE source_country <> target_country)
SELECT t.name AS country, count(*) AS larger_partners, CAST(avg(CAST(s.population AS DECIMAL(30,12))) AS DOUBLE) AS mean_population
FROM p JOIN countries s ON s.name = p.source_country JOIN countries t ON t.name = p.target_country
WHERE s.population IS NOT NULL AND t.population IS NOT NULL AND s.population > t.population
GROUP BY t.name"""

CONFLICT_SUBGRAPH_TOP_SQL = f"""WITH {CURRENT_CTE},
l AS (
    SELECT source_country, target_country FROM cur
    WHERE source_country <> target_country
      AND source_country IN (SELECT name FROM countries) AND target_country IN (SELECT name FROM countries)
    GROUP BY ALL HAVING avg(CAST(intensity AS DECIMAL(30,12))) < -3
), i AS (SELECT target_country AS country, count(*) AS in_links FROM l GROUP BY 1)
SELECT * FROM (SELECT country, in_links, CAST(rank() OVER (ORDER BY in_links DESC) AS INT) AS rank FROM i) WHERE rank <= 10"""
