"""How relations between countries develop: past states of the archive, turning
points, answers to hostility, early warnings, and a yearly panel of all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import clean_country, event_root, exact_mean, month_start, utc_date
from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.operators.lookups import with_code_score
from dyadflow.plans.archive import CURRENT_CTE, archive, current
from dyadflow.plans.feed import LOOKUPS_CTE, load_lookup_tables
from dyadflow.sources.tables import read_table

PAIR = ["source", "target"]
#: Splits whose errors differ by less count as equally good.
ERROR_TOLERANCE = 1e-6
#: Hostility within so many days answers that of the other side.
ANSWER_DAYS = 30
#: Roots of events that count as conflict.
CONFLICT_ROOTS = [str(root) for root in range(14, 21)]
#: Conflict events that a surge has at least.
SURGE_EVENTS = 3
#: Last event root of each class, in order.
CLASSES = {"verbal_cooperation": "05", "material_cooperation": "08", "verbal_conflict": "13", "material_conflict": "20"}


def counts_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per year and root as the archive knew them at the end of each year.

    A version counts from the year of its arrival until the next one arrives, so
    each gives one addition and one removal; running sums of these are the counts.
    """
    arrived = F.year(utc_date("ingested_at"))
    versions = archive(spark, base_dir).select("event_id", "ingested_at", F.year("event_date").alias("event_year"), event_root("cameo_code").alias("root"))
    later = F.lead(arrived).over(Window.partitionBy("event_id").orderBy("ingested_at"))
    steps = versions.select("event_year", "root", arrived.alias("since"), later.alias("until")).where("until is null or until > since")
    changes = F.array(F.struct(F.col("since").alias("known_year"), F.lit(1).alias("n")), F.struct(F.col("until").alias("known_year"), F.lit(-1).alias("n")))
    deltas = steps.select("event_year", "root", F.inline(changes)).where("known_year is not null").groupBy("event_year", "root", "known_year").agg(F.sum("n").alias("n"))
    years = archive(spark, base_dir).agg(F.collect_set(arrived)).scalar()
    # a row for each of the few years, also where nothing changed
    grid = deltas.select("event_year", "root").distinct().select("*", F.explode(years).alias("known_year"))
    so_far = F.sum("n").over(Window.partitionBy("event_year", "root").orderBy("known_year"))
    filled = grid.join(deltas, ["event_year", "root", "known_year"], "left")
    return filled.select("known_year", "event_year", "root", so_far.cast("long").alias("event_count")).where("event_count > 0")


def dyad_relation_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month that best splits a pair's events into two levels of intensity, and both levels.

    Sums per month are enough to compare all splits, so events are aggregated
    before pairs are put in order.
    """
    events = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "intensity"]).where("intensity is not null")
    exact = F.sum(F.col("intensity").cast("decimal(30,12)"))
    monthly = events.groupBy(clean_country("source_country").alias("source"), clean_country("target_country").alias("target"), month_start("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), exact.alias("s"), F.min("intensity").alias("low"), F.max("intensity").alias("high")
    )
    before = Window.partitionBy(*PAIR).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*PAIR)
    split = monthly.select(
        *PAIR, "month", F.sum("n").over(before).alias("n1"), F.sum("s").over(before).alias("s1"), F.sum("n").over(whole).alias("n"), F.sum("s").over(whole).alias("s"),
        (F.min("low").over(whole) < F.max("high").over(whole)).alias("varies"),
    ).where("n1 is not null and varies")
    n2, s1, s2 = F.col("n") - F.col("n1"), F.col("s1").cast("double"), (F.col("s") - F.col("s1")).cast("double")
    # squared errors fall by as much as the two sides' means explain
    scored = split.select(*PAIR, "month", (s1 / F.col("n1")).alias("mean_before"), (s2 / n2).alias("mean_after"), (s1 * s1 / F.col("n1") + s2 * s2 / n2).alias("explained"))
    best = scored.withColumn("best", F.max("explained").over(whole)).where(F.col("explained") >= F.col("best") - ERROR_TOLERANCE)
    return best.groupBy(*PAIR).agg(F.min("month").alias("turn_month"), F.min_by("mean_before", "month").alias("mean_before"), F.min_by("mean_after", "month").alias("mean_after"))


def hostile_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hostile days of a country another one answers within 30 days, and how fast.

    Both directions of a pair are read in order of days together, so an answer is
    looked up in a window instead of by joining days with days.
    """
    events = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "intensity"]).where("intensity < 0")
    named = F.col("source_country").rlike(r"(?U)\S") & F.col("target_country").rlike(r"(?U)\S") & (F.col("source_country") != F.col("target_country"))
    days = events.where(named).select(F.col("source_country").alias("source"), F.col("target_country").alias("target"), F.unix_date("event_date").alias("day")).distinct()
    first = F.col("source") < F.col("target")
    soon = Window.partitionBy(F.least(*PAIR), F.greatest(*PAIR)).orderBy("day").rangeBetween(1, ANSWER_DAYS)
    answer = F.when(first, F.min(F.when(~first, F.col("day"))).over(soon)).otherwise(F.min(F.when(first, F.col("day"))).over(soon))
    return days.select(*PAIR, (answer - F.col("day")).alias("delay")).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("hostile_days"), F.count("delay").alias("answered_days"), F.avg("delay").alias("mean_delay")
    )


def conflict_surge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a pair's conflict events exceed their mean of the twelve months before by over three deviations.

    Months without conflict add nothing to the two running sums that mean and
    deviation come from, so only months with conflict have a row.  The comparison
    is made on whole numbers: with c events now, and sum s and square sum q before,
    (12c - s)^2 > 9 (12q - s^2).
    """
    events = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "cameo_code"])
    number = lambda day: F.year(day) * 12 + F.month(day)
    start = current(spark, base_dir, ["event_id", "event_date"]).agg(number(F.min("event_date"))).scalar()
    monthly = events.where(event_root("cameo_code").isin(CONFLICT_ROOTS)).groupBy(
        clean_country("source_country").alias("source"), clean_country("target_country").alias("target"), month_start("event_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("event_count"))
    exact = F.col("event_count").cast("decimal(12,0)")
    year_before = Window.partitionBy(*PAIR).orderBy(number("month")).rangeBetween(-12, -1)
    none = F.lit(0).cast("decimal(12,0)")
    sums = monthly.select("*", F.coalesce(F.sum(exact).over(year_before), none).cast("decimal(14,0)").alias("s"), F.coalesce(F.sum(exact * exact).over(year_before), none).cast("decimal(28,0)").alias("q"))
    spread, above = 12 * F.col("q") - F.col("s") * F.col("s"), (12 * exact - F.col("s")).cast("decimal(16,0)")
    surge = (F.col("event_count") >= SURGE_EVENTS) & (above > 0) & (above * above > 9 * spread)
    return sums.where(surge & (number("month") >= start + 12)).select(
        *PAIR, "month", "event_count", (F.col("s").cast("double") / 12).alias("baseline_mean"), (F.sqrt(spread.cast("double")) / 12).alias("baseline_deviation")
    )


def dyad_year_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly event counts in four classes and the mean score, for every ordered pair of countries.

    All years and countries appear, so the panel has years x countries x countries rows.
    """
    events = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "cameo_code"])
    countries = read_table(spark, base_dir, "countries").select("country_id", "iso3", "name")
    ids = countries.groupBy("name").agg(F.min("country_id").alias("id"))
    side = lambda c: broadcast_if_small(ids.select(F.col("name").alias(f"{c}_country"), F.col("id").alias(f"{c}_id")))
    root = event_root("cameo_code")
    known = events.where(root.rlike("^[0-9]{2}$") & root.between("01", max(CLASSES.values())))
    scored = with_code_score(known.join(side("source"), "source_country").join(side("target"), "target_country"), load_lookup_tables(spark, base_dir))
    lows = ["00", *CLASSES.values()]
    counts = [F.count_if((root > low) & (root <= high)).alias(name) for low, (name, high) in zip(lows, CLASSES.items())]
    key = ["year", "source_id", "target_id"]
    found = scored.groupBy(F.year("event_date").alias("year"), "source_id", "target_id").agg(*counts, exact_mean("score").alias("mean_score"))
    # countries are a small list
    listed = countries.agg(F.collect_list(F.struct("country_id", "iso3"))).scalar()
    grid = events.select(F.year("event_date").alias("year")).distinct().select("year", F.inline(listed).alias("source_id", "source_iso3")).select("*", F.inline(listed).alias("target_id", "target_iso3"))
    return grid.join(found, key, "left").fillna(0, list(CLASSES)).select(*key, "source_iso3", "target_iso3", *CLASSES, "mean_score")


# DuckDB statements of the same answers, over views named like the tables.

COUNTS_AS_KNOWN_SQL = """
WITH y AS (SELECT DISTINCT year(ingested_at AT TIME ZONE 'UTC') AS known_year FROM coded_events),
v AS (SELECT y.known_year, e.* FROM y JOIN coded_events e ON year(e.ingested_at AT TIME ZONE 'UTC') <= y.known_year
      QUALIFY row_number() OVER (PARTITION BY y.known_year, e.event_id ORDER BY e.ingested_at DESC) = 1)
SELECT known_year, year(event_date) AS event_year, substr(cameo_code, 1, 2) AS root, count(*) AS event_count FROM v GROUP BY ALL"""

_CLEANED = """c AS (
    SELECT replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ') AS source,
           replace(CASE WHEN target_country IS NULL OR target_country = '' THEN 'Unknown' ELSE target_country END, ',', ' ') AS target,
           CAST(date_trunc('month', event_date) AS DATE) AS month, intensity AS x
    FROM cur WHERE intensity IS NOT NULL
)"""

DYAD_RELATION_TURNS_SQL = f"""WITH {CURRENT_CTE}, {_CLEANED},
m AS (SELECT * FROM (SELECT DISTINCT source, target, month FROM c) QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY month) > 1),
s AS (
    SELECT m.source, m.target, m.month, avg(x) FILTER (WHERE c.month < m.month) AS a, avg(x) FILTER (WHERE c.month >= m.month) AS b,
           var_pop(x) FILTER (WHERE c.month < m.month) * count(*) FILTER (WHERE c.month < m.month)
           + var_pop(x) FILTER (WHERE c.month >= m.month) * count(*) FILTER (WHERE c.month >= m.month) AS error, min(x) AS low, max(x) AS high
    FROM m JOIN c USING (source, target) GROUP BY ALL
), b AS (SELECT *, min(error) OVER (PARTITION BY source, target) AS least FROM s WHERE low < high)
SELECT source, target, min(month) AS turn_month, arg_min(a, month) AS mean_before, arg_min(b, month) AS mean_after
FROM b WHERE error <= least + 1e-6 GROUP BY ALL"""

HOSTILE_RESPONSE_TIMES_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT DISTINCT source_country AS source, target_country AS target, event_date AS day FROM cur
      WHERE intensity < 0 AND trim(source_country) <> '' AND trim(target_country) <> '' AND source_country <> target_country),
a AS (SELECT d.source, d.target, d.day, min(r.day) - d.day AS delay
      FROM d LEFT JOIN d r ON r.source = d.target AND r.target = d.source AND r.day BETWEEN d.day + 1 AND d.day + 30 GROUP BY d.source, d.target, d.day)
SELECT source, target, count(*) AS hostile_days, count(delay) AS answered_days, avg(delay) AS mean_delay FROM a GROUP BY ALL"""

DYAD_YEAR_PANEL_SQL = f"""WITH {CURRENT_CTE}, {LOOKUPS_CTE},
sc AS (SELECT code, TRY_CAST(value AS DOUBLE) AS score FROM lookups WHERE lookup = 'score'),
n AS (SELECT name, min(country_id) AS id FROM countries GROUP BY name),
e AS (
    SELECT year(event_date) AS year, s.id AS source_id, t.id AS target_id, substr(cameo_code, 1, 2) AS root, coalesce(x.score, r.score) AS score
    FROM cur JOIN n s ON s.name = source_country JOIN n t ON t.name = target_country
    LEFT JOIN sc x ON x.code = cameo_code LEFT JOIN sc r ON r.code = substr(cameo_code, 1, 2)
    WHERE regexp_full_match(substr(cameo_code, 1, 2), '0[1-9]|1[0-9]|20')
), y AS (SELECT DISTINCT year(event_date) AS year FROM cur)
SELECT y.year, a.country_id AS source_id, b.country_id AS target_id, a.iso3 AS source_iso3, b.iso3 AS target_iso3,
       count(*) FILTER (WHERE root <= '05') AS verbal_cooperation, count(*) FILTER (WHERE root BETWEEN '06' AND '08') AS material_cooperation,
       count(*) FILTER (WHERE root BETWEEN '09' AND '13') AS verbal_conflict, count(*) FILTER (WHERE root >= '14') AS material_conflict,
       avg(score) AS mean_score
FROM y CROSS JOIN countries a CROSS JOIN countries b LEFT JOIN e ON e.year = y.year AND e.source_id = a.country_id AND e.target_id = b.country_id
GROUP BY ALL"""

CONFLICT_SURGE_ALERTS_SQL = f"""
WITH {CURRENT_CTE}, c AS (
    SELECT replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ') AS source,
           replace(CASE WHEN target_country IS NULL OR target_country = '' THEN 'Unknown' ELSE target_country END, ',', ' ') AS target,
           year(event_date) * 12 + month(event_date) AS m, substr(cameo_code, 1, 2) AS root
    FROM cur),
n AS (SELECT source, target, m, count(*) AS n FROM c WHERE root IN ('14', '15', '16', '17', '18', '19', '20') GROUP BY ALL),
full_calendar AS (SELECT p.source, p.target, g.m, coalesce(n.n, 0) AS n
    FROM (SELECT DISTINCT source, target FROM n) p CROSS JOIN (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM c) g
    LEFT JOIN n ON n.source = p.source AND n.target = p.target AND n.m = g.m),
b AS (SELECT *, count(*) OVER w AS months, sum(n) OVER w AS s, sum(n * n) OVER w AS q FROM full_calendar
    WINDOW w AS (PARTITION BY source, target ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT source, target, make_date(CAST((m - 1) // 12 AS BIGINT), CAST((m - 1) % 12 + 1 AS BIGINT), 1) AS month, n AS event_count, s / 12 AS baseline_mean, sqrt(12 * q - s * s) / 12 AS baseline_deviation
FROM b WHERE months = 12 AND n >= 3 AND 12 * n > s AND (12 * n - s) * (12 * n - s) > 9 * (12 * q - s * s)"""
