"""Joins on validity periods and on coordinate ranges, without all-pairs work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow.operators.dimensions import broadcast_if_small


def asof_period_join(
    facts: DataFrame,
    periods: DataFrame,
    fact_key: str,
    fact_time: str,
    period_key: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Left-join each fact to the period row of its key that covers its time.

    A period covers ``valid_from <= t < valid_to``; a NULL ``valid_to`` is
    open-ended.  The join is an equi-join on the key with the range as a
    residual condition, so it runs as a hash join; a small period table is
    broadcast (size-checked), a large one is shuffled on the key and
    adaptive execution splits a skewed key.
    """
    p = broadcast_if_small(periods)
    t = F.col(fact_time)
    cond = (
        (facts[fact_key] == p[period_key])
        & (t >= p[valid_from])
        & (p[valid_to].isNull() | (t < p[valid_to]))
    )
    return facts.join(p, cond, "left")


def latest_period_join(
    facts: DataFrame, periods: DataFrame, fact_key: str, fact_time: str, period_key: str, values: list[str], valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Inner-join each fact to one period of its key: of those that cover its time, the latest to begin.

    Periods may overlap.  They are gathered per key, latest first, so a fact
    meets one row and none is counted twice.
    """
    gathered = periods.groupBy(F.col(period_key).alias("_key")).agg(F.sort_array(F.collect_list(F.struct(valid_from, valid_to, *values)), False).alias("_periods"))
    t = F.col(fact_time)
    covering = F.filter("_periods", lambda p: (t >= p[valid_from]) & (p[valid_to].isNull() | (t < p[valid_to])))
    joined = facts.join(broadcast_if_small(gathered), F.col(fact_key) == F.col("_key")).withColumn("_period", F.get(covering, 0))
    return joined.where(F.col("_period").isNotNull()).select(*facts.columns, *[F.col("_period")[v].alias(v) for v in values])


def within_box_join(
    points: DataFrame,
    centres: DataFrame,
    lat: str,
    lon: str,
    centre_lat: str,
    centre_lon: str,
    radius: float = 1.0,
) -> DataFrame:
    """Pairs of points and centres with |Δlat| <= radius and |Δlon| <= radius.

    Points fall into grid cells of size ``radius``; every centre is listed
    in the (at most 3 x 3) cells its box touches, so candidate pairs come
    from an equi-join on the cell and the exact test is a residual filter.
    No point is compared with a far-away centre.
    """
    def cell(c):
        return F.floor(c / radius).cast("long")

    def span(c):
        return F.sequence(cell(F.col(c) - radius), cell(F.col(c) + radius))

    boxes = centres.select("*", F.explode(span(centre_lat)).alias("_clat")).select(
        "*", F.explode(span(centre_lon)).alias("_clon")
    )
    pts = points.select("*", cell(F.col(lat)).alias("_clat"), cell(F.col(lon)).alias("_clon"))
    joined = pts.join(broadcast_if_small(boxes), ["_clat", "_clon"])
    keep = (F.abs(F.col(lat) - F.col(centre_lat)) <= radius) & (F.abs(F.col(lon) - F.col(centre_lon)) <= radius)
    return joined.where(keep).drop("_clat", "_clon")
