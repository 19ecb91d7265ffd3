"""Chains of points that lie close together in space and time.

Points are first gathered into cubes of space and periods of days so small that
all points within are close to each other.  Boxes around the points of two such
clusters mostly tell whether they are linked; single points are compared only for
clusters that this leaves open and that no other chain connects.  Work thus grows
with the area and time covered, not with the square of the points in a busy place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadflow.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def linked_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected with, for every node of an edge (bigint ``a``, ``b``).

    All neighbours of a node are linked to the least of them in each round, so long
    chains become stars in a few rounds, whatever their length.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    seen = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = state
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        upward = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = upward.groupBy("a").agg(F.min("b").alias("root"))
        downward = upward.join(lowest, "a").select("b", "root").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = downward.unionByName(lowest.select("a", F.col("root").alias("b"))).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _square_sum(parts: list[Column]) -> Column:
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def close_chains(points: DataFrame, km: float, days: int) -> DataFrame:
    """``id`` and ``chain``, the least id of all points connected by steps of at most ``km`` and ``days``.

    ``points`` has id (bigint, one row each), day (date), latitude and longitude in degrees.
    Distances are those on a sphere; the 180th meridian and the poles are no borders.
    """
    ensure_checkpoint_dir(points.sparkSession)
    # great-circle distances compare like straight lines through the sphere, which need no special places
    reach = 2 * EARTH_KM * math.sin(km / EARTH_KM / 2)
    side = reach / math.sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = points.select("id", F.unix_date("day").alias("day"), (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_KM * F.sin(lat)).alias("z"))
    cube = [F.floor(F.col(c) / side).alias(f"c{c}") for c in AXES]
    spots = placed.select("*", *cube, F.floor(F.col("day") / (days + 1)).alias("period")).checkpoint()
    key = ["cx", "cy", "cz", "period"]
    ends = [f(c).alias(f"{name}_{c}") for c in (*AXES, "day") for f, name in ((F.min, "low"), (F.max, "high"))]
    clusters = spots.groupBy(*key).agg(F.min("id").alias("node"), *ends).checkpoint()

    # linked clusters are at most two cubes apart, so in neighbouring blocks of two by two by two
    blocks = [F.floor(F.col(f"c{c}") / 2).alias(f"b{c}") for c in AXES]
    near = F.sequence(F.lit(-1), F.lit(1))
    left = clusters.select(*[F.col(c).alias(f"l_{c}") for c in clusters.columns if c not in key], F.col("period").alias("l_period"), *blocks)
    for c in AXES:
        left = left.withColumn("step", F.explode(near)).withColumn(f"b{c}", F.col(f"b{c}") + F.col("step"))
    left = left.withColumn("period", F.explode(F.array("l_period", F.col("l_period") + 1)))
    pairs = left.drop("step").join(clusters.select("*", *blocks), [*(f"b{c}" for c in AXES), "period"]).where("period > l_period or node > l_node")
    gap = lambda c: F.greatest(F.lit(0), F.col(f"low_{c}") - F.col(f"l_high_{c}"), F.col(f"l_low_{c}") - F.col(f"high_{c}"))
    span = lambda c: F.greatest(F.col(f"high_{c}") - F.col(f"l_low_{c}"), F.col(f"l_high_{c}") - F.col(f"low_{c}"))
    possible = (_square_sum([gap(c) for c in AXES]) <= reach * reach) & (gap("day") <= days)
    certain = (_square_sum([span(c) for c in AXES]) <= reach * reach) & (span("day") <= days)
    found = pairs.where(possible).select(F.col("l_node").alias("a"), F.col("node").alias("b"), certain.alias("certain")).checkpoint()

    links = found.where("certain").select("a", "b")
    groups = linked_groups(links).checkpoint()
    root = lambda c: groups.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    still_open = found.where("not certain").join(root("a"), "a", "left").join(root("b"), "b", "left").where("coalesce(root_a, a) != coalesce(root_b, b)").select("a", "b")
    members = spots.join(clusters.select(*key, "node"), key).select("node", "day", *AXES)
    side_of = lambda c: members.select(F.col("node").alias(c), *[F.col(v).alias(f"{v}_{c}") for v in (*AXES, "day")])
    close = (_square_sum([F.col(f"{c}_a") - F.col(f"{c}_b") for c in AXES]) <= reach * reach) & (F.abs(F.col("day_a") - F.col("day_b")) <= days)
    more = still_open.join(side_of("a"), "a").join(side_of("b"), "b").where(close).select("a", "b").distinct().checkpoint()
    if not more.isEmpty():
        groups = linked_groups(links.unionByName(more))
    chains = clusters.join(groups, "node", "left").select(*key, F.coalesce("root", "node").alias("chain"))
    return spots.join(chains, key).select("id", "chain")
