"""Country graphs built from events: ranking, components, triangles, paths, reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.functions.columns import clean_country
from dyadflow.operators import graph
from dyadflow.plans.archive import archive, dyad_events

HOPS_ORIGIN = "Varland"


def all_row_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned (source, target) of every delivered row."""
    ev = archive(spark, base_dir)
    return ev.select(clean_country("source_country").alias("src"), clean_country("target_country").alias("dst"))


def dyad_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rounds of PageRank over distinct directed country pairs."""
    ranks = graph.pagerank_rounds(spark, all_row_pairs(spark, base_dir).distinct(), 10)
    return ranks.select(F.col("node").alias("country"), "rank")


def dyad_pagerank_converged(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank over all countries, iterated to a 1e-6 fixed point."""
    pairs = all_row_pairs(spark, base_dir).distinct()
    nodes = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
    return graph.pagerank_converged(spark, pairs, nodes).select(F.col("node").alias("country"), "rank")


def country_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of countries linked by any event, with their least member and size."""
    pairs = all_row_pairs(spark, base_dir).distinct()
    nodes = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
    comp = graph.connected_components(spark, pairs, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("country"), "component", "size")


def country_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles of mutually linked countries each country belongs to."""
    pairs = all_row_pairs(spark, base_dir).distinct()
    nodes = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node"))).distinct()
    tri = graph.triangle_counts(pairs)
    return nodes.join(tri, "node", "left").select(
        F.col("node").alias("country"), F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def country_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted shortest distance from Varland; busier links (more events) are shorter."""
    ev = dyad_events(spark, base_dir).where(F.col("source") != F.col("target"))
    edges = ev.groupBy(F.col("source").alias("src"), F.col("target").alias("dst")).agg(
        (F.lit(1.0) / F.count(F.lit(1))).alias("weight")
    )
    return graph.shortest_paths(spark, edges, HOPS_ORIGIN).select(F.col("node").alias("country"), "distance", "hops")


def country_reachability(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ordered country pairs joined by a directed chain of events, with the fewest hops."""
    pairs = all_row_pairs(spark, base_dir).distinct()
    return graph.reachable_pairs(spark, pairs).select(F.col("src").alias("source"), F.col("dst").alias("target"), "min_hops")


# DuckDB statements of the same answers, over views named like the tables.

PAIRS_CTE = """
pairs AS (
    SELECT DISTINCT
        replace(CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END, ',', ' ') AS src,
        replace(CASE WHEN target_country IS NULL OR target_country = '' THEN 'Unknown' ELSE target_country END, ',', ' ') AS dst
    FROM coded_events
)"""

COUNTRY_TRIANGLES_SQL = f"""WITH {PAIRS_CTE},
u AS (SELECT src, dst FROM pairs WHERE src <> dst UNION SELECT dst, src FROM pairs WHERE src <> dst),
n AS (SELECT src AS node FROM pairs UNION SELECT dst FROM pairs),
t AS (SELECT a.src AS x FROM u a JOIN u b ON a.dst = b.src JOIN u c ON b.dst = c.src AND c.dst = a.src
      WHERE a.dst < b.dst)
SELECT n.node AS country, count(t.x) AS triangles FROM n LEFT JOIN t ON t.x = n.node GROUP BY n.node"""

COUNTRY_REACHABILITY_SQL = f"""WITH RECURSIVE {PAIRS_CTE.strip()},
e AS (SELECT src, dst FROM pairs WHERE src <> dst),
r(src, dst, h) AS (
    SELECT src, dst, 1 FROM e
    UNION
    SELECT r.src, e.dst, r.h + 1 FROM r JOIN e ON r.dst = e.src
    WHERE r.h < (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e))
)
SELECT src AS source, dst AS target, CAST(min(h) AS INT) AS min_hops FROM r WHERE src <> dst GROUP BY ALL"""
