"""Iterative graph jobs over edge DataFrames (``src``, ``dst`` [, ``weight``]).

Every round is a join of the current state with the edges followed by a
grouped aggregation; state is checkpointed to the shared folder every few
rounds so plans and lineage stay short and a lost executor only repeats the
rounds since the last checkpoint.  Convergence checks read one number per
round on the driver; no node or edge list passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4
DAMPING = 0.85
TIE_EPSILON = 1e-12
# Largest node table broadcast to every task in iterative jobs.
BROADCAST_NODES = 1_000_000


def _cut(spark: SparkSession, df: DataFrame, round_no: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    if round_no % every == 0:
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    return df


def out_links(edges: DataFrame) -> DataFrame:
    """Distinct edges with the sender's out-degree."""
    e = edges.select("src", "dst").distinct()
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    return e.join(deg, "src")


def pagerank_rounds(spark: SparkSession, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Fixed rounds of rank = 0.15 + 0.85·Σ rank/outdeg; nodes receiving nothing drop out.

    Starts with rank 1 on every node that has an out-edge.
    """
    links = out_links(edges).persist()
    ranks = links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        contribs = links.join(ranks, links["src"] == ranks["node"]).select(
            F.col("dst").alias("node"), (F.col("rank") / F.col("outdeg")).alias("c")
        )
        ranks = contribs.groupBy("node").agg((F.lit(1 - DAMPING) + DAMPING * F.sum("c")).alias("rank"))
        ranks = _cut(spark, ranks, i)
    return ranks


def pagerank_converged(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, tol: float = 1e-6, max_rounds: int = 100
) -> DataFrame:
    """PageRank over all ``nodes`` (column ``node``), iterated until no rank moves more than ``tol``."""
    links = out_links(edges).persist()
    ensure_checkpoint_dir(spark)
    ranks = nodes.select("node").distinct().withColumn("rank", F.lit(1.0)).checkpoint(eager=True)
    # The rank table has one row per node; when that is small (checked once,
    # it never grows) it is broadcast so a round needs a single shuffle.
    small = ranks.limit(BROADCAST_NODES + 1).count() <= BROADCAST_NODES
    for i in range(1, max_rounds + 1):
        side = F.broadcast(ranks) if small else ranks
        contribs = links.join(side, links["src"] == side["node"]).groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("outdeg")).alias("c")
        )
        contribs = F.broadcast(contribs) if small else contribs
        new = ranks.select("node", F.col("rank").alias("old")).join(
            contribs, F.col("node") == F.col("dst"), "left"
        ).select("node", "old", (F.lit(1 - DAMPING) + DAMPING * F.coalesce("c", F.lit(0.0))).alias("rank"))
        new = new.checkpoint(eager=True)
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("node", "rank")
        if change is None or change <= tol:
            return ranks
    raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge, distinct."""
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``node, component``: the least node id (natural order) of each undirected component.

    Min-label propagation: every round each node takes the least label among
    itself and its neighbours, until no label changes.
    """
    und = undirected(edges).persist()
    ensure_checkpoint_dir(spark)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    for i in range(1, max_rounds + 1):
        offered = und.join(labels, und["src"] == labels["node"]).select(F.col("dst").alias("node"), F.col("label").alias("offer"))
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        new = labels.join(best, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("offer", F.col("label"))).alias("next")
        )
        new = new.checkpoint(eager=True)
        changed = new.where(F.col("next") != F.col("label")).limit(1).count()
        labels = new.select("node", F.col("next").alias("label"))
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``node, triangles`` over the undirected simple graph (nodes with edges only).

    Edges are oriented from lower to higher (degree, id); each triangle is
    then found exactly once as a wedge u→v, u→w closed by v→w, and every
    node's out-degree is at most sqrt(2m), which bounds the wedges.
    """
    und = undirected(edges)
    deg = und.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    ranked = und.join(deg.select(F.col("src"), F.col("d").alias("ds")), "src").join(
        deg.select(F.col("src").alias("dst"), F.col("d").alias("dd")), "dst"
    )
    lower = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = ranked.where(lower).select("src", "dst", F.struct("dd", "dst").alias("key"))
    a = oriented.select(F.col("src").alias("u"), F.col("dst").alias("v"), F.col("key").alias("kv"))
    b = oriented.select(F.col("src").alias("u"), F.col("dst").alias("w"), F.col("key").alias("kw"))
    wedges = a.join(b, "u").where(F.col("kv") < F.col("kw"))
    closing = oriented.select(F.col("src").alias("v"), F.col("dst").alias("w"))
    tri = wedges.join(closing, ["v", "w"]).select("u", "v", "w")
    per_node = tri.select(F.explode(F.array("u", "v", "w")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    nodes = und.select(F.col("src").alias("node")).distinct()
    return nodes.join(per_node, "node", "left").select("node", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def shortest_paths(spark: SparkSession, edges: DataFrame, source, max_rounds: int = 10_000) -> DataFrame:
    """``node, distance, hops`` from ``source`` over weighted directed edges.

    Bellman-Ford relaxation rounds until nothing improves.  Among paths of
    equal distance (within 1e-12) the one with fewer edges wins.  Nodes
    never reached get distance +Infinity and NULL hops.
    """
    e = edges.select("src", "dst", "weight").persist()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    ensure_checkpoint_dir(spark)
    best = nodes.where(F.col("node") == F.lit(source)).select("node", F.lit(0.0).alias("distance"), F.lit(0).alias("hops"))
    for i in range(1, max_rounds + 1):
        cand = best.join(e, best["node"] == e["src"]).select(
            F.col("dst").alias("node"), (F.col("distance") + F.col("weight")).alias("distance"), (F.col("hops") + 1).alias("hops")
        )
        allc = best.unionByName(cand)
        mins = allc.groupBy("node").agg(F.min("distance").alias("m"))
        chosen = allc.join(mins, "node").where(F.col("distance") <= F.col("m") + TIE_EPSILON).groupBy("node").agg(
            F.min("distance").alias("distance"), F.min("hops").alias("hops")
        )
        chosen = chosen.checkpoint(eager=True)
        improved = (
            chosen.alias("n").join(best.alias("o"), "node", "left")
            .where(
                F.col("o.distance").isNull()
                | (F.col("n.distance") < F.col("o.distance") - TIE_EPSILON)
                | (F.col("n.hops") < F.col("o.hops"))
            )
            .limit(1)
            .count()
        )
        best = chosen
        if improved == 0:
            return nodes.join(best, "node", "left").select(
                "node", F.coalesce("distance", F.lit(float("inf"))).alias("distance"), F.col("hops").cast("int").alias("hops")
            )
    raise RuntimeError(f"shortest paths did not settle within {max_rounds} rounds")


def reachable_pairs(spark: SparkSession, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``src, dst, min_hops`` for every ordered pair joined by a directed path (src != dst).

    Breadth-first from all sources at once: the frontier of pairs first
    reached at hop h is extended by one edge and stripped of known pairs.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().persist()
    known = e.select("src", "dst", F.lit(1).alias("min_hops"))
    ensure_checkpoint_dir(spark)
    known = known.checkpoint(eager=True)
    frontier = known
    for h in range(2, max_rounds + 2):
        step = frontier.select(F.col("src"), F.col("dst").alias("mid")).join(
            e.select(F.col("src").alias("mid"), F.col("dst")), "mid"
        ).select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
        new = step.join(known, ["src", "dst"], "left_anti").select("src", "dst", F.lit(h).alias("min_hops"))
        new = new.checkpoint(eager=True)
        if new.limit(1).count() == 0:
            return known
        known = known.unionByName(new)
        known = _cut(spark, known, h, 3)
        frontier = new
    raise RuntimeError(f"reachability did not settle within {max_rounds} rounds")
