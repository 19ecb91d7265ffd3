"""Evaluations: binary and multiclass classification quality, ranking quality."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import KNOWN_ROOTS, event_root
from dyadflow.operators.lookups import scores
from dyadflow.operators.multilabel import multilabel_scores
from dyadflow.operators.temporal import latest_period_join
from dyadflow.plans.archive import CURRENT_CTE, DYADS_CTE, current, dyad_events
from dyadflow.plans.feed import LOOKUPS_CTE, load_lookup_tables
from dyadflow.plans.quality import SCORED_CTE, scored_intensity
from dyadflow.sources.tables import read_table

PAST_YEARS = (1995, 2002)
FUTURE_YEAR = 2004
TOP_PARTNERS = 10


def conflict_score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well -intensity ranks events whose code scores as conflict (score < 0).

    Both areas use every distinct value as a threshold (no binning):
    ROC area counts ties as one half; PR area is the trapezoid sum starting
    at recall 0 with the first point's precision.
    """
    pairs = scored_intensity(spark, base_dir).select(
        (-F.col("intensity")).alias("raw"), F.when(F.col("score") < 0, 1.0).otherwise(0.0).alias("label")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0)
    roc = evaluator.evaluate(pairs, {evaluator.metricName: "areaUnderROC"})
    pr = evaluator.evaluate(pairs, {evaluator.metricName: "areaUnderPR"})
    counts = pairs.agg(
        F.count_if(F.col("label") == 1.0).cast("long").alias("positives"),
        F.count_if(F.col("label") == 0.0).cast("long").alias("negatives"),
    )
    return counts.select("positives", "negatives", F.lit(roc).alias("auc_roc"), F.lit(pr).alias("auc_pr"))


# Scores are decimal numbers: binary ones would break ties by rounding.
EXACT = "decimal(18, 6)"


def predicted_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with their actual root and the root whose score is nearest the intensity."""
    root_scores = (
        scores(load_lookup_tables(spark, base_dir))
        .where(F.col("code").isin(KNOWN_ROOTS) & F.col("score").isNotNull())
        .agg(F.collect_list(F.struct(F.col("code").alias("root"), F.col("score").alias("score"))).alias("rs"))
        .scalar()
    )
    ev = current(spark, base_dir, ["event_id", "cameo_code", "intensity"])
    ev = ev.select("event_id", event_root("cameo_code").alias("actual"), "intensity").where(
        F.col("intensity").isNotNull() & F.col("actual").isin(KNOWN_ROOTS)
    )
    # The twenty root scores travel as one small array; the nearest one is
    # the least (distance, root) pair, so ties go to the smaller root.
    ev = ev.withColumn("root_scores", root_scores)
    nearest = F.array_min(
        F.transform("root_scores", lambda r: F.struct(F.abs(r["score"].cast(EXACT) - F.col("intensity").cast(EXACT)).alias("d"), r["root"].alias("root")))
    )
    return ev.withColumn("predicted", nearest["root"]).drop("root_scores")


def coder_consistency_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-root precision, recall and F1 of the nearest-score root, plus accuracy."""
    pred = predicted_roots(spark, base_dir)
    conf = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    by_actual = conf.groupBy(F.col("actual").alias("root")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp")
    )
    by_pred = conf.groupBy(F.col("predicted").alias("root")).agg(F.sum("n").alias("predicted_n"))
    per = by_actual.join(by_pred, "root", "full").select(
        "root",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted_n", F.lit(0)).alias("predicted_n"),
    )
    p = F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n"))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    per = per.select("root", "support", p.alias("precision"), r.alias("recall"), "tp")
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per_root = per.select("root", "support", "precision", "recall", f1.alias("f1"))
    overall = per.agg(F.sum("support").alias("support"), F.sum("tp").alias("tp")).select(
        F.lit("ALL").alias("root"),
        F.col("support").cast("long").alias("support"),
        *[(F.col("tp") / F.col("support")).alias(c) for c in ("precision", "recall", "f1")],
    )
    return per_root.unionByName(overall)


def _top_targets(pairs: DataFrame, name: str) -> DataFrame:
    counts = pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("source").orderBy(F.col("n").desc(), F.col("target"))
    ranked = counts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= TOP_PARTNERS)
    return ranked.groupBy("source").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "target"))), lambda x: x["target"]).alias(name)
    )


def partner_ranking_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do a country's top partners of 1995-2002 predict its top partners of 2004?

    Precision at 5, mean average precision and NDCG at 10 with binary
    relevance, averaged over sources active in 2004.
    """
    ev = dyad_events(spark, base_dir).where(
        (F.col("source") != F.col("target")) & (F.col("source") != "Unknown") & (F.col("target") != "Unknown")
    )
    year = F.year("month")
    past = _top_targets(ev.where(year.between(*PAST_YEARS)), "predicted")
    truth = _top_targets(ev.where(year == FUTURE_YEAR), "truth")
    q = truth.join(past, "source", "left").select(
        "truth", F.coalesce("predicted", F.array().cast("array<string>")).alias("predicted")
    )
    pred, tru = F.col("predicted"), F.col("truth")
    p5 = F.size(F.array_intersect(F.slice(pred, 1, 5), tru)) / 5.0
    ap_terms = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(pred), F.lit(1))),
        lambda i: F.when((i <= F.size(pred)) & F.array_contains(tru, F.element_at(pred, i)), F.size(F.array_intersect(F.slice(pred, F.lit(1), i), tru)) / i).otherwise(0.0),
    )
    ap = F.when(F.size(tru) > 0, F.aggregate(ap_terms, F.lit(0.0), lambda a, b: a + b) / F.size(tru)).otherwise(0.0)
    positions = F.sequence(F.lit(1), F.lit(TOP_PARTNERS))
    dcg = F.aggregate(
        F.transform(positions, lambda i: F.when((i <= F.size(pred)) & F.array_contains(tru, F.element_at(pred, i)), (1.0 / F.log2(i + 1))).otherwise(0.0)),
        F.lit(0.0),
        lambda a, b: a + b,
    )
    idcg = F.aggregate(
        F.transform(positions, lambda i: F.when(i <= F.size(tru), (1.0 / F.log2(i + 1))).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b
    )
    ndcg = F.when(idcg > 0, dcg / idcg).otherwise(0.0)
    return q.select(p5.alias("p5"), ap.alias("ap"), ndcg.alias("ndcg")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("p5").alias("precision_at_5"),
        F.avg("ap").alias("map"),
        F.avg("ndcg").alias("ndcg_at_10"),
    )


def actor_sector_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the sectors of the actor dictionary match those coded on events."""
    events = current(spark, base_dir, ["event_id", "event_date", "source_actor_id", "source_sectors"])
    actors = read_table(spark, base_dir, "actors")
    rows = latest_period_join(events, actors, "source_actor_id", "event_date", "actor_id", ["sectors"])
    return multilabel_scores(rows, "sectors", "source_sectors", "sector")


# DuckDB statements of the same answers, over views named like the tables.

CONFLICT_SCORE_AUC_SQL = f"""WITH {SCORED_CTE},
p AS (SELECT -intensity AS r, CASE WHEN score < 0 THEN 1 ELSE 0 END AS y FROM pairs),
t AS (SELECT sum(y) AS pos, sum(1 - y) AS neg FROM p),
g AS (SELECT r, sum(y) AS pos, sum(1 - y) AS neg FROM p GROUP BY r),
c AS (SELECT r, pos, neg, sum(pos) OVER (ORDER BY r DESC) AS tp, sum(neg) OVER (ORDER BY r DESC) AS fp FROM g),
roc AS (SELECT sum(c.pos * (t.neg - c.fp + 0.5 * c.neg)) / (t.pos * t.neg) AS auc FROM c, t GROUP BY t.pos, t.neg),
pr AS (SELECT r, c.tp / t.pos AS rec, c.tp / (c.tp + c.fp) AS prec FROM c, t),
pr2 AS (SELECT rec, prec, lag(rec, 1, 0.0) OVER (ORDER BY r DESC) AS prev_rec,
               lag(prec, 1, NULL) OVER (ORDER BY r DESC) AS prev_prec FROM pr)
SELECT CAST(t.pos AS BIGINT) AS positives, CAST(t.neg AS BIGINT) AS negatives, roc.auc AS auc_roc,
       (SELECT sum((rec - prev_rec) * (prec + coalesce(prev_prec, prec)) / 2) FROM pr2) AS auc_pr
FROM t, roc"""

COMPUTED_ROOTS = ", ".join(f"'{r}'" for r in KNOWN_ROOTS)

CODER_CONSISTENCY_EVAL_SQL = f"""WITH {CURRENT_CTE}, {LOOKUPS_CTE},
rs AS (SELECT code AS root, TRY_CAST(value AS DOUBLE) AS score FROM lookups
       WHERE lookup = 'score' AND code IN ({COMPUTED_ROOTS}) AND TRY_CAST(value AS DOUBLE) IS NOT NULL),
ev AS (SELECT event_id, substr(cameo_code, 1, 2) AS actual, intensity FROM cur
       WHERE intensity IS NOT NULL AND substr(cameo_code, 1, 2) IN ({COMPUTED_ROOTS})),
pr AS (SELECT ev.event_id, ev.actual, min({{'d': abs(CAST(rs.score AS DECIMAL(18, 6)) - CAST(ev.intensity AS DECIMAL(18, 6))), 'root': rs.root}}).root AS predicted
       FROM ev, rs GROUP BY ev.event_id, ev.actual),
roots AS (SELECT actual AS root FROM pr UNION SELECT predicted FROM pr),
per AS (
    SELECT roots.root,
           (SELECT count(*) FROM pr WHERE actual = roots.root) AS support,
           (SELECT count(*) FROM pr WHERE predicted = roots.root) AS pn,
           (SELECT count(*) FROM pr WHERE actual = roots.root AND predicted = roots.root) AS tp
    FROM roots
), m AS (
    SELECT root, support, CASE WHEN pn > 0 THEN tp / pn END AS precision, CASE WHEN support > 0 THEN tp / support END AS recall
    FROM per
)
SELECT root, support, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
UNION ALL
SELECT 'ALL', count(*), avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END),
       avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END), avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END)
FROM pr"""

PARTNER_RANKING_EVAL_SQL = f"""WITH {DYADS_CTE},
pr AS (SELECT source, target, year(month) AS y FROM dy
       WHERE source <> target AND source <> 'Unknown' AND target <> 'Unknown'),
past AS (SELECT source, list(target ORDER BY n DESC, target)[1:{TOP_PARTNERS}] AS p FROM
         (SELECT source, target, count(*) AS n FROM pr WHERE y BETWEEN {PAST_YEARS[0]} AND {PAST_YEARS[1]} GROUP BY ALL)
         GROUP BY source),
fut AS (SELECT source, list(target ORDER BY n DESC, target)[1:{TOP_PARTNERS}] AS t FROM
        (SELECT source, target, count(*) AS n FROM pr WHERE y = {FUTURE_YEAR} GROUP BY ALL) GROUP BY source),
q AS (SELECT fut.t, coalesce(past.p, []::VARCHAR[]) AS p FROM fut LEFT JOIN past ON past.source = fut.source),
s AS (
    SELECT len(list_intersect(p[1:5], t)) / 5.0 AS p5,
           CASE WHEN len(t) = 0 THEN 0.0 ELSE coalesce(list_sum(list_transform(range(1, len(p) + 1),
                lambda i: CASE WHEN list_contains(t, p[i]) THEN len(list_intersect(p[1:i], t)) / i ELSE 0.0 END)), 0.0) / len(t) END AS ap,
           coalesce(list_sum(list_transform(range(1, {TOP_PARTNERS} + 1),
                lambda i: CASE WHEN i <= len(p) AND list_contains(t, p[i]) THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0) AS dcg,
           coalesce(list_sum(list_transform(range(1, {TOP_PARTNERS} + 1),
                lambda i: CASE WHEN i <= len(t) THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0) AS idcg
    FROM q
)
SELECT count(*) AS queries, avg(p5) AS precision_at_5, avg(ap) AS map,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0.0 END) AS ndcg_at_10 FROM s"""

ACTOR_SECTOR_EVAL_SQL = f"""WITH {CURRENT_CTE},
s AS (
    SELECT c.event_id, list_distinct(a.sectors) AS p, list_distinct(c.source_sectors) AS t
    FROM cur c JOIN actors a ON a.actor_id = c.source_actor_id AND a.valid_from <= c.event_date AND (a.valid_to IS NULL OR c.event_date < a.valid_to)
    QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY a.valid_from DESC) = 1
), x AS (
    SELECT s, list_contains(p, s) AS p, list_contains(t, s) AS t FROM (SELECT p, t, unnest(list_distinct(list_concat(p, t))) AS s FROM s)
), k AS (SELECT s, count(*) FILTER (WHERE p AND t) AS tp, count(*) FILTER (WHERE p AND NOT t) AS fp, count(*) FILTER (WHERE t AND NOT p) AS fn FROM x GROUP BY s),
n AS (SELECT count(*) AS n, avg(CASE WHEN list_sort(p) = list_sort(t) THEN 1.0 ELSE 0 END) AS equal FROM s),
w AS (
    SELECT 'sector' AS scope, s AS sector, tp, fp, fn, NULL AS hamming_loss, NULL AS subset_accuracy FROM k
    UNION ALL
    SELECT 'all', '', sum(tp), sum(fp), sum(fn), sum(fp + fn) / (max(n.n) * count(*) FILTER (WHERE tp + fn > 0)), max(n.equal) FROM k, n
)
SELECT scope, sector, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       hamming_loss, subset_accuracy FROM w"""
