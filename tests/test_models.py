"""Model jobs against held-out quality bars, brute-force counts and their laws."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dyadflow.plans import models, streams
from dyadflow.plans.archive import CURRENT_CTE
from dyadflow.streaming import jobs
from tests.compare import duck


def _auc(df):
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    return ev.evaluate(df.withColumn("label", F.col("label").cast("double")))


def test_root_text_classifier_accuracy(spark, small_dir):
    rows = models.root_text_classifier(spark, small_dir).collect()
    assert rows and all(r["event_id"] % 5 == 0 for r in rows)
    assert all(0.0 <= r["probability"] <= 1.0 and r["predicted"] in {f"{i:02d}" for i in range(1, 21)} for r in rows)
    assert sum(r["actual"] == r["predicted"] for r in rows) / len(rows) >= 0.5


def test_conflict_classifiers_auc(spark, small_dir):
    assert _auc(models.conflict_text_logistic(spark, small_dir)) >= 0.75
    assert _auc(models.conflict_tree_model(spark, small_dir)) >= 0.9


def test_training_partitions_hold_a_set_number_of_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "TRAINING_EVENTS_PER_TASK", 50)
    events = spark.range(3000).selectExpr("id as event_id", "'190' as cameo_code", "-1D as intensity", "'A' as source_country", "array('x') as source_sectors", "array('y') as target_sectors", "timestamp'2020-01-01' as ingested_at")
    events.write.parquet(str(tmp_path / "coded_events.parquet"))
    spark.createDataFrame([("A", "North")], "name string, region string").write.parquet(str(tmp_path / "countries.parquet"))
    held = models._conflict_features(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 3000
    assert max(r["count"] for r in held) <= 100


def test_intensity_regression_rmse(spark, small_dir):
    rows = models.intensity_regression(spark, small_dir).collect()
    rmse = math.sqrt(sum((r["intensity"] - r["prediction"]) ** 2 for r in rows) / len(rows))
    train_mean = duck(small_dir).execute(
        f"WITH {CURRENT_CTE} SELECT avg(intensity) FROM cur WHERE intensity IS NOT NULL AND event_id % 5 <> 0"
    ).fetchone()[0]
    baseline = math.sqrt(sum((r["intensity"] - train_mean) ** 2 for r in rows) / len(rows))
    assert rmse <= 1.0 and rmse < baseline


def test_isotonic_laws(spark, small_dir):
    rows = sorted(models.intensity_isotonic(spark, small_dir).collect(), key=lambda r: r["score"])
    fitted = [r["fitted"] for r in rows]
    assert all(a <= b + 1e-9 for a, b in zip(fitted, fitted[1:]))
    from dyadflow.plans.quality import scored_intensity

    by_score = defaultdict(list)
    for r in scored_intensity(spark, small_dir).select("score", "intensity").collect():
        by_score[r["score"]].append(r["intensity"])
    # On each run of equal fitted values the fit is the mean of its pairs.
    for _, run in itertools.groupby(rows, key=lambda r: round(r["fitted"], 9)):
        run = list(run)
        xs = [x for r in run for x in by_score[r["score"]]]
        assert math.isclose(sum(xs) / len(xs), run[0]["fitted"], rel_tol=1e-9, abs_tol=1e-9)


def _baskets(base):
    rows = duck(base).execute(
        f"""WITH {CURRENT_CTE} SELECT list_distinct(list_concat(coalesce(source_sectors, []::VARCHAR[]),
            coalesce(target_sectors, []::VARCHAR[]))) FROM cur"""
    ).fetchall()
    return [frozenset(r[0]) for r in rows]


def test_itemsets_and_rules_brute_force(spark, small_dir):
    baskets = _baskets(small_dir)
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        for size in range(1, len(b) + 1):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] += 1
    want = {k: v for k, v in counts.items() if v >= 0.02 * n}
    got = {tuple(r["items"]): r["freq"] for r in models.sector_itemsets(spark, small_dir).collect()}
    assert got == want
    rules = set()
    for items, f in want.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(x for x in items if x != c)
            conf = f / want[ante]
            if conf >= 0.3:
                rules.add((ante, c, round(conf, 9), round(conf / (want[(c,)] / n), 9)))
    got_rules = {
        (tuple(r["antecedent"]), r["consequent"][0], round(r["confidence"], 9), round(r["lift"], 9))
        for r in models.sector_rules(spark, small_dir).collect()
    }
    assert got_rules == rules


def test_sequences_single_roots_match_counts(spark, small_dir):
    got = {tuple(map(tuple, r["pattern"])): r["freq"] for r in models.dyad_root_sequences(spark, small_dir).collect()}
    con = duck(small_dir)
    from dyadflow.plans.archive import DYADS_CTE

    n_dyads, = con.execute(f"WITH {DYADS_CTE} SELECT count(*) FROM (SELECT DISTINCT source, target FROM dy)").fetchone()
    singles = dict(
        con.execute(
            f"""WITH {DYADS_CTE}, r AS (SELECT dy.source, dy.target, substr(c.cameo_code, 1, 2) AS root FROM dy
                JOIN cur c ON c.event_id = dy.event_id)
                SELECT root, count(DISTINCT (source, target)) FROM r GROUP BY root"""
        ).fetchall()
    )
    want = {((root,),): f for root, f in singles.items() if f >= 0.1 * n_dyads}
    assert {k: v for k, v in got.items() if len(k) == 1 and len(k[0]) == 1} == want
    assert all(sum(len(s) for s in k) <= 3 and v >= 0.1 * n_dyads for k, v in got.items())


def test_unfixed_models_have_sane_shapes(spark, small_dir):
    mix = models.event_location_mixture(spark, small_dir).collect()
    assert all(abs(sum(r["membership"]) - 1) < 1e-6 and 0 <= r["component"] < 6 for r in mix)
    recs = models.country_code_recommend(spark, small_dir).collect()
    assert recs and all(1 <= r["rank"] <= 10 for r in recs)
    pic = models.country_power_clusters(spark, small_dir).collect()
    assert pic and all(0 <= r["cluster"] < 4 for r in pic)
    surv = models.dyad_conflict_survival(spark, small_dir).collect()
    assert surv and all(r["months"] >= 1 and r["predicted_median"] > 0 for r in surv)
    glm = models.event_count_glm(spark, small_dir).collect()
    assert glm[0]["term"] == "intercept" and all(math.isfinite(r["coefficient"]) for r in glm)
    tune = models.model_tuning(spark, small_dir).collect()
    assert sum(r["best"] for r in tune) == 1


def test_streaming_kmeans_over_several_batches(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-kmeans-")
    ev = spark.read.parquet(os.path.join(small_dir, "coded_events.parquet"))
    landing = os.path.join(scratch, "landing")
    ev.repartition(3).write.parquet(landing)
    stream = spark.readStream.schema(ev.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    centres = jobs.run_location_kmeans(spark, stream, os.path.join(scratch, "out"), k=6)
    rows = centres.collect()
    assert len(rows) == 6 and all(-90 <= r["lat"] <= 90 and -180 <= r["lon"] <= 180 for r in rows)
    batches = spark.read.parquet(os.path.join(scratch, "out", "centres")).select("batch_id").distinct().count()
    assert batches == 3


def test_streaming_code_regression_matches_means(spark, small_dir):
    from tests.compare import assert_same

    assert_same(streams.stream_intensity_regression(spark, small_dir), duck(small_dir), streams.STREAM_INTENSITY_REGRESSION_SQL)


def test_model_comparison_quality(spark, small_dir):
    rows = models.conflict_model_comparison(spark, small_dir).collect()
    assert {r["model"] for r in rows} == {"linear_svm", "random_forest", "feed_forward_network", "one_vs_rest_logistic"}
    assert all(r["auc_roc"] >= 0.9 and 0.0 <= r["accuracy"] <= 1.0 for r in rows)


def test_spells_run_from_conflict_to_conflict(spark):
    # monthly rows made up for the test: conflicts in months 1, 3 and 15 of pair A-B, one of C-D at the very end
    month = lambda i: dt.date(2000 + (i - 1) // 12, (i - 1) % 12 + 1, 1)
    rows = [("A", "B", month(1), 2, 1), ("A", "B", month(2), 5, 0), ("A", "B", month(3), 1, 1), ("A", "B", month(15), 4, 1), ("A", "B", month(16), 9, 0), ("C", "D", month(20), 1, 1)]
    monthly = spark.createDataFrame(rows, "source string, target string, month date, n bigint, c int")
    got = {r["since"]: (r["months"], r["observed"], round(math.expm1(r["activity"]))) for r in models.conflict_spells(monthly, F.lit(month(20))).collect()}
    assert got == {month(1): (2.0, True, 2), month(3): (12.0, True, 8), month(15): (5.0, False, 4)}
