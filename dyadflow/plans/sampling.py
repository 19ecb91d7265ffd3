"""Approximate quantiles, random samples and splits, categorical encodings,
and chi-square feature selection over the current events."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import event_root
from dyadflow.functions.distributions import chi2_pvalue
from dyadflow.functions.sampling import uniform_draw
from dyadflow.operators.events import latest_versions
from dyadflow.operators.samples import sample_rows
from dyadflow.plans.archive import CURRENT_CTE, archive, current

QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
CONFLICT_FRACTION = 0.1
CONFLICT_ROOTS = [str(r) for r in range(14, 21)]
Z_95 = 1.959963984540054
DEFAULT_SEED = 20240
# Events that coders check by hand at a time.
REVIEW_SIZE = 500


def intensity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate intensity quantiles per root (rank error well under 1% of n)."""
    ev = current(spark, base_dir, ["event_id", "cameo_code", "intensity"]).where(F.col("intensity").isNotNull())
    q = ev.groupBy(event_root("cameo_code").alias("root")).agg(
        F.percentile_approx("intensity", QUANTILE_PROBS, QUANTILE_ACCURACY).alias("v")
    )
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    return q.select("root", F.explode(F.arrays_zip(probs.alias("p"), F.col("v").alias("value"))).alias("z")).select(
        "root", F.col("z.p").alias("p"), F.col("z.value").alias("value")
    )


def intensity_quantile_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket 0-3 by approximate quartiles of intensity; equal values share a bucket."""
    ev = current(spark, base_dir, ["event_id", "intensity"]).where(F.col("intensity").isNotNull())
    splits = ev.agg(F.percentile_approx("intensity", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)).scalar()
    ev = ev.withColumn("s", splits)
    x = F.col("intensity")
    bucket = (
        F.when(x < F.col("s")[0], 0).when(x < F.col("s")[1], 1).when(x < F.col("s")[2], 2).otherwise(3)
    )
    return ev.select("event_id", "intensity", bucket.cast("int").alias("bucket"))


def conflict_total_estimate(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Yearly conflict-event counts estimated from a 10% Bernoulli sample, with 95% bounds.

    Each event is kept with chance p; the sampled conflict count X is
    Binomial(C, p), so C ≈ X/p with standard error sqrt(X(1-p))/p.
    """
    p = CONFLICT_FRACTION
    ev = current(spark, base_dir, ["event_id", "event_date", "intensity"])
    sample = ev.where(uniform_draw("event_id", seed) < p)
    per_year = sample.groupBy(F.year("event_date").alias("year")).agg(
        F.count_if(F.col("intensity") < 0).cast("double").alias("x")
    )
    est = F.col("x") / p
    half = Z_95 * F.sqrt(F.col("x") * (1 - p)) / p
    return per_year.select("year", est.alias("estimate"), F.greatest(est - half, F.lit(0.0)).alias("low"), (est + half).alias("high"))


def stratified_event_sample(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-stratum Bernoulli sample: 10% of roots 14-20, 1% of all others."""
    cols = ["event_id", "event_date", "cameo_code", "source_country", "target_country", "intensity", "ingested_at"]
    ev = current(spark, base_dir, cols)
    fraction = F.when(event_root("cameo_code").isin(CONFLICT_ROOTS), 0.1).otherwise(0.01)
    return ev.where(uniform_draw("event_id", seed) < fraction).select(*cols)


def train_test_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Disjoint 80/20 split of current events, repeatable for a seed."""
    ev = current(spark, base_dir, ["event_id"])
    return ev.select("event_id", F.when(uniform_draw("event_id", seed, "split") < 0.8, "train").otherwise("test").alias("split"))


def coder_review_sample(spark: SparkSession, base_dir: str, size: int = REVIEW_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``size`` current events, drawn at random for a manual check of their coding."""
    columns = ["event_id", "event_date", "source_name", "target_name", "event_text", "cameo_code", "intensity"]
    events = archive(spark, base_dir).select(*columns, "ingested_at")
    return latest_versions(sample_rows(events, "event_id", size, seed), columns)


def root_index_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roots indexed by frequency (ties alphabetical) and one-hot encoded with the last index dropped."""
    ev = current(spark, base_dir, ["event_id", "cameo_code"]).select("event_id", event_root("cameo_code").alias("root"))
    indexer = StringIndexer(inputCol="root", outputCol="idx", stringOrderType="frequencyDesc").fit(ev)
    # Drop the label metadata: category names may be empty strings, which
    # the encoder's attribute names do not allow; the size comes from the data.
    indexed = indexer.transform(ev).withColumn("idx", F.col("idx").alias("idx", metadata={}))
    encoded = OneHotEncoder(inputCol="idx", outputCol="vec", dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("event_id", "root", F.col("idx").cast("int").alias("root_index"), vector_to_array("vec").alias("one_hot"))


def sector_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events with intensity: label (intensity < 0) and distinct sectors on either side."""
    ev = current(spark, base_dir, ["event_id", "intensity", "source_sectors", "target_sectors"]).where(
        F.col("intensity").isNotNull()
    )
    empty = F.array().cast("array<string>")
    sectors = F.array_distinct(F.concat(F.coalesce("source_sectors", empty), F.coalesce("target_sectors", empty)))
    return ev.select("event_id", (F.col("intensity") < 0).alias("label"), sectors.alias("sectors"))


def sector_feature_selection(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The sectors whose presence is most associated with conflict (2x2 Pearson chi-square)."""
    ev = sector_presence(spark, base_dir)
    # products of four counts pass the range of whole numbers on large tables
    totals = ev.agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if("label").cast("double").alias("l"))
    per = ev.select("label", F.explode("sectors").alias("sector")).groupBy("sector").agg(
        F.count(F.lit(1)).cast("double").alias("k"), F.count_if("label").cast("double").alias("a")
    )
    n, lab = totals.select("n").scalar(), totals.select("l").scalar()
    a = F.col("a")
    b = F.col("k") - a
    c = lab - a
    d = n - F.col("k") - c
    denom = F.col("k") * (n - F.col("k")) * lab * (n - lab)
    stat = F.when(denom > 0, n * F.pow(a * d - b * c, 2) / denom)
    scored = per.select("sector", stat.cast("double").alias("statistic")).where(F.col("statistic").isNotNull())
    best = scored.orderBy(F.col("statistic").desc(), F.col("sector")).limit(top)
    return best.select(
        "sector",
        "statistic",
        chi2_pvalue(F.col("statistic"), F.lit(1.0)).alias("p_value"),
        F.row_number().over(Window.orderBy(F.col("statistic").desc(), "sector")).cast("int").alias("rank"),
    )


# DuckDB statements of the same answers, over views named like the tables.

ROOT_INDEX_ENCODING_SQL = f"""WITH {CURRENT_CTE},
r AS (SELECT event_id, substr(cameo_code, 1, 2) AS root FROM cur),
f AS (SELECT root, CAST(row_number() OVER (ORDER BY count(*) DESC, root) - 1 AS INT) AS root_index FROM r GROUP BY root),
k AS (SELECT count(*) AS k FROM f)
SELECT r.event_id, r.root, f.root_index,
       list_transform(range(0, k.k - 1), lambda i: CASE WHEN i = f.root_index THEN 1.0 ELSE 0.0 END) AS one_hot
FROM r JOIN f ON f.root = r.root, k"""

SECTOR_FEATURE_SELECTION_SQL = f"""WITH {CURRENT_CTE},
e AS (SELECT event_id, intensity < 0 AS label,
             list_distinct(list_concat(coalesce(source_sectors, []::VARCHAR[]), coalesce(target_sectors, []::VARCHAR[]))) AS s
      FROM cur WHERE intensity IS NOT NULL),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE label) AS l FROM e),
p AS (SELECT sector, count(*) AS k, count(*) FILTER (WHERE label) AS a FROM (SELECT label, unnest(s) AS sector FROM e) GROUP BY sector),
c AS (SELECT sector, CAST(t.n AS DOUBLE) * power(a * (t.n - k - (t.l - a)) - (k - a) * (t.l - a), 2)
                     / (CAST(k AS DOUBLE) * (t.n - k) * t.l * (t.n - t.l)) AS statistic
      FROM p, t WHERE k * (t.n - k) * t.l * (t.n - t.l) > 0)
SELECT sector, statistic, CAST(row_number() OVER (ORDER BY statistic DESC, sector) AS INT) AS rank
FROM c ORDER BY statistic DESC, sector LIMIT 5"""
