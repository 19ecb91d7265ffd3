"""Data-quality profiles, descriptive statistics, tests and evaluations.

Aggregations run as single distributed passes (one ``agg`` with many
expressions, then an explode of the one-row result); only the final tail
probabilities of a test are computed per result row in a pandas UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from dyadflow.functions.columns import KNOWN_ROOTS, event_root, exact_mean
from dyadflow.functions.distributions import chi2_pvalue, kolmogorov_pvalue
from dyadflow.operators.lookups import scores, with_code_score
from dyadflow.plans.archive import CURRENT_CTE, archive, current
from dyadflow.plans.feed import LOOKUPS_CTE, load_lookup_tables

NUMERIC_COLUMNS = ["intensity", "latitude", "longitude", "sentence_number"]
KDE_BANDWIDTH = 0.5
KDE_POINTS = list(range(-10, 11))


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, empty and blank counts for every column of the archive."""
    ev = archive(spark, base_dir)
    entries = []
    for field in ev.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            empties = F.count_if(c == "")
            blanks = F.count_if((c != "") & c.rlike(r"^\s+$"))
        elif isinstance(field.dataType, ArrayType):
            empties = F.count_if(F.size(c) == 0)
            blanks = F.lit(0)
        else:
            empties = F.lit(0)
            blanks = F.lit(0)
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count_if(c.isNull()).cast("long").alias("nulls"),
                empties.cast("long").alias("empties"),
                blanks.cast("long").alias("blanks"),
            )
        )
    profile = ev.agg(F.count(F.lit(1)).alias("rows"), F.array(*entries).alias("cols"))
    return profile.select("rows", F.explode("cols").alias("c")).select(
        "c.column_name", "rows", "c.nulls", "c.empties", "c.blanks"
    )


def numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric columns."""
    ev = current(spark, base_dir, ["event_id", *NUMERIC_COLUMNS])
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("count"),
            exact_mean(name).alias("mean"),
            F.stddev_samp(F.col(name).cast("double")).alias("stddev"),
            F.min(F.col(name).cast("double")).alias("min"),
            F.max(F.col(name).cast("double")).alias("max"),
        )
        for name in NUMERIC_COLUMNS
    ]
    return ev.agg(F.array(*entries).alias("d")).select(F.explode("d").alias("d")).select("d.*")


def _intensity_by_root(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = current(spark, base_dir, ["event_id", "cameo_code", "intensity"])
    return ev.select("event_id", event_root("cameo_code").alias("root"), "cameo_code", "intensity")


def intensity_stats_by_root(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread and shape of reported intensity per root."""
    x = F.col("intensity")
    return _intensity_by_root(spark, base_dir).groupBy("root").agg(
        F.count(x).alias("n"),
        exact_mean(x).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.var_samp(x).alias("var_samp"),
        F.var_pop(x).alias("var_pop"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
    )


def scored_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events with intensity and looked-up score (own code, else root), both non-NULL."""
    ev = _intensity_by_root(spark, base_dir)
    scored = with_code_score(ev, load_lookup_tables(spark, base_dir))
    return scored.where(F.col("intensity").isNotNull() & F.col("score").isNotNull())


def intensity_score_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per root: pairs, sample covariance and Pearson correlation of intensity and score."""
    sd = F.stddev_samp("intensity") * F.stddev_samp("score")
    return scored_intensity(spark, base_dir).groupBy("root").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("intensity", "score").alias("covariance"),
        F.when(sd > 0, F.covar_samp("intensity", "score") / sd).alias("correlation"),
    )


def intensity_error_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score as a prediction of intensity: MSE, RMSE, MAE, R², explained variance."""
    err = F.col("score") - F.col("intensity")
    pairs = scored_intensity(spark, base_dir).select("intensity", err.alias("e"))
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.avg(F.abs("e")).alias("mae"),
        F.var_pop("e").alias("var_e"),
        F.var_pop("intensity").alias("var_y"),
    )
    return agg.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"),
        (F.lit(1.0) - F.col("var_e") / F.col("var_y")).alias("explained_variance"),
    )


def intensity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty one-unit buckets from -10 to 10, the last closed; empty buckets give 0."""
    x = F.col("intensity")
    ev = _intensity_by_root(spark, base_dir).where(x.isNotNull() & (x >= -10) & (x <= 10))
    bucket = F.least(F.floor(x + 10), F.lit(19)).cast("int")
    counts = ev.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    buckets = spark.range(20).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(counts, "bucket", "left").select(
        "bucket",
        (F.col("bucket") - 10).cast("double").alias("lower"),
        (F.col("bucket") - 9).cast("double").alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("event_count"),
    )


def intensity_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density (bandwidth 0.5) of intensity at -10..10, in one pass."""
    x = F.col("intensity")
    ev = _intensity_by_root(spark, base_dir).where(x.isNotNull())
    norm = 1.0 / (KDE_BANDWIDTH * math.sqrt(2 * math.pi))
    entries = [
        F.struct(
            F.lit(float(t)).alias("point"),
            F.avg(F.exp(-0.5 * F.pow((F.lit(float(t)) - x) / KDE_BANDWIDTH, 2)) * norm).alias("density"),
        )
        for t in KDE_POINTS
    ]
    return ev.agg(F.array(*entries).alias("d")).select(F.explode("d").alias("d")).select("d.*")


def chi_square_region_root(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson chi-square test of independence of root and source region.

    Only observed cells are listed: with e = r·c/n the statistic
    Σ (o-e)²/e over all cells equals n·Σ o²/(r·c) - n over observed cells,
    so empty cells never have to be materialised.
    """
    from dyadflow.plans.archive import _regioned_roots

    cells = _regioned_roots(spark, base_dir).groupBy("source_region", "root").agg(F.count(F.lit(1)).cast("double").alias("o"))
    rows = cells.groupBy("source_region").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("root").agg(F.sum("o").alias("c"))
    full = cells.join(rows, "source_region").join(cols, "root")
    agg = full.agg(
        F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"),
        F.sum("o").alias("n"),
        F.count_distinct("source_region").alias("nr"),
        F.count_distinct("root").alias("nc"),
    )
    out = agg.select(
        (F.col("n") * F.col("s") - F.col("n")).cast("double").alias("statistic"),
        ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("int").alias("dof"),
    )
    return out.select("statistic", "dof", chi2_pvalue(F.col("statistic"), F.col("dof")).alias("p_value"))


def ks_intensity_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of intensity against a normal with the sample's mean and deviation.

    The statistic comes from Spark's distributed one-sample test (sorted
    data, per-partition candidates with offsets); evaluating both sides of
    every element's step also covers ties taken together.  The p-value is
    the asymptotic Kolmogorov tail of sqrt(n)·D.
    """
    from pyspark.ml.stat import KolmogorovSmirnovTest

    x = F.col("intensity")
    ev = _intensity_by_root(spark, base_dir).where(x.isNotNull()).select(x.alias("x"))
    n, mu, sigma = ev.agg(F.count(F.lit(1)), F.avg("x"), F.stddev_samp("x")).first()
    result = KolmogorovSmirnovTest.test(ev, "x", "norm", float(mu), float(sigma))
    return result.select(
        F.lit(n).cast("long").alias("n"),
        F.col("statistic").alias("statistic"),
        kolmogorov_pvalue(F.sqrt(F.lit(float(n))) * F.col("statistic")).alias("p_value"),
    )


# DuckDB statements of the same answers, over views named like the tables.

# Columns of the archive and the kind of emptiness each can show.
ARCHIVE_COLUMNS = [
    ("event_id", "other"), ("event_date", "other"), ("source_name", "string"), ("source_sectors", "array"),
    ("source_country", "string"), ("event_text", "string"), ("cameo_code", "string"), ("intensity", "other"),
    ("target_name", "string"), ("target_sectors", "array"), ("target_country", "string"), ("story_id", "other"),
    ("sentence_number", "other"), ("publisher", "string"), ("city", "string"), ("location_country", "string"),
    ("latitude", "other"), ("longitude", "other"), ("source_actor_id", "other"), ("target_actor_id", "other"),
    ("ingested_at", "other"), ("file_name", "string"),
]


def _null_profile_row(name: str, kind: str) -> str:
    empties = {
        "string": f"count(*) FILTER (WHERE {name} = '')",
        "array": f"count(*) FILTER (WHERE len({name}) = 0)",
    }.get(kind, "0")
    blanks = f"count(*) FILTER (WHERE {name} <> '' AND regexp_full_match({name}, '\\s+'))" if kind == "string" else "0"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
        f"{empties} AS empties, {blanks} AS blanks FROM coded_events"
    )


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL ".join(_null_profile_row(n, k) for n, k in ARCHIVE_COLUMNS)

NUMERIC_DESCRIBE_SQL = f"WITH {CURRENT_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(avg(CAST({c} AS DECIMAL(30,12))) AS DOUBLE) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM cur"
    for c in NUMERIC_COLUMNS
)

INTENSITY_STATS_BY_ROOT_SQL = f"""WITH {CURRENT_CTE},
x AS (SELECT substr(cameo_code, 1, 2) AS root, intensity FROM cur),
m AS (SELECT root, avg(intensity) AS mu FROM x GROUP BY root),
c AS (
    SELECT x.root, count(intensity) AS n, min(intensity) AS mn, max(intensity) AS mx,
           avg(power(intensity - mu, 2)) AS m2, avg(power(intensity - mu, 3)) AS m3, avg(power(intensity - mu, 4)) AS m4,
           CAST(avg(CAST(intensity AS DECIMAL(30,12))) AS DOUBLE) AS mean
    FROM x JOIN m ON x.root = m.root GROUP BY x.root
)
SELECT root, n, mean, mn AS min, mx AS max,
       CASE WHEN n >= 2 THEN m2 * n / (n - 1) END AS var_samp,
       CASE WHEN n >= 1 THEN m2 END AS var_pop,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c"""

SCORED_CTE = f"""{CURRENT_CTE}, {LOOKUPS_CTE},
sc AS (SELECT code, TRY_CAST(value AS DOUBLE) AS score FROM lookups WHERE lookup = 'score'),
pairs AS (
    SELECT e.event_id, substr(e.cameo_code, 1, 2) AS root, e.intensity, coalesce(a.score, b.score) AS score
    FROM cur e LEFT JOIN sc a ON a.code = e.cameo_code LEFT JOIN sc b ON b.code = substr(e.cameo_code, 1, 2)
    WHERE e.intensity IS NOT NULL AND coalesce(a.score, b.score) IS NOT NULL
)"""

INTENSITY_SCORE_CORRELATION_SQL = f"""WITH {SCORED_CTE}
SELECT root, count(*) AS n, covar_samp(intensity, score) AS covariance,
       CASE WHEN stddev_samp(intensity) * stddev_samp(score) > 0
            THEN covar_samp(intensity, score) / (stddev_samp(intensity) * stddev_samp(score)) END AS correlation
FROM pairs GROUP BY root"""

INTENSITY_ERROR_EVAL_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) AS n, avg(power(score - intensity, 2)) AS mse, sqrt(avg(power(score - intensity, 2))) AS rmse,
       avg(abs(score - intensity)) AS mae,
       1 - sum(power(score - intensity, 2)) / (var_pop(intensity) * count(*)) AS r2,
       1 - var_pop(score - intensity) / var_pop(intensity) AS explained_variance
FROM pairs"""

INTENSITY_HISTOGRAM_SQL = f"""WITH {CURRENT_CTE},
b AS (SELECT CAST(least(floor(intensity + 10), 19) AS INT) AS bucket, count(*) AS n FROM cur
      WHERE intensity BETWEEN -10 AND 10 GROUP BY 1)
SELECT CAST(g.i AS INT) AS bucket, CAST(g.i - 10 AS DOUBLE) AS lower, CAST(g.i - 9 AS DOUBLE) AS upper,
       coalesce(b.n, 0) AS event_count
FROM range(20) g(i) LEFT JOIN b ON b.bucket = g.i"""

INTENSITY_DENSITY_SQL = f"""WITH {CURRENT_CTE}
SELECT CAST(t.p AS DOUBLE) AS point,
       avg(exp(-0.5 * power((t.p - intensity) / 0.5, 2)) / (0.5 * sqrt(2 * pi()))) AS density
FROM cur, range(-10, 11) t(p) WHERE intensity IS NOT NULL GROUP BY t.p"""

CHI_SQUARE_REGION_ROOT_SQL = f"""WITH {CURRENT_CTE},
rg AS (SELECT coalesce(s.region, 'Unassigned') AS region, substr(c.cameo_code, 1, 2) AS root
       FROM cur c LEFT JOIN countries s ON s.name = c.source_country),
o AS (SELECT region, root, count(*) AS o FROM rg GROUP BY ALL),
r AS (SELECT region, sum(o) AS r FROM o GROUP BY 1),
c AS (SELECT root, sum(o) AS c FROM o GROUP BY 1),
n AS (SELECT sum(o) AS n FROM o),
e AS (SELECT r.region, c.root, r.r * c.c / n.n AS e FROM r, c, n)
SELECT sum(power(coalesce(o.o, 0) - e.e, 2) / e.e) AS statistic,
       CAST(((SELECT count(*) FROM r) - 1) * ((SELECT count(*) FROM c) - 1) AS INT) AS dof
FROM e LEFT JOIN o ON o.region = e.region AND o.root = e.root"""
