"""Country-by-root profile matrices: correlation, similarity, Gram and covariance,
products, singular values, scaling, principal components and k-means.

The matrix A has one row per source country and one column per root 01-20
(event counts of current events).  Entry-layout joins on the root do the
distributed algebra; the only driver-side arrays are 20 x 20 summaries,
bounded by the root dimension and never by the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import KNOWN_ROOTS, clean_country, default_country, event_root, month_start
from dyadflow.operators.basis import store_matrix, with_basis
from dyadflow.plans.archive import country_root_profiles, current
from dyadflow.session import work_path

DIMS = len(KNOWN_ROOTS)
KMEANS_K = 5
KMEANS_STARTS = 20
PCA_K = 3
SVD_K = 5
SEED = 20240


def root_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero entries of A: ``source, i (0-19), value``."""
    ev = current(spark, base_dir, ["event_id", "source_country", "cameo_code"])
    rooted = ev.select(default_country("source_country").alias("source"), event_root("cameo_code").alias("root")).where(
        F.col("root").isin(KNOWN_ROOTS)
    )
    return rooted.groupBy("source", (F.col("root").cast("int") - 1).alias("i")).agg(F.count(F.lit(1)).cast("double").alias("value"))


def _profile_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    prof = country_root_profiles(spark, base_dir)
    return prof.select("source", F.posexplode("profile").alias("i", "x")).select("source", F.col("i").cast("int"), "x")


def _pairwise_pearson(entries: DataFrame, value: str) -> DataFrame:
    """Pearson correlation of every pair of dimensions over sources (entries include zeros)."""
    a = entries.select("source", F.col("i"), F.col(value).alias("x"))
    b = entries.select("source", F.col("i").alias("j"), F.col(value).alias("y"))
    sd = F.stddev_samp("x") * F.stddev_samp("y")
    return a.join(b, "source").groupBy("i", "j").agg(F.when(sd > 0, F.covar_samp("x", "y") / sd).alias("r"))


def country_profile_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) matrices between the 20 root shares."""
    entries = _profile_entries(spark, base_dir)
    by_dim = Window.partitionBy("i").orderBy("x")
    ties = Window.partitionBy("i", "x")
    ranked = entries.withColumn("rk", F.rank().over(by_dim) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
    pearson = _pairwise_pearson(entries, "x").withColumnRenamed("r", "pearson")
    spearman = _pairwise_pearson(ranked, "rk").withColumnRenamed("r", "spearman")
    return pearson.join(spearman, ["i", "j"]).select(F.col("i").cast("int"), F.col("j").cast("int"), "pearson", "spearman")


def profile_matrix_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """C = A·Aᵀ in entry layout: one row per pair of sources with a non-zero entry."""
    e = root_entries(spark, base_dir)
    a = e.select(F.col("source").alias("row"), "i", F.col("value").alias("x"))
    b = e.select(F.col("source").alias("col"), "i", F.col("value").alias("y"))
    return a.join(b, "i").groupBy("row", "col").agg(F.sum(F.col("x") * F.col("y")).alias("value"))


def country_profile_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity between sources as columns of the root-count matrix."""
    c = profile_matrix_product(spark, base_dir)
    norms = c.where(F.col("row") == F.col("col")).select(F.col("row").alias("s"), F.sqrt("value").alias("norm"))
    pairs = c.where(F.col("row") < F.col("col"))
    return (
        pairs.join(norms.withColumnRenamed("s", "row").withColumnRenamed("norm", "na"), "row")
        .join(norms.withColumnRenamed("s", "col").withColumnRenamed("norm", "nb"), "col")
        .select(F.col("row").alias("source_a"), F.col("col").alias("source_b"), (F.col("value") / (F.col("na") * F.col("nb"))).alias("similarity"))
    )


def profile_gram_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    """AᵀA and the sample covariance of A's columns, all 400 (i, j) pairs."""
    e = root_entries(spark, base_dir)
    n = e.select("source").distinct().agg(F.count(F.lit(1))).scalar()
    sums = e.groupBy("i").agg(F.sum("value").alias("s"))
    a = e.select("source", "i", F.col("value").alias("x"))
    b = e.select("source", F.col("i").alias("j"), F.col("value").alias("y"))
    gram = a.join(b, "source").groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("gram"))
    grid = (
        spark.range(DIMS).select(F.col("id").cast("int").alias("i"))
        .select("i", F.explode(F.sequence(F.lit(0), F.lit(DIMS - 1))).alias("j"))
    )
    full = (
        grid.join(gram, ["i", "j"], "left")
        .join(sums.withColumnRenamed("s", "si"), "i", "left")
        .join(sums.withColumnRenamed("i", "j").withColumnRenamed("s", "sj"), "j", "left")
    )
    g = F.coalesce("gram", F.lit(0.0))
    cov = (g - F.coalesce("si", F.lit(0.0)) * F.coalesce("sj", F.lit(0.0)) / n) / (n - 1)
    return full.select(F.col("i").cast("int"), F.col("j").cast("int"), g.alias("gram"), cov.alias("covariance"))


def _square(df: DataFrame, value: str) -> np.ndarray:
    """A 20 x 20 summary (entry layout) as a local array."""
    m = np.zeros((DIMS, DIMS))
    for r in df.select("i", "j", value).collect():
        m[r[0], r[1]] = r[2]
    return m


def profile_svd(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest singular values of A, from the eigenvalues of AᵀA."""
    gram = _square(profile_gram_covariance(spark, base_dir), "gram")
    ev = np.sort(np.linalg.eigvalsh(gram))[::-1][:SVD_K]
    sigma = [float(np.sqrt(max(v, 0.0))) for v in ev]
    return spark.createDataFrame([(k + 1, s) for k, s in enumerate(sigma)], "k int, sigma double")


def dyad_month_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly dyad activity by root, and the same columns made orthonormal in order.

    The triangular matrix between the two is stored next to the job's other tables.
    """
    events = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "cameo_code"])
    dyads = events.select(
        month_start("event_date").alias("month"), clean_country("source_country").alias("source"), clean_country("target_country").alias("target"), event_root("cameo_code").alias("root")
    )
    counts = F.array(*[F.count_if(F.col("root") == r) for r in KNOWN_ROOTS])
    folder = work_path(spark, "dyad-basis")
    dyads.where(F.col("root").isin(KNOWN_ROOTS)).groupBy("month", "source", "target").agg(counts.alias("counts")).write.parquet(f"{folder}/counts")
    rows, factor = with_basis(spark.read.parquet(f"{folder}/counts"), "counts", len(KNOWN_ROOTS))
    store_matrix(spark, factor, f"{folder}/triangle")
    return rows


def country_profile_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles standardised per dimension (sample deviation; 0 where it is 0)."""
    prof = country_root_profiles(spark, base_dir).select("source", array_to_vector("profile").alias("v"))
    model = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(prof)
    return model.transform(prof).select("source", vector_to_array("s").alias("scaled"))


def country_profile_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-centred profiles projected on the top three covariance eigenvectors."""
    entries = _profile_entries(spark, base_dir)
    cov = _pairwise_covariance(entries)
    means = [r[1] for r in sorted(entries.groupBy("i").agg(F.avg("x")).collect())]
    vals, vecs = np.linalg.eigh(_square(cov, "c"))
    order = np.argsort(vals)[::-1][:PCA_K]
    comps = []
    for k in order:
        v = vecs[:, k]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        comps.append([float(x) for x in v])
    prof = country_root_profiles(spark, base_dir)
    centred = F.zip_with("profile", F.array(*[F.lit(m) for m in means]), lambda x, m: x - m)
    proj = [
        F.aggregate(F.zip_with(centred, F.array(*[F.lit(c) for c in comp]), lambda a, b: a * b), F.lit(0.0), lambda s, t: s + t)
        for comp in comps
    ]
    return prof.select("source", F.array(*proj).alias("projection"))


def _pairwise_covariance(entries: DataFrame) -> DataFrame:
    a = entries.select("source", "i", F.col("x"))
    b = entries.select("source", F.col("i").alias("j"), F.col("x").alias("y"))
    return a.join(b, "source").groupBy("i", "j").agg(F.covar_samp("x", "y").alias("c"))


def country_kmeans(spark: SparkSession, base_dir: str, k: int = KMEANS_K, starts: int = KMEANS_STARTS) -> DataFrame:
    """Five clusters of source profiles: best of several k-means|| starts, refined to a fixed point.

    After Spark's k-means the assignment and the centres are alternated
    until no source changes cluster, so every centre is the mean of its
    members and every source is nearest its own centre.
    """
    prof = country_root_profiles(spark, base_dir).select("source", "profile", array_to_vector("profile").alias("v")).persist()
    best = None
    for s in range(starts):
        model = KMeans(k=k, seed=SEED + s, featuresCol="v", maxIter=100, tol=0.0).fit(prof)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    centres = best[1]
    assigned = settled = None
    for _ in range(100):
        lit = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
        dists = F.transform(
            lit,
            lambda c, idx: F.struct(
                F.aggregate(F.zip_with("profile", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, t: s + t).alias("d"),
                idx.alias("cluster"),
            ),
        )
        cur = prof.select("source", "profile", F.array_min(dists)["cluster"].alias("cluster")).persist()
        means = (
            cur.select("cluster", F.posexplode("profile").alias("i", "x"))
            .groupBy("cluster", "i")
            .agg(F.avg("x").alias("m"))
            .collect()
        )
        new = [list(c) for c in centres]
        for r in means:
            new[r["cluster"]][r["i"]] = float(r["m"])
        # the same members give the same means, whatever the order of summation
        members = cur.agg(F.bit_xor(F.xxhash64("source", "cluster"))).first()[0]
        if members == settled:
            cur.unpersist()
            break
        if assigned is not None:
            assigned.unpersist()
        assigned, centres, settled = cur, new, members
    else:
        raise RuntimeError("the clusters did not settle")
    table = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    return assigned.select("source", F.col("cluster").cast("int"), F.element_at(table, F.col("cluster") + 1).alias("centre"))


# DuckDB statements of the same answers, over views named like the tables.

ENTRIES_CTE = """
cur AS (SELECT * FROM coded_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1),
e AS (
    SELECT CASE WHEN source_country IS NULL OR source_country = '' THEN 'Unknown' ELSE source_country END AS source,
           CAST(substr(cameo_code, 1, 2) AS INT) - 1 AS i, CAST(count(*) AS DOUBLE) AS value
    FROM cur WHERE substr(cameo_code, 1, 2) IN ({roots}) GROUP BY ALL
)""".format(roots=", ".join(f"'{r}'" for r in KNOWN_ROOTS))

PROFILE_MATRIX_PRODUCT_SQL = f"""WITH {ENTRIES_CTE}
SELECT a.source AS row, b.source AS col, sum(a.value * b.value) AS value FROM e a JOIN e b ON a.i = b.i GROUP BY ALL"""

COUNTRY_PROFILE_SIMILARITY_SQL = f"""WITH {ENTRIES_CTE},
c AS (SELECT a.source AS a, b.source AS b, sum(a.value * b.value) AS v FROM e a JOIN e b ON a.i = b.i GROUP BY ALL),
nrm AS (SELECT a AS s, sqrt(v) AS n FROM c WHERE a = b)
SELECT c.a AS source_a, c.b AS source_b, c.v / (x.n * y.n) AS similarity
FROM c JOIN nrm x ON x.s = c.a JOIN nrm y ON y.s = c.b WHERE c.a < c.b"""

PROFILE_GRAM_COVARIANCE_SQL = f"""WITH {ENTRIES_CTE},
n AS (SELECT count(DISTINCT source) AS n FROM e),
src AS (SELECT DISTINCT source FROM e),
dims AS (SELECT CAST(range AS INT) AS i FROM range({DIMS})),
dense AS (SELECT s.source, d.i, coalesce(e.value, 0.0) AS v FROM src s CROSS JOIN dims d LEFT JOIN e ON e.source = s.source AND e.i = d.i)
SELECT a.i, b.i AS j, sum(a.v * b.v) AS gram, covar_samp(a.v, b.v) AS covariance
FROM dense a JOIN dense b ON a.source = b.source GROUP BY a.i, b.i"""

PROFILE_CTE = f"""{ENTRIES_CTE},
tot AS (SELECT source, sum(value) AS t FROM e GROUP BY source),
src AS (SELECT DISTINCT source FROM e),
dims AS (SELECT CAST(range AS INT) AS i FROM range({DIMS})),
p AS (SELECT s.source, d.i, coalesce(e.value, 0.0) / t.t AS x FROM src s CROSS JOIN dims d
      LEFT JOIN e ON e.source = s.source AND e.i = d.i JOIN tot t ON t.source = s.source),
rk AS (SELECT *, CAST(rank() OVER (PARTITION BY i ORDER BY x) AS DOUBLE)
                 + (count(*) OVER (PARTITION BY i, x) - 1) / 2.0 AS r FROM p)"""

COUNTRY_PROFILE_CORRELATION_SQL = f"""WITH {PROFILE_CTE}
SELECT a.i, b.i AS j,
       CASE WHEN stddev_samp(a.x) * stddev_samp(b.x) > 0 THEN covar_samp(a.x, b.x) / (stddev_samp(a.x) * stddev_samp(b.x)) END AS pearson,
       CASE WHEN stddev_samp(a.r) * stddev_samp(b.r) > 0 THEN covar_samp(a.r, b.r) / (stddev_samp(a.r) * stddev_samp(b.r)) END AS spearman
FROM rk a JOIN rk b ON a.source = b.source GROUP BY a.i, b.i"""

COUNTRY_PROFILE_SCALED_SQL = f"""WITH {PROFILE_CTE},
st AS (SELECT i, avg(x) AS m, stddev_samp(x) AS s FROM p GROUP BY i)
SELECT p.source, list(CASE WHEN st.s > 0 THEN (p.x - st.m) / st.s ELSE 0.0 END ORDER BY p.i) AS scaled
FROM p JOIN st ON st.i = p.i GROUP BY p.source"""
