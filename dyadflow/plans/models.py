"""Model training and scoring jobs over current events, with Spark ML estimators.

Held-out splits are by event id (ids divisible by five are scored, the rest
train), so every event is used exactly once and results are repeatable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import GaussianMixture, PowerIterationClustering
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import AFTSurvivalRegression, GeneralizedLinearRegression, IsotonicRegression, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import KNOWN_ROOTS, clean_country, event_root, month_start
from dyadflow.functions.text import terms
from dyadflow.operators.effects import category_effects
from dyadflow.operators.places import with_region
from dyadflow.plans.archive import current
from dyadflow.plans.quality import scored_intensity
from dyadflow.session import work_path
from dyadflow.sources.tables import read_table

SEED = 20240
HOLDOUT_MOD = 5
CONFLICT_ROOTS = [str(r) for r in range(14, 21)]
# Events in a partition of training data, which trees keep in memory at about 1 KB each.
TRAINING_EVENTS_PER_TASK = 100_000


EMPTY_CATEGORY = "(empty)"

# CountVectorizer drops the rarest terms beyond its vocabulary size; no term is to be dropped.
EVERY_TERM = 2**31 - 1


def _category(c: str) -> F.Column:
    """A category value safe for indexed feature metadata: '' becomes '(empty)'."""
    return F.when(F.col(c) == "", F.lit(EMPTY_CATEGORY)).otherwise(F.col(c)).alias(c)


def _is_test() -> F.Column:
    return F.pmod(F.col("event_id"), F.lit(HOLDOUT_MOD)) == 0


def _texts(spark: SparkSession, base_dir: str, extra: list[str]) -> DataFrame:
    ev = current(spark, base_dir, ["event_id", "event_text", *extra])
    return ev.withColumn("words", terms("event_text", drop_stop_words=False))


def _sectors(source: str = "source_sectors", target: str = "target_sectors") -> F.Column:
    empty = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.coalesce(source, empty), F.coalesce(target, empty)))


def root_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict an event's root (01-20) from the words of its coded sentence (naive Bayes)."""
    ev = _texts(spark, base_dir, ["cameo_code"]).withColumn("actual", event_root("cameo_code")).where(F.col("actual").isin(KNOWN_ROOTS))
    label = StringIndexer(inputCol="actual", outputCol="label")
    words = CountVectorizer(inputCol="words", outputCol="features", vocabSize=EVERY_TERM)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial")
    model = Pipeline(stages=[label, words, nb]).fit(ev.where(~_is_test()))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    scored = names.transform(model.transform(ev.where(_is_test())))
    return scored.select("event_id", "actual", "predicted", F.array_max(vector_to_array("probability")).alias("probability"))


def conflict_text_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that an event is conflictual (intensity < 0) from its sentence words."""
    ev = _texts(spark, base_dir, ["intensity"]).where(F.col("intensity").isNotNull())
    ev = ev.withColumn("label", (F.col("intensity") < 0).cast("double"))
    words = CountVectorizer(inputCol="words", outputCol="features", vocabSize=EVERY_TERM)
    lr = LogisticRegression(regParam=0.01, maxIter=100)
    model = Pipeline(stages=[words, lr]).fit(ev.where(~_is_test()))
    scored = model.transform(ev.where(_is_test()))
    return scored.select("event_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("probability"))


def _conflict_features(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = current(spark, base_dir, ["event_id", "cameo_code", "intensity", "source_country", "source_sectors", "target_sectors"], TRAINING_EVENTS_PER_TASK)
    ev = ev.where(F.col("intensity").isNotNull())
    ev = with_region(ev, read_table(spark, base_dir, "countries"), "source_country", "region")
    return ev.select(
        "event_id",
        (F.col("intensity") < 0).cast("double").alias("label"),
        event_root("cameo_code").alias("root"),
        "region",
        _sectors().alias("sectors"),
    ).withColumn("root", _category("root")).withColumn("region", _category("region"))


def conflict_tree_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees (depth 5) on root, source region and sector indicators."""
    ev = _conflict_features(spark, base_dir)
    stages = [
        StringIndexer(inputCols=["root", "region"], outputCols=["root_i", "region_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["root_i", "region_i"], outputCols=["root_v", "region_v"], handleInvalid="keep"),
        CountVectorizer(inputCol="sectors", outputCol="sector_v", binary=True),
        VectorAssembler(inputCols=["root_v", "region_v", "sector_v"], outputCol="features"),
        GBTClassifier(maxDepth=5, maxIter=30, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(ev.where(~_is_test()))
    scored = model.transform(ev.where(_is_test()))
    return scored.select("event_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("probability"))


def intensity_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear regression of intensity on code and sector indicators (L2 penalty 0.001)."""
    ev = current(spark, base_dir, ["event_id", "cameo_code", "intensity", "source_sectors", "target_sectors"])
    ev = ev.where(F.col("intensity").isNotNull()).withColumn("sectors", _sectors()).withColumn("cameo_code", _category("cameo_code"))
    stages = [
        StringIndexer(inputCol="cameo_code", outputCol="code_i", handleInvalid="keep"),
        OneHotEncoder(inputCol="code_i", outputCol="code_v", handleInvalid="keep", dropLast=False),
        CountVectorizer(inputCol="sectors", outputCol="sector_v", binary=True),
        VectorAssembler(inputCols=["code_v", "sector_v"], outputCol="features"),
        LinearRegression(labelCol="intensity", regParam=0.001, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(ev.where(~_is_test()))
    scored = model.transform(ev.where(_is_test()))
    return scored.select("event_id", "intensity", "prediction")


def publisher_intensity_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more hostile or friendly each publisher's events score than those of the largest one, root for root."""
    events = current(spark, base_dir, ["event_id", "publisher", "cameo_code", "intensity"]).withColumn("root", event_root("cameo_code"))
    return category_effects(events, "intensity ~ publisher + root")


def intensity_isotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best non-decreasing fit of intensity as a function of the looked-up score."""
    pairs = scored_intensity(spark, base_dir).select("score", "intensity")
    # the fit depends on each score's mean and weight only, so one row per score is enough
    per_score = pairs.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.avg("intensity").alias("intensity"), F.count(F.lit(1)).cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol="score", labelCol="intensity", weightCol="weight", isotonic=True).fit(per_score)
    return model.transform(per_score).select("score", "n", F.col("prediction").alias("fitted"))


def model_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-fold cross-validation of the root classifier's smoothing and vocabulary floor.

    One row per setting with its mean accuracy; ``best`` marks the chosen
    model, which is refitted on all training events.
    """
    ev = _texts(spark, base_dir, ["cameo_code"]).withColumn("actual", event_root("cameo_code")).where(F.col("actual").isin(KNOWN_ROOTS))
    label = StringIndexer(inputCol="actual", outputCol="label")
    words = CountVectorizer(inputCol="words", outputCol="features", vocabSize=EVERY_TERM)
    nb = NaiveBayes(modelType="multinomial")
    grid = ParamGridBuilder().addGrid(nb.smoothing, [0.3, 1.0]).addGrid(words.minDF, [1.0, 3.0]).build()
    cv = CrossValidator(
        estimator=Pipeline(stages=[label, words, nb]),
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=3,
        seed=SEED,
        parallelism=4,
    )
    model = cv.fit(ev.where(~_is_test()))
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    rows = [(float(p[nb.smoothing]), float(p[words.minDF]), float(m), i == best) for i, (p, m) in enumerate(zip(grid, model.avgMetrics))]
    return spark.createDataFrame(rows, "smoothing double, min_df double, accuracy double, best boolean")


def event_count_glm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poisson regression (log link) of monthly dyad event counts on region pair and root.

    One row per model term with its coefficient; the intercept is its own row.
    """
    ev = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "cameo_code"])
    countries = read_table(spark, base_dir, "countries")
    ev = with_region(ev, countries, "source_country", "source_region")
    ev = with_region(ev, countries, "target_country", "target_region")
    counts = ev.groupBy(
        month_start("event_date").alias("month"), "source_country", "target_country", "source_region", "target_region",
        event_root("cameo_code").alias("root"),
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = counts.withColumn("region_pair", F.concat_ws(" -> ", "source_region", "target_region")).withColumn("root", _category("root"))
    indexers = StringIndexer(inputCols=["region_pair", "root"], outputCols=["pair_i", "root_i"])
    encoder = OneHotEncoder(inputCols=["pair_i", "root_i"], outputCols=["pair_v", "root_v"])
    assembler = VectorAssembler(inputCols=["pair_v", "root_v"], outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="n", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[indexers, encoder, assembler, glm]).fit(counts)
    labels = model.stages[0].labelsArray
    names = [f"region_pair={v}" for v in labels[0][:-1]] + [f"root={v}" for v in labels[1][:-1]]
    coefs = list(model.stages[-1].coefficients)
    rows = [("intercept", float(model.stages[-1].intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def conflict_spells(monthly: DataFrame, last_month: F.Column) -> DataFrame:
    """The time from each conflict month of a pair to its next one, or to ``last_month`` if none follows.

    Input: ``source, target, month, n`` (events) and ``c`` (1 in a month with
    conflict).  ``activity`` counts the events of the year that ends with the
    spell's first month, so nothing later enters it.
    """
    number = F.year("month") * 12 + F.month("month")
    past_year = Window.partitionBy("source", "target").orderBy(number).rangeBetween(-11, 0)
    conflicts = monthly.withColumn("activity", F.log1p(F.sum("n").over(past_year))).where("c = 1")
    following = F.lead("month").over(Window.partitionBy("source", "target").orderBy("month"))
    spells = conflicts.withColumn("next", following).withColumn("observed", F.col("next").isNotNull())
    months = F.months_between(F.coalesce("next", last_month), "month")
    return spells.withColumn("months", months).where("months >= 1").withColumnRenamed("month", "since").drop("next", "n", "c")


def dyad_conflict_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months from one conflict of a pair of countries to its next, by region and past activity.

    Accelerated failure time (Weibull); spells still open at the data's end are
    censored.  One row per spell: when it began, how long it lasted, whether a
    conflict ended it, and the median time that the model expects.
    """
    ev = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "cameo_code"])
    ev = ev.select(
        clean_country("source_country").alias("source"),
        clean_country("target_country").alias("target"),
        "source_country",
        "target_country",
        month_start("event_date").alias("month"),
        event_root("cameo_code").isin(CONFLICT_ROOTS).alias("conflict"),
    )
    monthly = ev.groupBy("source", "target", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("conflict").cast("int")).alias("c"),
        F.max("source_country").alias("source_country"),
        F.max("target_country").alias("target_country"),
    )
    spells = conflict_spells(monthly, ev.agg(F.max("month")).scalar())
    countries = read_table(spark, base_dir, "countries")
    spells = with_region(spells, countries, "source_country", "source_region")
    spells = with_region(spells, countries, "target_country", "target_region")
    path = work_path(spark, "conflict-spells")
    spells.withColumn("observed", F.col("observed").cast("double")).write.parquet(path)
    data = spark.read.parquet(path)
    stages = [
        StringIndexer(inputCols=["source_region", "target_region"], outputCols=["sr_i", "tr_i"]),
        OneHotEncoder(inputCols=["sr_i", "tr_i"], outputCols=["sr_v", "tr_v"]),
        VectorAssembler(inputCols=["sr_v", "tr_v", "activity"], outputCol="features"),
        AFTSurvivalRegression(labelCol="months", censorCol="observed", quantileProbabilities=[0.5], quantilesCol="q"),
    ]
    model = Pipeline(stages=stages).fit(data)
    return model.transform(data).select(
        "source", "target", "since", "months", F.col("observed").cast("boolean").alias("observed"), vector_to_array("q")[0].alias("predicted_median")
    )


def country_power_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Power-iteration clustering of countries on their root-profile cosine similarity graph."""
    from dyadflow.plans.profiles import country_profile_similarity

    sims = country_profile_similarity(spark, base_dir)
    names = sims.select(F.col("source_a").alias("name")).union(sims.select("source_b")).distinct()
    ids = names.withColumn("id", (F.dense_rank().over(Window.orderBy("name")) - 1).cast("long"))
    edges = (
        sims.join(ids.withColumnRenamed("name", "source_a").withColumnRenamed("id", "src"), "source_a")
        .join(ids.withColumnRenamed("name", "source_b").withColumnRenamed("id", "dst"), "source_b")
        .select("src", "dst", F.col("similarity").alias("weight"))
    )
    clusters = PowerIterationClustering(k=k, maxIter=30, weightCol="weight", initMode="degree").assignClusters(edges)
    return clusters.join(ids, "id").select(F.col("name").alias("country"), F.col("cluster").cast("int"))


def event_location_mixture(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Six-component Gaussian mixture of event locations; each event's component and memberships."""
    ev = current(spark, base_dir, ["event_id", "latitude", "longitude"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(ev)
    model = GaussianMixture(k=k, seed=SEED, maxIter=100).fit(points)
    return model.transform(points).select(
        "event_id", F.col("prediction").cast("int").alias("component"), vector_to_array("probability").alias("membership")
    )


def country_code_recommend(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Codes each source country is likely to use: implicit-feedback ALS on code counts."""
    ev = current(spark, base_dir, ["event_id", "source_country", "cameo_code"])
    counts = ev.groupBy(clean_country("source_country").alias("source"), "cameo_code").agg(F.count(F.lit(1)).cast("float").alias("n"))
    idx = StringIndexer(inputCols=["source", "cameo_code"], outputCols=["user", "item"]).fit(counts)
    rated = idx.transform(counts).select(F.col("user").cast("int"), F.col("item").cast("int"), "n")
    als = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=10, maxIter=10, regParam=0.1, seed=SEED)
    recs = als.fit(rated).recommendForAllUsers(top)
    users, items = idx.labelsArray
    exploded = recs.select("user", F.posexplode("recommendations").alias("pos", "r"))
    user_names = F.element_at(F.array(*[F.lit(u) for u in users]), F.col("user") + 1)
    item_names = F.element_at(F.array(*[F.lit(i) for i in items]), F.col("r.item") + 1)
    return exploded.select(
        user_names.alias("source"), item_names.alias("cameo_code"), (F.col("pos") + 1).alias("rank"), F.col("r.rating").cast("double").alias("score")
    )


def _baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = current(spark, base_dir, ["event_id", "source_sectors", "target_sectors"])
    return ev.select("event_id", _sectors().alias("items"))


def _fp_model(spark: SparkSession, base_dir: str):
    return FPGrowth(itemsCol="items", minSupport=0.02, minConfidence=0.3).fit(_baskets(spark, base_dir))


def sector_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of sectors present together in at least 2% of events."""
    fi = _fp_model(spark, base_dir).freqItemsets
    return fi.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def sector_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association rules between sectors with confidence at least 0.3."""
    rules = _fp_model(spark, base_dir).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"), "consequent", "confidence", "lift")


def dyad_root_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent sequences (up to three roots) of monthly root sets, supported by 10% of dyads."""
    ev = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "cameo_code"])
    rows = ev.select(
        clean_country("source_country").alias("source"),
        clean_country("target_country").alias("target"),
        month_start("event_date").alias("month"),
        event_root("cameo_code").alias("root"),
    )
    monthly = rows.groupBy("source", "target", "month").agg(F.array_sort(F.collect_set("root")).alias("roots"))
    seqs = monthly.groupBy("source", "target").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("month", "roots"))), lambda x: x["roots"]).alias("sequence")
    )
    patterns = PrefixSpan(minSupport=0.1, maxPatternLength=3, sequenceCol="sequence").findFrequentSequentialPatterns(seqs)
    return patterns.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), F.col("freq").cast("long"))


def conflict_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out comparison of classifier families on the conflict task.

    Linear SVM, random forest, a small feed-forward network and one-vs-rest
    logistic regression share the features of the tree model (root, source
    region, sector indicators); one row per model with its test ROC area and
    accuracy.
    """
    from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = _conflict_features(spark, base_dir)
    prep = Pipeline(
        stages=[
            StringIndexer(inputCols=["root", "region"], outputCols=["root_i", "region_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["root_i", "region_i"], outputCols=["root_v", "region_v"], handleInvalid="keep"),
            CountVectorizer(inputCol="sectors", outputCol="sector_v", binary=True),
            VectorAssembler(inputCols=["root_v", "region_v", "sector_v"], outputCol="features"),
        ]
    ).fit(ev.where(~_is_test()))
    data = prep.transform(ev).select("event_id", "label", "features").persist()
    train, test = data.where(~_is_test()), data.where(_is_test())
    width = len(train.first()["features"])
    candidates = {
        "linear_svm": LinearSVC(maxIter=50, regParam=0.01),
        "random_forest": RandomForestClassifier(numTrees=40, maxDepth=8, seed=SEED),
        "feed_forward_network": MultilayerPerceptronClassifier(layers=[width, 16, 2], maxIter=100, seed=SEED),
        "one_vs_rest_logistic": OneVsRest(classifier=LogisticRegression(maxIter=50, regParam=0.01), parallelism=2),
    }
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    acc = MulticlassClassificationEvaluator(metricName="accuracy")
    rows = []
    n_test = test.count()
    for name, est in candidates.items():
        scored = est.fit(train).transform(test).persist()
        rows.append((name, n_test, float(auc.evaluate(scored)), float(acc.evaluate(scored))))
        scored.unpersist()
    data.unpersist()
    return spark.createDataFrame(rows, "model string, test_events bigint, auc_roc double, accuracy double")
