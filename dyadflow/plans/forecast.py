"""Monthly forecast of conflict between countries, from what was known before each month."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import clean_country, month_start
from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.plans.archive import current
from dyadflow.session import work_path

FIRST_FORECAST, LAST_FORECAST = "2004-01-01", "2004-12-01"
PAIR = ["source", "target"]
FEATURES = [f"{what}_{span}" for what in ("active", "conflict", "events") for span in ("last", "quarter", "year", "ever")] + ["since_conflict"]
FEATURES += [f"{country}_{what}" for country in PAIR for what in ("events", "conflict")]


def conflict_panel(events: DataFrame, last_month: str = LAST_FORECAST) -> DataFrame:
    """A row for every pair and every month after its first one, up to ``last_month``.

    Input: ``month, source, target, intensity``.  ``label`` is 1 if the pair has
    an event of negative intensity in the month.  The features describe earlier
    months only: shares of months with events and with conflict, mean numbers
    of events, how long ago the last conflict was, and how active and hostile
    either country was towards all others.
    """
    monthly = events.where(F.col("month") <= F.lit(last_month).cast("date")).groupBy(*PAIR, "month").agg(
        F.count(F.lit(1)).alias("n"), F.max((F.coalesce("intensity", F.lit(0.0)) < 0).cast("int")).alias("label")
    )
    months = F.sequence(F.min("month"), F.lit(last_month).cast("date"), F.expr("interval 1 month"))
    grid = monthly.groupBy(*PAIR).agg(months.alias("months")).select(*PAIR, F.posexplode("months").alias("age", "month"))
    filled = grid.join(monthly, [*PAIR, "month"], "left").fillna(0, ["n", "label"])
    of_pair = Window.partitionBy(*PAIR).orderBy("month")
    values = {"active": (F.col("n") > 0).cast("double"), "conflict": F.col("label").cast("double"), "events": F.log1p("n")}
    spans = {"last": 1, "quarter": 3, "year": 12, "ever": None}
    features = [
        F.avg(value).over(of_pair.rowsBetween(-months_back if months_back else Window.unboundedPreceding, -1)).alias(f"{what}_{span}")
        for what, value in values.items()
        for span, months_back in spans.items()
    ]
    last_conflict = F.max(F.when(F.col("label") == 1, F.col("age"))).over(of_pair.rowsBetween(Window.unboundedPreceding, -1))
    since = F.coalesce(1 / (F.col("age") - last_conflict), F.lit(0.0)).alias("since_conflict")
    panel = filled.select("month", *PAIR, F.col("label").cast("int").alias("label"), "age", *features, since).where("age > 0").drop("age")
    for country in PAIR:
        earlier = Window.partitionBy(country).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        totals = filled.groupBy(country, "month").agg(F.sum("n").alias("n"), F.sum("label").alias("hostile"))
        known = totals.select(country, "month", *[F.log1p(F.avg(c).over(earlier)).alias(f"{country}_{what}") for c, what in (("n", "events"), ("hostile", "conflict"))])
        panel = panel.join(broadcast_if_small(known), [country, "month"])
    return panel


def fit_conflict_model(panel: DataFrame, before: str, path: str) -> None:
    """Fit the model on months ``before`` a day and store it at ``path``."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]
    known = panel.where(F.col("month") < F.lit(before).cast("date"))
    Pipeline(stages=stages).fit(known).write().save(path)


def forecast_conflict(panel: DataFrame, path: str, start: str, end: str) -> DataFrame:
    """``month, source, target, label, probability`` for months from ``start`` to ``end``, by the stored model."""
    wanted = panel.where(F.col("month").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    scored = PipelineModel.load(path).transform(wanted)
    return scored.select("month", *PAIR, "label", vector_to_array("probability")[1].alias("probability"))


def dyad_conflict_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of conflict in each month of 2004, for every pair of countries with earlier events."""
    events = current(spark, base_dir, ["event_id", "event_date", "source_country", "target_country", "intensity"]).select(
        month_start("event_date").alias("month"), clean_country("source_country").alias("source"), clean_country("target_country").alias("target"), "intensity"
    )
    path, model = work_path(spark, "conflict-panel"), work_path(spark, "conflict-model")
    conflict_panel(events).write.parquet(path)
    panel = spark.read.parquet(path)
    fit_conflict_model(panel, FIRST_FORECAST, model)
    return forecast_conflict(panel, model, FIRST_FORECAST, LAST_FORECAST)
