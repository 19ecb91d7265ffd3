"""Month ranges that analysts asked the report service for, and their answers.

Answers come from totals or summaries stored per month and source, so that a
range costs a few lookups however long it is.  An empty source means any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import month_text
from dyadflow.functions.logs import parsed_log_fields, query_param

RANGE = ["from_month", "to_month", "source"]
ANY_SOURCE = ""
MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
#: Summaries hold 2**13 registers: a standard error of 1.2% after merging, 8 kB each at most.
SKETCH_BITS = 13
#: Blocks of months double in length up to 2 ** (LEVELS - 1).
LEVELS = 9


def asked_ranges(log: DataFrame) -> DataFrame:
    """Distinct ``from_month, to_month, source`` of the log's lines, with the number of ``requests``.

    Input column: ``line``.  The first of a repeated parameter counts.  Commas in
    a source are spaces, as in the counts.
    """
    asked = log.select(*parsed_log_fields("line")).where("parsed")
    raw = F.coalesce(query_param("query", "source"), F.lit(ANY_SOURCE))
    # a text with a stray % is no encoded one and is taken as it is
    source = F.translate(F.coalesce(F.try_url_decode(raw), F.translate(raw, "+", " ")), ",", " ")
    ranges = asked.select(query_param("query", "from").alias("from_month"), query_param("query", "to").alias("to_month"), source.alias("source"))
    return ranges.where(F.col("from_month").rlike(MONTH) & F.col("to_month").rlike(MONTH)).groupBy(*RANGE).agg(F.count(F.lit(1)).alias("requests"))


def range_totals(ranges: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``monthly_rows`` and ``event_count`` of the monthly ``counts`` inside each range.

    Running sums per source are read at both ends of a range: all before its
    first month are taken from all up to its last.
    """
    sums = [F.count(F.lit(1)).alias("monthly_rows"), F.sum("event_count").alias("event_count")]
    by_source = counts.groupBy("source", month_text("month").alias("month")).agg(*sums)
    any_source = by_source.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("monthly_rows", "event_count")])
    monthly = by_source.unionByName(any_source.withColumn("source", F.lit(ANY_SOURCE))).withColumn("place", F.lit(1))
    ordered = ranges.where("from_month <= to_month")
    # within a month, a range starts before its counts and ends after them
    ends = [ordered.select("source", F.col(c).alias("month"), F.lit(place).alias("place")) for c, place in (("from_month", 0), ("to_month", 2))]
    points = ends[0].unionByName(ends[1]).distinct()
    so_far = Window.partitionBy("source").orderBy("month", "place").rowsBetween(Window.unboundedPreceding, 0)
    names = ["monthly_rows", "event_count"]
    running = monthly.unionByName(points, allowMissingColumns=True).select(
        "source", "month", "place", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names]
    )
    low, high = (
        running.where(F.col("place") == place).select("source", F.col("month").alias(month), *[F.col(c).alias(f"{c}_{place}") for c in names])
        for month, place in (("from_month", 0), ("to_month", 2))
    )
    answered = ranges.join(low, ["source", "from_month"], "left").join(high, ["source", "to_month"], "left")
    inside = [F.when(F.col("from_month") <= F.col("to_month"), F.col(f"{c}_2") - F.col(f"{c}_0")).otherwise(0).cast("long").alias(c) for c in names]
    return answered.select(*ranges.columns, *inside)


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def store_actor_summaries(events: DataFrame, path: str) -> None:
    """Store one mergeable summary of the distinct ``actor`` values per month and source.

    Input columns: ``month`` (a date), ``source`` and ``actor``.  Months present
    in ``events`` replace their stored summaries; no other month is read or written.
    """
    summaries = events.where("actor is not null").groupBy(month_text("month").alias("month"), "source").agg(F.hll_sketch_agg("actor", SKETCH_BITS).alias("actors"))
    summaries.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def range_actors(spark: SparkSession, ranges: DataFrame, path: str) -> DataFrame:
    """Estimate ``approx_actors``, the distinct actors in each range, from the summaries stored at ``path``.

    Summaries are merged into aligned blocks of 1, 2, 4 ... months, of which at
    most two of each length make up a range.
    """
    stored = spark.read.schema("source string, actors binary, month string").parquet(path)
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    placed = stored.select("actors", F.explode(F.array("source", F.lit(ANY_SOURCE))).alias("source"), _month_number(F.col("month")).alias("m")).select("*", levels.alias("level"))
    blocks = placed.groupBy("source", "level", F.expr("shiftright(m, level)").alias("block")).agg(F.hll_union_agg("actors").alias("actors"))

    first, past = _month_number(F.col("from_month")), _month_number(F.col("to_month")) + 1
    parts = []
    for level in range(LEVELS):
        # blocks that lie inside the range; an odd one at either end is not part of a longer one
        low, high = F.shiftright(first + (1 << level) - 1, level), F.shiftright(past, level)
        if level < LEVELS - 1:
            left, right = F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1)
            inside = F.array_compact(F.array(left, right))
        else:
            inside = F.sequence(low, high - 1)
        parts.append(F.when(low < high, inside).otherwise(F.array().cast("array<int>")))
    needed = ranges.select(*RANGE, F.posexplode(F.array(*parts)).alias("level", "blocks")).select(*RANGE, "level", F.explode("blocks").alias("block"))
    found = needed.join(blocks, ["source", "level", "block"]).groupBy(*RANGE).agg(F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("approx_actors"))
    return ranges.join(found, RANGE, "left").withColumn("approx_actors", F.coalesce("approx_actors", F.lit(0)).cast("long"))
