"""Publishing monthly counts and maintaining stored tables.

* Surrogate ids 1..N without a single-task window: rows are range-partitioned
  on the sort key, numbered per partition and shifted by earlier partitions'
  sizes (a table with one row per partition).
* Validation runs as one aggregate before anything is written.
* Stores are folders of Parquet written by single Spark jobs, whose commit
  protocol makes a job's output appear whole or not at all.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.operators.events import latest_versions
from dyadflow.session import ensure_checkpoint_dir, work_path

PUBLISHED_COLUMNS = ["id", "date", "source", "target", "cameo", "count"]
COUNT_KEYS = ["month", "source", "target", "cameo"]


class ValidationError(ValueError):
    """Rows failed a check; nothing was written."""


def with_dense_ids(rows: DataFrame, order_cols: list[str], start_after=0, partitions: int | None = None) -> DataFrame:
    """Add ``id`` = 1..N (+ ``start_after``), dense, in the order of ``order_cols``.

    Rows are range-partitioned on the full sort key (sampled boundaries, so
    one hot month or country is split across tasks), numbered within each
    partition, and shifted by the sizes of the partitions before it (a
    table with one row per partition).  No step runs in a single task.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so both uses below see the same partitions (and the
    # lineage is cut; the copy lives in the shared checkpoint folder).
    ensure_checkpoint_dir(spark)
    ranged = rows.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    joined = numbered.join(broadcast_if_small(offsets), "_pid")
    return joined.withColumn("id", (F.col("_off") + F.col("_rn") + F.lit(start_after)).cast("long")).drop("_pid", "_off", "_rn")


def validate_counts(counts: DataFrame) -> None:
    """Raise ValidationError unless keys are non-NULL and unique and counts positive."""
    checks = counts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("month").isNull() | F.col("source").isNull() | F.col("target").isNull() | F.col("cameo").isNull()).alias("null_keys"),
        F.count_if(F.col("event_count").isNull() | (F.col("event_count") <= 0)).alias("bad_counts"),
        F.count_distinct(F.struct(*COUNT_KEYS)).alias("distinct_keys"),
    ).first()
    problems = []
    if checks["null_keys"]:
        problems.append(f"{checks['null_keys']} rows with NULL keys")
    if checks["bad_counts"]:
        problems.append(f"{checks['bad_counts']} rows with a missing or non-positive count")
    if checks["distinct_keys"] != checks["rows"]:
        problems.append(f"{checks['rows'] - checks['distinct_keys']} duplicate keys")
    if problems:
        raise ValidationError("; ".join(problems))


def publish_counts(counts: DataFrame, table: str, mode: str = "append", location: str | None = None) -> DataFrame:
    """Validate, number and write monthly counts into the named ``table``, partitioned by ``date``.

    ``mode`` is 'append' (ids continue after the table's current maximum) or
    'overwrite' (ids restart at 1).  Nothing is written if a check fails.
    ``location`` is where the files of a new table go, by default into the
    warehouse.  Returns the table.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    spark = counts.sparkSession
    # stored once, for the checks, the sampled ranges and the numbering all read them
    staged = work_path(spark, "checked-counts")
    counts.select(*COUNT_KEYS, "event_count").write.parquet(staged)
    counts = spark.read.parquet(staged)
    validate_counts(counts)
    start_after = 0
    if mode == "append" and spark.catalog.tableExists(table):
        start_after = spark.table(table).agg(F.max("id")).first()[0] or 0
    rows = counts.select(
        F.col("month").alias("date"), "source", "target", "cameo", F.col("event_count").cast("long").alias("count")
    )
    published = with_dense_ids(rows, ["date", "source", "target", "cameo"], start_after).select(*PUBLISHED_COLUMNS)
    # Range partitions cover contiguous dates, so each task writes few date folders.
    writer = published.write.format("parquet").mode(mode).partitionBy("date")
    (writer.option("path", location) if location else writer).saveAsTable(table)
    return spark.table(table).select(*PUBLISHED_COLUMNS)


class CountsStore:
    """Monthly counts kept as a log of attempts to apply deliveries.

    Applying a delivery skips files already applied by another one.  Its counts
    go to a new folder under ``deltas``; the list of its files, written last under
    ``files``, is what makes them count.  So a stop at any point leaves the table
    as it was, and the newest listed attempt of a delivery replaces earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, sub: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{sub}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _applied(self) -> DataFrame | None:
        """Files of each delivery's newest attempt."""
        files = self._read("files")
        if files is None:
            return None
        newest = files.groupBy("delivery").agg(F.max("attempt").alias("attempt"))
        return files.join(newest, ["delivery", "attempt"], "left_semi")

    def apply(self, lines: DataFrame, delivery: str, count_fn) -> None:
        """Count the not-yet-applied files of ``lines`` with ``count_fn`` and add them.

        Applying a delivery again replaces it, so ``lines`` must hold all of its earlier files.
        """
        applied = self._applied()
        fresh = lines
        if applied is not None:
            earlier = applied.where(F.col("delivery") == delivery).select("file_name")
            if not earlier.join(lines.select("file_name").distinct(), "file_name", "left_anti").isEmpty():
                raise ValueError(f"delivery {delivery} was applied with files that are missing now; give new files a delivery of their own")
            done = applied.where(F.col("delivery") != delivery).select("file_name").distinct()
            fresh = lines.join(done, "file_name", "left_anti")
        # names ascend with time; the letter keeps them text when read back
        attempt = f"a{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        count_fn(fresh).write.parquet(f"{self.path}/deltas/attempt={attempt}")
        fresh.select(F.lit(delivery).alias("delivery"), "file_name").distinct().write.parquet(f"{self.path}/files/attempt={attempt}")

    def table(self) -> DataFrame:
        counted = self._applied().select("attempt").distinct()
        deltas = self._read("deltas").join(counted, "attempt", "left_semi")
        return deltas.groupBy(*COUNT_KEYS).agg(F.sum("event_count").cast("long").alias("event_count"))


def overwrite_months(counts: DataFrame, path: str) -> None:
    """Replace exactly the month partitions present in ``counts``; others stay untouched."""
    counts.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def merge_latest(spark: SparkSession, stored: DataFrame | None, delivery: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Upsert a delivery into the current-version table and write it as a new version at ``path``.

    A later ``ingested_at`` replaces the stored row; an earlier or equal one
    changes nothing, so merging is order-independent and idempotent.  Each
    merge writes a new version folder; an existing ``path`` is an error
    unless ``mode`` says otherwise.
    """
    merged = delivery if stored is None else stored.unionByName(delivery)
    latest_versions(merged).write.mode(mode).parquet(path)
    return spark.read.parquet(path)
