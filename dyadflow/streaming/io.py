"""Stream sources, batch-id keyed sinks and the runner."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_COLUMN = "batch_id"


def stream_glob(path: str) -> str:
    """A glob for a table path that works whether it is one file or a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` with the schema read from their footers."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


SNAPSHOT_EVERY = 20


def _snapshot_dir(path: str) -> str:
    # A leading underscore hides the folder from readers of the batch log.
    return f"{path}/_snapshot"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def newest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> tuple[int, DataFrame | None]:
    """The last batch of the newest snapshot below ``folder`` and its rows; (-1, None) without one.

    It is found by folder name, so older snapshots are never opened.
    """
    stored = _read_or_none(spark, folder)
    names = stored.inputFiles() if stored is not None else []
    found = {int(n) for name in names for n in re.findall(r"/upto=(\d+)/", name)}
    upto = max((n for n in found if before is None or n < before), default=-1)
    return upto, spark.read.parquet(f"{folder}/upto={upto}") if upto >= 0 else None


def _log_since_snapshot(spark: SparkSession, path: str, at: int | None = None) -> DataFrame:
    """Batch rows after the newest snapshot, which joins as batch ``upto``.

    With ``at``, the state as of the end of that batch, whose own snapshot is still to be written.
    """
    log = spark.read.parquet(path)
    if at is not None:
        log = log.where(F.col(BATCH_COLUMN) <= at)
    upto, snap = newest_snapshot(spark, _snapshot_dir(path), at)
    if snap is None:
        return log
    return snap.withColumn(BATCH_COLUMN, F.lit(upto)).unionByName(log.where(F.col(BATCH_COLUMN) > upto), allowMissingColumns=True)


def batch_log_writer(
    path: str,
    keys: Sequence[str] | None = None,
    summed: Sequence[str] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
    latest_by: str = BATCH_COLUMN,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``path/batch_id=<id>`` (overwrite).

    With ``keys`` given, every ``snapshot_every`` batches the current view
    (latest row per key, or the sums of ``summed`` per key) is also written
    as a snapshot, so readers never scan the whole history.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        if keys and snapshot_every and (batch_id + 1) % snapshot_every == 0:
            rows = _log_since_snapshot(batch.sparkSession, path, batch_id)
            view = _sum_rows(rows, keys, summed) if summed else _latest_rows(rows, keys, latest_by)
            view.write.mode("overwrite").parquet(f"{_snapshot_dir(path)}/upto={batch_id}")

    return write


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _latest_rows(rows: DataFrame, keys: Sequence[str], by: str = BATCH_COLUMN) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), by).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _sum_rows(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], by: str = BATCH_COLUMN) -> DataFrame:
    """Upsert view of a batch log: for every key, its row from the latest batch (or with the greatest ``by``)."""
    return _latest_rows(_log_since_snapshot(spark, path), keys, by)


def summed_per_key(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Additive view of a batch log of deltas: the sum of every value per key."""
    return _sum_rows(_log_since_snapshot(spark, path), keys, values)
