"""Typed event rows: current versions and monthly dyad counts.

The typed archive receives repeat deliveries of an ``event_id``: exact copies
(same ``ingested_at``) and revisions (later ``ingested_at``).  The current
version of an event is its row with the greatest ``ingested_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

from dyadflow.functions.columns import clean_country, month_start

COUNT_KEYS = ["month", "source", "target", "cameo"]


#: Types whose values aggregate in place, so that grouping needs no sort.
FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def latest_versions(events: DataFrame, columns: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per ``event_id``: the row with the greatest ``ingested_at``.

    Only ``columns`` (default: all) are carried, so the shuffle moves no
    more than the caller needs.  Columns of fixed width are taken by a hash
    aggregate; with text or lists among them, rows are sorted once after the
    shuffle and the last of each event stays.  Ties on ``ingested_at`` are
    identical copies, so whichever row wins is the same row.

    ``tasks`` fixes the number of partitions, for callers whose rows grow
    much after the shuffle.
    """
    cols = list(events.columns if columns is None else columns)
    if tasks:
        events = events.select(*dict.fromkeys(["event_id", *cols, "ingested_at"])).repartition(tasks, "event_id")
    payload = [c for c in cols if c != "event_id"]
    if not payload:
        return events.select("event_id").distinct()
    if all(isinstance(events.schema[c].dataType, FIXED_WIDTH) for c in payload):
        return events.groupBy("event_id").agg(*[F.max_by(c, "ingested_at").alias(f"_{c}") for c in payload]).select(
            *[F.col(c if c == "event_id" else f"_{c}").alias(c) for c in cols]
        )
    by_arrival = Window.partitionBy("event_id").orderBy("ingested_at")
    carried = events.select(*dict.fromkeys(["event_id", *cols, "ingested_at"]))
    # the last row has no later one; a filter on a row number would sort before the shuffle as well
    return carried.withColumn("_later", F.lead(F.lit(1)).over(by_arrival)).where(F.col("_later").isNull()).select(*cols)


def version_changes(events: DataFrame) -> DataFrame:
    """Each version of an event but its first, with the columns it changed.

    Columns: ``event_id, ingested_at, previous_ingested_at, changed_fields``
    (names in order).  NULL equals only NULL.  Rows with one ``ingested_at`` are
    copies of a version.  A single shuffle puts an event's versions side by side.
    """
    fields = sorted(c for c in events.columns if c not in ("event_id", "ingested_at"))
    before = F.lag(F.struct("ingested_at", *fields)).over(Window.partitionBy("event_id").orderBy("ingested_at"))
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in fields]
    return events.withColumn("_before", before).where(F.col("_before.ingested_at") < F.col("ingested_at")).select(
        "event_id", "ingested_at", F.col("_before.ingested_at").alias("previous_ingested_at"), F.array_compact(F.array(*changed)).alias("changed_fields")
    )


def monthly_counts_from_events(events: DataFrame) -> DataFrame:
    """Count typed events per month, cleaned source and target, and code.

    Input columns: ``event_date``, ``source_country``, ``target_country``,
    ``cameo_code``.  Empty or NULL countries become 'Unknown', commas become
    spaces; the code is kept exactly, empty included.
    """
    return (
        events.select(
            month_start("event_date").alias("month"),
            clean_country("source_country").alias("source"),
            clean_country("target_country").alias("target"),
            F.col("cameo_code").alias("cameo"),
        )
        .groupBy(*COUNT_KEYS)
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
