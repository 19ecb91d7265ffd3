"""A stored table kept current by keyed change messages.

A message has a ``key``, a ``time`` and a ``value``: a JSON object with the
row's columns, or NULL to retract the row.  For each key the message with the
latest time holds, in whatever order messages arrive.  Retractions are stored
like rows, so an older value that comes late does not bring a row back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dyadflow.sources.exports import ISO_TIMESTAMP
from dyadflow.streaming.io import SNAPSHOT_EVERY, batch_log_writer, latest_per_key, read_batches, run_available

JSON_OPTIONS = {"timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC"}
_DAMAGED = "_damaged"


def json_value(columns: list[str]) -> Column:
    """A row as the value of a message; NULL columns are left out."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS | {"ignoreNullFields": "true"})


def decoded(messages: DataFrame, schema: StructType) -> DataFrame:
    """``key``, ``holds_from``, ``retracted``, ``row`` and, for what can't be applied, the raw ``value``.

    A message without a key or time, or whose value is no JSON object of
    ``schema``, has no ``holds_from``.
    """
    full = StructType([*schema.fields]).add(_DAMAGED, "string")
    row = F.from_json("value", full, JSON_OPTIONS | {"columnNameOfCorruptRecord": _DAMAGED})
    parsed = messages.select("key", "time", "value", row.alias("row"))
    sound = F.col("key").isNotNull() & (F.col("value").isNull() | (F.col("row").isNotNull() & F.col(f"row.{_DAMAGED}").isNull()))
    return parsed.select(
        "key",
        F.when(sound, F.col("time")).alias("holds_from"),
        F.col("value").isNull().alias("retracted"),
        F.when(sound, F.col("row").dropFields(_DAMAGED)).alias("row"),
        F.when(~sound | F.col("time").isNull(), F.col("value")).alias("value"),
    )


def apply_messages(spark: SparkSession, messages: DataFrame, schema: StructType, out: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Apply a stream of messages to the table below ``out`` and return its rows.

    Columns: ``key``, those of ``schema`` and ``time``, that of the message which
    holds.  A batch only adds its messages to a log, keyed by batch id: it reads
    no earlier state, and a repeated batch replaces itself.
    """
    log = f"{out}/log"
    writer = batch_log_writer(log, ["key"], snapshot_every=snapshot_every, latest_by="holds_from")
    run_available(decoded(messages, schema).writeStream.foreachBatch(writer), f"{out}/_checkpoint")
    latest = latest_per_key(spark, log, ["key"], "holds_from")
    return latest.where(F.col("holds_from").isNotNull() & ~F.col("retracted")).select("key", "row.*", F.col("holds_from").alias("time"))


def set_aside_messages(spark: SparkSession, out: str) -> DataFrame:
    """Messages that could not be applied: ``batch_id``, ``key`` and ``value``."""
    return read_batches(spark, f"{out}/log").where(F.col("holds_from").isNull()).select("batch_id", "key", "value")
