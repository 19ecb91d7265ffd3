"""Random samples of an exact size, drawn without sorting or moving the whole table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow.functions.sampling import uniform_draw
from dyadflow.operators.publish import with_dense_ids
from dyadflow.session import work_path

#: Keys to send to every task at most: 16 MB of whole numbers.
_BROADCAST_KEYS = 2_000_000


def sample_keys(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """``size`` distinct values of ``key``, or all if there are fewer; every such set is equally likely.

    Each value has a draw that depends on it and ``seed`` alone, and the values
    with the smallest draws are taken.  Only draws below a bound that about
    ``size`` of them reach are compared; in the rare case that too few do, the
    bound is doubled.  How often a value occurs does not matter.
    """
    if size < 0:
        raise ValueError("a sample cannot have a negative size")
    spark = rows.sparkSession
    drawn = rows.select(key).where(F.col(key).isNotNull()).withColumn("_draw", uniform_draw(key, seed))
    distinct = drawn.agg(F.approx_count_distinct(key)).first()[0]
    bound = (size + 10 * math.sqrt(size) + 100) * 1.2 / max(1, distinct)
    while True:
        path = work_path(spark, "sample-candidates")
        (drawn if bound >= 1 else drawn.where(F.col("_draw") < bound)).distinct().write.parquet(path)
        candidates = spark.read.parquet(path)
        if bound >= 1 or candidates.count() >= size:
            return with_dense_ids(candidates, ["_draw", key]).where(F.col("id") <= size).select(key)
        bound *= 2


def sample_rows(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """All rows of ``size`` randomly drawn values of ``key`` (see ``sample_keys``)."""
    chosen = sample_keys(rows, key, size, seed)
    return rows.join(F.broadcast(chosen) if size <= _BROADCAST_KEYS else chosen, key, "left_semi")
