"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, by the optimizer's size estimate, shipped to every task.
# Lookup files, the country list and the actor dictionary are far below it;
# anything larger is joined with a regular shuffle join instead.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    The estimate is derived from the input files' sizes and bounds the
    filtered or aggregated dimension.  Above the bound the DataFrame is
    returned unhinted, so the planner falls back to a shuffle join (and
    adaptive execution may still broadcast it once its real size is known).
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
