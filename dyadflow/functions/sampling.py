"""Repeatable per-row random draws.

A draw is a uniform number in [0, 1) computed from a row key and a seed by
hashing, so the same key and seed always give the same draw, whatever the
partitioning or row order after a shuffle (a plain ``rand(seed)`` depends on
both).  Each key is still kept independently with the requested chance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 53


def uniform_draw(key: Column | str, seed: int, purpose: str = "sample") -> Column:
    """Uniform [0, 1) value determined by ``key`` and ``seed``.

    Draws for different purposes are independent, so a sample is no part of a split.
    """
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(key, F.lit(seed), F.lit(purpose))
    return F.pmod(h, F.lit(1 << _BITS)).cast("double") / float(1 << _BITS)
