"""Helpers shared by the corpus operators: word hashing, stable blocks of
documents, and range partitions whose rows know the row that follows them."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

MASK64 = (1 << 64) - 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text hashed at a time, unless a word is longer.
_STRETCH = 1 << 16


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def lower_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text with A-Z in lower case; none for a null text."""
    return _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last byte of every word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.array([1] + [x] * (n - 1), np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def word_hashes(data: np.ndarray, bounds: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words in any process.

    A word is a polynomial in its letters; sums over a stretch of text give those
    of all its words at once.
    """
    starts, ends = bounds or word_bounds(data)
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        past = max(first + 1, int(np.searchsorted(ends, low + _STRETCH, side="right")))
        high = int(ends[past - 1])
        powers, inverse = _powers(1 << max(16, (high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_LETTERS[data[low:high]] * powers[: high - low], out=sums[1:])
        a, b = starts[first:past] - low, ends[first:past] - low
        out[first:past] = mix64((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = past
    return out


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, by the sums that ``word_hashes`` uses."""
    step, out = _STRETCH - size + 1, []
    powers, inverse = _powers(_STRETCH)
    for start in range(0, len(data) - size + 1, step):
        part = data[start : start + _STRETCH]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * powers[: len(part)], out=sums[1:])
        out.append(mix64((sums[size:] - sums[:-size]) * inverse[: len(part) - size + 1]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def return_memory() -> None:
    """Give the system what this process has freed but still holds.

    Python workers outlive their tasks, and an executor may have more of them than cores.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):  # the latter's is the C library's
        pool.release_unused()


def block_of(doc_id: Column, rows: int, per_block: int) -> Column:
    """A stable block number for each document, about ``per_block`` rows each."""
    return F.pmod(F.xxhash64(doc_id), F.lit(max(1, math.ceil(rows / per_block)))).cast("int")


def spread(df: DataFrame, key: str, groups: int) -> DataFrame:
    """Rows by ``key`` in about as many tasks as there are groups, each of which is much work."""
    return df.repartition(2 * groups, key)


def ordered_ranges(df: DataFrame, per_range: int) -> tuple[DataFrame, int]:
    """Deal rows out to sorted partitions of ascending ``doc_id``, nulls last.

    Adds ``range_no`` and ``ahead``: true for an extra copy of the document that
    follows the range, placed after its last row; the last range is followed by
    the first document.  Cut points are doc_ids that exist, so both copies are
    found without looking at other rows; only the cut points reach the driver.
    """
    found = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("doc_id").alias("low"),
        F.percentile_approx("doc_id", [i / 1000 for i in range(1, 1000)], 20_000).alias("cuts"),
    ).first()
    wanted = max(1, math.ceil(found["rows"] / per_range))
    if wanted > 1000:  # finer cuts than the thousandths above
        levels = [i / wanted for i in range(1, wanted)]
        found = df.agg(F.min("doc_id").alias("low"), F.percentile_approx("doc_id", levels, 50 * wanted).alias("cuts")).first()
    every = found["cuts"] or []
    cuts = np.array(sorted({every[i * len(every) // wanted] for i in range(1, wanted)} - {found["low"]}) if every else [], np.int64)
    low, ranges = -1 if found["low"] is None else found["low"], len(cuts) + 1

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        # the range of a document, then the range that it follows, if any
        known = ids.notna().to_numpy()
        values = ids.fillna(0).to_numpy(np.int64)
        own = np.where(known, np.searchsorted(cuts, values, side="right"), ranges - 1)
        leads = known & (np.isin(values, cuts) | (values == low))
        return pd.Series([[o, (o - 1) % ranges] if x else [o] for o, x in zip(own.tolist(), leads)])

    dealt = df.select("*", F.posexplode(places("doc_id")).alias("copy", "range_no")).withColumn("ahead", F.col("copy") == 1).drop("copy")
    return dealt.repartitionById(ranges, F.col("range_no")).sortWithinPartitions("ahead", F.col("doc_id").asc_nulls_last(), "text"), ranges
