"""Column helpers for texts, built from Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text (runs without ASCII white space); none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda w: w != "")


def ngram_hashes(items: Column, n: int) -> Column:
    """One hash for each run of ``n`` neighbouring strings, in order; none if there are fewer."""

    def runs(hashes: Column) -> Column:
        shifted = [F.slice(hashes, k + 1, F.size(hashes)) for k in range(n)]
        return F.slice(F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run)), 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))

    return let(F.transform(items, lambda item: F.xxhash64(item)), runs)
