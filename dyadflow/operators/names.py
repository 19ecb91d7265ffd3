"""Near-duplicate spellings: exact candidate generation without comparing all pairs.

Two strings within edit distance k share a string reachable from each by at
most k single-character deletions (a substitution is one deletion on each
side, an insertion or deletion one on the longer side).  Joining names on
their deletion variants therefore finds every pair within distance k; the
exact Levenshtein distance is then checked on those candidates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadflow.functions.columns import ascii_only


def _one_deletion(s: Column) -> Column:
    """All strings made by deleting one character of ``s`` (empty for '')."""
    return F.when(
        F.length(s) > 0,
        F.transform(
            F.sequence(F.lit(1), F.length(s)),
            lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)),
        ),
    ).otherwise(F.array().cast("array<string>"))


def deletion_variants(s: Column, k: int = 2) -> Column:
    """``s`` and every string made from it by at most ``k`` deletions."""
    level = F.array(s)
    out = level
    for _ in range(k):
        level = F.array_distinct(F.flatten(F.transform(level, _one_deletion)))
        out = F.concat(out, level)
    return F.array_distinct(out)


def close_name_pairs(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``name_a < name_b`` within ``max_distance`` edits or equal once non-ASCII is deleted.

    ``names`` has one column ``name`` of distinct strings.
    """
    keyed = names.select("name", F.explode(deletion_variants(F.col("name"), max_distance)).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    by_edit = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.name") < F.col("b.name"))).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")
    )
    folded = names.select("name", ascii_only("name").alias("key"))
    fa, fb = folded.alias("a"), folded.alias("b")
    by_ascii = fa.join(fb, (F.col("a.key") == F.col("b.key")) & (F.col("a.name") < F.col("b.name"))).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")
    )
    pairs = by_edit.unionByName(by_ascii).distinct()
    scored = pairs.select(
        "name_a",
        "name_b",
        F.levenshtein("name_a", "name_b").alias("distance"),
        (ascii_only("name_a") == ascii_only("name_b")).alias("ascii_equal"),
    )
    return scored.where((F.col("distance") <= max_distance) | F.col("ascii_equal"))
