"""Lookup files: code scores, root labels and code descriptions.

Each lookup arrives as numbered text lines (``line_no``, ``line``).  A line
is stripped of white space at both ends; empty lines and ``#`` comments are
skipped; the rest is split at the first delimiter into code and value, the
value kept exactly (inner commas and leading spaces stay).  A line without
the delimiter is an error.  When a code repeats, the greatest ``line_no``
wins, as a later assignment overwrites an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE = "score"
LABEL = "label"
DESCRIPTION = "description"

# Delimiter between code and value in each lookup file.
DELIMITERS = {SCORE: " ", LABEL: ",", DESCRIPTION: ","}


def parse_lookup(lines: DataFrame, lookup: str, delimiter: str | None = None) -> DataFrame:
    """Parse one lookup's lines into ``lookup, code, value`` (one row per code)."""
    delimiter = DELIMITERS[lookup] if delimiter is None else delimiter
    stripped = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    text = F.col("text")
    pos = F.instr(text, delimiter)
    code = F.when(
        pos == 0,
        F.raise_error(F.concat(F.lit(f"{lookup} lookup line without '{delimiter}': "), text)),
    ).otherwise(F.substr(text, F.lit(1), pos - 1))
    parsed = (
        lines.select("line_no", stripped.alias("text"))
        .where((text != "") & ~text.startswith("#"))
        .select("line_no", code.alias("code"), F.substr(text, pos + 1).alias("value"))
    )
    return parsed.groupBy("code").agg(F.max_by("value", "line_no").alias("value")).select(
        F.lit(lookup).alias("lookup"), "code", "value"
    )


def load_lookups(score_lines: DataFrame, label_lines: DataFrame, description_lines: DataFrame | None) -> DataFrame:
    """All lookups as one keyed table ``lookup, code, value``."""
    parts = [parse_lookup(score_lines, SCORE), parse_lookup(label_lines, LABEL)]
    if description_lines is not None:
        parts.append(parse_lookup(description_lines, DESCRIPTION))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scores(lookups: DataFrame) -> DataFrame:
    """``code, score`` with the score as DOUBLE."""
    return lookups.where(F.col("lookup") == SCORE).select(
        "code", F.col("value").try_cast("double").alias("score")
    )


def labels(lookups: DataFrame) -> DataFrame:
    """``root, qclass``."""
    return lookups.where(F.col("lookup") == LABEL).select(F.col("code").alias("root"), F.col("value").alias("qclass"))


def described_codes(lookups: DataFrame) -> DataFrame:
    """``code`` of every code that has a description."""
    return lookups.where(F.col("lookup") == DESCRIPTION).select("code")


def with_code_score(df: DataFrame, lookups: DataFrame, code_col: str = "cameo_code", out_col: str = "score") -> DataFrame:
    """Add the code's own score, else its root's score, else NULL."""
    from dyadflow.functions.columns import event_root
    from dyadflow.operators.dimensions import broadcast_if_small

    table = broadcast_if_small(scores(lookups))
    exact = table.select(F.col("code").alias("_exact_code"), F.col("score").alias("_exact_score"))
    root = table.select(F.col("code").alias("_root_code"), F.col("score").alias("_root_score"))
    return (
        df.join(exact, F.col(code_col) == F.col("_exact_code"), "left")
        .join(root, event_root(code_col) == F.col("_root_code"), "left")
        .withColumn(out_col, F.coalesce("_exact_score", "_root_score"))
        .drop("_exact_code", "_exact_score", "_root_code", "_root_score")
    )
