"""Scored and labelled monthly dyad report.

Monthly count rows inside a month range (both ends included, filtered before
any lookup so that bad codes outside the range never matter) get the label
of their root (first two characters of the code) and a conflict/cooperation
score:

* the exact code's score when the code has a description and a score;
* otherwise the root's score (NULL if the root has none).

Without a description lookup every code counts as described.  A row whose
root has no label cannot be reported; it is returned among the rejects.
The report is not re-aggregated: the code is dropped, so equal rows repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow.functions.columns import event_root, month_text
from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.operators.lookups import described_codes, labels, scores

REPORT_COLUMNS = ["month", "source", "target", "goldstein", "qclass", "event_count"]


@dataclass
class ReportResult:
    report: DataFrame
    rejects: DataFrame


def parse_month(bound: str | date | None) -> date | None:
    """``yyyy-MM`` (or a date) to the first day of that month; None stays None."""
    if bound is None:
        return None
    if isinstance(bound, date):
        return bound.replace(day=1)
    year, month = bound.strip().split("-")[:2]
    return date(int(year), int(month), 1)


def month_range_filter(counts: DataFrame, start: str | date | None = None, end: str | date | None = None) -> DataFrame:
    """Keep months in [start, end]; a missing bound is open, a reversed range empty."""
    lo, hi = parse_month(start), parse_month(end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("month") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("month") <= F.lit(hi))
    return counts.where(cond)


def enrich(counts: DataFrame, lookups: DataFrame, use_descriptions: bool = True) -> DataFrame:
    """Attach ``root, qclass, goldstein`` to monthly rows via broadcast joins."""
    code_scores = scores(lookups).select(F.col("code").alias("cameo"), F.col("score").alias("exact_score"))
    if use_descriptions:
        code_scores = code_scores.join(
            described_codes(lookups).select(F.col("code").alias("cameo"), F.lit(True).alias("described")),
            "cameo",
            "full",
        )
    else:
        code_scores = code_scores.withColumn("described", F.lit(True))
    roots = labels(lookups).join(
        scores(lookups).select(F.col("code").alias("root"), F.col("score").alias("root_score")), "root", "left"
    )
    rows = counts.withColumn("root", event_root("cameo"))
    joined = rows.join(broadcast_if_small(code_scores), "cameo", "left").join(broadcast_if_small(roots), "root", "left")
    described = F.coalesce(F.col("described"), F.lit(False)) if use_descriptions else F.lit(True)
    goldstein = F.when(described & F.col("exact_score").isNotNull(), F.col("exact_score")).otherwise(F.col("root_score"))
    return joined.withColumn("goldstein", goldstein)


def build_report(
    counts: DataFrame,
    lookups: DataFrame,
    start: str | date | None = None,
    end: str | date | None = None,
    use_descriptions: bool = True,
) -> ReportResult:
    """Report rows for months in [start, end], plus the rows rejected for an unknown root.

    ``counts`` has ``month, source, target, cameo, event_count``;
    ``lookups`` is the output of :func:`dyadflow.operators.lookups.load_lookups`.
    """
    enriched = enrich(month_range_filter(counts, start, end), lookups, use_descriptions)
    report = enriched.where(F.col("qclass").isNotNull()).select(
        month_text("month").alias("month"),
        "source",
        "target",
        F.col("goldstein").cast("double").alias("goldstein"),
        "qclass",
        F.col("event_count").cast("long").alias("event_count"),
    )
    rejects = enriched.where(F.col("qclass").isNull()).select(
        "month", "source", "target", "cameo", "event_count", F.lit("unknown_root").alias("reason")
    )
    return ReportResult(report, rejects)


def keyed(report: DataFrame) -> DataFrame:
    """Report rows as (dyad key, value) pairs; keys may repeat, nothing is merged."""
    return report.select(
        F.struct("month", "source", "target").alias("dyad"),
        F.struct("goldstein", "qclass", "event_count").alias("value"),
    )
