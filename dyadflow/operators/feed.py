"""Raw tab-separated event feed: classify lines, count events per month.

A feed line is split on tabs with no quoting.  Zero-based field 1 is the
event date, 4 the source country, 6 the event code and 10 the target country.
A line whose field 1 is exactly ``Event Date`` is a header, wherever it
occurs.  Other lines are data; a data line with fewer than 11 fields is
rejected as ``short`` and one whose date is not a real year-month-day date
(1- or 2-digit month and day) as ``bad_date``.  Rejected lines are set aside
with their reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadflow.functions.columns import ascii_only, clean_country, month_start, month_text, strict_ymd_date

HEADER_DATE = "Event Date"
MIN_FIELDS = 11

HEADER = "header"
DATA = "data"
SHORT = "short"
BAD_DATE = "bad_date"

COUNT_KEYS = ["month", "source", "target", "cameo"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse feed lines once into their kind and the fields the counts need.

    Input columns: ``file_name``, ``line_no``, ``line``.  Output adds
    ``kind`` (header, data, short or bad_date) and, for data lines, ``month``,
    ``source``, ``target`` and ``cameo``.  Row-local, so it never shuffles.
    """
    fields = F.split(F.col("line"), "\t", -1)
    n_fields = F.size(fields)
    date_text = F.get(fields, 1)
    event_date = strict_ymd_date(date_text)
    kind = (
        F.when((n_fields >= 2) & (date_text == HEADER_DATE), F.lit(HEADER))
        .when(n_fields < MIN_FIELDS, F.lit(SHORT))
        .when(event_date.isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(DATA))
    )
    is_data = kind == DATA
    return lines.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        F.when(is_data, month_start(event_date)).alias("month"),
        F.when(is_data, clean_country(F.get(fields, 4))).alias("source"),
        F.when(is_data, clean_country(F.get(fields, 10))).alias("target"),
        F.when(is_data, F.get(fields, 6)).alias("cameo"),
    )


def monthly_counts(classified: DataFrame) -> DataFrame:
    """Count data lines per month, source, target and code (no de-duplication).

    A partial aggregation runs before the shuffle, so a hot dyad costs one
    pre-aggregated row per map task, not one row per event.
    """
    return (
        classified.where(F.col("kind") == DATA)
        .groupBy(*COUNT_KEYS)
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot be counted, unchanged, with their reason."""
    return classified.where(F.col("kind").isin(SHORT, BAD_DATE)).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def header_tally(classified: DataFrame) -> DataFrame:
    """One row: the number of header lines over all files."""
    return classified.agg(F.count_if(F.col("kind") == HEADER).cast("long").alias("header_count"))


def file_inventory(classified: DataFrame) -> DataFrame:
    """Per file: lines, headers, counted and rejected lines, span of months."""
    kind = F.col("kind")
    data_month = F.when(kind == DATA, F.col("month"))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == HEADER).cast("long").alias("headers"),
        F.count_if(kind == DATA).cast("long").alias("counted"),
        F.count_if(kind.isin(SHORT, BAD_DATE)).cast("long").alias("rejected"),
        F.min(data_month).alias("first_month"),
        F.max(data_month).alias("last_month"),
    )


def count_line(month: Column, source: Column, target: Column, cameo: Column, count: Column) -> Column:
    """``yyyy-MM,source,target,cameo,count`` with non-ASCII characters deleted."""
    joined = F.concat_ws(",", month_text(month), source, target, cameo, count.cast("string"))
    return ascii_only(joined)


def text_export_lines(counts: DataFrame, tally: DataFrame | None = None) -> DataFrame:
    """Counts as headerless comma-joined ASCII lines, plus ``File count,N``.

    ASCII stripping follows grouping, so two groups may give equal lines;
    both are kept.  ``tally`` is the one-row output of :func:`header_tally`.
    """
    lines = counts.select(
        count_line(F.col("month"), F.col("source"), F.col("target"), F.col("cameo"), F.col("event_count")).alias("line")
    )
    if tally is None:
        return lines
    sentinel = tally.select(F.concat(F.lit("File count,"), F.col("header_count").cast("string")).alias("line"))
    return lines.unionByName(sentinel)
