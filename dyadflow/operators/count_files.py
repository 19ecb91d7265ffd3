"""Stored monthly count files, loaded into named tables.

A line is ``yyyy-MM,source,target,cameo,count``.  Files may end with a tally
``File count,N``, which is no count.  The first three commas and the last one
separate fields; all text between is the code.  White space around a field is
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TALLY_FIELD = "File count"
COUNT_LINE = r"(?s)^([^,]*),([^,]*),([^,]*),(.*),([^,]*)$"
OUTER_SPACE = r"(?U)^\s+|\s+$"


def parsed_count_lines(lines: DataFrame) -> DataFrame:
    """``date, source, target, cameo, count`` and ``malformed``, the line itself if it isn't one of counts.

    Input column: ``value``.  Tally lines are dropped.  A malformed line has too
    few fields, no month or no whole number.
    """
    field = lambda i: F.regexp_replace(F.regexp_extract("value", COUNT_LINE, i), OUTER_SPACE, "")
    parsed = lines.where(F.substring_index("value", ",", 1) != TALLY_FIELD).select(
        "value", field(1).alias("month"), field(2).alias("source"), field(3).alias("target"), field(4).alias("cameo"), field(5).alias("n")
    )
    month = F.when(F.col("month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd"))
    count = F.when(F.col("n").rlike("^[0-9]+$"), F.col("n").try_cast("long"))
    return parsed.select(
        month.alias("date"), "source", "target", "cameo", count.alias("count"), F.when(month.isNull() | count.isNull(), F.col("value")).alias("malformed")
    )


def load_count_files(spark: SparkSession, folder: str, table: str, location: str | None = None) -> DataFrame:
    """Load every file of a folder into a new ``table``: all of their lines or, if one is malformed, none.

    Files are read once.  A malformed line ends the writing job, which then
    leaves no table behind; the error shows the line.  ``location`` is where
    the table's files go, by default into the warehouse.
    """
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} exists")
    parsed = parsed_count_lines(spark.read.text(folder))
    bad = F.col("malformed").isNotNull()
    error = F.raise_error(F.concat(F.lit("malformed count line: "), F.col("malformed")))
    rows = parsed.select(F.when(bad, error.cast("date")).otherwise(F.col("date")).alias("date"), "source", "target", "cameo", "count")
    writer = rows.write.format("parquet").mode("errorifexists")
    (writer.option("path", location) if location else writer).saveAsTable(table)
    return spark.table(table)
