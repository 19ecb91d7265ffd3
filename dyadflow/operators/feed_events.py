"""Typed events from raw feed lines, with every field of the feed.

A line has 20 tab-separated fields.  Lines that don't, or whose date or numbers
can't be read, are set aside with a reason; header lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import strict_ymd_date
from dyadflow.operators.feed import BAD_DATE, DATA, HEADER, HEADER_DATE
from dyadflow.sources.feed_files import read_feed_files

#: Fields of a line, in order, with their types.
FIELDS = {
    "event_id": "bigint", "event_date": "date", "source_name": "string", "source_sectors": "array<string>", "source_country": "string",
    "event_text": "string", "cameo_code": "string", "intensity": "double", "target_name": "string", "target_sectors": "array<string>",
    "target_country": "string", "story_id": "bigint", "sentence_number": "int", "publisher": "string", "city": "string", "district": "string",
    "province": "string", "location_country": "string", "latitude": "double", "longitude": "double",
}
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
#: What a number looks like; white space and exponents are not part of it.
SHAPES = {"bigint": r"^-?[0-9]+\z", "int": r"^-?[0-9]+\z", "double": r"^-?[0-9]+(\.[0-9]+)?\z"}


def _typed(text: Column, kind: str) -> Column:
    """A field in its type; NULL if it is empty or unreadable."""
    if kind == "string":
        return text
    if kind == "date":
        return strict_ymd_date(text)
    if kind == "array<string>":
        return F.filter(F.transform(F.split(text, ",", -1), lambda part: F.regexp_replace(part, r"(?U)^\s+|\s+\z", "")), lambda part: part != "")
    return F.when(text.rlike(SHAPES[kind]), text.try_cast(kind))


def parse_events(lines: DataFrame) -> DataFrame:
    """Each feed line with its kind and its typed fields.

    ``lines`` has file_name, line_no and line.  ``kind`` is header, data, or the
    reason why the line can't be read: field_count, bad_date or bad_number.  An
    empty number is NULL, but an event needs its id.
    """
    split = lines.select("file_name", "line_no", "line", F.split("line", "\t", -1).alias("_fields"))
    text = {name: F.get("_fields", F.lit(i)) for i, name in enumerate(FIELDS)}
    parsed = split.select("*", *[_typed(text[name], kind).alias(name) for name, kind in FIELDS.items()])
    unreadable = F.col("event_id").isNull()
    for name, kind in FIELDS.items():
        if kind in SHAPES:
            unreadable |= F.col(name).isNull() & (text[name] != "")
    kind = (
        F.when(text["event_date"] == HEADER_DATE, HEADER)
        .when(F.size("_fields") != len(FIELDS), FIELD_COUNT)
        .when(F.col("event_date").isNull(), BAD_DATE)
        .when(unreadable, BAD_NUMBER)
        .otherwise(DATA)
    )
    return parsed.withColumn("kind", kind).drop("_fields")


def last_delivered(parsed: DataFrame) -> DataFrame:
    """One row per event id: its readable line in the last file by name, and there the last line."""
    order = Window.partitionBy("event_id").orderBy("file_name", "line_no")
    good = parsed.where(F.col("kind") == DATA).select(*FIELDS, "file_name", "line_no")
    return good.withColumn("_later", F.lead(F.lit(1)).over(order)).where("_later is null").select(*FIELDS, "file_name")


def unreadable_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside: file_name, line_no, line and reason."""
    return parsed.where(~F.col("kind").isin(HEADER, DATA)).select("file_name", "line_no", "line", F.col("kind").alias("reason"))


def load_feed_folder(spark: SparkSession, folder: str, table: str, rejects_table: str) -> None:
    """Load every ``.tab`` file under a folder into a new table of typed events, and its unreadable lines into another.

    Fails if one of the tables exists.
    """
    parsed = parse_events(read_feed_files(spark, folder))
    unreadable_lines(parsed).write.format("parquet").saveAsTable(rejects_table)
    last_delivered(parsed).write.format("parquet").saveAsTable(table)
