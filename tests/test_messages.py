"""Change messages applied in any order and over restarts.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from dyadflow.streaming.io import parquet_stream
from dyadflow.streaming.messages import apply_messages, json_value, set_aside_messages

ROW = StructType().add("day", "date").add("code", "string").add("n", "double").add("tags", ArrayType(StringType()))
MESSAGE = "key string, time timestamp, value string"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1, hour)


MESSAGES = [
    ("a", at(1), '{"code":"010","n":0.1,"tags":[]}'), ("a", at(3), None), ("a", at(2), '{"code":"011"}'),
    ("b", at(1), None), ("b", at(2), '{"day":"2001-02-03","code":"é ,\\"","tags":["x",null]}'), ("b", at(2), '{"day":"2001-02-03","code":"é ,\\"","tags":["x",null]}'),
    ("c", at(5), '{"code":"1"}'), ("c", at(4), '{"code":"2"}'), ("c", at(6), "{damaged"), (None, at(1), '{"code":"3"}'), ("d", None, '{"code":"4"}'), ("e", at(1), "{broken"),
]
WANTED = {("b", dt.date(2001, 2, 3), 'é ,"', None, ("x", None), at(2)), ("c", None, "1", None, None, at(5))}


@pytest.mark.parametrize("backwards", [False, True])
def test_latest_message_holds_in_any_order(spark, tmp_path, backwards):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = MESSAGES[::-1] if backwards else MESSAGES
    got = None
    for i in range(0, len(rows), 3):  # each run resumes where the last one stopped
        spark.createDataFrame(rows[i : i + 3], MESSAGE).coalesce(1).write.mode("append").parquet(source)
        got = apply_messages(spark, parquet_stream(spark, source, 1), ROW, out, snapshot_every=2)
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got.collect()} == WANTED
    assert {r["key"] for r in set_aside_messages(spark, out).collect()} == {"c", None, "d", "e"}


def test_values_read_back_exactly(spark):
    rows = [(dt.date(1, 1, 1), "007", 1e-320, []), (None, "", -0.1, None), (dt.date(9999, 12, 31), "\n \x00", 1 / 3, [""])]
    table = spark.createDataFrame(rows, ROW)
    back = table.select(json_value(ROW.names).alias("value")).select(F.from_json("value", ROW).alias("r")).select("r.*")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
