"""Stores, exports and round trips: equal to the batch answers, idempotent, all-or-nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from dyadflow.operators.publish import CountsStore, ValidationError, publish_counts
from dyadflow.plans import feed as feed_plans
from dyadflow.session import new_table_name
from dyadflow.sources.feed_files import read_feed_files, write_feed_files
from dyadflow.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of_spark


COUNT_SCHEMA = "month date, source string, target string, cameo string, event_count bigint"


def test_publish_rejects_bad_rows_and_writes_nothing(spark):
    table, path = new_table_name("bad_counts"), os.path.join(tempfile.mkdtemp(prefix="publish-"), "table")
    bad = spark.createDataFrame(
        [(dt.date(1995, 1, 1), "A", "B", "010", 1), (dt.date(1995, 1, 1), "A", "B", "010", 2), (dt.date(1995, 2, 1), None, "B", "010", 1)],
        COUNT_SCHEMA,
    )
    with pytest.raises(ValidationError):
        publish_counts(bad, table, location=path)
    assert not os.path.exists(path) and not spark.catalog.tableExists(table)


def test_publish_append_continues_ids(spark):
    name, path = new_table_name("counts"), os.path.join(tempfile.mkdtemp(prefix="publish-"), "table")
    first = spark.createDataFrame([(dt.date(1995, 1, 1), "Kesh  North", "B", "010", 3), (dt.date(1995, 2, 1), "A", "B", "0874", 1)], COUNT_SCHEMA)
    second = spark.createDataFrame([(dt.date(1995, 3, 1), "Sålvik", "B", "13", 2)], COUNT_SCHEMA)
    publish_counts(first, name, mode="overwrite", location=path)
    publish_counts(second, name, mode="append")
    rows = sorted(rows_of_spark(spark.sql(f"SELECT * FROM {name}").select("id", "date", "source")))
    assert sorted(r[0] for r in rows) == [1, 2, 3]
    assert {r[2] for r in rows} == {"Kesh  North", "A", "Sålvik"}


def test_counts_store_rerun_changes_nothing(spark, small_dir):
    lines = read_table(spark, small_dir, "event_lines")
    store = CountsStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "store"))
    from dyadflow.operators import feed

    def count(df):
        return feed.monthly_counts(feed.classify_lines(df))

    store.apply(lines, "a", count)
    once = rows_of_spark(store.table())
    store.apply(lines, "a", count)
    store.apply(lines, "b", count)
    assert rows_of_spark(store.table()) == once
    # a delivery that comes again without its files would take their counts away
    with pytest.raises(ValueError, match="missing now"):
        store.apply(lines.where("file_name > 'feed/2000'"), "a", count)
    assert rows_of_spark(store.table()) == once


def test_preaggregate_from_files_equals_table(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="feedfiles-")
    lines = read_table(spark, small_dir, "event_lines")
    write_feed_files(lines, os.path.join(scratch, "landing"))
    back = read_feed_files(spark, os.path.join(scratch, "landing"), "*.txt")
    assert back.count() == lines.count()
    out = feed_plans.preaggregate_files(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "out"), "*.txt")
    got = spark.read.parquet(out["counts"]).select("month", "source", "target", "cameo", "event_count")
    assert_same(got, duck(small_dir), feed_plans.FEED_MONTHLY_COUNTS_SQL)
    observed = out["tallies"]
    assert observed["lines"] == lines.count() == observed["headers"] + observed["counted"] + observed["rejected"]
    tally = spark.read.parquet(out["header_tally"]).first()[0]
    assert observed["headers"] == tally
    assert tally == duck(small_dir).execute(feed_plans.FEED_HEADER_TALLY_SQL).fetchone()[0]
