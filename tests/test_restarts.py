"""Restarts and reruns: landing folders picked up once, stores resumed after a stop."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dyadflow.operators import feed
from dyadflow.operators.publish import CountsStore
from dyadflow.plans.feed import FEED_MONTHLY_COUNTS_SQL
from dyadflow.sources.feed_files import write_feed_files
from dyadflow.sources.tables import read_table
from dyadflow.streaming.feed import run_feed_folder_counts
from tests.compare import assert_same, duck, rows_of_spark


def _count(df):
    return feed.monthly_counts(feed.classify_lines(df))


def test_feed_folder_stream_restarts_without_rereading(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="feed-restart-")
    lines = read_table(spark, small_dir, "event_lines")
    first = F.col("file_name") < F.lit("feed/2000/")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    write_feed_files(lines.where(first), landing)
    run_feed_folder_counts(spark, landing, out, files_per_batch=16)
    write_feed_files(lines.where(~first), landing, mode="append")
    got = run_feed_folder_counts(spark, landing, out, files_per_batch=16)
    assert_same(got, duck(small_dir), FEED_MONTHLY_COUNTS_SQL)
    again = run_feed_folder_counts(spark, landing, out, files_per_batch=16)
    assert_same(again, duck(small_dir), FEED_MONTHLY_COUNTS_SQL)


def test_counts_store_resumes_after_a_stop_mid_merge(spark, small_dir):
    lines = read_table(spark, small_dir, "event_lines")
    first = F.col("file_name") < F.lit("feed/2000/")
    path = os.path.join(tempfile.mkdtemp(prefix="store-stop-"), "store")
    store = CountsStore(spark, path)
    store.apply(lines.where(first), "1", _count)
    # A stop after the second delivery's counts were written but before its file
    # list was: they don't count, whether the files come again under its id or another.
    _count(lines.where(~first)).write.parquet(f"{path}/deltas/attempt=a0-stopped")
    store.apply(lines.where(~first), "b", _count)
    assert_same(store.table(), duck(small_dir), FEED_MONTHLY_COUNTS_SQL)
    before = rows_of_spark(store.table())
    store.apply(lines, "3", _count)
    assert rows_of_spark(store.table()) == before
