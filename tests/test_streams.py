"""Streaming jobs: final results equal the batch answers; restarts neither lose nor double count."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dyadflow.functions.distributions import student_t_two_sided
from dyadflow.plans import archive, streams
from dyadflow.streaming import jobs
from dyadflow.streaming.io import parquet_stream
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (streams.event_stream_latest_counts, archive.ARCHIVE_MONTHLY_COUNTS_SQL),
    (streams.stream_running_dyad_totals, streams.STREAM_RUNNING_DYAD_TOTALS_SQL),
    (streams.stream_daily_root_counts, streams.STREAM_DAILY_ROOT_COUNTS_SQL),
    (streams.stream_sliding_conflict, streams.STREAM_SLIDING_CONFLICT_SQL),
    (streams.stream_dyad_first_last, streams.STREAM_DYAD_FIRST_LAST_SQL),
    (streams.stream_actor_sessions, streams.STREAM_ACTOR_SESSIONS_SQL),
    (streams.stream_late_arrivals, streams.STREAM_LATE_ARRIVALS_SQL),
    (streams.stream_publisher_blocklist, streams.STREAM_PUBLISHER_BLOCKLIST_SQL),
    (streams.stream_score_rank, streams.STREAM_SCORE_RANK_SQL),
    (streams.stream_query_metrics, streams.STREAM_QUERY_METRICS_SQL),
    (streams.stream_event_story_join, streams.STREAM_EVENT_STORY_JOIN_SQL),
    (streams.event_feed_union, streams.EVENT_FEED_UNION_SQL),
]


def _cols(df, sql_con, sql):
    return sql_con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_batch(spark, small_dir, query, sql):
    df = query(spark, small_dir)
    con = duck(small_dir)
    names = [d[0] for d in _cols(df, con, sql)]
    assert_same(df.select(*names), con, sql)


def test_welch(spark, small_dir):
    got = streams.publisher_welch_test(spark, small_dir).first()
    want = duck(small_dir).execute(streams.PUBLISHER_WELCH_TEST_SQL).fetchone()
    assert (got["n_a"], got["n_b"]) == want[:2]
    for a, b in zip((got["mean_a"], got["mean_b"], got["t"], got["dof"]), want[2:]):
        assert math.isclose(a, b, rel_tol=1e-9)
    assert math.isclose(got["p_value"], student_t_two_sided(want[4], want[5]), rel_tol=1e-9)


@pytest.fixture
def arrivals(spark, small_dir, monkeypatch):
    """The events as the streams get them: one pandas frame per file, in order."""
    folder = streams.arrival_files(spark, small_dir)
    monkeypatch.setattr(streams, "arrival_files", lambda *_: folder)
    rows = spark.read.parquet(folder).select("event_date", "ingested_at", "latitude", "longitude", F.col("_metadata.file_modification_time").alias("written")).toPandas()
    files = [file for _, file in rows.groupby("written")]
    assert len(files) == streams.ARRIVAL_FILES
    assert all(a["ingested_at"].max() < b["ingested_at"].min() for a, b in zip(files, files[1:]))
    return files


def test_rows_behind_the_watermark_are_dropped(spark, small_dir, arrivals):
    day = timedelta(days=1)
    # a batch closes days by the dates of earlier batches; rows of days closed before it are late
    closed, late, counts, dropped = date.min, date.min, Counter(), 0
    for file in arrivals:
        timely = [d for d in file["event_date"] if d + day > late]
        counts.update(timely)
        dropped += len(file) - len(timely)
        late, closed = closed, max(closed, file["event_date"].max() - 30 * day)
    got = {r["window_start"].date(): r["event_count"] for r in streams.stream_watermark_daily_counts(spark, small_dir).collect()}
    assert dropped > 0
    assert got == {d: n for d, n in counts.items() if d + day <= closed}


def test_location_centres_forget_earlier_batches(spark, small_dir, arrivals):
    sizes = [len(file.dropna(subset=["latitude", "longitude"])) for file in arrivals]
    centres = streams.stream_location_kmeans(spark, small_dir).collect()
    assert len(centres) == 6
    assert math.isclose(sum(c["weight"] for c in centres), sum(n * 0.9**age for age, n in enumerate(reversed(sizes))), rel_tol=1e-9)


def _stage_deliveries(spark, base_dir, folder):
    """Split the archive by arrival year into three delivery files (test input)."""
    ev = spark.read.parquet(os.path.join(base_dir, "coded_events.parquet"))
    year = F.year("ingested_at")
    parts = [ev.where(year < 1999), ev.where((year >= 1999) & (year < 2002)), ev.where(year >= 2002)]
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"delivery-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_latest_counts(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-restart-")
    staged = _stage_deliveries(spark, small_dir, os.path.join(scratch, "staged"))
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    schema = spark.read.parquet(staged[0]).schema

    def deliver(i):
        spark.read.parquet(staged[i]).write.mode("append").parquet(landing)

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)

    deliver(0)
    deliver(1)
    jobs.run_latest_counts(spark, stream(), out)
    deliver(2)
    first = rows_of_spark(jobs.run_latest_counts(spark, stream(), out))
    again = rows_of_spark(jobs.run_latest_counts(spark, stream(), out))
    want = rows_of_duck(duck(small_dir), archive.ARCHIVE_MONTHLY_COUNTS_SQL)
    assert first == want
    assert again == want


def test_restart_running_totals(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-restart-")
    staged = _stage_deliveries(spark, small_dir, os.path.join(scratch, "staged"))
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    schema = spark.read.parquet(staged[0]).schema
    spark.read.parquet(staged[0]).write.mode("append").parquet(landing)
    jobs.run_running_dyad_totals(spark, spark.readStream.schema(schema).parquet(landing), out)
    for i in (1, 2):
        spark.read.parquet(staged[i]).write.mode("append").parquet(landing)
    got = jobs.run_running_dyad_totals(spark, spark.readStream.schema(schema).parquet(landing), out)
    assert_same(got, duck(small_dir), streams.STREAM_RUNNING_DYAD_TOTALS_SQL)


def test_parquet_stream_reads_single_file_tables(spark, small_dir):
    s = parquet_stream(spark, os.path.join(small_dir, "coded_events.parquet"))
    assert s.isStreaming


def test_latest_counts_with_snapshots(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-snap-")
    staged = _stage_deliveries(spark, small_dir, os.path.join(scratch, "staged"))
    landing = os.path.join(scratch, "landing")
    for path in staged:
        spark.read.parquet(path).write.mode("append").parquet(landing)
    schema = spark.read.parquet(staged[0]).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(scratch, "out")
    got = jobs.run_latest_counts(spark, stream, out, snapshot_every=2)
    assert os.path.isdir(os.path.join(out, "snapshot", "upto=1"))
    assert_same(got, duck(small_dir), archive.ARCHIVE_MONTHLY_COUNTS_SQL)


def test_batch_log_snapshots_keep_views_exact(spark):
    from dyadflow.streaming.io import batch_log_writer, latest_per_key, summed_per_key

    root = tempfile.mkdtemp(prefix="batch-log-")
    latest_path, sum_path = os.path.join(root, "latest"), os.path.join(root, "sum")
    write_latest = batch_log_writer(latest_path, ["k"], snapshot_every=2)
    write_sum = batch_log_writer(sum_path, ["k"], ["v"], snapshot_every=2)
    # Made-up keyed updates for the test, one DataFrame per micro-batch.
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7), ("c", 1)], [("a", 3)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v bigint")
        write_latest(df, i)
        write_sum(df, i)
    assert os.path.isdir(os.path.join(latest_path, "_snapshot", "upto=3"))
    assert {tuple(r) for r in latest_per_key(spark, latest_path, ["k"]).collect()} == {("a", 3), ("b", 7), ("c", 1)}
    assert {tuple(r) for r in summed_per_key(spark, sum_path, ["k"], ["v"]).collect()} == {("a", 6), ("b", 8), ("c", 6)}
