"""Feed files written back from lines and read again, split into many small pieces."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dyadflow.sources.feed_files import read_feed_files, write_feed_files
from dyadflow.sources.tables import read_table


def test_line_numbers_survive_small_splits(spark, small_dir):
    folder = os.path.join(tempfile.mkdtemp(prefix="feed-splits-"), "landing")
    lines = read_table(spark, small_dir, "event_lines")
    write_feed_files(lines, folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_feed_files(spark, folder, "*.txt")
        assert back.rdd.getNumPartitions() > 100
        name = F.url_decode(F.url_decode(F.regexp_extract("file_name", r"file_name=([^/]+)/", 1)))
        got = back.select(name.alias("file_name"), "line_no", "line").persist()
        assert got.count() == lines.count()
        assert got.exceptAll(lines).count() == 0 and lines.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_report_from_stored_counts_and_lookup_files(spark, small_dir):
    from dyadflow.plans import feed as plans
    from tests.compare import rows_of_spark

    scratch = tempfile.mkdtemp(prefix="report-files-")
    paths = {}
    for name in ("score_lines", "label_lines", "description_lines"):
        paths[name] = os.path.join(scratch, name)
        read_table(spark, small_dir, name).orderBy("line_no").coalesce(1).select("line").write.text(paths[name])
    counts_path = os.path.join(scratch, "counts")
    plans.feed_monthly_counts(spark, small_dir).write.partitionBy("month").parquet(counts_path)
    result = plans.report_from_files(
        spark, counts_path, paths["score_lines"], paths["label_lines"], paths["description_lines"], "1995-01", "1996-01"
    )
    assert rows_of_spark(result.report) == rows_of_spark(plans.dyad_report(spark, small_dir))
    no_desc = plans.report_from_files(spark, counts_path, paths["score_lines"], paths["label_lines"], None, "1995-01", "1996-01")
    assert rows_of_spark(no_desc.report) == rows_of_spark(plans.dyad_report_no_descriptions(spark, small_dir))
