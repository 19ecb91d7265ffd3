"""Streaming counts of raw feed files as they land in a folder.

Each new file is read once, whole (its lines keep their numbers), parsed,
its rejected lines quarantined per file, and its counts added to the
running totals.  The file source's log in the checkpoint makes sure a
restart never re-reads a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.operators import feed
from dyadflow.sources.feed_files import split_file_lines
from dyadflow.streaming.io import batch_log_writer, run_available, summed_per_key


def run_feed_folder_counts(spark: SparkSession, folder: str, out: str, files_per_batch: int = 64) -> DataFrame:
    """Running monthly counts over feed files arriving under ``folder``.

    Files are recognised by path; a file written as ``.../file_name=<name>/part-*``
    takes ``<name>`` as its file name, any other file its path.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    extracted = F.regexp_extract("path", r"file_name=([^/]+)/[^/]*$", 1)
    named = files.select(
        # The path is a URI (percent-encoded) of a folder name that is itself
        # escaped, so the original name is decoded twice.
        F.when(extracted != "", F.url_decode(F.url_decode(extracted))).otherwise(F.col("path")).alias("file_name"), "value"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_lines(split_file_lines(batch)).persist()
        batch_log_writer(f"{out}/counts", feed.COUNT_KEYS, ["event_count"])(feed.monthly_counts(classified), batch_id)
        feed.rejected_lines(classified).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        classified.unpersist()

    run_available(named.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    totals = summed_per_key(spark, f"{out}/counts", feed.COUNT_KEYS, ["event_count"])
    return totals.select(*feed.COUNT_KEYS, F.col("event_count").cast("long").alias("event_count"))
