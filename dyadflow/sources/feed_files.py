"""Raw feed files (``*.tab``) read as numbered lines, and written back from lines.

Batch reads split files across tasks and number lines per split; the
streaming reader takes each newly landed file whole (files land one at a
time and are bounded by the delivery).  The
lines DataFrame has the same shape as the ``event_lines`` table:
``file_name, line_no, line``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.operators.dimensions import broadcast_if_small


def split_file_lines(files: DataFrame, name_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """One row per line of each whole-file text, numbered from 1.

    A final line break does not start an extra empty line; blank lines
    inside the file are kept.  Windows line ends are kept in the line text
    (the feed is tab-separated text written with ``\\n``).
    """
    text = F.col(text_col)
    body = F.when(text.endswith("\n"), F.expr(f"substring({text_col}, 1, length({text_col}) - 1)")).otherwise(text)
    return files.select(F.col(name_col).alias("file_name"), F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def _number_within_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running line index within each (file, split), carried across a task's batches.

    A task reads its splits front to back, so the order of rows inside a
    split is the order of lines in the file.
    """
    seen: dict[tuple[str, int], int] = {}
    for pdf in batches:
        keys = list(zip(pdf["file_name"], pdf["block_start"]))
        start = pd.Series([seen.get(k, 0) for k in keys], index=pdf.index)
        local = pdf.groupby(["file_name", "block_start"], sort=False).cumcount()
        pdf = pdf.assign(pos=(start + local).astype("int64"))
        for k, n in pdf.groupby(["file_name", "block_start"], sort=False).size().items():
            seen[k] = seen.get(k, 0) + int(n)
        yield pdf


def read_unnumbered_feed(spark: SparkSession, path: str, pattern: str = "*.tab") -> DataFrame:
    """The lines of the same files with a NULL ``line_no``, for what needs no numbers."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(path)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def read_feed_files(spark: SparkSession, path: str, pattern: str = "*.tab") -> DataFrame:
    """Lines of every file matching ``pattern`` under ``path`` (recursively), numbered from 1.

    Files are read line by line and split across tasks like any text input
    (no file is ever held whole).  Each split numbers its own lines; a
    split's first line number is the count of lines in the file's earlier
    splits, from a table with one row per split.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )
    )
    local = raw.mapInPandas(_number_within_splits, "file_name string, block_start long, line string, pos long")
    sizes = raw.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "block_start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = local.join(broadcast_if_small(offsets), ["file_name", "block_start"])
    return numbered.select("file_name", (F.col("offset") + F.col("pos") + 1).cast("long").alias("line_no"), "line")


def write_feed_files(lines: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write feed lines back as text, one folder per original file, lines in order.

    Each file's lines go to one task (hash partitioning by file name), are
    ordered by line number and written as one part file under
    ``folder/file_name=<escaped name>/``.  Use ``mode="append"`` to land a
    further delivery in the same folder.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode(mode)
        .partitionBy("file_name")
        .text(folder)
    )
