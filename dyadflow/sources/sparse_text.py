"""Sparse labelled features as text lines ``label index:value index:value ...``.

Indices ascend from 1.  Many learning tools read this format, Spark's ``libsvm``
source among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sparse_text(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``label`` (a number) and ``features``, a list of (index, value) in ascending order of index."""
    pairs = F.transform("features", lambda x: F.concat_ws(":", x["index"].cast("string"), x["value"].cast("string")))
    rows.select(F.concat_ws(" ", F.col("label").cast("string"), pairs).alias("line")).write.mode(mode).text(path)


def read_sparse_text(spark: SparkSession, path: str) -> DataFrame:
    """``label``, ``indices`` and ``values`` of every line; the number of features need not be known.

    Blank lines and what follows a '#' are skipped.  A part that is no number ends the job.
    """
    parts = F.split(F.trim(F.regexp_replace("value", r"#.*|\s+", " ")), " +")
    lines = spark.read.text(path).select(parts.alias("parts")).where(F.col("parts")[0] != "")
    pairs = F.transform(F.slice("parts", 2, F.size("parts")), lambda p: F.split(p, ":"))
    return lines.select(F.col("parts")[0].cast("double").alias("label"), pairs.alias("pairs")).select(
        "label", F.transform("pairs", lambda p: p[0].cast("int")).alias("indices"), F.transform("pairs", lambda p: p[1].cast("double")).alias("values")
    )
