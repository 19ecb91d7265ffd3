"""Archive web pages as WARC records, storing each large payload once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.warc import read_archives, write_archives
from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.session import work_path
from dyadflow.sources.tables import read_table

#: Payloads from this size on are stored once; later copies refer to them.
MIN_SHARED_BYTES = 1000
#: Pages with one payload are dealt to so many groups when they look up its record.
_SPREAD = 16


def page_records(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Archive records of pages with the columns page_id, url and html.

    Of pages with equal html of at least ``min_bytes``, that with the largest
    page_id is a response and the others revisit it.  All other pages are
    responses.  A null html is empty.  Rows that share the largest page_id are
    all responses, as are rows of which none has a page_id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    large = sized.where(F.col("payload_bytes") >= min_bytes)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("copies")).where("copies > 1 and last is not null")
    # a payload that very many pages have is looked up in several tasks
    lookup = shared.select("digest", "last", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("salt"))
    salted = sized.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SPREAD)).cast("int"))
    found = salted.join(broadcast_if_small(lookup), ["digest", "salt"], "left")
    revisit = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last")) & (F.col("payload_bytes") >= min_bytes)
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return found.select(
        urn("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, urn("last")).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.col("digest")).alias("payload_digest"),
        F.lit("text/html; charset=utf-8").alias("payload_type"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as archives and describe them from what is read back."""
    path = work_path(spark, "web-archives")
    write_archives(page_records(read_table(spark, base_dir, "pages")), path)
    records = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(-?[0-9]*)>$", 1), F.lit("")).cast("long")
    # a response's digest is taken from its payload as read, a revisit's from its header
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
