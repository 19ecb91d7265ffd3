"""Quality rules: repetition inside a document, and lines that a host repeats
over many of its documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.expressions import SPACE_RUN, WORD, let, ngram_hashes, words
from dyadflow.session import ensure_checkpoint_dir
from dyadflow.sources.tables import read_table

SYMBOL = "[#*$%&|<>]"
#: A line is boilerplate if at least so many documents of a host have it, however large the host is.
LINE_DOCS = 20
#: A document goes if boilerplate makes up more than this share of its characters.
DEPLETED = 0.5


def _repeated_words(items: Column) -> Column:
    """Words that lie in a 5-word window found at least twice in the text."""

    def covered(places: Column) -> Column:
        # each window adds its words up to the start of the next repeated one
        after = F.slice(places, 2, F.size(places))
        gaps = F.transform(after, lambda p, i: F.least(F.lit(5), p - F.get(places, i)))
        return F.aggregate(gaps, F.lit(5), lambda total, gap: total + gap)

    def places(marked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(marked, i)["hash"] == x["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(marked, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(let(marked, places), covered))

    return let(ngram_hashes(items, 5), count)


def repetition_signals(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts, and ``base_failed``, to documents with a ``text``.

    A null text has no words and fails, as does a text of under ten words or one
    with over a fifth of its words in repeated 5-word windows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    kept = [c for c in docs.columns if c not in added]
    return docs.withColumn("_counts", counts).select(
        *kept,
        "_counts.n_words",
        "_counts.word_chars",
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        "_counts.n_repeat_words",
        ((F.col("_counts.n_words") < 10) | (100 * F.col("_counts.n_repeat_words") > 20 * F.col("_counts.n_words"))).alias("base_failed"),
    )


def normal_line(line: Column) -> Column:
    """A line in lower case with single spaces, so that layout does not hide a repeat."""
    return F.trim(F.regexp_replace(F.lower(line), SPACE_RUN, " "))


def boilerplate_share(docs: DataFrame, line_docs: int = LINE_DOCS) -> DataFrame:
    """Share of each document's line characters that lies in its host's boilerplate.

    ``docs`` has doc_id, source (the host) and text.  Returns doc_id, text_hash,
    removed (hashes of the boilerplate lines) and share, for documents that have
    any.  Equal texts count as one document, so copies make no boilerplate.
    Only hashes and lengths of lines are shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text", F.xxhash64("text").alias("text_hash"))
    lines = (
        named.select("doc_id", "host", "text_hash", F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", "host", "text_hash", normal_line(F.col("line")).alias("line"))
        .where(F.col("line") != "")
        .select("doc_id", "host", "text_hash", F.xxhash64("line").alias("line_hash"), F.length("line").alias("chars"))
    )
    # a document's equal lines are summed first, so a hot line is met once a document
    per_line = lines.groupBy("doc_id", "text_hash", "host", "line_hash").agg(F.sum("chars").alias("chars")).checkpoint()
    frequent = (
        per_line.groupBy("host", "line_hash", "text_hash").agg(F.lit(1).alias("one"))
        .groupBy("host", "line_hash").agg(F.count("one").alias("n_docs"))
        .where(F.col("n_docs") >= line_docs)
        .select("host", "line_hash", F.lit(True).alias("frequent"))
    )
    gone = F.coalesce("frequent", F.lit(False))
    return (
        per_line.join(frequent, ["host", "line_hash"], "left")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.when(gone, F.col("line_hash"))).alias("removed"), (F.sum(F.when(gone, F.col("chars")).otherwise(0)) / F.sum("chars")).alias("share"))
        .where(F.col("share") > 0)
    )


def filter_quality(docs: DataFrame, depleted: float = DEPLETED, line_docs: int = LINE_DOCS) -> DataFrame:
    """Add the repetition signals, ``clean_text`` without boilerplate lines, and ``kept``.

    A document is kept if it passes the repetition rules and boilerplate makes up
    at most ``depleted`` of it.  Needs doc_id, source and text; null texts are not kept.
    """
    shares = boilerplate_share(docs, line_docs).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    rows = repetition_signals(docs).withColumn("_text_hash", F.xxhash64("text"))
    joined = rows.join(shares, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    stays = lambda line: ~F.array_contains(F.col("removed"), F.xxhash64(normal_line(line)))
    clean = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), stays), "\n"))
    kept = ~F.col("base_failed") & (F.coalesce("share", F.lit(0.0)) <= depleted)
    columns = [c for c in rows.columns if c not in ("_text_hash", "clean_text", "kept")]
    return joined.select(*columns, clean.alias("clean_text"), kept.alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality signals and verdict of every document."""
    return filter_quality(read_table(spark, base_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
