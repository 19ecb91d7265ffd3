"""Group the spelling variants of a corpus vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Every word is marked with a terminator and rotated: the rotation
that starts behind an edited letter ends with that letter, so near words agree
in everything before it.  Sorted by that prefix, the words of a group differ in
the last letter or lack it; the terminator says where the edit is, so a group
holds at most one word for each letter and one without, however large the
vocabulary is.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.operators.publish import with_dense_ids
from dyadflow.session import ensure_checkpoint_dir, work_path
from dyadflow.sources.tables import read_table

NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
#: Marks the end of a word; no letter.
END = "$"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 2
#: One in so many letter runs of a document loses a letter before words are counted.
MISSPELT = 97
#: From this length on, rotations are hashed instead of written out.
LONG = 64
#: Odd multipliers of two independent polynomial hashes modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def lower_ascii(text: Column) -> Column:
    """Lower case for A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` for every maximal run of letters, A-Z in lower case; none for a null text."""
    return docs.select("doc_id", F.explode(F.split("text", NOT_LETTERS)).alias("run")).where("run != ''").withColumn("run", lower_ascii(F.col("run")))


def with_misspellings(runs: DataFrame, one_in: int = MISSPELT) -> DataFrame:
    """Delete a letter from runs whose checksum with their doc_id is a multiple of ``one_in``.

    The same runs lose the same letter each time, so variants are known without
    a random draw.  A missing doc_id counts as empty.
    """
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    at = (h % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return runs.select("doc_id", F.when(h % one_in == 0, shorter).otherwise(F.col("run")).alias("run"))


def vocabulary(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words that are long and frequent enough."""
    words = runs.where(F.length("run") >= min_length).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return words.where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Of every rotation behind a letter: ``prefix``, the rest of the marked word in rotated order,
    and ``letter``, the last one; then every full rotation with an empty letter.

    ``first`` is false where the letter before is the same: leaving out either gives
    one and the same shorter word.
    """
    size = F.length(word)

    def turned(start: Column, length: Column) -> Column:
        return F.substring(F.concat(word, F.lit(END), word), start, length)

    def behind(i: Column) -> Column:
        letter = F.substring(word, i, F.lit(1))
        first = (i == 1) | (letter != F.substring(word, i - 1, F.lit(1)))
        return F.struct(turned(i + 1, size).alias("prefix"), letter.alias("letter"), first.alias("first"))

    def full(i: Column) -> Column:
        return F.struct(turned(i, size + 1).alias("prefix"), F.lit("").alias("letter"), F.lit(True).alias("first"))

    return F.concat(F.transform(F.sequence(F.lit(1), size), behind), F.transform(F.sequence(F.lit(1), size + 1), full))


def _long_rotations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same for very long words, with a length, place and 128-bit hash instead of each prefix.

    Writing out all rotations takes the square of a word's length; hashes of all
    of them come from running sums.
    """
    for batch in batches:
        for rank, word in zip(batch["rank"], batch["word"]):
            points = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            size, rest, whole = len(points), [], []
            for base in _HASH_BASES:
                powers = np.cumprod(np.array([1] + [base] * (size - 1), np.uint64))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(points * powers)))
                rest.append(sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(base, -1, 1 << 64)))
                whole.append(int(sums[-1]))
            key = ":".join(map(str, whole))
            full = {"rank": rank, "prefix": [f"{size}:{i}:{key}" for i in range(size + 1)], "letter": "", "first": True}
            yield pd.DataFrame(full)
            if size > LONG:
                prefixes = [f"{size - 1}:{i}:{a}:{b}" for i, (a, b) in enumerate(zip(*(r.tolist() for r in rest)))]
                yield pd.DataFrame({"rank": rank, "prefix": prefixes, "letter": list(word), "first": np.concatenate(([True], points[1:] != points[:-1]))})


def near_words(ranked: DataFrame) -> DataFrame:
    """``rank``, the number of its near words ``n_near``, and ``best``, the smallest rank of them.

    ``ranked`` has distinct words, each with a ``rank`` of its own.  Each group of
    rotations is sorted once and read in order: a word's neighbours are all others
    that end the prefix with a letter, or, for the word without one, all that have
    it first in its run.
    """
    short = ranked.where(F.length("word") <= LONG).select("rank", F.inline(_rotations(F.col("word"))))
    # words of just this length meet longer ones here, and shorter ones and their equals there
    long = ranked.where(F.length("word") >= LONG).select("rank", "word").mapInPandas(_long_rotations, "rank bigint, prefix string, letter string, first boolean")
    has = F.col("letter") != ""
    order = Window.partitionBy("prefix").orderBy(~has, "rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = short.unionByName(long).select(
        "rank", has.alias("has"), "first",
        F.count_if(has).over(order).alias("lettered"),
        F.first("rank").over(order).alias("top"),
        F.nth_value("rank", 2).over(order).alias("second"),
        F.count_if(has & F.col("first")).over(order).alias("insertions"),
        F.min(F.when(has & F.col("first"), F.col("rank"))).over(order).alias("top_insertion"),
        F.max(F.when(~has, F.col("rank"))).over(order).alias("shorter"),
    )
    replaced = F.when(F.col("top") != F.col("rank"), F.col("top")).when(F.col("lettered") > 1, F.col("second"))
    deleted = F.when(F.col("first"), F.col("shorter"))
    found = seen.select(
        "rank",
        F.when(F.col("has"), F.col("lettered") - 1 + deleted.isNotNull().cast("int")).otherwise(F.col("insertions")).alias("near"),
        F.when(F.col("has"), F.least(replaced, deleted)).otherwise(F.col("top_insertion")).alias("candidate"),
    )
    return found.groupBy("rank").agg(F.sum("near").cast("long").alias("n_near"), F.min("candidate").alias("best"))


def variant_groups(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Give each word its ``form``, its most frequent near word if ``ratio`` times as frequent, and ``root``.

    The root is where forms lead to in the end, or the word itself.  Counts at
    least double with each step for a ratio of 2, so few rounds follow all chains;
    each round doubles the number of steps followed.
    """
    if ratio < 2:
        raise ValueError("forms could lead in circles with a ratio below 2")
    ensure_checkpoint_dir(words.sparkSession)
    ranked = with_dense_ids(words.select("word", "n"), [F.col("n").desc(), F.col("word")]).withColumnRenamed("id", "rank").checkpoint()
    forms = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = ranked.join(near_words(ranked), "rank").join(forms, "best", "left")
    accepted = F.col("form_n") >= ratio * F.col("n")
    formed = near.select("word", "n", "n_near", *[F.when(accepted, F.col(c)).alias(c) for c in ("form", "form_n")]).checkpoint()
    # only words that have a form are followed
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return formed.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variants among all words of the documents, some of which have lost a letter."""
    path = work_path(spark, "vocabulary")
    vocabulary(with_misspellings(letter_runs(read_table(spark, base_dir, "documents")))).write.parquet(path)
    return variant_groups(spark.read.parquet(path)).select("word", "form", "root", "n", "n_near", "form_n")
