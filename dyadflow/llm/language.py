"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent n-grams of one to three letters.
A document takes the language whose profile orders the document's own most
frequent n-grams most alike, by the sum of out-of-place distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.sources.tables import read_table

#: Returned where a text has no letter, or where no language was learned.
UNKNOWN = "und"
PROFILE_SIZE = 300
#: Labelled documents per language that profiles are learned from, about.
SAMPLE_PER_LANGUAGE = 4000
_letters: dict[int, bool] = {}


def _code_points(text: str | None) -> np.ndarray:
    """Lower-case letters of a text as numbers, with one 0 between words and at both ends."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    distinct, where = (np.flatnonzero(np.bincount(points)), None) if len(points) and points.max() < 70_000 else np.unique(points, return_inverse=True)
    for p in distinct.tolist():
        if p not in _letters:
            _letters[p] = chr(p).isalpha()
    if where is None:
        table = np.zeros(int(distinct[-1]) + 1 if len(distinct) else 1, dtype=np.uint64)
        table[distinct] = [p if _letters[p] else 0 for p in distinct.tolist()]
        kept = table[points] if len(points) else np.zeros(0, np.uint64)
    else:
        kept = np.array([p if _letters[p] else 0 for p in distinct.tolist()], dtype=np.uint64)[where]
    padded = np.concatenate((np.zeros(1, np.uint64), kept, np.zeros(1, np.uint64)))
    return padded[np.concatenate(([True], (padded[1:] != 0) | (padded[:-1] != 0)))]


def text_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters as packed numbers, and their counts."""
    one = _code_points(text)
    if len(one) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    two = (one[:-1] << np.uint64(21)) | one[1:]
    three = (one[:-2] << np.uint64(42)) | two[1:]
    grams = np.sort(np.concatenate((one[one != 0], two, three)))
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.append(first, len(grams)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profiles of the languages in ``lang``, from about ``per_language`` whole texts each.

    ``labelled`` has doc_id, text and lang; rows without lang are left out.  The
    sample is chosen by a hash of doc_id, so it is the same in every run.  At
    most ``size`` n-grams for each language reach the driver; of equally
    frequent n-grams the smaller ones count as more frequent.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    chosen = labelled.join(share, "lang").where(F.pmod(F.xxhash64("doc_id", F.lit("profiles")), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                pairs = [text_ngrams(t) for t in rows["text"]]
                grams, where = np.unique(np.concatenate([g for g, _ in pairs]), return_inverse=True)
                totals = np.bincount(where, weights=np.concatenate([c for _, c in pairs]), minlength=len(grams))
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": totals.astype(np.int64)})

    grams = chosen.select("lang", "text").mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents with a ``text``; other columns stay.

    score is 1 where the document's order equals the profile's and 0 where they
    share no n-gram.  Equally near languages: the first by name.  A null or
    letterless text gets ``und`` and 0.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for n in names for g in profiles[n]], dtype=np.uint64))
    ranks = np.full((len(names), len(grams) + 1), -1, dtype=np.int64)
    for i, n in enumerate(names):
        ranks[i, np.searchsorted(grams, np.array(profiles[n], dtype=np.uint64))] = np.arange(len(profiles[n]))

    def guess(text: str | None) -> tuple[str, float]:
        found, counts = text_ngrams(text)
        if not len(found) or not names:
            return UNKNOWN, 0.0
        top = found[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(grams, top)
        at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != top)] = len(grams)
        other = ranks[:, at]
        apart = np.where(other < 0, size, np.minimum(size, np.abs(other - np.arange(len(top))))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], float(1 - apart[best] / (size * len(top)))

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def guesses(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([guess(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_guess", guesses("text")).select(*kept, "_guess.lang_pred", "_guess.score")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).select("doc_id", "held_out", "lang_pred", "score")
