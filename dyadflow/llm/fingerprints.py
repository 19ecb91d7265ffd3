"""Winnowing fingerprints of documents.

Every run of GRAM characters is hashed; of each WINDOW neighbouring hashes the
smallest is kept, the rightmost of equal ones, with its position.  Two texts
that share GRAM + WINDOW - 1 characters in a row share a fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.common import mix64, ordered_ranges
from dyadflow.sources.tables import read_table

GRAM = 12
WINDOW = 16
#: Characters hashed at a time, so that long texts need little memory.
_STRETCH = 1 << 20


def gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of ``gram`` characters, built by joining shorter runs."""
    runs, size, out, done = mix64(points.astype(np.uint64) + np.uint64(1)), 1, None, 0
    while True:
        if gram & size:
            out = runs if out is None else mix64(out[: len(runs) - done] * np.uint64(3) + runs[done:]) if len(runs) > done else runs[:0]
            done += size
        size *= 2
        if size > gram:
            return out[: max(0, len(points) - gram + 1)]
        half = size // 2
        runs = mix64(runs[: max(0, len(runs) - half)] * np.uint64(5) + runs[half:])


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions, in text order.

    A text shorter than one run is hashed whole, at position 0; an empty or
    null text keeps nothing.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(points):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(points) < gram:
        return gram_hashes(points, len(points)), np.zeros(1, np.int64)
    hashes, places = [], []
    for start in range(0, max(1, len(points) - gram + 1), _STRETCH):
        part = gram_hashes(points[start : start + _STRETCH + window + gram - 2], gram)
        # the low bits hold the position backwards: of equal hashes the rightmost is smallest
        at = np.arange(len(part), dtype=np.uint64)
        low = (part & ~np.uint64(0x1FFFFF)) | (np.uint64(0x1FFFFF) - at)
        span, wide = 1, min(window, len(part))
        while span < wide:
            step = min(span, wide - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        chosen = np.unique((np.uint64(0x1FFFFF) - (low & np.uint64(0x1FFFFF))).astype(np.int64))
        hashes.append(part[chosen])
        places.append(chosen + start)
    where, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], where


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sets of hashes (Jaccard); 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``hashes`` and ``positions`` (arrays of long) to documents with a ``text``."""

    @F.pandas_udf("struct<hashes: array<bigint>, positions: array<bigint>>")
    def marks(texts: pd.Series) -> pd.DataFrame:
        found = [winnow(t, gram, window) for t in texts]
        return pd.DataFrame({"hashes": [h.view(np.int64) for h, _ in found], "positions": [p for _, p in found]})

    kept = [c for c in docs.columns if c not in ("hashes", "positions")]
    return docs.withColumn("_marks", marks("text")).select(*kept, "_marks.hashes", "_marks.positions")


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _digest(hashes: np.ndarray) -> str:
    return hashlib.sha256(hashes.astype("<u8").tobytes()).hexdigest()


def edit_resistance(docs: DataFrame, gram: int = GRAM, window: int = WINDOW, per_range: int = 4000) -> DataFrame:
    """How alike a document's fingerprint stays after half of the text is replaced.

    Each document is compared with its edited text and with the document that
    follows it by doc_id (the last is followed by the first).  Null texts count
    as empty.  Documents with one doc_id, or without, are taken in order of their text.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = first = None  # the last document, until the one after it is read; and the first

        def compared(text: str, marks: np.ndarray) -> tuple:
            before, old, old_marks = held
            changed = edited(old, text)
            new = winnow(changed, gram, window)[0]
            sha = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
            return before, len(old), sha, _digest(old_marks), _digest(new), likeness(old_marks, new), likeness(old_marks, marks)

        def table(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            rows = []
            for doc_id, text, ahead in zip(batch["doc_id"], batch["text"], batch["ahead"]):
                text = text or ""
                marks = winnow(text, gram, window)[0]
                if held is not None:
                    rows.append(compared(text, marks))
                held = None if ahead else (doc_id, text, marks)
                first = first or held
                if ahead:
                    break
            yield table(rows)
            if held is None:
                return
        if held is not None:  # a table without any doc_id is one range that nothing follows
            yield table([compared(*first[1:])])

    dealt, _ = ordered_ranges(docs.select("doc_id", "text"), per_range)
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.select("doc_id", "text", "ahead").mapInPandas(compare, schema)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit of half the text."""
    return edit_resistance(read_table(spark, base_dir, "documents"))
