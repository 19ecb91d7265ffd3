"""Compress vectors to a few bytes each: one codebook entry for every part.

All arithmetic is on integers, so codes, errors and codebooks are the same on
any cluster.  Distances come from matrix products in float64, which are exact
below 2**53: integers are split into limbs whose products stay below that, and
the products are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.session import work_path
from dyadflow.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are stored as whole multiples of 1 / SCALE.
SCALE = 1024
#: Rows whose distances to all entries are held at once.
_ROWS = 4096
_MAX_LONG = (1 << 63) - 1


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 arrays with ``values = sum(limb[i] << (i * bits))``; only the last holds signs."""
    out = []
    while values.size and max(int(values.max()), -int(values.min())) >= 1 << bits:
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return out + [values.astype(np.float64)]


def dot_products(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """``x @ entries.T`` of int64 matrices, exact as long as the results fit in 64 bits."""
    bits = (53 - math.ceil(math.log2(max(2, x.shape[1])))) // 2
    right = _limbs(entries, bits)
    products = [
        (a @ b.T).astype(np.int64) << ((i + j) * bits) for i, a in enumerate(_limbs(x, bits)) for j, b in enumerate(right)
    ]
    return reduce(np.add, products)


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the first nearest entry and the squared distance to it."""
    codes, distances = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    sizes = (entries * entries).sum(axis=1)
    for low in range(0, len(x), _ROWS):
        rows = x[low : low + _ROWS]
        d = sizes - 2 * dot_products(rows, entries) + (rows * rows).sum(axis=1)[:, None]
        best = d.argmin(axis=1)
        codes[low : low + _ROWS], distances[low : low + _ROWS] = best, d[np.arange(len(rows)), best]
    return codes, distances


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and ``q``, the vector as integers ``floor(scale * x)``; and the length of q.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    A vector shorter than the longest, or than a multiple of ``parts``, ends in
    zeros.  Components are held within a bound that keeps squared distances of
    two vectors below 2**62 (131,072 at 64 dimensions).
    """
    number = lambda x: x.cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & usable)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(1, -(-longest // parts)) * parts
    bound = math.isqrt((1 << 62) // length) // 2

    def whole(x: Column) -> Column:
        # held within the bound before rounding, where every value is still a double
        return F.floor(F.greatest(F.lit(float(-bound)), F.least(F.lit(float(bound)), number(x) * scale))).cast("int")

    q = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0), F.lit(length) - F.size("embedding")))
    return kept.select("vec_id", "label", q.alias("q")), length


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return batch.column("q").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def _improved(stored: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the vector parts assigned to them."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            x = _matrix(batch, parts * width)
            for p in range(parts):
                part = x[:, p * width : (p + 1) * width]
                codes, _ = nearest_entries(part, books[p])
                counts[p] += np.bincount(codes, minlength=entries)
                for i in range(width):
                    sums[p, :, i] += np.bincount(codes, weights=part[:, i], minlength=entries).astype(np.int64)
        used = np.argwhere(counts)
        columns = {"part": used[:, 0], "entry": used[:, 1], "n": counts[counts > 0]}
        columns |= {f"s{i}": sums[:, :, i][counts > 0] for i in range(width)}
        yield pa.RecordBatch.from_pydict(columns)

    names = [f"s{i}" for i in range(width)]
    schema = "part bigint, entry bigint, n bigint, " + ", ".join(f"{n} bigint" for n in names)
    added = stored.select("q").mapInArrow(totals, schema).groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names])
    books = books.copy()
    for row in added.collect():  # at most one row for each codebook entry
        books[row["part"], row["entry"]] = [int(row[n]) // row["n"] for n in names]
    return books


def learn_codebooks(stored: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) after some rounds of k-means from the first vectors by vec_id.

    With fewer vectors than ``entries`` there is an entry for each; unused entries stay as they are.
    """
    first = stored.orderBy(F.col("vec_id").asc_nulls_last(), "q").limit(entries).collect()
    start = np.array([r["q"] for r in first], np.int64).reshape(len(first), parts, length // parts)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        books = _improved(stored, books)
    return books


def encode_vectors(stored: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (entry of each part) and ``error``, the squared distance to them."""
    parts, _, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, parts * width)
            found = [nearest_entries(x[:, p * width : (p + 1) * width], books[p]) for p in range(parts)]
            codes = np.stack([c for c, _ in found], axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts, dtype=np.int32)), pa.array(codes.reshape(-1)))
            error = pa.array(sum(d for _, d in found))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), lists, error], ["vec_id", "label", "codes", "error"])

    label_type = stored.schema["label"].dataType.simpleString()
    return stored.select("vec_id", "label", "q").mapInArrow(rows, f"vec_id bigint, label {label_type}, codes array<int>, error bigint")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all usable vectors (see ``whole_vectors``), and the codebooks.

    Rows with one vec_id each get their code; an empty table gives no rows.
    """
    whole, length = whole_vectors(vectors, parts)
    path = work_path(vectors.sparkSession, "whole-vectors")
    whole.write.parquet(path)
    stored = vectors.sparkSession.read.parquet(path)
    books = learn_codebooks(stored, length, parts, entries, rounds)
    return encode_vectors(stored, books), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the same label; nulls are one label."""
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(_MAX_LONG)).cast("long")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(total.alias("label_error"))
    return coded.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code, error and label error of every usable embedding, with the digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, base_dir, "embeddings"))
    path = work_path(spark, "vector-codes")
    coded.write.parquet(path)
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return with_label_error(spark.read.parquet(path)).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
