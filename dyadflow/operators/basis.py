"""An orthonormal basis for the columns of a tall table of whole numbers.

The products of all pairs of columns are summed exactly in one pass.  They
decide everything about the small triangular matrix, which is worked out in
fractions, so no rounding builds up however long the table is.  Each row of the
basis then comes from its own numbers alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: A column counts as a combination of earlier ones if what they leave of it is this much shorter.
NEGLIGIBLE = Fraction(1, 10**9)
_DIGITS = 10**40


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def column_products(rows: DataFrame, column: str, width: int) -> list[list[int]]:
    """Sums over all rows of the products of each two entries of an array column, exact at any size."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            x = _matrix(batch, column, width)
            # whole numbers below 2**53 are exact in floating point, and much faster
            exact = len(x) * int(np.abs(x).max(initial=0)) ** 2 < 1 << 53
            y = x.astype(float if exact else object)
            total = total + ((y.T @ y).astype(np.int64).astype(object) if exact else y.T @ y)
        i, j = np.indices((width, width))
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "product": [str(x) for x in total.ravel()]})

    parts = rows.select(column).mapInArrow(products, "i bigint, j bigint, product string")
    found = parts.groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect()
    sums = {(r["i"], r["j"]): int(r["product"]) for r in found}  # width x width entries
    return [[sums.get((i, j), 0) for j in range(width)] for i in range(width)]


def _root(x: Fraction) -> Fraction:
    return Fraction(isqrt(x.numerator * x.denominator * _DIGITS**2), x.denominator * _DIGITS)


def triangular_factor(products: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """``weights`` and ``R``: rows times ``weights`` are the orthonormal basis, which times ``R`` gives the rows.

    A column that depends on earlier ones is 0 in the basis.
    """
    width = len(products)
    weights, factor = np.zeros((width, width)), np.zeros((width, width))
    basis: list[tuple[int, list[Fraction], Fraction]] = []  # column, its remainder as a combination of columns, squared length
    for j in range(width):
        rest = [Fraction(i == j) for i in range(width)]
        for i, combination, squared in basis:
            along = sum(c * products[k][j] for k, c in enumerate(combination)) / squared
            rest = [r - along * c for r, c in zip(rest, combination)]
            factor[i, j] = float(along * _root(squared))
        squared = sum(c * products[k][j] for k, c in enumerate(rest))
        if squared > 0 and squared >= NEGLIGIBLE**2 * products[j][j]:
            length = _root(squared)
            basis.append((j, rest, squared))
            weights[:, j] = [float(c / length) for c in rest]
            factor[j, j] = float(length)
    return weights, factor


def with_basis(rows: DataFrame, column: str, width: int, name: str = "q") -> tuple[DataFrame, np.ndarray]:
    """Add the row's entries of the basis as ``name``; also returns the triangular matrix R."""
    weights, factor = triangular_factor(column_products(rows, column, width))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _matrix(batch, column, width) @ weights
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, q.size + 1, width, dtype=np.int32)), pa.array(q.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, name])

    schema = StructType([*rows.schema.fields, StructField(name, ArrayType(DoubleType()))])
    return rows.mapInArrow(extended, schema), factor


def store_matrix(spark: SparkSession, matrix: np.ndarray, path: str) -> None:
    """Write a small matrix as rows of ``row, column, value``, zeros left out."""
    entries = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))]
    spark.createDataFrame(entries, "row int, column int, value double").coalesce(1).write.parquet(path)
