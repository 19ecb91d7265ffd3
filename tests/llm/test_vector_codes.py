"""Vector codes against plain Python integers.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from dyadflow.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, q int"


def by_hand(vectors: list[tuple[int, list[float]]], parts=4, entries=256, rounds=4):
    """The same codebooks and codes with Python's own integers."""
    q = [(i, [math.floor(1024 * x) for x in v]) for i, v in sorted(vectors)]
    width = len(q[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in q[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            mine = [nearest(cut(v, p), books[p])[1] for _, v in q]
            for e in range(len(books[p])):
                own = [cut(v, p) for (_, v), m in zip(q, mine) if m == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    coded = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in q}
    text = ",".join(str(c) for book in books for e in book for c in e)
    return {i: ("".join(f"{c:02x}" for _, c in x), sum(d for d, _ in x)) for i, x in coded.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    some = rng.normal(0, 0.3, (330, 8)).astype(np.float32)
    some[40] = some[7]
    some[5] = 0
    some[300:310] *= 100_000  # needs several limbs
    return [(int(i), some[i].tolist()) for i in rng.permutation(len(some))]


def test_codes_equal_integer_arithmetic(spark, vectors, tmp_path):
    labels = [None, 1, 2]
    odd = [(900, None, 1, "x", 1), (901, [float("nan")] + [0.0] * 7, 1, "x", 1), (902, [None] + [0.0] * 7, 1, "x", 1), (903, [float("-inf")] * 8, 1, "x", 1)]
    rows = [(i, v, labels[i % 3], "x", 1) for i, v in vectors] + odd
    path = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/embeddings.parquet")
    got = vector_codes.embedding_codes(spark, path).collect()
    want, digest = by_hand(vectors)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want and len(got) == len(want)
    assert {r["codebooks_sha256"] for r in got} == {digest}
    sums = {k: sum(e for i, (_, e) in want.items() if i % 3 == k) for k in range(3)}
    assert all(r["label_error"] == sums[r["vec_id"] % 3] for r in got)


def test_dot_products_are_exact():
    rng = np.random.default_rng(4)
    for bits in (8, 26, 28):
        x, y = (rng.integers(-(1 << bits), 1 << bits, (n, 16)) for n in (50, 9))
        want = [[sum(a * b for a, b in zip(r, e)) for e in y.tolist()] for r in x.tolist()]
        assert vector_codes.dot_products(x, y).tolist() == want


def test_huge_short_repeated_and_missing_vectors(spark):
    rows = [(1, [3e38] * 4, 1, "x", 1), (1, [3e38] * 4, 1, "x", 1), (None, [-3e38], None, "x", 1), (2, [], None, "x", 1), (3, [0.5] * 6, 1, "x", 1)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    found = coded.collect()
    assert len(found) == 5 and books.shape == (4, 5, 2) and all(r["error"] == 0 for r in found)
    none, books = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert none.collect() == []
