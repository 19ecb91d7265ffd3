"""The corpus queries and the pipeline over whole tables, odd rows included."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import pytest
from dyadflow.llm import fingerprints, language_model, licenses
from dyadflow.sources.tables import read_table

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def documents(spark, base: str) -> list[tuple]:
    return [tuple(r) for r in read_table(spark, base, "documents").select("doc_id", "text").collect()]


def test_base_scores_of_the_table(spark, tiny_dir):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in documents(spark, tiny_dir)}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    total = sum(counts.values())
    for r in language_model.document_scores(spark, tiny_dir).collect():
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r["doc_id"]]))


def test_license_notices_of_the_tables(spark, tiny_dir, odd_dir):
    for base in (tiny_dir, odd_dir):
        assert {r["doc_id"] for r in licenses.document_licenses(spark, base).select("doc_id").collect()} <= {i for i, _ in documents(spark, base)}


def test_fingerprints_without_any_doc_id(spark):
    docs = spark.createDataFrame([(None, "a" * 80), (None, "b" * 90), (None, None)], "doc_id bigint, text string")
    assert sorted(r["n_chars"] for r in fingerprints.edit_resistance(docs).collect()) == [0, 80, 90]
