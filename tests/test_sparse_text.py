"""Sparse labelled text files, written and read back."""

from __future__ import annotations

import re

import pytest
from dyadflow.sources.sparse_text import read_sparse_text, write_sparse_text


def test_other_tools_read_the_lines(spark, tmp_path):
    rows = [(3, [(1, 2), (7, 1)]), (5, []), (3, [(1, 2), (7, 1)])]
    path = str(tmp_path / "lines")
    write_sparse_text(spark.createDataFrame(rows, "label int, features array<struct<index:int,value:int>>"), path)
    vectors = spark.read.format("libsvm").load(path).collect()
    assert sorted((r["label"], r["features"].size, r["features"].indices.tolist()) for r in vectors) == [(3.0, 7, [0, 6]), (3.0, 7, [0, 6]), (5.0, 7, [])]
    (tmp_path / "other").write_text("-1.5 2:0.25  4:1e3 # note\n\n# only a note\n1\n")
    assert [tuple(r) for r in read_sparse_text(spark, str(tmp_path / "other")).collect()] == [(-1.5, [2, 4], [0.25, 1000.0]), (1.0, [], [])]
    (tmp_path / "bad").write_text("1 2:x\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_sparse_text(spark, str(tmp_path / "bad")).collect()
