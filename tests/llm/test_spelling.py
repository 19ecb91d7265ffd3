"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from dyadflow.llm import spelling

LETTERS = r"[A-Za-zÀ-ÿ]+"


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(docs) -> dict:
    counts: Counter = Counter()
    for doc_id, text in docs:
        for run in re.findall(LETTERS, text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if is_near(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(8)
    words = ["".join(draw.choices("abÀé", k=draw.randint(4, 7))) for _ in range(150)] + ["aaaaaa", "aaaaa", "aaaaaaa", "Straße", "strase", "strasse"]
    words += ["b" * 63, "b" * 64, "b" * 65, "b" * 66, "b" * 63 + "a", "ab" * 32 + "a", "ab" * 31 + "aaa", "ab" * 31 + "aa", "é" + "b" * 65]
    weights = [(i + 1) ** -0.6 for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.randint(0, 60))) + draw.choice([".", "-Aaaaaa7", "\n÷×÷×÷ "]) for _ in range(150)]
    odd = [None, "", "12 34", "日本語", "riverbank " * 3000, *["y" * 100_000 + " " + "y" * 99_999] * 3]
    return [(None if i == 3 else i // 2, t) for i, t in enumerate(texts + odd)]


def test_variants_equal_all_pairs(spark, docs, tmp_path):
    rows = [(i, t, "x", 1, "y") for i, t in docs]
    spark.createDataFrame(rows, "doc_id bigint, text string, word string, n int, form string").write.parquet(f"{tmp_path}/documents.parquet")
    got = spelling.document_spellings(spark, str(tmp_path)).collect()
    want = by_hand(docs)
    assert len(want) > 60 and len({w for w in want.values() if w[0]}) > 10
    assert {r["word"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_chains_lead_to_the_last_form(spark):
    words = ["riverbank", "riverbanc", "rivarbanc", "rivarbanq", "rivarbamq", "alone"]
    table = spark.createDataFrame([(w, 100 // 2**i) for i, w in enumerate(words)], "word string, n bigint")
    roots = {r["word"]: r["root"] for r in spelling.variant_groups(table).collect()}
    assert roots == {w: "riverbank" if w != "alone" else w for w in words}
    assert spelling.variant_groups(table.limit(0)).collect() == []
