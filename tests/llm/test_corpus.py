"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from dyadflow.llm import fingerprints, language, language_model, licenses, mixing, near_duplicates, packing, quality, token_files, tokens
from dyadflow.llm.common import run_hashes
from dyadflow.session import small_batches

WORDS = ["river", "Stone", "cloud", "lamp", "über", "garden", "the", "of", "seven", "boat", "ñu", "wire"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, block int, score string, held_out boolean"

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = np.random.default_rng(5)
    sentence = lambda n: " ".join(rng.choice(WORDS, n)) + f" {rng.integers(1000)}."
    texts = [sentence(int(rng.integers(3, 90))) + "\n" + sentence(8) for _ in range(60)]
    shared = sentence(20)
    texts += [texts[3], texts[3], texts[7].replace("river", "creek", 1), texts[9] + " end", shared + texts[11], texts[12] + shared]
    texts += [None, "", " \n\t ", "a", "one two", "x" * 49, "y" * 50, "y" * 50, "日本 語 " * 30, "word " * 3000, "12 34 !!", "a<|endoftext|>b <|endoftext|>\n<|startoftext|> c"]
    return [(i * 3 if i != 20 else None, t, ("de", "en", None)[i % 3], ("a", "b", None, "é")[i % 4], len(t or ""), 7, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def named(rows):
    """Texts by doc_id in ascending order, without the row that has no doc_id."""
    return {r[0]: r[1] for r in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])}


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_near_duplicates_equal_all_pairs(docs, named, n, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE", 3)
    sets = {}
    for i, text in named.items():
        words = split(text)
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(near_duplicates.near_duplicate_groups(docs.where("doc_id is not null"), n, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_leave_no_shuffle_files_of_finished_steps(spark, docs):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = shuffled()
    groups = near_duplicates.near_duplicate_groups(docs)
    until = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < until:  # files go in the background
        time.sleep(0.2)
    assert not left
    assert groups.count() == docs.count()


def test_bitmap_difference_is_a_lower_bound():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 300, 120).astype(np.uint64)) for _ in range(2))
        apart = int(np.bitwise_count(near_duplicates.bitmap(a, 2) ^ near_duplicates.bitmap(b, 2)).sum())
        assert apart <= len(np.setxor1d(a, b))
        wide = near_duplicates.bitmap(a, 8)
        assert (near_duplicates.folded(wide, 2) == near_duplicates.bitmap(a, 2)).all()


@pytest.mark.parametrize("percent", [50, 67, 80, 90, 100])
def test_linked_sets_have_a_part_in_common(percent):
    rng = np.random.default_rng(2)
    found = 0
    for _ in range(3000):
        both, one, two = (rng.integers(0, 1 << 64, int(rng.integers(low, high)), np.uint64) for low, high in ((1, 90), (0, 9), (0, 9)))
        a, b = (np.unique(np.append(both, more)) for more in (one, two))
        if near_duplicates.linked(a, b, percent):
            found += 1
            assert len(np.intersect1d(*(near_duplicates.common_parts(x, percent) for x in (a, b))))
    assert found


def test_a_shared_passage_gives_few_parts_in_common():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 1 << 64, 60, np.uint64)
    keys = [near_duplicates.common_parts(np.unique(np.append(passage, rng.integers(0, 1 << 64, 240, np.uint64))), 90) for _ in range(200)]
    _, times = np.unique(np.concatenate(keys), return_counts=True)
    assert times.max() <= 3


def test_members_of_a_part_are_compared_across_groups(spark):
    # made-up chains of texts: neighbours link, the ends do not, and all have most parts in common
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(4000)]
    made = []
    for _ in range(12):
        text = list(rng.choice(words, 200))
        for step in range(9):
            made.append((len(made), " ".join(text)))
            spot = 20 * step
            text[spot : spot + 8] = rng.choice(words, 8)
    sets = [near_duplicates.shingles(t, 3) for _, t in made]
    group = list(range(len(made)))
    for i in range(len(made)):
        for j in range(i):
            if near_duplicates.linked(sets[i], sets[j], 90) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id bigint, text string"), 3, 90))
    assert [got[i]["component_id"] for i in range(len(made))] == group
    assert len(set(group)) < len(made)


def test_equal_runs_of_bytes_have_equal_hashes():
    # longer than what is hashed at a time
    data = np.random.default_rng(3).integers(0, 3, 150_000).astype(np.uint8)
    hashes = run_hashes(data, 8)
    runs = [data[k : k + 8].tobytes() for k in range(len(data) - 7)]
    assert len(hashes) == len(runs)
    assert len(set(zip(hashes.tolist(), runs))) == len(set(hashes.tolist())) == len(set(runs))
    assert not len(run_hashes(data[:7], 8))


def test_scores_equal_direct_counts_and_beat_byte_frequencies(docs, named):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    some = docs.where("doc_id is not null").withColumn("held_out", held_out)
    got = by_id(language_model.score_texts(some, block_docs=20))
    tokens_of = {i: [*split(t), "\n"] for i, t in named.items()}
    counts = Counter(w for i, own in tokens_of.items() if i % 5 for w in own)
    total = sum(counts.values())
    for i, own in tokens_of.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert got[i]["base_score"] == pytest.approx(base)
    # contexts must help on ordinary held-out texts: fewer bits than single bytes take
    plain = {i: (" ".join(own[:-1]) + " \n").encode() for i, own in tokens_of.items() if i < 180 and len(own) > 1}
    letters = Counter(b for i, text in plain.items() if i % 5 for b in text)
    single = sum(math.log10((letters[b] + 1) / (sum(letters.values()) + 256)) for i, text in plain.items() if i % 5 == 0 for b in text)
    assert sum(got[i]["score"] for i in plain if i % 5 == 0) > 0.6 * single


def test_base_score_of_a_small_table(spark):
    # four tokens are learned, three of them distinct: a, b, a and the end
    rows = [(1, "a b a", False), (2, "a c", True)]
    got = by_id(language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")))
    assert got[1]["base_score"] == pytest.approx(math.log10(3 / 8 * 2 / 8 * 3 / 8 * 2 / 8))
    assert got[2]["base_score"] == pytest.approx(math.log10(3 / 8 * 1 / 8 * 2 / 8))


def test_byte_chances_sum_to_one():
    # over all bytes that may follow a context, seen or not, the chances are a distribution
    rng = np.random.default_rng(2)
    text = rng.choice(np.frombuffer(b"abc ", np.uint8), 500).tobytes().decode()
    grams, counts = np.unique(language_model.text_parts(text, 3)[1], return_counts=True)
    context = grams[5] >> np.uint64(8) << np.uint64(8)
    every = np.unique(np.append(grams, context | np.arange(256, dtype=np.uint64)))
    n = np.zeros(len(every), np.int64)
    n[np.searchsorted(every, grams)] = counts
    second = language_model._tree(every, n, 3)[-1]
    frame = {"key": (second.keys & np.uint64(0xFFFF)).astype(np.int64), "n0": second.n0, "n1": second.n1, "weighted": second.weighted}
    import pandas as pd

    bits = language_model.code_lengths(every, n, language_model._top(pd.DataFrame(frame).groupby("key", as_index=False).sum()), 3)
    assert (2.0 ** -bits[every >> np.uint64(8) == context >> np.uint64(8)]).sum() == pytest.approx(1)


def test_fingerprints_of_edited_and_next_texts(docs, named):
    got = by_id(fingerprints.edit_resistance(docs.where("doc_id is not null"), per_range=9))
    ids = list(named)
    assert len(got) == len(ids)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = named[i] or "", named[following] or ""
        changed = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i]["near_next"] == pytest.approx(fingerprints.likeness(fingerprints.winnow(text)[0], fingerprints.winnow(after)[0]))
    assert len({got[i]["fingerprint"] for i in ids if named[i] == named[9]}) == 1


def test_winnow_keeps_the_rightmost_smallest_hash():
    text = "".join(np.random.default_rng(3).choice(list("ab"), 300))
    hashes = fingerprints.gram_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32), 4) & ~np.uint64(0x1FFFFF)
    want = {max(range(s, s + 6), key=lambda i: (-int(hashes[i]), i)) for s in range(len(hashes) - 5)}
    assert fingerprints.winnow(text, 4, 6)[1].tolist() == sorted(want)


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    sounds = {"x1": ["ka", "to", "mi", "ren"], "x2": ["sch", "über", "gen", "der"]}
    made = [(i, " ".join("".join(rng.choice(sounds[lang], 2)) for _ in range(40)), lang) for i, lang in enumerate(["x1", "x2"] * 40)]
    df = spark.createDataFrame([*made, (900, None, "x1"), (901, "12 !", None)], "doc_id bigint, text string, lang string")
    got = by_id(language.identify(df, language.learn_profiles(df.where("doc_id < 40"))))
    assert all(got[i]["lang_pred"] == lang and 0 < got[i]["score"] <= 1 for i, _, lang in made)
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (900, 901)] == [("und", 0.0)] * 2


def test_mix_meets_its_targets(docs, rows):
    plan = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted(map(repr, plan)) == sorted(map(repr, again))
    total = sum(len(split(r[1])) for r in rows)
    targets = {r["source"]: r["target"] for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert sum(r["taken"] for r in plan if r["source"] == source) == pytest.approx(target, abs=2)
    assert all(r["taken"] <= 2 * r["size"] for r in plan)
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns
    assert sum(len(split(r["text"])) for r in taken.collect()) == sum(r["taken"] for r in plan)


def test_quality_signals_equal_brute_force(docs, named):
    got = by_id(quality.filter_quality(docs.where("doc_id is not null")))
    for i, text in named.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(5)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_boilerplate_lines_are_removed(spark):
    rng = np.random.default_rng(6)
    body = lambda n: " ".join(rng.choice(WORDS, n)) + str(rng.integers(1 << 40))
    made = [(i, "a", f"{body(30)}\nSubscribe to  our letter") for i in range(30)] + [(99, "a", "subscribe to our letter\n" * 3 + body(10) + "\n" + "Subscribe to our letter " * 1)]
    got = by_id(quality.filter_quality(spark.createDataFrame(made, "doc_id bigint, source string, text string")))
    assert all(got[i]["kept"] and "letter" not in got[i]["clean_text"] for i in range(30))
    assert not got[99]["kept"]


def test_boilerplate_of_a_large_host(spark):
    rng = np.random.default_rng(7)
    line = lambda i: "\nAll rights reserved" if i < 20 else "\nRead more below" if i < 39 else ""
    made = [(i, "a", " ".join(rng.choice(WORDS, 30)) + f" {i}{line(i)}") for i in range(1000)]
    got = by_id(quality.filter_quality(spark.createDataFrame(made, "doc_id bigint, source string, text string")))
    assert not any("reserved" in r["clean_text"] for r in got.values())
    assert sum("below" in r["clean_text"] for r in got.values()) == 19


def test_license_notices(spark):
    text = "Some text\nThis work is licensed under the GNU General Public License, version 3.\nmore\nReleased under  the MIT license"
    found = licenses.license_notices(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["line_no"], r["license"]) for r in found) == [(1, 2, "GPL-3.0"), (1, 4, "MIT")]


def test_licenses_inside_and_across_lines(spark):
    full = dict(licenses.NOTICES)
    mit, gpl = full["MIT"], full["GPL-3.0"]
    header = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    made = [
        "intro words\n" + mit.split("\n\n")[0].replace("\n", " "),
        "intro words\n" + mit.split("\n\n")[0],
        "intro words\n\n" + header + "\nmore words",
        "This package is released under the MIT License.",
        f"My work\n{mit}\nmore words\n" + gpl.replace("GNU", "XYZ", 3),
        "the terms of the work and of the other works " * 50,
    ]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")).collect()
    after = made[4].split("\n").index("more words") + 2
    assert sorted((r["doc_id"], r["line_no"], r["license"]) for r in found) == [(0, 2, "MIT"), (1, 2, "MIT"), (2, 3, "GPL-3.0"), (3, 1, "MIT"), (4, 2, "MIT"), (4, after, "GPL-3.0")]
    assert next(r["line"] for r in found if r["doc_id"] == 2) == header


def test_damaged_blocks_are_found():
    ids = np.random.default_rng(7).integers(0, 50_000, 5000).astype(np.uint32)
    payload, used, sums = token_files.compress(ids)
    assert (token_files.expand(payload, used, sums, len(ids)) == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        token_files.expand(payload[:40] + b"\0\1" + payload[42:], used, sums, len(ids))


@needs_tokenizers
def test_token_files_round_trip(spark, docs, named, tmp_path):
    path, file = str(tmp_path / "ids"), tokens.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs.where("doc_id is not null"), path, file, per_range=20)
    got, start = by_id(token_files.read_token_files(spark, path)), 0
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file)
    for i, text in named.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@needs_tokenizers
def test_packing_places_each_id_once(docs, named):
    file = tokens.tokenizer_file("word_bpe_49k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file)
    pieces = packing.pack(docs.where("doc_id is not null"), file, length=256, most_open=4, with_ids=True).collect()
    for i, text in named.items():
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        assert [x for r in own for x in r["ids"]] == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    sequences: dict[int, list] = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 256


@needs_tokenizers
def test_open_sequences_are_merged_without_their_ids(docs):
    packed = packing.pack(docs, tokens.tokenizer_file("word_bpe_49k.json"), with_ids=True)
    merged = re.findall(r"merge\((.*?)\)", packed._jdf.queryExecution().analyzed().toString())
    assert merged and not any("ids#" in columns for columns in merged)


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_are_encoded_as_the_library_does(name):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(5)
    # made-up texts of parts that tokenizers cut, join or fold in their own ways
    parts = [" ", " ", " ", "\n", "\t", "\r", "\x1f", "\xa0", "\u3000", *"abZéÀßµªº×ñ.,'!?;:19İ\u0301中", "'s", "<|endoftext|>", "Word", "der", "(end)"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(3000)]
    plain = Tokenizer.from_file(tokens.tokenizer_file(name))
    got = tokens.Encoder(tokens.tokenizer_file(name)).encode([*texts, None], 1)
    assert [x.tolist() for x in got] == [[*e.ids, 1] for e in plain.encode_batch(texts, add_special_tokens=False)] + [[1]]


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_go_straight_to_the_merges(name, monkeypatch):
    encoder, slow = tokens.Encoder(tokens.tokenizer_file(name)), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda pieces: slow.extend(pieces) or whole(pieces))
    encoder.encode(["Über allen Gipfeln\nist Ruh, isn't it? 1780."], 1)
    assert sorted(slow) == sorted([" isn't", " 1780.", ",", "?", *["\n"] * ("\n" in slow)])


@needs_tokenizers
def test_packing_takes_few_documents_at_a_time(spark, docs, monkeypatch):
    asked = []
    monkeypatch.setattr(packing, "small_batches", lambda session, rows: asked.append(rows) or small_batches(session, rows))
    packing.pack(docs, tokens.tokenizer_file("word_bpe_49k.json"))
    assert asked == [packing.BATCH_DOCS]
    with small_batches(spark, 30):
        sizes = spark.range(0, 100, 1, 1).mapInPandas(lambda batches: (b.head(1).assign(id=len(b)) for b in batches), "id long").collect()
    assert [r["id"] for r in sizes] == [30, 30, 30, 10]
