"""Scores of texts under a context-tree weighting model of their bytes.

A byte is eight binary choices.  For each choice and each run of preceding bytes
up to DEPTH the training texts give a Krichevsky-Trofimov estimate, and context-tree
weighting mixes the estimates of all depths by how well each has coded the training
texts.  The tree is split by the two bytes before a choice: its parts are built side by
side, and only the tree's top, with contexts of at most one byte, is put together in
one place.  Texts are scored in blocks, which ask the parts for what they need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.common import block_of, lower_bytes, spread, word_bounds, word_hashes
from dyadflow.session import ensure_checkpoint_dir
from dyadflow.sources.tables import read_table

#: Preceding bytes that a prediction looks at, from 3 to 7.
DEPTH = 5
#: Documents that are scored together.
BLOCK_DOCS = 4000
_END = 10
_ITEMS = "bin int, kind int, block int, keys binary, numbers binary"
_NAMES = ["bin", "kind", "block", "keys", "numbers"]
_WORDS, _GRAMS, _ASKED_WORDS, _ASKED_GRAMS = range(4)


def text_parts(text: str | None, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text, and each byte of its normal form packed behind the bytes before it.

    Normal form: A-Z in lower case, one space after each word, then an end mark.
    """
    data = lower_bytes(text)
    starts, ends = word_bounds(data)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    kept = np.cumsum(inside, dtype=np.int8).astype(bool)
    kept[ends] = True
    spaced = np.append(data, np.uint8(32))
    spaced[ends] = 32
    body = np.concatenate((np.full(depth, _END, np.uint8), spaced[kept], np.array([_END], np.uint8))).astype(np.uint64)
    grams = np.zeros(len(body) - depth, np.uint64)
    for k in range(depth + 1):
        grams = (grams << np.uint64(8)) | body[k : len(body) - depth + k]
    return word_hashes(data, (starts, ends)), grams


def _totals(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sums of their numbers."""
    order = np.argsort(keys)
    keys, sums = keys[order], np.cumsum(numbers[order], dtype=np.int64)
    last = np.flatnonzero(np.concatenate((keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(0, np.int64)
    return keys[last], np.diff(sums[last], prepend=0)


class Tally:
    """Distinct values and how often they came, from many arrays."""

    def __init__(self):
        self.keys, self.counts, self.new, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, values: np.ndarray) -> None:
        self.new.append(values)
        self.size += len(values)
        if self.size > 4_000_000:
            self.get()

    def get(self) -> tuple[np.ndarray, np.ndarray]:
        if self.new:
            values = np.sort(np.concatenate(self.new))
            first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(values)))
            self.keys, self.counts = _totals(np.append(self.keys, values[first]), np.append(self.counts, counts))
            self.new, self.size = [], 0
        return self.keys, self.counts


def _bin_order(kind: int, keys: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of keys by bin, ascending in each, and where each bin ends.

    All byte runs with the same two bytes before the last are in one bin.
    """
    named = keys if kind in (_WORDS, _ASKED_WORDS) else keys >> np.uint64(8) & np.uint64(0xFFFF)
    where = (named * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(bins)
    order = np.argsort(where, kind="stable")
    return order, np.searchsorted(where[order], np.arange(bins + 1, dtype=np.uint64))


def _dealt(kind: int, block: int, keys: np.ndarray, counts: np.ndarray, bins: int) -> list[tuple]:
    """A row for each bin, with its keys and their counts."""
    order, cuts = _bin_order(kind, keys, bins)
    keys, counts = keys[order], np.minimum(counts, 2**32 - 1).astype(np.uint32)[order]
    return [(i, kind, block, keys[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(pairwise(cuts.tolist())) if b > a]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0."""
    low, y = x.copy(), x + 6
    for k in range(1, 6):
        low *= x + k
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(low)


def _own(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log probability of n0 zeros and n1 ones under the Krichevsky-Trofimov estimate."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1.0) - math.log(math.pi)


class _Level:
    """Contexts of one length: a key is a context and a choice (the bits so far behind a 1)."""

    def __init__(self, keys: np.ndarray, n0: np.ndarray, n1: np.ndarray, longer: np.ndarray | None):
        self.keys, self.where = np.unique(keys, return_inverse=True)
        total = lambda x: np.bincount(self.where, weights=x, minlength=len(self.keys))
        self.n0, self.n1 = total(n0), total(n1)
        own = _own(self.n0, self.n1)
        # half the weight on stopping here, half on the contexts that are one byte longer
        self.weighted = own if longer is None else np.logaddexp(own, total(longer)) - math.log(2)
        self.stop = np.ones(len(own)) if longer is None else np.exp(own - math.log(2) - self.weighted)

    def shorter(self, bytes_kept: int) -> _Level:
        return _Level(self.keys & np.uint64((1 << (8 * bytes_kept + 8)) - 1), self.n0, self.n1, self.weighted)

    def chances(self, p: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of a 1 mixed down to here, and the weight left for longer contexts."""
        return p + rest * self.stop * (self.n1 + 0.5) / (self.n0 + self.n1 + 1), rest * (1 - self.stop)


def _tree(grams: np.ndarray, counts: np.ndarray, depth: int) -> list[_Level]:
    """Levels of the tree part over these byte runs, from ``depth`` bytes of context to two."""
    byte, context = grams & np.uint64(255), grams >> np.uint64(8) << np.uint64(8)
    keys = np.concatenate([context | (byte | np.uint64(256)) >> np.uint64(8 - k) for k in range(8)])
    ones = np.concatenate([byte >> np.uint64(7 - k) & np.uint64(1) for k in range(8)]) * np.tile(counts, 8).astype(np.uint64)
    levels = [_Level(keys, np.tile(counts, 8) - ones.astype(np.int64), ones, None)]
    for kept in range(depth - 1, 1, -1):
        levels.append(levels[-1].shorter(kept))
    return levels


def _top(second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of one-byte contexts, the chance of a 1 down to them, and the weight left.

    ``second`` sums the two-byte contexts by their last byte, so it has at most 65,280 rows.
    """
    first = _Level(second["key"].to_numpy(np.int64).astype(np.uint64), second["n0"].to_numpy(float), second["n1"].to_numpy(float), second["weighted"].to_numpy(float))
    root = first.shorter(0)
    p, rest = root.chances(np.zeros(len(root.keys)), np.ones(len(root.keys)))
    return first.keys, *first.chances(p[root.where], rest[root.where])


def code_lengths(grams: np.ndarray, counts: np.ndarray, top: tuple[np.ndarray, np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """Bits that each byte takes behind its context, in a part of the tree below ``top``."""
    levels = _tree(grams, counts, depth)
    at = np.searchsorted(top[0], levels[-1].keys & np.uint64(0xFFFF))
    p, rest = levels[-1].chances(top[1][at], top[2][at])
    for above, here in zip(levels[:0:-1], levels[-2::-1]):
        p, rest = here.chances(p[above.where], rest[above.where])
    p = p[levels[0].where].reshape(8, -1)
    ones = np.stack([grams >> np.uint64(7 - k) & np.uint64(1) for k in range(8)]) == 1
    return -np.log2(np.where(ones, p, 1 - p)).sum(axis=0)


def score_texts(docs: DataFrame, depth: int = DEPTH, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Score all documents with a model learned from those that are not held out.

    ``docs`` has doc_id, text and held_out (boolean).  A null text is empty.
    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under smoothed token
    frequencies), score (log10 probability under the byte model) and bits_per_byte.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.count()
    n_blocks = math.ceil(rows / block_docs) or 1
    bins = max(4, n_blocks)
    docs = docs.select(F.coalesce(block_of(F.col("doc_id"), rows, block_docs), F.lit(0)).alias("block"), "doc_id", "text", "held_out")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, trained, others = Tally(), Tally(), Tally()

        def packed() -> pd.DataFrame:
            (known, n), new = trained.get(), others.get()[0]
            grams, counts = _totals(np.append(known, new), np.append(n, np.zeros(len(new), np.int64)))
            return pd.DataFrame([*_dealt(_WORDS, -1, *words.get(), bins), *_dealt(_GRAMS, -1, grams, counts, bins)], columns=_NAMES)

        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"]):
                own_words, own_grams = text_parts(text, depth)
                (others if held_out else trained).add(own_grams)
                if not held_out:
                    words.add(np.append(own_words, np.uint64(_END)))  # the end is a token as well
            if len(words.keys) + len(trained.keys) + len(others.keys) > 8_000_000:
                yield packed()
                words, trained, others = Tally(), Tally(), Tally()
        yield packed()

    def wanted(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        words, grams = Tally(), Tally()
        words.add(np.array([_END], np.uint64))
        for text in block["text"]:
            own_words, own_grams = text_parts(text, depth)
            words.add(own_words)
            grams.add(own_grams)
        return words.get()[0], grams.get()[0]

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        number = int(block["block"].iloc[0])
        words, grams = wanted(block)
        none = lambda keys: np.zeros(len(keys), np.int64)
        rows = _dealt(_ASKED_WORDS, number, words, none(words), bins) + _dealt(_ASKED_GRAMS, number, grams, none(grams), bins)
        return pd.DataFrame([(*row[:4], b"") for row in rows], columns=_NAMES)

    def gathered(items: pd.DataFrame, kind: int) -> tuple[np.ndarray, np.ndarray]:
        some = items[items["kind"] == kind]
        whole = lambda column, dtype: np.concatenate([np.frombuffer(x, dtype) for x in some[column]] or [np.zeros(0, dtype)])
        return _totals(whole("keys", np.uint64), whole("numbers", np.uint32))

    def second_level(items: pd.DataFrame) -> pd.DataFrame:
        grams, counts = gathered(items, _GRAMS)
        words = gathered(items, _WORDS)[1]
        own = pd.DataFrame({"key": [-1], "n0": [float(len(words))], "n1": [float(words.sum())], "weighted": [0.0]})  # distinct words and all
        if not len(grams):
            return own
        last = _tree(grams, counts, depth)[-1]
        return pd.concat([own, pd.DataFrame({"key": (last.keys & np.uint64(0xFFFF)).astype(np.int64), "n0": last.n0, "n1": last.n1, "weighted": last.weighted})])

    def answer(items: pd.DataFrame) -> pd.DataFrame:
        words, counts = gathered(items, _WORDS)
        grams, n = gathered(items, _GRAMS)
        costs = code_lengths(grams, n, top, depth).astype(np.float32) if len(grams) else np.zeros(0, np.float32)
        out = []
        for row in items[items["kind"] >= _ASKED_WORDS].itertuples():
            keys = np.frombuffer(row.keys, np.uint64)
            if row.kind == _ASKED_GRAMS:
                found = costs[np.searchsorted(grams, keys)]  # every document's byte runs are in the tree
            else:
                at = np.minimum(np.searchsorted(words, keys), max(0, len(words) - 1))
                found = np.where(words[at] == keys, counts[at], 0) if len(words) else np.zeros(len(keys), np.int64)
            out.append((row.bin, row.kind, row.block, found.astype(np.float32 if row.kind == _ASKED_GRAMS else np.int64).tobytes()))
        return pd.DataFrame(out, columns=["bin", "kind", "block", "numbers"])

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        def table(kind: int, keys: np.ndarray, number: type) -> np.ndarray:
            # answers come in the order in which the block has asked
            some = answers[answers["kind"] == kind].sort_values("bin")
            out = np.zeros(len(keys), number)
            out[_bin_order(kind, keys, bins)[0]] = np.concatenate([np.frombuffer(x, number) for x in some["numbers"]])
            return out

        words, grams = wanted(block)
        counts, costs = table(_ASKED_WORDS, words, np.int64), table(_ASKED_GRAMS, grams, np.float32)
        base = np.log10((counts + 1) / (total + distinct + 1))
        out = []
        for doc_id, text, held_out in zip(block["doc_id"], block["text"], block["held_out"]):
            own_words, own_grams = text_parts(text, depth)
            # sorted values are looked up much faster, and only sums are wanted
            at = np.searchsorted(words, np.sort(np.append(own_words, np.uint64(_END))))
            bits = float(costs[np.searchsorted(grams, np.sort(own_grams))].sum(dtype=np.float64))
            out.append((doc_id, held_out, len(at), int((counts[at] > 0).sum()), total, float(base[at].sum()), -bits * math.log10(2), bits / len(own_grams)))
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
        return pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    learned = docs.select("text", "held_out").mapInPandas(learn, _ITEMS).checkpoint()
    second = spread(learned, "bin", bins).groupBy("bin").applyInPandas(second_level, "key bigint, n0 double, n1 double, weighted double")
    sums = second.groupBy("key").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("weighted").alias("weighted")).toPandas()
    known = sums[sums["key"] == -1]
    distinct, total = int(known["n0"].sum()), int(known["n1"].sum())
    top = _top(sums[sums["key"] != -1])
    blocks = spread(docs, "block", n_blocks).groupBy("block")
    items = learned.unionByName(blocks.applyInPandas(ask, _ITEMS))
    answers = spread(items, "bin", bins).groupBy("bin").applyInPandas(answer, "bin int, kind int, block int, numbers binary")
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"
    return blocks.cogroup(spread(answers, "block", n_blocks).groupBy("block")).applyInPandas(score, schema)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
