"""Compressed files of token ids.

A file row holds whole documents.  Their ids are cut into blocks that are coded
apart: each starts with an empty model and has a checksum, so a damaged block
costs no other.  Before each id the model makes three predictions: the id that
last followed the previous two, the id that last followed the previous one, and
the frequencies of single ids.  Learned weights mix them into one probability
for the range coder.  The blocks of a row are coded side by side with numpy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.llm.common import ordered_ranges
from dyadflow.llm.tokens import encoder, text_runs, tokenizer_file
from dyadflow.session import work_path
from dyadflow.sources.tables import read_table

BLOCK = 2048
#: Ids in a file row, about; a longer document still has one row.
ROW_IDS = 4_000_000
DOCS_PER_RANGE = 3000
_SLOTS = 512
_SCALE = 15  # probabilities are multiples of 2 ** -15
_REFRESH = 64  # ids between two updates of the single-id frequencies
_WORD, _TOP, _LOW = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 32)


class _Model:
    """Predictions for the next id of many blocks at once.  Ids are below 2 ** 16."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.after = [np.zeros(lanes * _SLOTS, np.int32) for _ in range(2)]  # id * 4 + confidence, by last id and by last two
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.hits = np.tile(np.array([1, 1, 4], np.int32), lanes * 16)
        self.seen = np.ones((2, lanes, 256), np.float32)  # high and low byte
        self.recent: list[np.ndarray] = []
        self.ends = np.zeros((2, lanes, 257), np.uint16)
        self.row = self.lane * 257  # where a block's entries start in either half of ends
        self._refresh()

    def _refresh(self) -> None:
        """Count the recent ids' bytes and derive the ends of all bytes' shares."""
        if self.recent:
            ids = np.stack(self.recent) + self.lane * 65536
            size = self.seen[0].size
            self.seen[0] += 24 * np.bincount((ids >> 8).ravel(), minlength=size).reshape(-1, 256)
            self.seen[1] += 24 * np.bincount(((ids >> 16 << 8) + (ids & 255)).ravel(), minlength=size).reshape(-1, 256)
            self.recent = []
        total = np.cumsum(self.seen, axis=2)  # whole numbers, exact in 32-bit floats
        total *= np.float32((1 << _SCALE) - 256) / total[:, :, -1:]
        self.ends[:, :, 1:] = total + np.arange(1, 257, dtype=np.float32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Two predicted ids, and the shares of the first and of both in 2 ** _SCALE."""
        if len(self.recent) == _REFRESH:
            self._refresh()
        one = self.last * 40503 & (_SLOTS - 1)
        two = (self.last * 40503 ^ self.before * 60493 + 7) >> 2 & (_SLOTS - 1)
        self.at = [self.lane * _SLOTS + two, self.lane * _SLOTS + one]
        self.found = [self.after[1][self.at[0]], self.after[0][self.at[1]]]
        self.mixed = (self.lane * 16 + (self.found[0] & 3) * 4 + (self.found[1] & 3)) * 3
        a, b, c = self.hits[self.mixed], self.hits[self.mixed + 1], self.hits[self.mixed + 2]
        unit = ((1 << _SCALE) - 3) / (a + b + c)
        first = (a * unit).astype(np.int64) + 1
        return self.found[0] >> 2, self.found[1] >> 2, first, first + (b * unit).astype(np.int64) + 1

    def learn(self, ids: np.ndarray, kind: np.ndarray) -> None:
        """Take in the ids; kind: 0 or 1 for the prediction that was right, else 2."""
        self.hits[self.mixed + kind] += 4
        for table, at, found in zip((self.after[1], self.after[0]), self.at, self.found):
            sure = found & 3
            table[at] = np.where(found >> 2 == ids, found + (sure < 3), np.where(sure > 0, found - 1, ids << 2))
        self.recent.append(ids)
        self.before, self.last = self.last, ids


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = span >> np.uint64(_SCALE)
    return low + unit * start.astype(np.uint64), unit * (end - start).astype(np.uint64)


def _spent(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Blocks whose range has settled its top word or grown too small; the latter's range is cut."""
    settled = (low ^ (low + span)) < _TOP
    small = ~settled & (span < _LOW)
    if small.any():
        span[small] = (~low[small] + np.uint64(1)) & (_LOW - np.uint64(1))
    return np.flatnonzero(settled | small)


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code each row of ``ids`` (blocks x length) apart; 16-bit words and their number for each block."""
    lanes, length = ids.shape
    model, ids = _Model(lanes), ids.astype(np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, used = np.zeros((lanes, 3 * length + 8), np.uint16), np.zeros(lanes, np.int64)

    def code(some: np.ndarray | slice, start: np.ndarray, end: np.ndarray) -> None:
        low[some], span[some] = _narrow(low[some], span[some], start, end)
        while len(ready := _spent(low, span)):
            out[ready, used[ready]] = low[ready] >> np.uint64(48)
            used[ready] += 1
            low[ready] <<= _WORD
            span[ready] <<= _WORD

    for t in range(length):
        now = ids[:, t]
        two, one, first, both = model.predict()
        kind = np.where(two == now, 0, np.where(one == now, 1, 2))
        code(slice(None), np.where(kind == 0, 0, np.where(kind == 1, first, both)), np.where(kind == 0, first, np.where(kind == 1, both, 1 << _SCALE)))
        new = np.flatnonzero(kind == 2)
        for ends, byte in zip(model.ends.reshape(2, -1), (now[new] >> 8, now[new] & 255)):
            at = model.row[new] + byte
            code(new, ends[at], ends[at + 1])
        model.learn(now, kind)
    for _ in range(4):
        out[np.arange(lanes), used] = low >> np.uint64(48)
        used += 1
        low <<= _WORD
    return out, used


def decode_blocks(words: np.ndarray, length: int) -> np.ndarray:
    """The ids of blocks of ``length`` from their words (blocks x words, padded with 0)."""
    lanes = len(words)
    model, ids = _Model(lanes), np.zeros((lanes, length), np.int64)
    words = np.concatenate((words, np.zeros((lanes, 4), np.uint16)), axis=1)
    low, span, used = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.full(lanes, 4)
    value = np.zeros(lanes, np.uint64)
    for k in range(4):
        value = (value << _WORD) | words[:, k].astype(np.uint64)

    def place(some: np.ndarray | slice) -> np.ndarray:
        return np.minimum((value[some] - low[some]) // (span[some] >> np.uint64(_SCALE)), np.uint64((1 << _SCALE) - 1)).astype(np.int64)

    def code(some: np.ndarray | slice, start: np.ndarray, end: np.ndarray) -> None:
        low[some], span[some] = _narrow(low[some], span[some], start, end)
        while len(ready := _spent(low, span)):
            value[ready] = (value[ready] << _WORD) | words[ready, used[ready]].astype(np.uint64)
            used[ready] += 1
            low[ready] <<= _WORD
            span[ready] <<= _WORD

    for t in range(length):
        two, one, first, both = model.predict()
        at = place(slice(None))
        kind = (at >= first).astype(np.int64) + (at >= both)
        code(slice(None), np.where(kind == 0, 0, np.where(kind == 1, first, both)), np.where(kind == 0, first, np.where(kind == 1, both, 1 << _SCALE)))
        now = np.where(kind == 0, two, one)
        new = np.flatnonzero(kind == 2)
        number = np.zeros(len(new), np.int64)
        for ends in model.ends.reshape(2, -1):
            aim, at = place(new), model.row[new]
            for step in (128, 64, 32, 16, 8, 4, 2, 1):
                at += (ends[at + step] <= aim) * step
            code(new, ends[at], ends[at + 1])
            number = number << 8 | at - model.row[new]
        now[new] = number
        model.learn(now, kind)
        ids[:, t] = now
    return ids


def compress(ids: np.ndarray, block: int = BLOCK) -> tuple[bytes, list[int], list[int]]:
    """Code ids in blocks: payload, words of each block, and the crc32 of each block's ids."""
    if not len(ids):
        return b"", [], []
    if int(ids.max()) >= 1 << 16:
        raise ValueError("ids of 65536 and more can't be coded")
    lanes = -(-len(ids) // block)
    padded = np.zeros(lanes * block, np.uint32)
    padded[: len(ids)] = ids
    words, used = encode_blocks(padded.reshape(lanes, min(block, len(padded))))
    payload = b"".join(w[:n].astype("<u2").tobytes() for w, n in zip(words, used))
    return payload, used.tolist(), [zlib.crc32(b.astype("<u4").tobytes()) for b in padded.reshape(lanes, block)]


def expand(payload: bytes, used: list[int], sums: list[int], n: int, block: int = BLOCK) -> np.ndarray:
    """The ids that were compressed; raises where a block's checksum does not match."""
    if not n:
        return np.zeros(0, np.uint32)
    flat, ends = np.frombuffer(payload, "<u2"), np.cumsum(used)
    words = np.zeros((len(used), max(used)), np.uint16)
    words[np.arange(words.shape[1]) < np.asarray(used)[:, None]] = flat[: ends[-1]]
    ids = decode_blocks(words, block).astype(np.uint32)
    wrong = [i for i, (row, crc) in enumerate(zip(ids, sums)) if zlib.crc32(row.astype("<u4").tobytes()) != crc]
    if wrong:
        raise ValueError(f"damaged blocks: {wrong[:10]}")
    return ids.reshape(-1)[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, per_range: int = DOCS_PER_RANGE) -> None:
    """Encode all documents in ascending doc_id order (nulls last) into files below ``path``.

    A null text is empty; every document ends with ``end_id``.  Documents with
    one doc_id follow each other in order of their text.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_ids: list = []
        held: list[np.ndarray] = []
        size = part = range_no = 0

        def row() -> pd.DataFrame:
            payload, used, sums = compress(np.concatenate(held))
            one = {"range_no": range_no, "part_no": part, "n_ids": size, "doc_ids": [held_ids], "doc_tokens": [[len(x) for x in held]], "block_words": [used], "block_crc32": [sums], "payload": payload}
            return pd.DataFrame(one)

        for batch in batches:
            batch = batch[~batch["ahead"]]
            doc_ids, texts = batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None).tolist(), batch["text"].tolist()
            for run in text_runs(texts):
                range_no = int(batch["range_no"].iloc[0])
                for doc_id, ids in zip(doc_ids[run], encoder(tokenizer).encode(texts[run], end_id)):
                    held_ids.append(doc_id)
                    held.append(ids)
                    size += len(ids)
                if size >= ROW_IDS:
                    yield row()
                    held_ids, held, size, part = [], [], 0, part + 1
        if held:
            yield row()

    schema = "range_no int, part_no int, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, block_words array<int>, block_crc32 array<bigint>, payload binary"
    dealt, _ = ordered_ranges(docs.select("doc_id", "text"), per_range)
    dealt.mapInPandas(rows, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens, ids_crc32, and with ``with_ids`` the ids."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = expand(row.payload, row.block_words, row.block_crc32, row.n_ids)
                ends = np.cumsum(row.doc_tokens)
                texts = [ids[a:b] for a, b in zip(ends - row.doc_tokens, ends)]
                out = {"doc_id": pd.array(list(row.doc_ids), "Int64"), "start": row.first_id + ends - row.doc_tokens, "n_tokens": row.doc_tokens}
                out["ids_crc32"] = [zlib.crc32(t.astype("<u4").tobytes()) for t in texts]
                if with_ids:
                    out["ids"] = [t.astype(np.int64) for t in texts]
                yield pd.DataFrame(out)

    files = spark.read.parquet(path)
    # a row for each few million ids, so this order is short
    order = Window.orderBy("range_no", "part_no").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select("range_no", "part_no", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("first_id"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return files.join(firsts, ["range_no", "part_no"]).mapInPandas(documents, schema)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
