"""Packing documents into token sequences of a fixed length.

Each partition keeps a bounded number of open sequences.  A piece goes where it
leaves the least room; where it fits nowhere, the fullest sequence is closed and
a new one opened.  What is open at the end of the partitions is packed together;
only the pieces' sizes are needed for this, so their ids stay where they are.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.common import return_memory
from dyadflow.llm.tokens import encoder, text_runs, tokenizer_file
from dyadflow.session import ensure_checkpoint_dir, small_batches
from dyadflow.sources.tables import read_table

LENGTH = 2048
OPEN_SEQUENCES = 256
#: Partitions whose open sequences are packed together at the end.
MERGED_PARTITIONS = 64
#: Documents that a worker gets at a time.
BATCH_DOCS = 200
_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"
_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


class _Sequences:
    """Open sequences of one task; closed ones are handed out as rows."""

    def __init__(self, first_id: int, length: int, most_open: int):
        self.next_id, self.length, self.most_open = first_id, length, most_open
        self.room: list[tuple[int, int]] = []  # room left and sequence, ascending
        self.pieces: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> list[tuple]:
        """Place a piece (its length is the third field); rows of a sequence closed for it."""
        size, closed = piece[2], []
        at = bisect_left(self.room, (size, -1))
        if at == len(self.room):
            if len(self.room) >= self.most_open:
                closed = self._rows(self.room.pop(0)[1], False)
            self.room.append((self.length, self.next_id))
            self.pieces[self.next_id] = []
            self.next_id += 1
            at = len(self.room) - 1
        room, sequence = self.room.pop(at)
        self.pieces[sequence].append((*piece, sequence, self.length - room))
        if room > size:
            insort(self.room, (room - size, sequence))
            return closed
        return closed + self._rows(sequence, False)

    def _rows(self, sequence: int, still_open: bool) -> list[tuple]:
        return [(*p, still_open) for p in self.pieces.pop(sequence)]

    def rest(self, still_open: bool) -> list[tuple]:
        return [row for s in sorted(self.pieces) for row in self._rows(s, still_open)]


def _frame(rows: list[tuple], with_ids: bool) -> pd.DataFrame:
    columns = [*_COLUMNS, *["ids"] * with_ids, "sequence_id", "offset", "open"]
    return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, most_open: int = OPEN_SEQUENCES, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``length`` tokens.

    ``docs`` has doc_id and text; a null text is empty and still has its end id.
    Returns a row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, and with ``with_ids`` the ids themselves.  Pieces lie in
    a sequence without gaps from 0; padding follows the last.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    schema = _SCHEMA.replace(" sequence_id", " ids array<bigint>, sequence_id") if with_ids else _SCHEMA

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return_memory()
        open_ones = _Sequences(TaskContext.get().partitionId() << 32, length, most_open)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].astype("Int64").tolist(), batch["text"].tolist()
            for part in text_runs(texts):
                rows: list[tuple] = []
                for doc_id, ids in zip(doc_ids[part], encoder(tokenizer).encode(texts[part], end_id)):
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        more = (piece.astype(np.int64),) if with_ids else ()
                        rows += open_ones.add((doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), *more))
                yield _frame(rows, with_ids)
        encoder(tokenizer).forget()  # workers that wait for their next task would all keep their pieces
        return_memory()
        yield _frame(open_ones.rest(True), with_ids)

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        merged = _Sequences((1 << 62) + (key[0] << 32), length, len(pieces) + 1)
        rows: list[tuple] = []
        ordered = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        for old_id, old_offset, size in zip(*(ordered[c].tolist() for c in ("sequence_id", "offset", "length"))):
            rows += merged.add((old_id, old_offset, size))
        return pd.DataFrame(rows + merged.rest(False), columns=["old_id", "old_offset", "length", "sequence_id", "offset", "open"]).drop(columns=["length", "open"])

    # texts are encoded once: both the closed and the open sequences are read from here
    with small_batches(docs.sparkSession, BATCH_DOCS):
        placed = docs.select("doc_id", "text").mapInPandas(place, schema).checkpoint()
    group = F.shiftright("sequence_id", 32) / MERGED_PARTITIONS
    sizes = placed.where("open").select("doc_id", "start", "length", "sequence_id", "offset")
    moved = sizes.groupBy(F.floor(group).alias("group")).applyInPandas(merge, "old_id bigint, old_offset bigint, sequence_id bigint, offset bigint")
    still_open = placed.where("open").withColumnsRenamed({"sequence_id": "old_id", "offset": "old_offset"})
    return placed.where("not open").unionByName(still_open.join(moved, ["old_id", "old_offset"]).select(placed.columns)).drop("open")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
