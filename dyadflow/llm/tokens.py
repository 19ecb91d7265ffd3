"""Fast encoding of many texts with a public tokenizer file.

Byte-pair tokenizers never join text across the start of a white-space run, so
a text is cut there and each distinct piece is encoded once per worker.  Most new
pieces are a plain word with or without a mark behind it.  Such a word goes straight
to the tokenizer's merges, as normalizing and splitting it takes longer than they do.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain, islice

import numpy as np

#: Unicode white space, as tokenizers see it.
_SPACE = r" \t-\r\x85\xa0  -     　"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: White space that a cut before each space and line end could part.
_RUN = re.compile(f"[{_SPACE}]{{2}}")
_LED = re.compile(f"[{_SPACE}]").match
#: A word of Latin letters and what stands behind it, without apostrophes, as "'s" is split off.
_PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Distinct pieces remembered by a worker, about 40 MB for each 100,000; beyond it, only
#: the most used quarter stays.
_REMEMBERED = 250_000
#: New pieces encoded at a time; the tokenizer's own results take far more memory than their ids.
_NEW = 1000


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level tokenizers write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTES = _byte_letters()


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str | tuple[str]) -> int:
        self[piece] = number = len(self)
        return number


def _cut(text: str | None) -> list[str | tuple[str]]:
    """Pieces of a text; one without white space before it lacks a space, except for the text's first, which is in a tuple."""
    if not text:
        return []
    pieces = _PIECE.findall(text) if _RUN.search(text) else text.replace("\n", " \n").split(" ")
    if not _LED(pieces[0]):
        pieces[0] = (pieces[0],)
    return pieces


class Encoder:
    """Encodes texts as the tokenizer file does, without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forget()
        # what the merges get of a plain word: with its space and as it is, or without and in lower case
        self.spaced = self._split(" Aé,\nBc") == ["ĠAÃ©", ",", "Ċ", "Bc"]
        self.lower = self._split(" Aé,\nBc") == ["aÃ©", ",", "bc"]

    def forget(self) -> None:
        """Drop all remembered pieces."""
        self.index = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.sizes = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)
        self.marks: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _whole(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces by all steps of the tokenizer."""
        runs = (pieces[i : i + _NEW] for i in range(0, len(pieces), _NEW))
        return [array("I", e.ids).tobytes() for run in runs for e in self.tokenizer.encode_batch_fast(run, add_special_tokens=False)]

    def _mark(self, text: str) -> bytes:
        if text not in self.marks:
            if len(self.marks) > 1000:
                self.marks.clear()
            self.marks[text] = self._whole([text])[0]
        return self.marks[text]

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces."""
        found: list[bytes | None] = []
        words: dict[str, bytes] = {}
        for piece in pieces:
            plain = _PLAIN.fullmatch(piece) if self.spaced or self.lower else None
            if not plain:
                found.append(None)
                continue
            before, word, after = plain.groups()
            word = word.lower() if self.lower else " " + word if before == " " else word
            if word not in words:
                letters = word if word.isascii() and self.lower else word.encode().decode("latin-1").translate(_BYTES)
                words[word] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
            ids = words[word]
            if before == "\n":
                ids = self._mark(before) + ids
            found.append(ids + self._mark(after) if after else ids)
        others = iter(self._whole([p for p, ids in zip(pieces, found) if ids is None]))
        found = [next(others) if ids is None else ids for ids in found]
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(found), np.uint32)))
        self.sizes = np.concatenate((self.sizes, np.array([len(x) // 4 for x in found], np.int64)))
        self.uses = np.concatenate((self.uses, np.zeros(len(found), np.int64)))

    def _forget_rare(self) -> None:
        keep = np.zeros(len(self.sizes), bool)
        keep[np.argsort(-self.uses, kind="stable")[: _REMEMBERED // 4]] = True
        self.index = _Numbers((p, i) for i, p in enumerate(p for p, kept in zip(self.index, keep.tolist()) if kept))
        self.ids = self.ids[np.repeat(keep, self.sizes)]
        self.sizes, self.uses = self.sizes[keep], self.uses[keep] // 2

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids (unsigned 32-bit) of each text, then ``end_id``; a null text is empty."""
        if len(self.index) > _REMEMBERED:
            self._forget_rare()
        pieces = [_cut(t) for t in texts]
        numbers = np.array([len(p) for p in pieces], np.int64)
        codes = np.fromiter(map(self.index.__getitem__, chain.from_iterable(pieces)), np.int64, int(numbers.sum()))
        new = islice(self.index, len(self.sizes), None)
        self._learn([p[0] if isinstance(p, tuple) else p if _LED(p) else " " + p for p in new])
        self.uses += np.bincount(codes, minlength=len(self.uses))
        starts = np.cumsum(self.sizes) - self.sizes
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts[codes] - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]
        last = np.concatenate((np.zeros(1, np.int64), ends))[np.cumsum(numbers)]
        end = np.array([end_id], np.uint32)
        return [np.concatenate((ids[a:b], end)) for a, b in zip(np.concatenate((np.zeros(1, np.int64), last[:-1])), last)]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def text_runs(texts: list[str | None], characters: int = 2_000_000):
    """Slices of a list of texts with about so many characters each, never cutting a text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
