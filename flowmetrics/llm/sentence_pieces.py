"""SentencePiece encoding and decoding with a public piece model.

The encoder is a streaming Viterbi search. For each position it keeps the one
piece with which the best segmentation of the text up to there can end. A later
piece can start only within the longest piece's length, so as soon as the
backpointers from all positions in that window meet at one boundary, the ids
before it are final and leave memory.

The model's scores rank merges of neighbouring pieces. Under such scores a
segmentation is the best one exactly if each pair of neighbours is the best
segmentation of their joint text, so a pair check is all the search compares.
"""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.word_cache import WordCache

SPACE = "▁"  # how pieces write a space
REMEMBERED = 200_000  # words, and pairs of pieces, that a Python worker keeps: about 70 MB each
LONG = 100  # characters from which a word is searched as a stream and not remembered by its beginnings
_GROUP = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_model(path: str | None = None) -> bytes:
    """A piece model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceModel:
    """The pieces of a merge-ranked model with byte fallback, whose spaces only lead pieces."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        plain = [i for i in ids if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.pieces = {source.id_to_piece(i): i for i in plain}
        self.scores = {p: source.get_score(i) for p, i in self.pieces.items()}
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = {i: p.replace(SPACE, " ").encode() for p, i in self.pieces.items()}
        self.texts |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.longest = max(map(len, self.pieces))
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces) or not source.is_byte(self.bytes[0]):
            raise ValueError("the model's pieces span words or lines, or it has no byte pieces")
        # Every ending of a piece, and whether it is a piece itself.
        self._tails = {p[i:]: p[i:] in self.pieces for p in self.pieces for i in range(len(p))}
        self._fits: dict[tuple[str, str], bool] = {}
        self._known = WordCache(self._word, REMEMBERED)

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first, until no two form a piece."""
        parts = list(text)
        while True:
            joined = [(self.scores[p], -i) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in self.scores]
            if not joined:
                return parts
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _neighbours(self, left: str, right: str) -> bool:
        key = (left, right)
        if key not in self._fits:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            self._fits[key] = self._merged(left + right) == [left, right]
        return self._fits[key]

    def _extend(self, ends: list[str], text: str) -> list[str]:
        """``ends`` has the last piece of the best segmentation up to each position of ``text``; add the rest."""
        tails = self._tails
        for end in range(len(ends), len(text) + 1):
            start, found = end - 1, []
            while start >= 0 and (is_piece := tails.get(text[start:end])) is not None:
                if is_piece:
                    found.append(start)
                start -= 1
            for start in reversed(found):
                if not (last := ends[start]) or self._neighbours(last, text[start:end]):
                    ends.append(text[start:end])
                    break
            else:
                ends.append(text[end - 1])  # no piece holds this character
        return ends

    def _word(self, text: str) -> tuple[str, tuple[int, ...]]:
        """(last piece, ids) of a word, by the same step from its beginnings, which many words share."""
        if len(text) > LONG or not text:
            return "", tuple(self.search(text))
        tails, start, found = self._tails, len(text) - 1, []
        while start >= 0 and (is_piece := tails.get(text[start:])) is not None:
            if is_piece:
                found.append(start)
            start -= 1
        for start in reversed(found):
            piece = text[start:]
            if not start:
                return piece, (self.pieces[piece],)
            last, ids = self._known[text[:start]]
            if self._neighbours(last, piece):
                return piece, (*ids, self.pieces[piece])
        before = self._known[text[:-1]][1] if len(text) > 1 else ()
        return text[-1], (*before, *self._path(["", text[-1]]))

    def search(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as pieces do."""
        ends = [""]
        done: list[int] = []
        first = at = 0
        while at < len(text):
            at = min(len(text), at + 8 * self.longest)
            self._extend(ends, text[first:at])
            if at < len(text):
                boundary = self._boundary(ends)
                done += self._path(ends[: boundary + 1])
                ends, first = ends[boundary:], first + boundary
        return done + self._path(ends)

    def _boundary(self, ends: list[str]) -> int:
        """Where the paths from all positions that a later piece may follow have met."""
        alive = set(range(len(ends) - self.longest, len(ends)))
        while len(alive) > 1:
            at = max(alive)
            alive.remove(at)
            alive.add(max(0, at - len(ends[at])))
        return alive.pop()

    def _path(self, ends: list[str]) -> list[int]:
        parts, at = [], len(ends) - 1
        while at > 0:
            parts.append(ends[at])
            at -= len(ends[at])
        ids: list[int] = []
        for piece in reversed(parts):
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text. No piece spans two words, so the paths meet before each space."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        known, found = self._known, []
        for number, line in enumerate((" " + text).replace(SPACE, " ").split("\n")):
            if number:
                found.append((self.bytes[10],))
            if "  " in line:
                found += map(self.search, _GROUP.findall(line.replace(" ", SPACE)))
            else:  # each word with the space before it
                found += [known[word][1] for word in line.replace(" ", f" {SPACE}").split(" ")]
        return np.fromiter(chain.from_iterable(found), dtype=np.int32)

    def forget(self) -> None:
        """Release what was remembered about words; the pieces stay."""
        self._known.clear()
        self._fits.clear()

    def decode(self, ids) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model, built once in each Python worker."""
    return PieceModel(model)


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of the whole text as array<int>; a null or empty text has none."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(piece_model(model).encode, texts)), dtype=object)

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of piece ids: what was encoded, but for a literal U+2581, which comes back as a space."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        of = piece_model(model).decode
        return pd.Series([None if row is None else of(row.tolist()) for row in rows], dtype=object)

    return text(ids)


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, ids, n_ids, and whether the ids decode to the text again.

    A null or empty text has no ids and decodes to an empty text. Repeated rows each get a result.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = piece_model(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # few texts at a time are Python objects
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                ids = [of.encode(text) for text in texts]
                sizes = np.array([len(row) for row in ids], np.int32)
                same = [of.decode(row.tolist()) == (text or "").replace(SPACE, " ") for row, text in zip(ids, texts)]
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate(ids))
                columns = [part.column(0), lists, pa.array(sizes), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_ids", "round_trip"])
        of.forget()  # the worker may idle on while other jobs need its memory

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {id_type}, ids array<int>, n_ids int, round_trip boolean")
