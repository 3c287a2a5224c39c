"""Packs token sequences of fixed capacity with pieces of documents, by vector best-fit.

A sequence has a capacity for tokens, for documents and for attention cost (the
sum of its pieces' squared lengths). Pieces of one length need the same share of
each, so the packing is planned over the number of pieces of each length, a table
that never outgrows the longest piece. The plan opens one sequence at a time: the
longest piece left goes in first, then the length that fits under every
capacity and scores best against what is left of them. A sequence found this way
is repeated as often as its lengths last, which is what packing them one by one
would give. Spark numbers the pieces of each length and looks up their places.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from flowmetrics.llm.scratch import saved

# How the byte-level vocabularies split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    ranks = load_tiktoken_bpe(rank_file)
    return tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@dataclass(frozen=True)
class Capacities:
    """What one sequence can hold; ``documents`` and ``attention`` may be left open."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.int64)

    def longest(self) -> int:
        """The longest piece that fits a sequence of its own."""
        return min(self.tokens, int(self.attention**0.5) if self.attention else self.tokens)


def document_pieces(docs: DataFrame, longest: int = 1024, end_id: int = 2, rank_file: str | None = None) -> DataFrame:
    """Per piece of each document: doc_id, piece, start, length, and ids as little-endian unsigned 32-bit numbers.

    A document is the ids of its whole text followed by ``end_id``; a null or empty
    text is that id alone. Longer ones than ``longest`` are cut into pieces of that
    length, and the first piece takes the rest. ``rank_file`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(rank_file).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # few texts at a time are Python objects
                part = batch.slice(at, 500)
                rows, pieces = [], []
                for row, text in enumerate(part.column(1)):
                    ids = np.array([*encode(text.as_py() or "", allowed_special="all"), end_id], dtype="<u4")
                    ends = np.arange((len(ids) - 1) % longest + 1, len(ids) + 1, longest)
                    for piece, end in enumerate(ends.tolist()):
                        start = max(0, end - longest) if piece else 0
                        rows.append(row)
                        pieces.append((piece, start, end - start, ids[start:end].tobytes()))
                columns = [part.column(0).take(pa.array(rows, pa.int32()))]
                columns += [pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(
    counts: dict[int, int], capacities: Capacities, rule: str = "dot", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
) -> list[tuple[int, dict[int, int]]]:
    """Sequences for ``counts`` pieces of each length: (how many, {length: pieces in each}).

    ``dot`` takes the piece with the largest weighted product of its needs and what
    is left, ``norm`` the one that leaves the smallest weighted rest. Needs are
    measured as shares of the capacities.
    """
    size = np.array(sorted(counts, reverse=True), dtype=np.int64)
    left = np.array([counts[s] for s in size.tolist()], dtype=np.int64)
    whole = capacities.vector()
    needs = np.stack([size, np.ones_like(size), size**2], axis=1)
    if (needs > whole).any():
        raise ValueError("a piece does not fit an empty sequence")
    share, weight, plan = needs / whole, np.array(weights), []
    while left.any():
        room, chosen = whole.copy(), np.zeros_like(left)
        pick = int(np.flatnonzero(left)[0])
        while True:
            chosen[pick] += 1
            room -= needs[pick]
            fits = np.flatnonzero((chosen < left) & (needs <= room).all(axis=1))
            if not len(fits):
                break
            rest = room / whole
            score = share[fits] @ (weight * rest) if rule == "dot" else -((rest - share[fits]) ** 2 @ weight)
            pick = int(fits[score.argmax()])
        used = np.flatnonzero(chosen)
        times = int((left[used] // chosen[used]).min())
        left -= times * chosen
        plan.append((times, {int(size[i]): int(chosen[i]) for i in used}))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Per length in each planned sequence: (length, ranks from, to, pieces in each, first sequence, offset)."""
    rows, ranked, sequence = [], {}, 0
    for times, pieces in plan:
        offset = 0
        for length, each in pieces.items():
            start = ranked.get(length, 0)
            ranked[length] = start + times * each
            rows.append((length, start, ranked[length], each, sequence, offset))
            offset += length * each
        sequence += times
    return rows


def packed(
    pieces: DataFrame, capacities: Capacities = Capacities(), rule: str = "dot", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
) -> DataFrame:
    """``pieces`` with sequence_id and offset, the place of each piece in its sequence.

    The table needs a column ``length``, from 1 to ``capacities.longest()``. Columns
    that are already named sequence_id or offset are replaced; all others stay, and
    those a caller drops beforehand are not moved. An empty table stays empty.
    """
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Row numbers are written down, so a task that runs again reads the same ones.
    rows = saved(pieces.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("at")), "pieces")
    rows = rows.select("row", "at", F.col("row.length").cast("long").alias("length"), F.shiftright("at", 33).alias("part"))
    # Number the pieces of each length: first within each part of the table, then across parts.
    parts = saved(rows.groupBy("length", "part").count(), "piece-counts")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("at")) - 1
    ranked = rows.withColumn("within", within).join(parts.select("length", "part", before.alias("before")), ["length", "part"])

    counts = {r["length"]: r["total"] for r in parts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    places = rows.sparkSession.createDataFrame(
        _places(best_fit(counts, capacities, rule, weights)),
        "length long, rank_from long, rank_to long, each long, first_sequence long, first_offset long",
    )
    rank = F.col("within") + F.col("before")
    nth = rank - F.col("rank_from")
    # The places depend on the capacity alone, not on the number of pieces.
    found = ranked.join(F.broadcast(places), "length").where((rank >= F.col("rank_from")) & (rank < F.col("rank_to")))
    return found.select(
        "row.*",
        (F.col("first_sequence") + F.expr("(within + before - rank_from) div each")).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("each")) * F.col("length")).alias("offset"),
    )
