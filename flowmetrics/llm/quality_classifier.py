"""A quality score from hashed word n-grams.

Features are single words and pairs of neighbours, both as written and as
shapes (``Hello!!`` is ``Aa!``), hashed into a fixed number of weights. A logistic
regression learns them with follow-the-regularised-leader updates: each weight
has its own learning rate, and those with little evidence stay at zero. A score
is then a sparse dot product.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.word_cache import WordCache

BITS = 18
BIAS = 1 << BITS  # the last weight
_PARTS = re.compile(r"([A-Z]+)|([0-9]+)|([a-z\x80-\U0010ffff]+)|(.)", re.DOTALL)


def word_shape(word: str) -> str:
    """Runs of capitals, digits and other letters as A, 0 and a; repeated signs once."""
    parts = ("A" if m[1] else "0" if m[2] else "a" if m[3] else m[4] for m in _PARTS.finditer(word))
    return "".join(part for part, _ in groupby(parts))[:8]


def _word_and_shape(word: bytes) -> int:
    shape = word_shape(word.decode("utf-8", "replace")).encode()
    return (xxhash.xxh32_intdigest(word.lower()) >> 1 << 32) | xxhash.xxh32_intdigest(shape)


_words = WordCache(_word_and_shape)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(indices, values) of a whole text: for each kind of n-gram, the square roots of their shares."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    both = np.fromiter(map(_words.__getitem__, words), np.int64, len(words)).view(np.uint64)
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    again = (word[1:] == word[:-1]).astype(np.uint64)  # a word that follows itself
    mix = np.uint64(0x9E3779B97F4A7C15)
    kinds = (word, shape, word[1:] * np.uint64(31) + word[:-1], (shape[1:] * np.uint64(31) + shape[:-1]) * np.uint64(2) + again)
    indices, values = [np.array([BIAS])], [np.ones(1)]
    for number, kind in enumerate(kinds):
        if len(kind):
            own, times = np.unique((kind * np.uint64(4) + np.uint64(number)) * mix >> np.uint64(64 - BITS), return_counts=True)
            indices.append(own.astype(np.int64))
            values.append(np.sqrt(times / len(kind)))
    return np.concatenate(indices), np.concatenate(values)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, rate: float = 0.5, l1: float = 0.05, l2: float = 0.5) -> np.ndarray:
    """Weights after ``passes`` over (indices, values, label) rows in their order."""
    pull, squares = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(at) -> np.ndarray:
        z = pull[at]
        strength = (1 + np.sqrt(squares[at])) / rate + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / strength)

    for _ in range(passes):
        for at, values, label in rows:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            grown = squares[at] + slope**2
            # Kinds may share a weight; add.at counts such a weight each time.
            np.add.at(pull, at, slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w)
            np.add.at(squares, at, slope**2)
    return weights(slice(None)).astype(np.float32)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document by the CRC of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def train(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, max_rows: int = 10_000) -> np.ndarray:
    """Learn from at most ``max_rows`` labelled documents outside the held-out fold, those with the smallest id hash.

    That bound lets one task hold the sample and make the updates in a fixed
    order. Null labels are left out. Without labels all scores are 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != held_out_fold))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows small rows

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [(*features(text), label) for batch in batches for text, label in zip(batch["text"], batch["quality"])]
        yield pd.DataFrame({"weights": [fit(seen).tobytes()]})

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "quality")
    learned = ordered.mapInPandas(learn, "weights binary").first()
    return np.frombuffer(learned["weights"], dtype=np.float32) if learned else np.zeros(BIAS + 1, dtype=np.float32)


def scored(docs: DataFrame, weights: np.ndarray, held_out_fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    Null and empty texts get the score of a text without features.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [weights[at] @ values for at, values in map(features, texts)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))))

    rows = docs.select("doc_id", (fold(F.col("doc_id")) == held_out_fold).alias("held_out"), score(F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
