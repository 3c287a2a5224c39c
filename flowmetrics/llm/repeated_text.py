"""Remove passages that occur more than once anywhere in a corpus, by a sparse suffix array.

A suffix array of every byte would be many times the corpus. Instead, suffixes
start at places that the text itself picks: in each window of ``length`` bytes, at
the piece, a quarter as long, with the smallest hash. Equal windows pick equal places, so
whatever repeats has its suffixes in the array, for 400 bytes at about one in 150.

1. The suffixes are dealt out by sampled splitters of their leading pieces,
   sorted in each task, and compared with their neighbours. Windows whose whole
   stretch of text matches a neighbour's repeat.
2. Where only the leading pieces match, a repeated passage may begin or end. The
   text around these places is dealt out and sorted the same way, and compared
   window by window; tasks that share one piece exchange their windows.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.scratch import saved

FILTER_BITS = 27
STRETCHES = 2_000
SPLIT = 100_000  # stretches with one leading piece that a task compares; more are dealt to several tasks
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.array([xxhash.xxh64_intdigest(bytes([b]), 7) for b in range(256)], dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return tuple(
        np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64)))) for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


def rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of each ``length`` bytes; equal strings have equal hashes wherever they are."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << max(17, len(data).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * powers[: len(data)])))
    mixed = (sums[length:] - sums[:n]) * inverse[:n]
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _piece(length: int) -> int:
    """Bytes of the pieces by which windows pick their place."""
    return max(1, length // 4)


def picked_places(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, first, last): the suffix starts that windows pick, and the first and last window that picks each."""
    pieces = rolling_hashes(data, _piece(length))
    width = length - _piece(length) + 1
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    # The smallest hash with the earliest place, over a sliding window: block-wise minima from both ends.
    keys = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return place[first], first, np.append(first[1:], n) - 1


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """The order of columns of ``keys`` by multikey quicksort: split by the first key, go on to the next among equals."""
    done, todo = [np.zeros(0, np.int64)], [(np.arange(keys.shape[1]), 0)]
    while todo:
        rows, depth = todo.pop()
        if len(rows) <= 512 or depth == len(keys) - 1:
            done.append(rows[np.lexsort(keys[depth:, rows][::-1])] if depth < len(keys) else rows)
            continue
        own = keys[depth, rows]
        pivot = np.sort(own[:: max(1, len(own) // 9)])[4]
        todo += [(rows[own > pivot], depth), (rows[own == pivot], depth + 1), (rows[own < pivot], depth)]
    return np.concatenate(done)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a sorted run of equal keys starts."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _gathered(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    parts = [b for b in batches if len(b)]
    return pd.concat(parts, ignore_index=True) if parts else None


_DOC = "doc long, copy long"  # a document is known by its id and the hash of its text


def _doc_id(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _suffixes(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, copy, text in zip(batch["doc"], batch["copy"], batch["text"]):
                data, doc = text.encode("utf-8", "surrogatepass"), _doc_id(doc)
                for p, a, b in zip(*(x.tolist() for x in picked_places(data, length))):
                    found.append((doc, copy, _hash(data[p : p + _piece(length)]), _hash(data[a : b + length]), a, b))
            yield pd.DataFrame(found, columns=["doc", "copy", "lead", "whole", "first", "last"]).astype({"doc": "Int64"})

    return cut


def _compare_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mark suffixes whose whole stretch repeats, and those to look at window by window.

    Of equal stretches one is looked at, for others to be compared with. At the
    ends of a task's range the neighbours are unknown, so those are looked at too.
    """
    rows = _gathered(batches)
    if rows is None:
        return
    rows = rows.iloc[multikey_order(rows[["lead", "whole"]].to_numpy(np.int64).T)]
    lead, whole = rows["lead"].to_numpy(), rows["whole"].to_numpy()
    new_lead, new_whole = _starts(lead), _starts(lead, whole)
    lead_of, whole_of = np.cumsum(new_lead) - 1, np.cumsum(new_whole) - 1
    kinds = np.bincount(lead_of, new_whole)[lead_of]
    at_end = (lead_of == 0) | (lead_of == lead_of[-1])
    repeats = np.bincount(whole_of)[whole_of] > 1
    look = new_whole & ((kinds > 1) | at_end)
    marked = rows.assign(repeats=repeats, look=look)[repeats | look]
    yield marked[["doc", "copy", "lead", "first", "last", "repeats", "look"]]


def _place_bits(doc, copy: int, first: int) -> tuple[int, int]:
    h = xxhash.xxh3_64_intdigest(f"{doc} {copy} {first}")
    return h & ((1 << FILTER_BITS) - 1), h >> (64 - FILTER_BITS)


def _places_filter(places: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the places to look at; a false hit only costs a comparison."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for b in batches:
            at = np.array([_place_bits(_doc_id(d), c, f) for d, c, f in zip(b["doc"], b["copy"], b["first"])], np.int64).ravel()
            np.bitwise_or.at(bits, at >> 3, (128 >> (at & 7)).astype(np.uint8))
        yield pd.DataFrame({"bits": [bits.tobytes()]})

    parts = places.mapInPandas(fill, "bits binary").rdd.map(lambda r: np.frombuffer(r["bits"], np.uint8))
    return parts.treeAggregate(np.zeros(1 << FILTER_BITS - 3, np.uint8), np.bitwise_or, np.bitwise_or, depth=3)


def _stretches(length: int, wanted):
    """The text of each stretch that the filter names."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = wanted.value
        for batch in batches:
            found = []
            for doc, copy, text in zip(batch["doc"], batch["copy"], batch["text"]):
                data, doc = text.encode("utf-8", "surrogatepass"), _doc_id(doc)
                for p, a, b in zip(*(x.tolist() for x in picked_places(data, length))):
                    if all(bits[i >> 3] >> (7 - (i & 7)) & 1 for i in _place_bits(doc, copy, a)):
                        found.append((doc, copy, _hash(data[p : p + _piece(length)]), a, data[a : b + length]))
            yield pd.DataFrame(found, columns=["doc", "copy", "lead", "first", "stretch"]).astype({"doc": "Int64"})

    return cut


def _compare_windows(length: int):
    """Find repeated windows among stretches; equal ones share their leading piece, and so their task.

    Only a piece with very many stretches is dealt to several tasks. Its windows
    may repeat in another one, so each task passes on one of each with its hash.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _gathered(batches)
        if rows is None:
            return
        rows = rows.iloc[multikey_order(rows[["lead", "first"]].to_numpy(np.int64).T)]
        edge = rows["parts"].to_numpy() > 1
        starts = np.flatnonzero(_starts(rows["lead"].to_numpy()))
        # Whole pieces at a time, so that memory holds the windows of some thousand stretches.
        cuts = [0, *starts[1:][np.diff(starts // STRETCHES) > 0].tolist(), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            yield _repeated(rows.iloc[start:end], edge[start:end], length)

    return compare


def _repeated(rows: pd.DataFrame, edge: np.ndarray, length: int) -> pd.DataFrame:
    hashes = [rolling_hashes(s, length) for s in rows["stretch"]]
    row = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    new = _starts(hashes[order])
    repeats = np.zeros(len(row), dtype=bool)
    repeats[order] = ~new | np.append(~new[1:], False)
    own = _starts(row)
    place = np.arange(len(row)) - np.flatnonzero(own)[row] + rows["first"].to_numpy()[row]
    # Runs of repeated windows in one stretch, then the windows to pass on.
    begin = np.flatnonzero(repeats & (own | ~np.append(False, repeats[:-1])))
    end = np.flatnonzero(repeats & np.append(own[1:] | ~repeats[1:], True))
    passed = order[new]
    passed = passed[edge[row[passed]]]
    first, last = np.concatenate((begin, passed)), np.concatenate((end, passed))
    hash_ = pd.array(hashes[first].view(np.int64), "Int64")
    hash_[: len(begin)] = pd.NA
    out = rows[["doc", "copy"]].iloc[row[first]].reset_index(drop=True)
    return out.assign(first=place[first], last=place[last], repeats=repeats[first], hash=hash_)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_windows(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc, copy, windows): per document with repeats, the (first, last) starts of its repeated windows.

    ``doc`` is the doc_id and ``copy`` a hash of the text, which together stand for a row.
    """
    read = docs.select(F.col("doc_id").alias("doc"), _text_hash(docs["text"]).alias("copy"), "text").where(
        F.octet_length("text") >= length
    )
    # Both tables are written before they are sorted: sampling the splitters would else cut the texts twice.
    suffixes = saved(
        read.mapInPandas(_suffixes(length), f"{_DOC}, lead long, whole long, first int, last int"), "suffixes"
    )
    marked = saved(
        suffixes.repartitionByRange("lead", "whole", "doc", "first").mapInPandas(
            _compare_suffixes, f"{_DOC}, lead long, first int, last int, repeats boolean, look boolean"
        ),
        "marked-suffixes",
    )
    wanted = docs.sparkSession.sparkContext.broadcast(_places_filter(marked.where("look")))  # of a fixed size
    stretches = saved(
        read.mapInPandas(_stretches(length, wanted), f"{_DOC}, lead long, first int, stretch binary"), "stretches"
    )
    large = stretches.groupBy("lead").count().where(F.col("count") > SPLIT)
    dealt = (
        stretches.join(large, "lead", "left")
        .withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / SPLIT).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("doc", "copy", "first"), F.col("parts")))
    )
    windows = saved(
        dealt.repartitionByRange("lead", "part").mapInPandas(
            _compare_windows(length), f"{_DOC}, first int, last int, repeats boolean, hash long"
        ),
        "compared-windows",
    )
    # Across the boundaries of tasks: a hash that two tasks passed on repeats.
    passed = windows.where("hash is not null")
    twice = passed.groupBy("hash").count().where("count > 1").select("hash")
    across = passed.where("not repeats").join(twice, "hash", "left_semi")
    found = [df.select("doc", "copy", "first", "last") for df in (marked.where("repeats"), windows.where("repeats"), across)]
    spans = found[0].union(found[1]).union(found[2])
    return spans.groupBy("doc", "copy").agg(F.collect_list(F.struct("first", "last")).alias("windows"))


def _kept(text: str | None, windows, length: int) -> tuple[bytes, int, int]:
    """(remaining bytes, their original number, number of removed runs)."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if windows is None or not len(windows):
        return data, len(data), 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, [w["first"] for w in windows], 1)
    np.add.at(change, [w["last"] + length for w in windows], -1)
    removed = np.cumsum(change[:-1]) > 0
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), len(data), runs


def _with_windows(docs: DataFrame, length: int) -> DataFrame:
    """(row, windows): each row of ``docs`` as a struct, beside its repeated windows."""
    found = repeated_windows(docs, length)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_doc"), _text_hash(docs["text"]).alias("own_copy"))
    same = F.col("own_doc").eqNullSafe(F.col("doc")) & (F.col("own_copy") == F.col("copy"))
    return rows.join(found, same, "left").select("row", "windows")


def repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Removed is every byte of a ``length``-byte string that also starts elsewhere, in
    the same text or another, overlaps included; all its occurrences go. Texts
    are UTF-8 (null: empty). Rows that agree in id and text repeat each other.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def measure(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = [(n, n - len(kept), runs, hashlib.sha256(kept).hexdigest()) for kept, n, runs in (_kept(t, w, length) for t, w in zip(texts, windows))]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    measured = _with_windows(docs.select("doc_id", "text"), length)
    return measured.select(F.col("row.doc_id").alias("doc_id"), measure("row.text", "windows").alias("m")).select("doc_id", "m.*")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with the repeated bytes taken out of ``text``, and ``n_chars`` to match if there is such a column.

    All rows stay; a text may become empty. A character that a cut splits goes.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series([_kept(t, w, length)[0].decode("utf-8", "ignore") for t, w in zip(texts, windows)], dtype=object)

    text = F.when(F.col("windows").isNull(), F.col("row.text")).otherwise(cut("row.text", "windows"))
    rows = _with_windows(docs, length).select("row", text.alias("kept_text"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
