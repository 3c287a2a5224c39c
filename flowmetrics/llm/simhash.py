"""SimHash fingerprints, and groups of documents whose fingerprints differ in few bits.

The search for close fingerprints keeps, for each of them, its distances to a
fixed table of reference fingerprints (pivots). Two fingerprints within
``max_bits`` of each other have distances that differ by ``max_bits`` at most, so
a larger difference at any pivot discards a pair before its bits are compared.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.scratch import saved

SEED = 42
# Reference fingerprints: hashes of small numbers, so every task has the same ones.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i]), SEED) for i in range(16)], dtype=np.uint64)
# Groups up to this size are compared row by row at once; larger ones are searched from link to link.
SMALL_GROUP = 24


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a whole text.

    A to Z count as lower case. Shingles are runs of words joined by a space,
    repeats included; a text with fewer words is one shingle, and one without
    words has fingerprint 0. A bit is 1 if more than half of the shingles'
    hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    of = xxhash.xxh64_intdigest
    hashes = [of(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
    data = np.array(hashes, dtype=">u8").view(np.uint8).reshape(n, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 14):
        ones += np.unpackbits(data[at : at + (1 << 14)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of ``docs``."""
    return docs.select("doc_id", _fingerprint(docs["text"], shingle_words).alias("fingerprint"))


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of ``blocks - max_bits`` of the blocks: one of them covers no differing bit of a close pair."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    Every close pair is connected by links, though not always by one of its own,
    so a group of n near copies gives about n links. Fingerprints meet where
    they agree in a choice of bit blocks; more blocks are used for more
    fingerprints, which keeps the groups small and never loses a pair.
    """
    count = distinct.count()
    blocks = max_bits + 2
    while count >> (64 * (blocks - max_bits) // blocks) > 8:
        blocks += 1
    keys = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("part"))
        for i, m in enumerate(_block_masks(max_bits, blocks))
    ]
    meeting = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("k.*", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, prints in _whole_groups(batches):
            a, b = _links_within(group, prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        meeting.repartition("choice", "part")
        .sortWithinPartitions("choice", "part")
        .mapInArrow(search, "a long, b long")
        .distinct()
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut sorted batches where groups end: (group numbers, fingerprints)."""
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in batches:
        now = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        if not len(now[0]):
            continue
        same = (now[0] == now[0][-1]) & (now[1] == now[1][-1])
        cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut or (kept and (kept[-1][0][-1] != now[0][0] or kept[-1][1][-1] != now[1][0])):
            yield _numbered([*kept, tuple(c[:cut] for c in now)])
            kept = []
        kept.append(tuple(c[cut:] for c in now))
    if kept:
        yield _numbered(kept)


def _numbered(parts: list) -> tuple[np.ndarray, np.ndarray]:
    choice, part, prints = (np.concatenate([p[i] for p in parts]) for i in range(3))
    new = np.ones(len(choice), dtype=bool)
    new[1:] = (choice[1:] != choice[:-1]) | (part[1:] != part[:-1])
    return np.cumsum(new), prints.view(np.uint64)


def _close(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Where a and b are close: first by their pivot distances, then by their bits."""
    near = np.flatnonzero(np.abs(to_a - to_b).max(axis=1) <= max_bits)
    a, b = np.broadcast_arrays(a, b)
    return near[np.bitwise_count(a[near] ^ b[near]) <= max_bits]


def _links_within(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    size = np.bincount(group, minlength=1)[group] if len(group) else group
    found = [(prints[:0], prints[:0])]
    rows = np.flatnonzero((size > 1) & (size <= SMALL_GROUP))
    for step in range(1, SMALL_GROUP):
        first, second = rows[:-step], rows[step:]
        both = group[first] == group[second]
        if not both.any():
            break
        first, second = first[both], second[both]
        hit = _close(prints[first], prints[second], table[first], table[second], max_bits)
        found.append((prints[first[hit]], prints[second[hit]]))
    large = np.flatnonzero(size > SMALL_GROUP)
    for rows in np.split(large, np.flatnonzero(np.diff(group[large])) + 1) if len(large) else []:
        found.append(_spanning_links(prints[rows], table[rows], max_bits))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _spanning_links(prints: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow links from fingerprint to fingerprint; one that was reached is not compared again."""
    left, reached, found = np.arange(len(prints)), [], []
    while len(left) or reached:
        if not reached:
            reached, left = [left[0]], left[1:]
        here = reached.pop()
        hit = _close(prints[here], prints[left], table[here], table[left], max_bits)
        if len(hit):
            found.append((np.full(len(hit), prints[here]), prints[left[hit]]))
            reached += left[hit].tolist()
            left = np.delete(left, hit)
    return tuple(np.concatenate([prints[:0], *(f[i] for f in found)]) for i in (0, 1))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fingerprint) of every row, and (fingerprint, root, component_id) of every fingerprint."""
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    # Copies share a fingerprint: from here on each one is a single row.
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(close_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints, rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints
    that differ in ``max_bits`` bits or fewer. Null and empty texts share
    fingerprint 0. Repeated rows each get a result.
    """
    prints, named = _grouped(docs, shingle_words, max_bits)
    return prints.join(named.drop("root"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_unique(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id.

    Of several rows with that id, or if no row of the group has an id, any one
    stays.
    """
    prints, named = _grouped(docs, shingle_words, max_bits)
    named = saved(named, "fingerprint-components")
    once = (F.count(F.lit(1)) == 1) & F.col("doc_id").isNotNull()
    ids = prints.join(named, "fingerprint").groupBy("doc_id").agg(
        once.alias("once"), F.max(F.col("doc_id") == F.col("component_id")).alias("stays")
    )
    columns = [docs[f"`{c}`"] for c in docs.columns]
    elsewhere = ids.where("not once or not stays").select("doc_id")
    plain = docs.where(docs["doc_id"].isNotNull()).join(elsewhere, "doc_id", "left_anti").select(*columns)
    # An id does not tell these rows apart, so their texts are looked up once more.
    shared = saved(ids.where("not once").select(F.col("doc_id").alias("shared_id")), "shared-ids")
    rows = docs.join(shared, docs["doc_id"].eqNullSafe(shared["shared_id"]), "left_semi")
    rows = rows.select(F.struct(*columns).alias("row"), _fingerprint(docs["text"], shingle_words).alias("fingerprint"))
    kept = rows.join(named, "fingerprint").where(F.col("row.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["root"])
    return plain.union(kept.select("row.*"))
