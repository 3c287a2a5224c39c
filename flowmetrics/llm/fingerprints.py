"""MinHash fingerprints of documents: comparisons with edited texts, and a search for near copies in a whole corpus.

The search works on distinct sets of shingles, so exact copies are one row.
Bands of the fingerprints tell which sets may be alike; those that hang together
over bands are compared by their exact Jaccard similarity.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.scratch import saved
from flowmetrics.llm.word_cache import WordCache

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BAND = 5  # bytes of a fingerprint; of pairs with a similarity of 0.8, all but 1 in 20,000 share one of the 25 bands
CELL = 2_000  # sets that one task compares with each other; larger groups are dealt to several
_draw = np.random.Generator(np.random.PCG64(12))
# Universal hashes x -> a * x + b modulo 2**32, with odd a: each one permutes all values.
_A = _draw.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _draw.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_words = WordCache(xxhash.xxh64_intdigest)


def shingle_hashes(text: str | None) -> np.ndarray:
    """A hash for each run of five words; a shorter text is one run, and one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - SHINGLE_WORDS + 1) if len(words) else 0
    mixed = np.zeros(runs, dtype=np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed ^ hashes[k : k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def shingle_set(hashes: np.ndarray) -> int:
    """A number for the set of shingles, equal for equal sets."""
    return int(np.uint64(xxhash.xxh64_intdigest(np.unique(hashes).tobytes())).view(np.int64))


def signature(text: str | None) -> np.ndarray:
    """For each permutation, the low byte of the smallest value that a shingle takes."""
    return _signature(shingle_hashes(text))


def _signature(hashes: np.ndarray) -> np.ndarray:
    least = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(hashes), 256):
        least = np.minimum(least, (hashes[at : at + 256, None] * _A + _B).min(axis=0))
    return least.astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingles, less the bytes that agree by chance."""
    return float(max(0.0, ((a == b).mean() - 1 / 256) / (1 - 1 / 256)))


def _edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COLUMNS = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double, shingles long"


def edit_comparison(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of its edited text and of the next document.

    The next document has the next smaller doc_id, and after the last comes the
    first; null ids come last, and rows that share an id follow the hash of
    their text. Null texts are empty. The ids are cut into ranges, and each task
    sorts its ranges. A copy of the first document of each range goes to the end
    of the range before it, which compares with it.
    """
    return _in_hex(_edit_comparison(docs))


def _in_hex(rows: DataFrame) -> DataFrame:
    """Hashes and fingerprints as hex digits, which take twice their bytes."""
    return rows.withColumns({name: F.lower(F.hex(name)) for name, kind in rows.dtypes if kind == "binary"})


def _edit_comparison(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 20_000)).first()[0]
    cuts = sorted(set(cuts or []))
    # Range 0 has the largest ids; null ids are after the last one.
    above = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut >= F.col("doc_id")))
    ranged = rows.withColumn("range", F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(above))
    order = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
    tops = ranged.select("range", order.alias("top")).groupBy("range").agg(F.max("top").alias("top"))
    first = (
        ranged.withColumn("top", order)
        .join(F.broadcast(tops), ["range", "top"])  # one row for each range
        .groupBy("range")
        .agg(F.first("text").alias("text"))
    )
    present = sorted(r["range"] for r in tops.select("range").collect()) or [0]
    before = F.create_map(*[F.lit(x) for i, r in enumerate(present) for x in (r, present[i - 1])])[F.col("range")]
    borrowed = first.select(F.lit(None).cast("long").alias("doc_id"), "text", before.alias("range"), F.lit(True).alias("borrowed"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            done = []
            for doc_id, text, is_borrowed in zip(batch["doc_id"], batch["text"], batch["borrowed"]):
                hashes = shingle_hashes(text)
                now = (doc_id, text, _signature(hashes), shingle_set(hashes))
                if held is not None:
                    done.append(_compared(held, now))
                held = None if is_borrowed else now
            yield _frame(done)

    return (
        ranged.withColumn("borrowed", F.lit(False))
        .unionByName(borrowed)
        .repartitionByRange(ranges, "range")
        .sortWithinPartitions("range", "borrowed", F.col("doc_id").desc(), F.xxhash64("text").desc())
        .mapInPandas(compare, COLUMNS)
    )


def _compared(own: tuple, following: tuple) -> tuple:
    doc_id, text, print_, shingles = own
    edited = _edited(text, following[1])
    edited_print = signature(edited)
    return (
        None if pd.isna(doc_id) else int(doc_id),
        len(text),
        hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest(),
        print_.tobytes(),
        edited_print.tobytes(),
        likeness(print_, edited_print),
        likeness(print_, following[2]),
        shingles,
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])
    return frame.astype({"doc_id": "Int64"})


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two sets, given as arrays without repeats."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def _spanning_links(sets: list[np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """Links that connect all pairs with a similarity of ``least`` or more; a set that was reached is not compared again."""
    prints = np.stack([_signature(s) for s in sets]) if len(sets) > 8 else None
    sizes = np.array([len(s) for s in sets])
    left, reached = np.arange(len(sets)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        here = reached.pop()
        maybe = np.minimum(sizes[left], sizes[here]) >= least * np.maximum(sizes[left], sizes[here])
        if prints is not None:  # an estimate that is too low by 0.2 is more than five standard deviations off
            maybe &= (prints[left] == prints[here]).mean(axis=1) >= least - 0.2
        hit = np.array([m and jaccard(sets[here], sets[i]) >= least for i, m in zip(left, maybe)], dtype=bool)
        yield from ((here, i) for i in left[hit])
        reached += left[hit].tolist()
        left = left[~hit]


def near_links(docs: DataFrame, prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Links (a, b) between sets of shingles that connect all pairs with a Jaccard similarity of ``least`` or more.

    ``prints`` has each distinct set once: shingles, first_id (a document that
    has it) and its fingerprint. A group of n near copies gives about n links, not all its pairs.
    """
    # A band is told by its bytes and its place.
    bands = [F.xxhash64(F.substring("fingerprint", k + 1, BAND), F.lit(k)) for k in range(0, PERMUTATIONS - BAND + 1, BAND)]
    banded = prints.select("shingles", F.explode(F.array(*bands)).alias("band")).groupBy("band").agg(F.collect_list("shingles").alias("sets"))
    meeting = saved(banded.where(F.size("sets") > 1), "fingerprint-bands")
    stars = meeting.select(F.explode("sets").alias("shingles"), F.array_min("sets").alias("least"))
    roots = connected_components(stars).withColumnRenamed("node", "shingles")
    whole = saved(roots.union(roots.select("root", "root").distinct()), "fingerprint-candidates")
    # Sets that hang together are compared at once. Where that would be too many, only those that share a band are.
    large = whole.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > CELL)
    one = F.lit(1).cast("long").alias("size")
    small = whole.join(large, "root", "left_anti").select(F.col("root").alias("unit"), "shingles", one)
    hanging = whole.join(large, "root", "left_semi").select("shingles")
    split = (
        meeting.select(F.col("band").alias("unit"), F.explode("sets").alias("shingles"), F.size("sets").cast("long").alias("size"))
        .join(hanging, "shingles", "left_semi")
        .select("unit", "shingles", "size")
    )
    # A band with too many sets is cut into blocks, and each two blocks meet in a cell.
    blocks = F.ceil(F.col("size") / CELL)
    block = F.pmod(F.xxhash64("shingles"), blocks)
    cells = (
        small.union(split)
        .select("unit", "shingles", block.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("unit", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(text)) for text in batch["text"]]
            yield pd.DataFrame({"shingles": [shingle_set(s) for s in sets], "members": [s.tobytes() for s in sets]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, cell in groupby(rows, lambda row: row[:3]):
            numbers, sets = zip(*((row[3], np.frombuffer(row[4], np.uint32)) for row in cell))
            yield pd.DataFrame([(numbers[a], numbers[b]) for a, b in _spanning_links(sets, least)], columns=["a", "b"], dtype="int64")

    # Only texts that may have near copies are read again. Their ids are written first, so that Spark knows
    # whether they are few enough to be sent to all tasks.
    chosen = saved(prints.join(whole, "shingles", "left_semi").select(F.col("first_id").alias("id")).distinct(), "near-candidates")
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    members = texts.select("text").mapInPandas(read, "shingles long, members binary").dropDuplicates(["shingles"])
    return (
        cells.join(members, "shingles")
        .select("unit", "i", "j", "shingles", "members")
        .repartition("unit", "i", "j")
        .sortWithinPartitions("unit", "i", "j")
        .mapInPandas(compare, "a long, b long")
    )


def near_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(shingles, near_id) for each set of shingles that several documents have or come near to.

    ``near_id`` is the smallest doc_id that can be reached over documents whose
    five-word shingles have a Jaccard similarity of ``least`` or more.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [shingle_hashes(text) for text in batch["text"]]
            prints = [_signature(h).tobytes() for h in hashes]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].astype("Int64"), "shingles": [shingle_set(h) for h in hashes], "fingerprint": prints}
            )

    rows = docs.select("doc_id", "text").mapInPandas(read, "doc_id long, shingles long, fingerprint binary")
    sets = rows.groupBy("shingles").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("fingerprint").alias("fingerprint"))
    prints = saved(sets, "fingerprint-sets")
    roots = connected_components(near_links(docs, prints, least)).withColumnRenamed("node", "shingles")
    linked = roots.union(roots.select("root", "root").distinct())
    grouped = prints.drop("fingerprint").join(linked, "shingles", "left").where("root is not null or copies > 1")
    grouped = saved(grouped.select("shingles", F.coalesce("root", "shingles").alias("root"), "first_id"), "near-sets")
    return grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("near_id")), "root").select("shingles", "near_id")


def compared(docs: DataFrame) -> DataFrame:
    """The edit comparison of each document, and as near_id the smallest doc_id among its near copies and itself."""
    groups = saved(near_groups(docs), "near-copies")
    rows = _in_hex(_edit_comparison(docs).join(groups, "shingles", "left"))
    return rows.withColumn("near_id", F.coalesce("near_id", "doc_id")).drop("shingles")
