"""Hard negatives: for an anchor and a row of its label, other labels' rows that score almost as high.

Rows are laid out along a Hilbert curve and cut into blocks of a Parquet table, so
a block holds rows that lie near each other. A zone map keeps the lowest and
highest value of each component in a block. By interval arithmetic it bounds the
scores that an anchor can reach there, and only blocks whose bounds meet a
wanted range of scores are read for that anchor. What the anchor's own block
holds narrows that range beforehand.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.scratch import saved

KEY_BITS = 63
# A row's number is its block's number and its place in there.
PLACE_BITS = 20
# Zone maps that one task compares with a block's anchors at a time.
ZONES_A_PAGE = 1024
ANY_SCORE = np.int64(2**62)
FOUND = "anchor long, anchor_id long, slot int, positive_id long, positive_score long, row long, row_id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (one row of whole numbers below ``2**bits``) on the Hilbert curve."""
    axes = cells.T.astype(np.int64).copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            high = (axis & q) > 0
            swap = np.where(high, 0, (axes[0] ^ axis) & (q - 1))
            axes[0] ^= np.where(high, q - 1, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros_like(axes[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(axes[-1] & q, q - 1, 0)
    keys = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for axis in axes ^ flip:
            keys = keys << 1 | axis >> b & 1
    return keys


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(sizes), dimensions), dtype=np.int32)
    table[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return table


def _spread(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each component over all rows; there is one component at least."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            table = _matrix(batch.column(0), max(sizes, default=0)).astype(float)
            at = np.arange(table.shape[1], dtype=np.int32)
            yield _batch({"at": at, "n": np.full(len(at), len(table)), "one": table.sum(axis=0), "two": (table**2).sum(axis=0)})

    parts = rows.select("vector").mapInArrow(sums, "at int, n long, one double, two double")
    totals = parts.groupBy("at").agg(*[F.sum(c) for c in ("n", "one", "two")]).orderBy("at").collect()
    n, one, two = np.array([r[1:] for r in totals] or [(1, 0, 0)], dtype=float).T
    return one / n, np.sqrt(np.maximum(two / n - (one / n) ** 2, 0))


def _row_type(dimensions: int) -> np.dtype:
    return np.dtype([("row", "i8"), ("id", "i8"), ("label", "i8"), ("anchor", "?"), ("vector", "i4", (dimensions,))])


def _request_type(dimensions: int, slots: int) -> np.dtype:
    """An anchor and the score ranges it asks for, one a slot; each belongs to a positive where one is known."""
    ranges = [(name, "i8", (slots,)) for name in ("least", "most", "positive", "positive_score")]
    return np.dtype([("row", "i8"), ("id", "i8"), ("label", "i8"), ("vector", "i4", (dimensions,)), *ranges])


def _batch(columns: dict) -> pa.RecordBatch:
    """A batch of numpy arrays and lists of bytes."""
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _row_type(dimensions: int) -> np.dtype:
    return np.dtype([("row", "i8"), ("id", "i8"), ("label", "i8"), ("anchor", "?"), ("vector", "i4", (dimensions,))])


def _request_type(dimensions: int, slots: int) -> np.dtype:
    """An anchor and the ranges of scores it asks for: one a slot, with the positive it belongs to."""
    ranges = [(name, "i8", (slots,)) for name in ("least", "most", "positive_id", "positive_score")]
    return np.dtype([("row", "i8"), ("id", "i8"), ("label", "i8"), ("vector", "i4", (dimensions,)), *ranges])


def _blocks(rows: DataFrame, mean: np.ndarray, deviation: np.ndarray, block_rows: int) -> DataFrame:
    """(block, zone, rows): the rows in the order of the curve, cut into blocks."""
    dimensions = len(mean)
    used = min(dimensions, KEY_BITS)
    bits = KEY_BITS // used

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Cells halve at the mean and reach out to two standard deviations.
            apart = (_matrix(batch.column("vector"), dimensions) - mean) / (4 * deviation + 1e-9)
            cells = np.clip(np.floor((apart[:, :used] + 0.5) * 2**bits), 0, 2**bits - 1)
            yield batch.append_column("key", pa.array(hilbert_keys(cells, bits)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 22
        waiting = np.zeros(0, _row_type(dimensions))
        for batch in chain(batches, [None]):
            if batch:
                new = np.zeros(batch.num_rows, waiting.dtype)
                for name in ("id", "label", "anchor"):
                    new[name] = batch.column(name).to_numpy(zero_copy_only=False)
                new["vector"] = _matrix(batch.column("vector"), dimensions)
                waiting = np.concatenate([waiting, new])
            while len(waiting) >= block_rows or (batch is None and len(waiting)):
                part, waiting = np.sort(waiting[:block_rows], order=["id", "label"]), waiting[block_rows:]
                part["row"] = (block << PLACE_BITS) + np.arange(len(part))
                zone = np.stack([part["vector"].min(axis=0), part["vector"].max(axis=0)])
                yield _batch({"block": [block], "zone": [zone.tobytes()], "rows": [part.tobytes()]})
                block += 1

    columns = "id long, label long, anchor boolean, vector array<int>"
    curve = rows.mapInArrow(place, f"{columns}, key long").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return saved(curve.mapInArrow(pack, "block long, zone binary, rows binary"), "vector-blocks")


def _best(asked: np.ndarray, rows: np.ndarray, same_label: bool, count: int) -> Iterator[tuple]:
    """Per slot: (slot, askers, rows, scores) of each asker's ``count`` best rows in its range.

    Higher scores come first, then smaller ids; ``rows`` are in the order of their ids.
    """
    scores = asked["vector"].astype(float) @ rows["vector"].astype(float).T  # whole numbers below 2**53: exact
    usable = (asked["label"][:, None] == rows["label"]) == same_label
    usable &= asked["row"][:, None] != rows["row"]
    for slot in range(asked["least"].shape[1]):
        inside = usable & (scores >= asked["least"][:, slot, None]) & (scores <= asked["most"][:, slot, None])
        if len(rows) > count:
            kept = np.where(inside, scores, -np.inf)
            inside &= kept >= np.partition(kept, -count, axis=1)[:, -count, None]
        asker, row = np.nonzero(inside)
        order = np.lexsort((row, -scores[asker, row], asker))
        asker, row = asker[order], row[order]
        first = np.arange(len(asker)) - np.searchsorted(asker, asker) < count
        yield slot, asker[first], row[first], scores[asker[first], row[first]].astype(np.int64)


def _narrowed(asked: np.ndarray, rows: np.ndarray, same_label: bool, count: int) -> np.ndarray:
    """``asked`` with ranges that start at the worst of the ``count`` best scores among ``rows``, if they hold so many."""
    for slot, asker, _, score in _best(asked, rows, same_label, count):
        last = np.flatnonzero(np.arange(len(asker)) - np.searchsorted(asker, asker) == count - 1)
        asked["least"][asker[last], slot] = score[last]
    return asked


def _meeting(asked: np.ndarray, zones: np.ndarray) -> np.ndarray:
    """Which blocks (columns) may hold scores in a range that an anchor (row) asks for."""
    up, down = np.maximum(asked["vector"], 0).astype(float), np.minimum(asked["vector"], 0).astype(float)
    low, high = zones[:, 0].astype(float).T, zones[:, 1].astype(float).T
    least, most = up @ low + down @ high, up @ high + down @ low
    open_slots = asked["least"] <= asked["most"]
    from_ = np.where(open_slots, asked["least"], ANY_SCORE).min(axis=1, initial=ANY_SCORE)
    to = np.where(open_slots, asked["most"], -ANY_SCORE).max(axis=1, initial=-ANY_SCORE)
    return (most >= from_[:, None]) & (least <= to[:, None])


def _searched(blocks: DataFrame, requests: DataFrame, kind: np.dtype, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows for each slot of each request, with their rank from 1."""
    dimensions = kind["vector"].shape[0]
    pages = max(1, -(-blocks.count() // ZONES_A_PAGE))
    page = F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")
    zones = blocks.groupBy(page).agg(F.collect_list(F.struct("block", "zone")).alias("zones"))
    each = requests.select("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1))).alias("page"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, page in zip(batch.column("asked"), batch.column("zones")):
                asked = np.frombuffer(asked.as_py(), kind)
                block, zone = page.values.flatten()
                meets = _meeting(asked, np.frombuffer(b"".join(zone.to_pylist()), "i4").reshape(-1, 2, dimensions))
                for at in np.flatnonzero(meets.any(axis=0)).tolist():
                    yield _batch({"block": [block[at].as_py()], "asked": [asked[meets[:, at]].tobytes()]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            for held, asked in zip(batch.column("rows"), batch.column("asked")):
                if held.is_valid:  # a block comes before all that ask for it
                    rows = np.frombuffer(held.as_py(), _row_type(dimensions))
                    continue
                asked = np.frombuffer(asked.as_py(), kind)
                for start in range(0, len(asked), 256):
                    some = asked[start : start + 256]
                    for slot, asker, row, score in _best(some, rows, same_label, count):
                        who = some[asker]
                        yield _batch({
                            "anchor": who["row"], "anchor_id": who["id"], "slot": np.full(len(who), slot, np.int32),
                            "positive_id": who["positive_id"][:, slot], "positive_score": who["positive_score"][:, slot],
                            "row": rows["row"][row], "row_id": rows["id"][row], "score": score,
                        })

    chosen = saved(each.join(zones, "page").select("asked", "zones").mapInArrow(choose, "block long, asked binary"), "block-requests")
    wanted = blocks.join(chosen.select("block").distinct(), "block", "left_semi")
    together = wanted.select("block", "rows", F.lit(None).cast("binary").alias("asked")).unionByName(chosen, allowMissingColumns=True)
    found = together.repartition("block").sortWithinPartitions("block", F.isnull("rows")).mapInArrow(read, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "row_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), block_rows: int = 4096
) -> DataFrame:
    """For each anchor and positive: the best negatives that score within ``percent`` of the positive.

    ``rows`` holds vec_id, label and ``vector``, whole numbers as ``whole_vectors``
    makes them; shorter vectors count as if they ended in zeros, and rows without
    an id or a label take no part. The score of a row is its inner product with
    the anchor; higher ones come first, then smaller ids. An anchor's positives are the
    first ``positives`` other rows of its label. Rows that repeat an id count one by
    one, as anchors too.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.
    """
    rows = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), is_anchor.alias("anchor"), "vector"
    ).where("id is not null and label is not null")
    rows = saved(rows.withColumn("anchor", F.coalesce("anchor", F.lit(False))), "labelled-vectors")
    mean, deviation = _spread(rows)
    blocks = _blocks(rows, mean, deviation, block_rows)
    one_slot, all_slots = (_request_type(len(mean), slots) for slots in (1, positives))

    def requested(anchors: np.ndarray, kind: np.dtype) -> np.ndarray:
        asked = np.zeros(len(anchors), kind)
        for name in ("row", "id", "label", "vector"):
            asked[name] = anchors[name]
        return asked

    def ask_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in batch.column("rows"):
                held = np.frombuffer(held.as_py(), _row_type(len(mean)))
                asked = requested(held[held["anchor"]], one_slot)
                asked["least"], asked["most"] = -ANY_SCORE, ANY_SCORE
                for some in np.array_split(asked, -(-len(asked) // 256) or 1):
                    if len(some):
                        yield _batch({"asked": [_narrowed(some, held, True, positives).tobytes()]})

    def ask_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, known in zip(batch.column("rows"), batch.column("known")):
                held = np.frombuffer(held.as_py(), _row_type(len(mean)))
                anchor, rank, positive, score = (c.to_numpy() for c in known.values.flatten())
                place, at = np.unique(anchor & (1 << PLACE_BITS) - 1, return_inverse=True)
                asked = requested(held[place], all_slots)
                asked["least"] = 1  # above ``most``: an empty slot
                asked["positive_id"][at, rank - 1], asked["positive_score"][at, rank - 1] = positive, score
                asked["least"][at, rank - 1] = -(-percent[0] * score // 100)
                asked["most"][at, rank - 1] = percent[1] * score // 100
                for some in np.array_split(asked, -(-len(asked) // 256)):
                    yield _batch({"asked": [_narrowed(some, held, False, negatives).tobytes()]})

    near = saved(_searched(blocks, blocks.select("rows").mapInArrow(ask_positives, "asked binary"), one_slot, True, positives), "positives")
    known = near.groupBy(F.shiftright("anchor", PLACE_BITS).alias("block")).agg(
        F.collect_list(F.struct("anchor", "rank", "row_id", "score")).alias("known")
    )
    asked = blocks.join(known, "block").select("rows", "known").mapInArrow(ask_negatives, "asked binary")
    return _searched(blocks, asked, all_slots, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
