"""Clusters of integer vectors around moving centroids, without measuring most distances.

By Ptolemy's inequality, the distances of a vector and of a centroid to two
pivots p and q bound the distance between the two from below:
``|d(x,p) d(c,q) - d(x,q) d(c,p)| / d(p,q)``. The pivots stay fixed, so each
vector's distances to them are measured once and kept. A centroid whose bound is
above the best distance found so far is out; the others are measured exactly.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.scratch import saved

# Bounds are lowered by this share of their terms, far more than rounding can add to them.
SLACK = 1e-12


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to one centroid."""
    apart = vectors.astype(np.int64) - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Assigner:
    """Finds each vector's nearest centroid; of equally near ones, the first."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray | None = None):
        self.centroids = centroids
        self.pairs = []
        if pivots is not None:
            apart = np.sqrt([squared_distances(pivots, p) for p in pivots])
            # Each pivot with the one farthest from it: those bounds are the tightest near a pivot.
            pairs = {tuple(sorted((p, int(q)))) for p, q in enumerate(apart.argmax(axis=1))}
            self.pairs = [(p, q, apart[p, q]) for p, q in sorted(pairs) if apart[p, q] > 0]
            self.to_pivots = np.sqrt([squared_distances(pivots, c) for c in centroids])

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """No squared distance to a centroid is below its bound; one row per vector."""
        best = np.zeros((len(to_pivots), len(self.centroids)))
        x, c = np.sqrt(to_pivots), self.to_pivots
        for p, q, apart in self.pairs:
            one, other = np.outer(x[:, p], c[:, q]), np.outer(x[:, q], c[:, p])
            np.maximum(best, (np.abs(one - other) - SLACK * (one + other)) / apart, out=best)
        return best * best * (1 - SLACK)

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance to it) of each vector."""
        if to_pivots is None or not self.pairs:
            table = np.stack([squared_distances(vectors, c) for c in self.centroids], axis=1)
            return table.argmin(axis=1), table.min(axis=1)
        bounds = self.bounds(to_pivots)
        number = bounds.argmin(axis=1)
        guess = number.copy()
        distance = np.zeros(len(vectors), dtype=np.int64)
        for j, centroid in enumerate(self.centroids):
            rows = np.flatnonzero(guess == j)
            distance[rows] = squared_distances(vectors[rows], centroid)
        for j, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((bounds[:, j] <= distance) & (guess != j))
            now = squared_distances(vectors[rows], centroid)
            better = (now < distance[rows]) | ((now == distance[rows]) & (j < number[rows]))
            number[rows[better]], distance[rows[better]] = j, now[better]
        return number, distance


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _assigned(batches: Iterator[pa.RecordBatch], assigner: Assigner) -> Iterator[tuple]:
    """Each batch with its vectors, their nearest centroids and the distances to them."""
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"), batch.num_rows)
            cached = _matrix(batch.column("to_pivots"), batch.num_rows) if "to_pivots" in batch.schema.names else None
            yield batch, vectors, *assigner.nearest(vectors, cached)


def _means(points: DataFrame, assigner: Assigner) -> np.ndarray:
    """Centroids moved to the rounded-down mean of their vectors; those without vectors stay."""
    old = assigner.centroids

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(old), old.shape[1] + 1), dtype=np.int64)  # the last column counts
        for _, vectors, number, _ in _assigned(batches, assigner):
            for j in range(len(old)):
                rows = vectors[number == j]
                total[j] += np.append(rows.sum(axis=0, dtype=np.int64), len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(old)), pa.int32()), pa.array(total.tolist())], ["cluster", "sums"])

    parts = points.mapInArrow(sums, "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
    new = np.zeros((len(old), old.shape[1] + 1), dtype=object)
    for row in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():
        new[row["cluster"], row["pos"]] = row["total"]
    return np.array([[s // r[-1] for s in r[:-1]] if r[-1] else c for r, c in zip(new, old)], dtype=np.int64)


def _with_pivots(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with their squared distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), batch.num_rows) if batch.num_rows else np.zeros((0, pivots.shape[1]))
            table = np.stack([squared_distances(vectors, p) for p in pivots], axis=1)
            offsets = np.arange(0, table.size + 1, len(pivots), dtype=np.int32)
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(offsets, table.ravel()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    return points.mapInArrow(measure, f"{columns}, to_pivots array<long>")


def clustered(points: DataFrame, clusters: int = 8, rounds: int = 10, seed: str = "3") -> DataFrame:
    """Clusters of ``points`` (vec_id, vector of ints, all of one length).

    Centroids start as the vectors whose ids have the smallest SHA-256 of
    ``<seed>:<vec_id>``, in that order; rows without an id come last, and rows of
    one id go by their vectors. Fewer vectors than ``clusters`` give as many
    centroids as there are. Each round assigns all vectors and moves the centroids to
    their means, rounded down.

    Returns per row: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), and the SHA-256
    of the cluster's final centroid. An empty table gives an empty one.
    """
    points = saved(points.select("vec_id", "vector"), "vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = [r["vector"] for r in points.orderBy(start, "vector").limit(clusters).select("vector").collect()]
    id_type = points.schema["vec_id"].dataType.simpleString()
    if not first:
        return points.sparkSession.createDataFrame(
            [], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    assigner = Assigner(np.array(first, dtype=np.int64))
    for done in range(rounds):
        moved = _means(points, assigner)
        if not done:  # after the first move the centroids lie near where they end: good pivots
            pivots = moved
            points = saved(_with_pivots(points, pivots), "vectors-and-pivots")
        assigner = Assigner(moved, pivots)
    return _described(points, assigner, id_type)


def _described(points: DataFrame, assigner: Assigner, id_type: str) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, number, distance in _assigned(batches, assigner):
            columns = [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    rows = saved(points.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in assigner.centroids]
    facts = [(j, inertia[j], sum(inertia.values()), digests[j]) for j in inertia]
    about = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
