"""Clusters of embeddings around centroids, each found by Orchard's search.

Every centroid keeps a list of the others, nearest first. To place a vector, the search walks
the list of the best centroid so far and moves to another list as soon as it meets a closer
one. Centroids already met are skipped. A centroid more than twice as far from the best one as
the vector is cannot be closer to the vector, so there the walk ends.

Components are whole numbers on a grid, so distances and means are exact, and neither the
order of rows nor the number of tasks changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import stored
from tiffin.llm.vectors import matrix

SCALE = 256
# Components beyond this on the grid could overflow a squared distance of 64 bits.
FARTHEST = 1 << 26
# Vectors that one search places side by side.
ROWS = 8192


class Clusters(NamedTuple):
    """`rows` has vec_id, cluster and the squared distance to its centroid; `centroids` has a row for each cluster."""

    rows: DataFrame
    centroids: np.ndarray


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; of equally near ones the first.

    All vectors take one step at a time, each along its own list.
    """
    apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    lists = np.argsort(apart, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    met = np.zeros((len(vectors), len(centroids)), bool)
    met[:, 0] = True
    at = np.zeros(len(vectors), np.int64)  # the place on the list of the best centroid
    walking = np.arange(len(vectors))
    while True:
        walking = walking[at[walking] < len(centroids)]
        other = lists[best[walking], at[walking]]
        near = apart[best[walking], other] <= 4 * distance[walking]
        walking, other = walking[near], other[near]
        if not len(walking):
            return best, distance
        at[walking] += 1
        new = ~met[walking, other]
        rows, other = walking[new], other[new]
        met[rows, other] = True
        found = ((vectors[rows] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[rows]) | (found == distance[rows]) & (other < best[rows])
        rows = rows[closer]
        best[rows], distance[rows], at[rows] = other[closer], found[closer], 0


def on_grid(vectors: DataFrame, width: int, scale: int = SCALE) -> DataFrame:
    """(vec_id, point): the vectors with `width` components as whole numbers, rounded down after scaling.

    Vectors that are null, of another length, hold null or non-finite components or reach beyond
    FARTHEST are left out.
    """
    inside = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < FARTHEST / scale))  # NaN is above all numbers
    kept = vectors.where(F.size("embedding") == width).where(inside).select("vec_id", "embedding")

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = np.floor(scale * matrix(pa.chunked_array([batch.column("embedding")]))).astype(np.int32)
                ends = pa.array(np.arange(len(batch) + 1) * width, pa.int32())
                yield pa.record_batch([batch.column("vec_id"), pa.ListArray.from_arrays(ends, pa.array(points.ravel()))], ["vec_id", "point"])

    return kept.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(scaled, "vec_id long, point array<int>")


def _placed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """(ids, vectors, clusters, distances) of a part of the rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            vectors = part.column("point").flatten().to_numpy().reshape(len(part), -1).astype(np.int64)
            yield (part.column("vec_id"), vectors, *nearest_centroid(vectors, centroids))


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, cluster, _ in _placed(batches, centroids):
            counts += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    partial = points.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    width = range(centroids.shape[1])
    totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in width]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each centroid at most
        moved[row.cluster] = [int(total) // row.n for total in row.sums]
    return moved


def cluster(vectors: DataFrame, width: int, clusters: int = 40, rounds: int = 5, seed: int = 2, scale: int = SCALE) -> Clusters:
    """Cluster the vectors (vec_id, embedding) with `width` components by `rounds` rounds of means.

    The first centroids are the vectors whose ids have the smallest SHA-256 after `seed`; there
    are fewer if the table has fewer vectors. Rows without an id are clustered but start no
    centroid. Repeated rows count each time. `on_grid` tells which vectors take no part.
    """
    points = stored(on_grid(vectors, width, scale), "grid-points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(order, "point").limit(clusters).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, width)
    if not len(centroids):
        return Clusters(points.selectExpr("vec_id", "0 as cluster", "0L as distance").limit(0), centroids)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distance in _placed(batches, centroids):
            yield pa.record_batch([ids, pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return Clusters(stored(points.mapInArrow(place, "vec_id long, cluster int, distance long"), "clusters"), centroids)
