"""Groups vectors around centroids with exact integer arithmetic.

Vectors become integers on a fixed grid, so that sums, distances and ties are
the same on every cluster.  The nearest centroid is found by an equal-average
equal-variance search: centroids are sorted by the mean of their components,
and the search goes outward from the vector's own mean.  Two inequalities
bound the distance from the means and deviations alone; only centroids that
pass both have their distance computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subweek.sources.storage import checkpointed

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
GRID = 64
SEED = 1
#: Integers are held to this size, so that squared distances fit 64 bits.
LARGEST = (1 << 24) - 1
#: Vectors that a task works on at once.
CHUNK = 8192


class Centroids:
    """Centroids sorted by mean, and the search among them."""

    def __init__(self, points: list[list[int]]):
        self.points = np.array(points, np.int64)
        sums = self.points.sum(1)
        self.order = np.argsort(sums, kind="stable")
        self.sums = sums[self.order]
        self.spread = _spread(self.points)[self.order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smaller of equals) and the squared distance."""
        n, width = vectors.shape
        sums, spread = vectors.sum(1), _spread(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(n, np.iinfo(np.int64).max)
        found = np.full(n, len(self.points))
        left = np.arange(n)
        ends = np.concatenate([self.sums.astype(float), [np.inf, -np.inf]])
        while len(left):
            up, down = ends[above[left]] - sums[left], sums[left] - ends[below[left]]
            rising = up <= down
            at = np.where(rising, above[left], below[left])
            gap = np.where(rising, up, down)
            above[left[rising]] += 1
            below[left[~rising]] -= 1
            # width * distance >= gap²; the other centroids on both sides have larger gaps.
            # Bounds are floats, so only those clearly above the best reject.
            limit = best[left] * (1 + 1e-9)
            near = gap * gap <= width * limit
            left, at, gap, limit = left[near], at[near], gap[near], limit[near]
            apart = spread[left] - self.spread[at]
            close = gap * gap / width + apart * apart * (1 - 1e-9) <= limit + 1e-3
            who, number = left[close], self.order[at[close]]
            apart = vectors[who] - self.points[number]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[who]) | ((distance == best[who]) & (number < found[who]))
            best[who[better]], found[who[better]] = distance[better], number[better]
            left = left[(above[left] < len(self.order)) | (below[left] >= 0)]
        return found, best


def _spread(vectors: np.ndarray) -> np.ndarray:
    """Distance of each vector from the one that has its mean in every component."""
    inner = vectors.astype(float)
    inner -= inner.mean(1, keepdims=True)
    return np.sqrt(np.einsum("ij,ij->i", inner, inner))


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def _integers(column: pa.Array, width: int, grid: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(flat * grid), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def _chunks(batches: Iterator[pa.RecordBatch], width: int, grid: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK):
            part = batch.slice(first, CHUNK)
            yield part, _integers(part.column("vector"), width, grid)


def first_centroids(vectors: DataFrame, count: int, grid: int, seed: int) -> list[list[int]]:
    """The ``count`` vectors whose key, hashed with ``seed``, comes first."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    drawn = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return [[max(-LARGEST, min(LARGEST, math.floor(x * grid))) for x in row.vector] for row in drawn]


def moved(vectors: DataFrame, centroids: list[list[int]], grid: int) -> list[list[int]]:
    """Each centroid at the floored mean of the vectors nearest to it; those without any stay.

    Tasks return one sum per centroid and component, however many vectors they hold.
    """
    width = len(centroids[0])
    search = Centroids(centroids)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(search.points.shape, np.int64), np.zeros(len(search.points), np.int64)
        for _, values in _chunks(batches, width, grid):
            own, _ = search.nearest(values)
            order = np.argsort(own, kind="stable")
            present, starts = np.unique(own[order], return_index=True)
            sums[present] += np.add.reduceat(values[order], starts, axis=0)
            counts += np.bincount(own, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": some, "count": counts[some], "sums": sums[some].tolist()})

    parts = vectors.select("vector").mapInArrow(totals, "cluster long, count long, sums array<long>")
    each = parts.select("cluster", "count", F.posexplode("sums").alias("place", "sum"))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("sum", "count")]
    out = [list(c) for c in centroids]
    for row in each.groupBy("cluster", "place").agg(*exact).collect():
        out[row["cluster"]][row["place"]] = int(row["sum"]) // int(row["count"])
    return out


def cluster(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = DIMENSIONS,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    grid: int = GRID,
    seed: int = SEED,
) -> DataFrame:
    """The ``cluster`` of each vector and its squared ``distance`` from that centroid.

    Components become whole steps of ``1 / grid``, rounded down.  The first
    centroids are ``count`` of the vectors, drawn by hash; each of ``rounds``
    rounds moves them to the mean of their vectors.  ``cluster_inertia`` and
    ``inertia`` are the sums of the distances over the cluster and over all
    vectors, ``centroid`` the cluster's final centre.

    Vectors that are null, of another length, or with a component that is
    null or not finite are left out.  Components beyond ``LARGEST`` steps
    count as that many.  Repeated rows stay and count each time; a null key
    is drawn last.  With fewer vectors than ``count`` each starts a cluster;
    without any the result is empty.  Other columns are ignored.
    """
    source = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    source = source.where(usable(F.col("vector"), dimensions))
    centroids = first_centroids(source, count, grid, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(source, centroids, grid)
    search = Centroids(centroids) if centroids else None

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _chunks(batches, dimensions, grid):
            own, distance = search.nearest(values)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(own.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    kind = source.schema["key"].dataType.simpleString()
    found = checkpointed(source.mapInArrow(assigned, f"key {kind}, cluster int, distance long"))
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    most, whole = (1 << 63) - 1, sum(int(r["sum"]) for r in sums)
    about = [(r["cluster"], min(int(r["sum"]), most), min(whole, most), centroids[r["cluster"]]) for r in sums]
    facts = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )

