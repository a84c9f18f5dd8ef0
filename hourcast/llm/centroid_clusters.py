"""k-means over whole tables of vectors, with bounds that spare most distance computations.

Vectors count as whole numbers, ``floor(scale * x)`` of each component, so that sums,
distances and ties are exact and a result doesn't depend on how rows are spread.

1. The first centroids are the vectors whose seeded hashes are smallest.
2. Each pass over the stored vectors measures the distance to a vector's own centroid. It
   looks at the others only if a lower bound on the distance to them doesn't rule them out.
3. Between passes Spark sums each cluster, which gives the moved centroids and the radius
   of a sphere around the old centroid that holds all members.
4. A moved centroid comes nearer to a member by less than it moved, unless the member lies
   straight ahead. In the plane of the move and the sphere's middle, the angle between the
   move and the sphere's edge tells by how much at most; lower bounds lose no more than that.

Each pass is written to the shared folder, so a lost executor costs its own tasks only. The
driver holds the centroids and one row of sums for each.

Odd input: vectors of another length, or with a null or non-finite component, are left out.
Ties go to the smaller cluster number. Repeated rows count each by itself. Fewer vectors than
clusters give as many clusters as vectors. An empty table gives no rows. Extra columns are
ignored. A component of more than ``LARGEST / scale`` raises an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import new_run_dir

#: Squared distances of 64 components up to this size fit in 64 bits.
LARGEST = 1 << 27
_EXACT_AS_FLOAT = 1 << 22
#: More than the rounding errors of the bounds add up to.
_SLACK = 1e-6
_STATE = "vec_id long, vector array<int>, cluster int, distance long, others double"


def whole_vectors(rows: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, in whole numbers, of the sound rows."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return rows.where((F.size("embedding") == dimensions) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest <= _EXACT_AS_FLOAT else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)[None, :]).astype(np.int64)


def approaches(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer any centroid but their own may have come to the members of each cluster.

    With m halfway along a move of length s, a point at angle phi to the move, seen from m,
    gets nearer by s * cos(phi) at most.
    """
    move = new - old
    length = np.sqrt((move**2).sum(axis=1))
    away = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.sqrt((away**2).sum(axis=2))
    along = np.einsum("ijk,jk->ij", away, move)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(along / (far * length), -1, 1)) - np.arcsin(np.clip(radii[:, None] / far, 0, 1))
    nearer = np.where(far > radii[:, None], length * np.cos(np.clip(angle, 0, np.pi / 2)), length)
    nearer = np.where(length == 0, 0.0, nearer)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1)


def _assign(centroids: np.ndarray, losses: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            vectors = batch["vector"].flatten().to_numpy().reshape(n, centroids.shape[1])
            if np.abs(vectors).max(initial=0) > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST} after scaling")
            if losses is None:
                cluster, distance, others = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64), np.zeros(n)
                unsure = np.arange(n)
            else:
                cluster = batch["cluster"].to_numpy().copy()
                distance = ((vectors.astype(np.int64) - centroids[cluster]) ** 2).sum(axis=1)
                others = batch["others"].to_numpy() - losses[cluster]
                unsure = np.flatnonzero(np.sqrt(distance) >= others - _SLACK)
            if len(unsure):
                found = squared_distances(vectors[unsure], centroids)
                nearest = found.argmin(axis=1)
                cluster[unsure], distance[unsure] = nearest, found[np.arange(len(unsure)), nearest]
                others[unsure] = np.sqrt(np.partition(found, 1, axis=1)[:, 1]) if len(centroids) > 1 else np.inf
            whole = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * centroids.shape[1], pa.int32()), pa.array(vectors.ravel().astype(np.int32)))
            columns = [batch["vec_id"], whole, pa.array(cluster), pa.array(distance), pa.array(others)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cluster", "distance", "others"])

    return assign


def _sum_up(size: int, dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of a task's vectors, their number and their distances, one row for each cluster and part."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, farthest = np.zeros((size, dimensions + 2), dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in batches:
            cluster, distance = batch["cluster"].to_numpy(), batch["distance"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), dimensions)
            for k in np.unique(cluster).tolist():
                own = cluster == k
                sums[k] += [*vectors[own].sum(axis=0, dtype=np.int64), own.sum(), distance[own].sum()]
                farthest[k] = max(farthest[k], distance[own].max())
        parts = np.arange(size * (dimensions + 2), dtype=np.int32)
        columns = [parts // (dimensions + 2), parts % (dimensions + 2), sums.ravel(), np.repeat(farthest, dimensions + 2)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["cluster", "part", "total", "farthest"])

    return sum_up


def _sums(state: DataFrame, size: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Per cluster: sums of components, number of vectors and sum of distances, and the largest distance."""
    parts = state.select("vector", "cluster", "distance").mapInArrow(_sum_up(size, dimensions), "cluster int, part int, total long, farthest long")
    sums, farthest = np.zeros((size, dimensions + 2), dtype=np.int64), np.zeros(size, dtype=np.int64)
    for row in parts.groupBy("cluster", "part").agg(F.sum("total").alias("total"), F.max("farthest").alias("farthest")).collect():
        sums[row["cluster"], row["part"]], farthest[row["cluster"]] = row["total"], row["farthest"]
    return sums, farthest


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64, scale: int = 64) -> tuple[DataFrame, DataFrame]:
    """The vectors with ``cluster`` and squared ``distance``, and a row for each cluster.

    ``rows`` has ``vec_id`` and ``embedding``. Clusters have ``cluster``, ``centroid``, ``members`` and
    ``cluster_inertia``, the sum of their squared distances.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "centroid-clusters")
    vectors = whole_vectors(rows, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(len(first), dimensions)
    state, losses, sums = vectors, None, np.zeros((len(first), dimensions + 2), dtype=np.int64)
    for step in range(rounds + 1):
        state.mapInArrow(_assign(centroids, losses), _STATE).write.parquet(f"{folder}/{step}")
        state = spark.read.schema(_STATE).parquet(f"{folder}/{step}")
        sums, farthest = _sums(state, len(first), dimensions)
        if step < rounds:
            counts = sums[:, dimensions]
            moved = np.where(counts[:, None] > 0, sums[:, :dimensions] // np.maximum(counts, 1)[:, None], centroids)
            losses = approaches(centroids.astype(float), moved.astype(float), np.sqrt(farthest)) if len(first) else None
            centroids = moved
    found = [(k, centroids[k].tolist(), int(sums[k, dimensions]), int(sums[k, dimensions + 1])) for k in range(len(first))]
    schema = "cluster int, centroid array<long>, members long, cluster_inertia long"
    return state.select("vec_id", "cluster", "distance"), spark.createDataFrame(found, schema)


def report(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each vector with its cluster's inertia, that of all clusters and a digest of its centroid."""
    found = clusters.select("cluster", "centroid", "cluster_inertia").collect()
    total = sum(row["cluster_inertia"] for row in found)
    rows = [(row["cluster"], row["cluster_inertia"], total, hashlib.sha256(",".join(map(str, row["centroid"])).encode()).hexdigest()) for row in found]
    details = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(details), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
