"""Cluster embedding vectors around centroids, in exact integer arithmetic.

Two centroids are separated by the plane halfway between them, so one linear
sign test tells which of the two a vector is nearer to. The normals and
thresholds of all pairs are worked out once for a round; each vector then plays
a knock-out: the winner so far meets the next centroid, and after one test for
each of the others the nearest is left. Only its distance is computed.

Whole numbers make every sum exact, so the result does not depend on how the
table is split or in which order its parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table

# Largest component, as a whole number, for which 64 squared differences still fit a 64-bit number.
LARGEST = 1 << 26
# Vectors compared at a time: their normals fit the processor's cache.
AT_ONCE = 2048
ADDED = (StructType().add("cluster", IntegerType()).add("distance", LongType()).add("cluster_inertia", LongType())
         .add("inertia", LongType()).add("centroid_sha256", StringType()))


class Bisectors:
    """The planes halfway between every two centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one of equals) and the squared distance to it."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        gap = vectors - self.centroids[winner]
        return winner, np.einsum("ij,ij->i", gap, gap)


def whole_vectors(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``size`` finite components, and these components times ``scale``, rounded down."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(vectors.take(pa.array(rows))).cast(pa.float64()).fill_null(np.nan)
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    whole = np.floor(values[finite] * scale)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a vector component is beyond {LARGEST // scale} in size: its squared distances would overflow")
    return rows[finite], whole.astype("<i4")


def store_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """Write the usable vectors once as whole numbers (``vector``), with their row (``row``) and id as text (``id``)."""
    kept = [c for c in vectors.columns if c not in ADDED.names]
    # The input's columns travel inside one, where their names cannot clash with any other.
    rows = vectors.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{vector_col}`").alias("vector"),
        F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, whole = whole_vectors(batch.column(1), size, scale)
            good = pa.array(good)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(good), batch.column(2).take(good), pa.array([v.tobytes() for v in whole], pa.binary())],
                names=["row", "id", "vector"])

    schema = StructType([rows.schema["row"], rows.schema["id"]]).add("vector", BinaryType())
    return stored_once(rows.mapInArrow(convert, schema), "vectors")


def _matrices(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for at in range(0, len(column), AT_ONCE):
        packed = b"".join(column.slice(at, AT_ONCE).to_pylist())
        yield np.frombuffer(packed, "<i4").reshape(-1, size).astype(np.int64)


def cluster_sums(stored: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, component sums and summed distance of each cluster.

    Every task sends one row for each cluster it met; Spark adds them up, so one
    row for each centroid reaches the session's own process.
    """
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, sums = Bisectors(centroids), np.zeros((k, size + 2), np.int64)
        for batch in batches:
            for vectors in _matrices(batch.column(0), size):
                nearest, distance = planes.nearest(vectors)
                order = np.argsort(nearest, kind="stable")
                met, first = np.unique(nearest[order], return_index=True)
                rows = np.column_stack([np.ones_like(distance), distance, vectors])[order]
                sums[met] += np.add.reduceat(rows, first)
        met = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(met), *[pa.array(c) for c in sums[met].T]], names=["cluster", *names])

    names = ["n", "distance", *[f"x{i}" for i in range(size)]]
    parts = stored.select("vector").mapInArrow(add_up, ", ".join(f"{c} long" for c in ["cluster", *names]))
    totals = np.zeros((k, size + 2), np.int64)
    for cluster, *sums in parts.groupBy("cluster").agg(*[F.sum(c) for c in names]).collect():
        totals[cluster] = sums
    return totals[:, 0], totals[:, 2:], totals[:, 1]


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, k: int = 40,
                    rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Give every usable vector its cluster after ``rounds`` rounds of assignment and averaging.

    Rows whose vector is missing, has another length than ``size`` or holds a
    missing or non-finite component are left out. Components are multiplied by
    ``scale`` and rounded down. Clusters start from the ``k`` vectors whose seeded id hashes
    lowest (from all, if there are fewer); a cluster without vectors keeps its
    centroid. Adds ``cluster``, the squared ``distance`` to its centroid, that
    distance summed over the cluster and over all (``cluster_inertia``,
    ``inertia``) and a hash of the centroid. Repeated rows stay, and input
    columns with the names of added ones are replaced.
    """
    stored = store_vectors(vectors, id_col, vector_col, size, scale)
    first = stored.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256), "vector").limit(k).select("vector").collect()
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        counts, sums, _ = cluster_sums(stored, centroids)
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
    inertia = cluster_sums(stored, centroids)[2]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            found = [planes.nearest(v) for v in _matrices(batch.column(1), size)]
            cluster = np.concatenate([np.empty(0, np.int64), *[f[0] for f in found]])
            distance = np.concatenate([np.empty(0, np.int64), *[f[1] for f in found]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                 pa.array(np.full(len(cluster), inertia.sum())), pa.array([hashes[c] for c in cluster], pa.string())],
                names=["row", *ADDED.names])

    out = stored.select("row", "vector").mapInArrow(assign, StructType([stored.schema["row"], *ADDED.fields]))
    return out.select("row.*", *ADDED.names)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable ``embeddings`` in 40 clusters."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return cluster_vectors(vectors).select("vec_id", *ADDED.names)
