"""Clustering of integer vectors around centroids, with a Walsh-Hadamard search for the nearest one.

Vectors and centroids are turned by an exact integer transform that keeps the order of
their distances: the squared difference of all 64 coefficients is 64 times the
squared distance. The coefficients are sorted from coarse to fine, so the first few already
tell most centroids apart. A search adds up differences group by group, drops
centroids that are strictly worse than the best one is in full, and finishes the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .tables import stored

SIZE = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
# Up to this size of a component, 64 squared distances still fit 64 bits.
LARGEST = 1 << 24
# Coefficients looked at before centroids are dropped again.
STEPS = (0, 4, 8, 16, 32, SIZE)


class Clusters(NamedTuple):
    """One row per vector (``vec_id``, ``cluster``, ``distance``), and the final centroids."""

    members: DataFrame
    centroids: np.ndarray


def _butterflies(values: np.ndarray) -> np.ndarray:
    """The transform in natural order, along the last axis."""
    width = 1
    while width < SIZE:
        pairs = values.reshape(*values.shape[:-1], -1, 2, width)
        values = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        values = values.reshape(*values.shape[:-3], SIZE)
        width *= 2
    return values


# Rows of the transform by their number of sign changes: coarse patterns first.
_COARSE_FIRST = np.argsort(np.count_nonzero(np.diff(_butterflies(np.eye(SIZE, dtype=np.int64))), axis=1), kind="stable")


def transform(vectors: np.ndarray) -> np.ndarray:
    """Coefficients of integer vectors, coarse to fine."""
    return _butterflies(vectors)[..., _COARSE_FIRST]


def restore(coefficients: np.ndarray) -> np.ndarray:
    """The vectors with these coefficients; the transform undoes itself but for the factor 64."""
    natural = np.empty_like(coefficients)
    natural[..., _COARSE_FIRST] = coefficients
    return _butterflies(natural) // SIZE


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid, ties to the smaller number; both sides transformed."""
    n, k = len(vectors), len(centroids)
    total = np.zeros((n, k), np.int64)
    open_ = np.ones((n, k), bool)
    for low, high in zip(STEPS, STEPS[1:]):
        for j in range(k):
            rows = np.flatnonzero(open_[:, j])
            gap = vectors[rows, low:high] - centroids[j, low:high]
            total[rows, j] += np.einsum("ij,ij->i", gap, gap)
        if low == 0:
            # The centroid that leads after the coarsest step, measured in full, bounds the best distance.
            gap = vectors - centroids[total.argmin(axis=1)]
            bound = np.einsum("ij,ij->i", gap, gap)[:, None]
        open_ &= total <= bound
    total[~open_] = np.iinfo(np.int64).max
    best = total.argmin(axis=1)
    return best, total[np.arange(n), best] // SIZE


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), SIZE)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (floor(64 x) for each component x) of the rows that take part."""
    wide = F.col("embedding").cast("array<double>")
    scaled = F.transform(wide, lambda x: x * SCALE)
    fits = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -LARGEST) & (x <= LARGEST))
    return vectors.filter((F.size(wide) == SIZE) & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(scaled, lambda x: F.floor(x).cast("long")).alias("vector")
    )


def _transformed(vectors: DataFrame) -> DataFrame:
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = transform(_matrix(batch.column("vector")))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), SIZE).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], names=["vec_id", "coefficients"])

    return vectors.mapInArrow(turn, "vec_id long, coefficients array<long>")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = transform(centroids)
        sums, counts = np.zeros_like(turned), np.zeros(len(turned), np.int64)
        for batch in batches:
            coefficients = _matrix(batch.column("coefficients"))
            cluster, _ = nearest(coefficients, turned)
            np.add.at(sums, cluster, coefficients)
            counts += np.bincount(cluster, minlength=len(counts))
        used = np.flatnonzero(counts)
        place = np.tile(np.arange(SIZE), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, SIZE)), pa.array(place), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], SIZE))],
            names=["cluster", "place", "part", "n"],
        )

    # Every task sends one row per centroid and coefficient, so the totals are all that reaches the driver.
    totals = (
        vectors.mapInArrow(add_up, "cluster long, place long, part long, n long")
        .groupBy("cluster", "place")
        .agg(F.sum("part").alias("part"), F.sum("n").alias("n"))
        .collect()
    )
    sums, counts = np.zeros_like(centroids), np.ones(len(centroids), np.int64)
    for row in totals:
        sums[row.cluster, row.place], counts[row.cluster] = row.part, row.n
    filled = np.isin(np.arange(len(centroids)), [row.cluster for row in totals])
    return np.where(filled[:, None], restore(sums) // counts[:, None], centroids)


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS) -> Clusters:
    """Groups vectors (``vec_id``, ``embedding``) around ``k`` centroids after ``rounds`` of moving them.

    Each component x counts as the integer floor(64 x). Vectors that are null, have another length than 64, or
    hold null, non-finite or huge (over 2^18) components take no part. The centroids start as the
    ``k`` vectors whose ids have the smallest SHA-256 with the prefix ``1:``; with fewer vectors, there are fewer
    centroids. A null id has no such digest, so it starts none. Ties go to the smaller centroid number. Repeated
    rows each count; an empty table has no clusters.
    """
    ship_package(vectors.sparkSession)
    whole = whole_vectors(vectors)
    name = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = whole.filter("vec_id is not null").orderBy(name, "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, SIZE)
    turned = stored(_transformed(whole if first else whole.limit(0)))
    for _ in range(rounds if first else 0):
        centroids = _moved(turned, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        final = transform(centroids)
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("coefficients")), final)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return Clusters(stored(turned.mapInArrow(assign, "vec_id long, cluster int, distance long")), centroids)


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Per vector: its cluster and squared distance, the sum of distances in the cluster and in all, and a digest of the centroid."""
    members, centroids = cluster_vectors(vectors)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = {row.cluster: row.total for row in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()]
    clusters = members.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings grouped around sixteen centroids."""
    return cluster_report(read_input(spark, tables_dir, "embeddings"))
