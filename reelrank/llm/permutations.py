"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order. Vectors that lie close
together order the pivots alike, so the footrule distance between two orders (how far each
pivot is displaced) predicts which vectors are near. Vectors are dealt into
blocks; each block posts its vectors in one inverted file per pivot, adds up displacements
over the query's pivots only, and reranks the best candidates by their true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .tables import drawn

PIVOTS = 128
ORDERED = 128
CANDIDATES = 500
# Vectors within this share of the largest footrule distance are always candidates, however many there are.
ALIKE = 0.15
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero and has only finite components, all of the most common length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter("vec_id is not null and embedding is not null").filter(
        finite & F.exists("embedding", lambda x: x != 0)
    )
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    ).filter(F.size("vector") == (lengths["n"] if lengths else 0))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """At most ``pivots`` vectors of a sample drawn by hash, each as far as possible from those chosen before.

    So a crowd of like vectors, however large, supplies one pivot and not many that order everything alike.
    """
    rows = drawn(vectors, 4 * pivots, "vec_id").collect()
    sample = np.array([r["vector"] for r in sorted(rows)])
    chosen: list[int] = []
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, ordered: int = ORDERED) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    distance = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, : min(ordered, len(pivots))]


class PivotFiles:
    """Inverted files of one block: for each pivot, which vectors have it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.size, self.ordered = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.starts = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))
        self.members, self.places = by_pivot // self.ordered, by_pivot % self.ordered

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Displacement of the query's pivots in every vector's order; a pivot missing there counts as just beyond its end."""
        beyond = self.ordered
        total = np.full(self.size, int((beyond - np.arange(len(order))).sum()))
        for place, pivot in enumerate(order):
            posting = slice(self.starts[pivot], self.starts[pivot + 1])
            total[self.members[posting]] += np.abs(self.places[posting] - place) - (beyond - place)
        return total


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int
) -> pd.DataFrame:
    """The k nearest vectors found in one block for each query, without the query's own id.

    Equal vectors are indexed once, so copies never crowd out other candidates.
    """
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
    copies = np.diff(np.r_[first, len(ids)])
    distinct = vectors[first]
    files = PivotFiles(pivot_orders(distinct, pivots), len(pivots))
    found = []
    for query_id, query, places in zip(query_ids, queries, pivot_orders(queries, pivots)):
        near = files.footrule(places)
        if len(near) > CANDIDATES:
            furthest = np.partition(near, CANDIDATES)[CANDIDATES]
            near = np.flatnonzero(near <= max(furthest, ALIKE * len(places) ** 2 / 2))
        else:
            near = np.arange(len(near))
        distance = np.sqrt(((distinct[near] - query) ** 2).sum(axis=1))
        best = np.argsort(distance, kind="stable")
        # Enough distinct vectors for k rows besides the query itself, with all that tie with the last.
        last = distance[best[min(k, len(best) - 1)]]
        near, distance = near[distance <= last], distance[distance <= last]
        rows = [np.arange(first[v], first[v] + min(copies[v], k + 1)) for v in near]
        hit = np.concatenate(rows)
        scores = np.repeat(distance, [len(r) for r in rows])
        other = ids[hit] != query_id
        hit, scores = ids[hit][other], scores[other]
        top = np.lexsort((hit, scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": hit[top], "score": scores[top]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k nearest vectors found, by Euclidean distance, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. Null, zero and non-finite
    vectors, and those of another length than most, take no part. Repeated ids count
    once, with their nearest row. Every vector is indexed; with fewer than k others, all are returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = usable(vectors), usable(queries)
    pivots = choose_pivots(vectors)
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Every row in one block of its own kind, once for each block of the other kind."""
        every = F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own_blocks))).withColumn(
            other, F.explode(every)
        )

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        values = table.column("vector").combine_chunks()
        return ids, values.flatten().to_numpy().reshape(len(ids), -1)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not block.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "float64")})
        return pa.Table.from_pandas(search_block(*unpack(block), *unpack(asked), pivots, k), preserve_index=False)

    keys = ["_block", "_query_block"]
    found = (
        dealt(vectors, "_block", blocks, "_query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(queries, "_query_block", query_blocks, "_block", blocks).groupBy(*keys))
        .applyInArrow(search, NEIGHBOURS_SCHEMA)
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, among all the others."""
    vectors = read_input(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
