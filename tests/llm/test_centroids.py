"""Clustering with the transformed search against plain k-means on made-up vectors."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from reelrank.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows: list[tuple[int, list[int]]], k: int = 16, rounds: int = 3) -> dict[int, tuple]:
    """Cluster, distance and centroid of each vector, with every distance computed in full."""
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows])
    middle = vectors[sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]]
    for step in range(rounds + 1):
        distance = ((vectors[:, None] - middle) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if step < rounds:
            middle = np.array([vectors[own == j].sum(axis=0) // (own == j).sum() if (own == j).any() else middle[j] for j in range(len(middle))])
    return {i: (int(c), int(distance[n, c]), ",".join(map(str, middle[c]))) for n, (i, c) in enumerate(zip(ids, own))}


@pytest.mark.parametrize("count", [1, 9, 400])
def test_clusters_match_plain_k_means(spark, count):
    rng = np.random.default_rng(count)
    # Multiples of 1/64 so that the test's integers are exact; a few directions and many repeated vectors give ties.
    whole = [(i, (rng.integers(-3, 4, 64) * rng.choice([1, 5, 40])).tolist() if i % 4 else [i % 8] * 64) for i in range(count)]
    good = [(i, [x / 64 for x in v], "own") for i, v in whole]
    odd = [
        (-1, None, None),
        (-2, [0.5] * 63, None),
        (-3, [0.5] * 65, None),
        (-4, [None] + [0.5] * 63, None),
        (-5, [float("nan")] * 64, None),
        (-6, [float("inf")] * 64, None),
        (-7, [1e30] * 64, None),
    ]
    report = centroids.cluster_report(spark.createDataFrame(good + odd, SCHEMA)).collect()
    want = _plain(whole)
    digest = {text: sha256(text.encode()).hexdigest() for _, _, text in want.values()}
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in report} == {i: (c, d, digest[t]) for i, (c, d, t) in want.items()}
    assert {r.inertia for r in report} == {sum(d for _, d, _ in want.values())}
    for r in report:
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_repeated_rows_and_null_ids_count(spark):
    rows = [(1, [1.0] * 64, None), (1, [1.0] * 64, None), (None, [3.0] * 64, None)]
    report = centroids.cluster_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(report) == 3 and sum(r.vec_id is None for r in report) == 1
    assert centroids.cluster_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_equals_full_distances_and_transform_is_exact():
    rng = np.random.default_rng(3)
    vectors, middle = rng.integers(-(1 << 24), 1 << 24, (500, 64)), rng.integers(-(1 << 24), 1 << 24, (40, 64))
    middle[7] = middle[3]
    vectors[:40] = middle
    best, distance = centroids.nearest(centroids.transform(vectors), centroids.transform(middle))
    full = ((vectors[:, None] - middle) ** 2).sum(axis=2)
    assert (best == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert (centroids.restore(centroids.transform(vectors)) == vectors).all()
