"""Model jobs: dense ids, least-squares solves, training laws and model storage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from reelrank.operators import model


def test_dense_index_is_dense_and_repeatable(spark):
    ids = spark.createDataFrame([(v,) for v in [5, 1 << 41, -3, 5, 7, 1 << 62, 0]], "id bigint")
    first = {r.id: r.idx for r in model.dense_index(ids, "id", partitions=3).collect()}
    again = {r.id: r.idx for r in model.dense_index(ids, "id", partitions=3).collect()}
    assert first == again
    assert sorted(first.values()) == list(range(6))
    assert [first[k] for k in sorted(first)] == list(range(6))


def test_solve_factors_matches_normal_equations_with_a_hot_key(spark):
    rng = np.random.default_rng(3)
    movie_f = {m: rng.integers(-8, 9, size=3) / 8 for m in range(20)}
    # Made-up ratings; user 0 holds most rows and is spread over every partition.
    rows = [(0, int(m), float(rng.integers(1, 11) / 2)) for m in rng.integers(0, 20, size=400)]
    rows += [(u, int(m), float(rng.integers(1, 11) / 2)) for u in range(1, 6) for m in rng.integers(0, 25, size=6)]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double").repartition(6)
    factors = spark.createDataFrame([(m, v.tolist()) for m, v in movie_f.items()], "movieId bigint, features array<double>")
    got = {r.userId: (np.array(r.features), r.n_rows) for r in model.solve_factors(ratings, "userId", "movieId", factors, 0.1).collect()}
    per_user = defaultdict(list)
    for u, m, r in rows:
        if m in movie_f:
            per_user[u].append((m, r))
    assert set(got) == set(per_user)
    for u, lst in per_user.items():
        q = np.array([movie_f[m] for m, _ in lst])
        r = np.array([x for _, x in lst])
        want = np.linalg.solve(q.T @ q + 0.1 * len(lst) * np.eye(3), q.T @ r)
        assert got[u][1] == len(lst)
        assert np.allclose(got[u][0], want, atol=1e-9)


def test_a_hot_user_is_sent_once_per_task():
    rng = np.random.default_rng(1)
    # Made-up ratings in many small batches: user 0 fills the first and appears in all.
    batches, q_all, r_all = [], [], []
    for n in range(50):
        keys = np.array([0] * (10 if n == 0 else 1) + [n + 1, n + 2])
        q, r = rng.random((len(keys), 3)), rng.random(len(keys))
        q_all.append(q[keys == 0])
        r_all.append(r[keys == 0])
        batches.append(pa.RecordBatch.from_pydict({"key": keys, "rating": r, "features": q.tolist()}))
    sent = [row for batch in model._partial_sums(3)(iter(batches)) for row in batch.to_pylist() if row["key"] == 0]
    q, r = np.concatenate(q_all), np.concatenate(r_all)
    assert len(sent) == 1 and sent[0]["n"] == len(r) == 59
    assert np.allclose(sent[0]["a"], (q.T @ q).ravel()) and np.allclose(sent[0]["b"], q.T @ r)


def test_ratings_are_packed_once_and_busy_keys_in_parts(spark, monkeypatch):
    # Made-up ratings: user 0 has 300 and three others have 20 each; movies 40 and up have no factors.
    rows = [(0, m % 45, 1.0 + m % 5) for m in range(300)] + [(u, m, float(m % 5)) for u in (1, 2, 3) for m in range(20)]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double").repartition(5)
    factors = spark.createDataFrame([(m, [1.0, m / 8, m % 3 / 4]) for m in range(40)], "movieId bigint, features array<double>")

    def solved():
        found = model.solve_factors(ratings, "userId", "movieId", factors, 0.1).collect()
        return {r.userId: (r.n_rows, np.round(r.features, 9).tolist()) for r in found}

    assert model.packed_ratings(ratings, "userId", "movieId").count() == 4
    whole = solved()
    monkeypatch.setattr(model, "RATINGS_PER_ROW", 50)
    packed = model.packed_ratings(ratings, "userId", "movieId").collect()
    assert sorted(r.key for r in packed)[-3:] == [1, 2, 3] and 4 < len(packed) <= 9
    assert sum(len(r.others) for r in packed) == len(rows)
    assert solved() == whole and whole[0][0] == sum(m < 40 for u, m, _ in rows if u == 0)


def test_models_of_the_same_ratings_share_their_training_set(spark):
    # Made-up ratings, one user with an id beyond 32 bits.
    rows = [(u, m, float(1 + (u * m) % 5)) for u in [*range(1, 30), 1 << 41] for m in range(1, 20) if (u + m) % 3]
    training = model.training_set(spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double"))
    for rank in (2, 5):
        factors = model.train_factors(training, rank=rank, max_iter=3)[0].collect()
        assert {(r.kind, r.id) for r in factors} == {("user", u) for u, _, _ in rows} | {("movie", m) for _, m, _ in rows}
        assert {len(r.features) for r in factors} == {rank}


def test_dense_index_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = model.dense_index(spark.range(0, 3_000_000, 7), "id", partitions=16)
        count = rows.count()
        assert rows.select("idx").distinct().count() == count == len(range(0, 3_000_000, 7))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_small_ids_train_without_an_index(spark):
    # Made-up ratings whose ids all fit in 32 bits.
    rows = [(u, m, float(1 + (u * m) % 5), 0) for u in range(1, 30) for m in range(1, 20) if (u + m) % 3]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    factors, _ = model.train_factors(ratings, rank=4, max_iter=5)
    ids = {(r.kind, r.id) for r in factors.collect()}
    assert ids == {("user", u) for u in range(1, 30)} | {("movie", m) for m in range(1, 20)}


def test_ratings_are_packed_without_grouping_them_in_spark(spark, monkeypatch):
    monkeypatch.setattr(model, "RATINGS_PER_ROW", 10)
    rows = [(u, m, float(u + m)) for u in range(9) for m in range(3 * u)]
    packed = model.packed_ratings(spark.createDataFrame(rows, "u long, m int, rating double"), "u", "m")
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "Sort" not in plan
    found = packed.collect()
    assert sorted((r.key, m, x) for r in found for m, x in zip(r.others, r.ratings)) == rows
    assert {r.key: r.parts for r in found} == {u: -(-3 * u // 10) for u in range(1, 9)}
