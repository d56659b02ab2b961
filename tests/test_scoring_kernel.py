"""The blocked scorer against brute force on small hand-built factor tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators import scoring


def _factors(spark, ids, vectors, name):
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, f"{name} bigint, features array<float>")


def _brute_top_k(q_ids, q, c_ids, c, k, exclude=frozenset()):
    out = {}
    for qi, qv in zip(q_ids, q):
        scored = [(-(float(np.dot(qv, cv))), int(ci)) for ci, cv in zip(c_ids, c) if (qi, ci) not in exclude]
        out[int(qi)] = [(ci, -s) for s, ci in sorted(scored)[:k]]
    return out


@pytest.fixture(scope="module")
def small(spark):
    rng = np.random.default_rng(7)
    # Made-up factors on a 1/8 grid, so many scores tie exactly.
    q = rng.integers(-8, 9, size=(70, 4)) / 8
    c = rng.integers(-8, 9, size=(130, 4)) / 8
    c[5] = 0.0
    q_ids = np.arange(70) * 7 + (1 << 41)
    c_ids = np.arange(130) * 3
    return q_ids, q, c_ids, c


@pytest.mark.parametrize("broadcast_bytes", [scoring.DEFAULT_BROADCAST_BYTES, 0])
def test_top_k_matches_brute_force_with_ties(spark, small, broadcast_bytes):
    q_ids, q, c_ids, c = small
    top = scoring.top_k_scores(
        _factors(spark, q_ids, q, "u"), _factors(spark, c_ids, c, "m"), "u", "m", 5,
        query_block=16, cand_block=32, broadcast_bytes=broadcast_bytes,
    ).collect()
    got: dict = {}
    for r in sorted(top, key=lambda r: (r.qid, r.pos)):
        got.setdefault(r.qid, []).append((r.cid, r.score))
    assert got == _brute_top_k(q_ids, q, c_ids, c, 5)


def test_exclusions_are_never_returned(spark, small):
    q_ids, q, c_ids, c = small
    exclude = {(int(qi), int(c_ids[j])) for n, qi in enumerate(q_ids) for j in range(n % 7, 130, 5)}
    ex_df = spark.createDataFrame(sorted(exclude), "qid bigint, cid bigint")
    top = scoring.top_k_scores(
        _factors(spark, q_ids, q, "u"), _factors(spark, c_ids, c, "m"), "u", "m", 4,
        exclude=ex_df, query_block=16, cand_block=32,
    ).collect()
    got: dict = {}
    for r in sorted(top, key=lambda r: (r.qid, r.pos)):
        got.setdefault(r.qid, []).append((r.cid, r.score))
    assert got == _brute_top_k(q_ids, q, c_ids, c, 4, exclude)


@pytest.mark.parametrize("broadcast_bytes", [scoring.DEFAULT_BROADCAST_BYTES, 0])
def test_grouped_candidates_keep_k_per_group(spark, small, broadcast_bytes):
    q_ids, q, c_ids, c = small
    rows = []
    for n, (ci, cv) in enumerate(zip(c_ids, c)):
        for g in {n % 3, n % 4}:
            rows.append((int(ci), g, [float(x) for x in cv]))
    cand = spark.createDataFrame(rows, "m bigint, g int, features array<float>")
    top = scoring.top_k_scores(
        _factors(spark, q_ids, q, "u"), cand, "u", "m", 3, cand_group="g", query_block=16, cand_block=32,
        broadcast_bytes=broadcast_bytes,
    ).collect()
    for g in range(4):
        members = [(ci, cv) for ci, gg, cv in rows if gg == g]
        want = _brute_top_k(q_ids, q, [m[0] for m in members], [np.array(m[1]) for m in members], 3)
        got: dict = {}
        for r in sorted((r for r in top if r.grp == g), key=lambda r: (r.qid, r.pos)):
            got.setdefault(r.qid, []).append((r.cid, r.score))
        assert got == want


def test_cosine_neighbours_skip_self_and_zero_vectors(spark, small):
    _, _, c_ids, c = small
    keep = [i for i in range(len(c_ids)) if np.any(c[i])]
    items = _factors(spark, c_ids[keep], c[keep], "m")
    top = scoring.top_k_scores(items, items, "m", "m", 3, cosine=True, exclude_same_id=True, cand_block=40).collect()
    norms = np.linalg.norm(c[keep], axis=1)
    for i, mid in enumerate(c_ids[keep]):
        sims = [(-(float(np.dot(c[keep][i], c[keep][j])) / (norms[i] * norms[j])), int(c_ids[keep][j]))
                for j in range(len(keep)) if j != i]
        want = [(cid, -s) for s, cid in sorted(sims)[:3]]
        got = [(r.cid, r.score) for r in sorted((r for r in top if r.qid == mid), key=lambda r: r.pos)]
        assert [g[0] for g in got] == [w[0] for w in want]
        assert np.allclose([g[1] for g in got], [w[1] for w in want], rtol=1e-12)


def test_all_scores_is_every_pair(spark, small):
    q_ids, q, c_ids, c = small
    rows = scoring.all_scores(
        _factors(spark, q_ids[:9], q[:9], "u"), _factors(spark, c_ids, c, "m"), "u", "m", cand_block=50
    ).collect()
    assert len(rows) == 9 * len(c_ids)
    lookup = {(r.qid, r.cid): r.score for r in rows}
    for qi, qv in zip(q_ids[:9], q[:9]):
        for ci, cv in zip(c_ids, c):
            assert lookup[(int(qi), int(ci))] == float(np.dot(qv, cv))


def test_top_k_indices_breaks_ties_by_id():
    s = np.array([[1.0, 2.0, 2.0, 2.0, 0.5]])
    ids = np.array([50, 40, 30, 20, 10])
    idx = scoring.top_k_indices(s, ids, 2)
    assert ids[idx[0]].tolist() == [20, 30]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    n_q=st.integers(1, 40),
    n_c=st.integers(1, 60),
    k=st.integers(1, 8),
    q_block=st.sampled_from([3, 16, 512]),
    c_block=st.sampled_from([5, 32, 4096]),
    broadcast=st.booleans(),
    seed=st.integers(0, 10_000),
    exclude_every=st.sampled_from([0, 3]),
)
def test_top_k_property(spark, n_q, n_c, k, q_block, c_block, broadcast, seed, exclude_every):
    rng = np.random.default_rng(seed)
    # Made-up factors on a coarse grid, so ties are common.
    q = rng.integers(-2, 3, size=(n_q, 3)) / 2
    c = rng.integers(-2, 3, size=(n_c, 3)) / 2
    q_ids = rng.choice(10_000, size=n_q, replace=False)
    c_ids = rng.choice(10_000, size=n_c, replace=False)
    exclude = set()
    if exclude_every:
        exclude = {(int(qi), int(ci)) for a, qi in enumerate(q_ids) for b, ci in enumerate(c_ids) if (a + b) % exclude_every == 0}
    ex_df = spark.createDataFrame(sorted(exclude), "qid bigint, cid bigint") if exclude else None
    top = scoring.top_k_scores(
        _factors(spark, q_ids, q, "u"), _factors(spark, c_ids, c, "m"), "u", "m", k,
        exclude=ex_df, query_block=q_block, cand_block=c_block,
        broadcast_bytes=scoring.DEFAULT_BROADCAST_BYTES if broadcast else 0,
    ).collect()
    got: dict = {}
    for r in sorted(top, key=lambda r: (r.qid, r.pos)):
        got.setdefault(r.qid, []).append((r.cid, r.score))
    want = {qi: rows for qi, rows in _brute_top_k(q_ids, q, c_ids, c, k, exclude).items() if rows}
    assert got == want


def test_all_scores_are_written_by_many_tasks(spark):
    vectors = spark.range(400).select("id", F.array(F.col("id").cast("float"), F.lit(1.0).cast("float")).alias("features"))
    scores = scoring.all_scores(vectors, vectors, "id", "id", scores_per_block=10_000)
    per_task = scores.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 160_000 and len(per_task) >= 8


@pytest.mark.parametrize("single_precision", [False, True])
def test_search_by_length_ends_early_and_misses_nothing(single_precision):
    rng = np.random.default_rng(8)
    # Lengths as a trained model has them: a few popular movies stand out. Whole numbers make ties.
    cf = np.round(rng.normal(size=(4000, 8)) * rng.pareto(2, size=(4000, 1)) * 4) / 4
    qf, cids, qids = rng.integers(-3, 4, (300, 8)).astype(float), rng.permutation(4000), np.arange(300)
    excl = pa.StructArray.from_arrays([pa.array(np.repeat(qids, 20)), pa.array(rng.integers(0, 4000, 6000))], ["qid", "cid"])
    kernel = scoring._Kernel(5, False, False, single_precision)
    ids, scores, n_products = scoring.search_by_length(kernel, qids, qf, cids, cf, excl, 100)
    full = qf @ cf.T
    place = np.argsort(cids)
    full[excl.field("qid").to_numpy(), place[excl.field("cid").to_numpy()]] = -np.inf
    for q in qids:
        best = np.lexsort((cids, -full[q]))[:5]
        assert np.allclose(scores[q], full[q][best]) and (single_precision or ids[q].tolist() == cids[best].tolist())
    assert n_products < full.size / 2


def test_candidates_are_read_and_not_copied_to_every_query_block(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-8, 9, size=3).astype(float).tolist()) for i in range(60)]
    df = spark.createDataFrame(vectors, "id bigint, features array<float>")
    top = scoring.top_k_scores(df, df.withColumnRenamed("id", "other"), "id", "other", 4, query_block=7, cand_block=9)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
    found = {(r.qid, r.pos): (r.cid, r.score) for r in top.collect()}
    m = np.array([v for _, v in vectors])
    for q, scores in enumerate(m @ m.T):
        best = sorted(range(60), key=lambda c: (-scores[c], c))[:4]
        assert [found[q, p] for p in range(1, 5)] == [(c, scores[c]) for c in best]


def test_most_candidates_are_never_ranked(monkeypatch):
    rng = np.random.default_rng(3)
    # Vectors of equal length, so that length rules nothing out; equal vectors make ties.
    cf = rng.choice([-1.0, 1.0], size=(6000, 16)).astype(np.float32)
    qf, qids, cids = rng.normal(size=(50, 16)), np.arange(50), rng.permutation(6000)
    ranked = []
    in_full = scoring.top_k_indices
    monkeypatch.setattr(scoring, "top_k_indices", lambda s, ids, k: ranked.append(s.size) or in_full(s, ids, k))
    ids, scores, _ = scoring.search_by_length(scoring._Kernel(5, False, False, False), qids, qf, cids, cf, None, 500)
    assert sum(ranked) <= 50 * 500
    full = np.einsum("ij,kj->ik", qf, cf.astype(np.float64))
    for q in qids:
        assert np.allclose(scores[q], np.sort(full[q])[::-1][:5])
        assert np.allclose(full[q][np.argsort(cids)[ids[q]]], scores[q])


def test_candidates_are_held_in_pieces(spark):
    rows = spark.range(1000).select("id", F.array(F.col("id").cast("float")).alias("features"))
    stored = scoring.store_vectors(rows)
    pieces = list(stored.pieces(64))
    assert max(len(ids) for ids, _ in pieces) <= 64
    assert sorted(int(i) for ids, _ in pieces for i in ids) == list(range(1000))
    assert all((vectors[:, 0] == ids).all() for ids, vectors in pieces)


def test_most_alike_shuffles_no_vectors_and_settles_ties(spark, monkeypatch):
    monkeypatch.setattr(scoring, "COMPARED_AT_ONCE", 2)
    items = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 1.0]), (4, [0.0, 5.0]), (5, [0.0, 0.0]), (6, [-1.0, 0.0])],
        "movieId long, features array<float>",
    )
    wanted = spark.createDataFrame([(7, 1, 1), (7, 2, 4), (7, 3, 5), (8, 1, 1), (9, 1, 1)], "userId long, pos int, movieId long")
    liked = spark.createDataFrame([(7, 99), (7, 3), (7, 6), (7, 2), (7, 1), (8, 6), (8, 4)], "userId long, because_id long")
    best = scoring.most_alike(wanted, liked, items)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "features" not in plan
    found = sorted((r.userId, r.pos, r.because_id, round(r.similarity, 9)) for r in best.collect())
    assert found == [(7, 1, 1, 1.0), (7, 2, 3, round(0.1**0.5, 9))]
