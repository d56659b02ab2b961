"""Recommendation jobs against the SQL statements of their results."""

from __future__ import annotations

import pytest

from conftest import duck_rows, duck_views, spark_rows
from reelrank.plans import recommend as R

CASES = [
    (R.select_user_cohort, R.SELECT_USER_COHORT_SQL),
    (R.generate_recommendations, R.COHORT_SCORES_SQL),
    (R.format_recommendations, R.COHORT_TOP_K_SQL),
    (R.score_all_users_top_k, R.ALL_USERS_TOP_K_SQL),
    (R.recommend_unseen_top_k, R.UNSEEN_TOP_K_SQL),
    (R.explain_recommendations, R.EXPLAINED_SQL),
    (R.recommend_for_recent_raters, R.RECENT_RATERS_TOP_K_SQL),
    (R.recommend_by_genre, R.BY_GENRE_TOP_K_SQL),
    (R.top_users_for_movie, R.TOP_USERS_FOR_MOVIE_SQL),
    (R.similar_movies, R.SIMILAR_MOVIES_SQL),
    (R.distinct_users, R.DISTINCT_USERS_SQL),
    (R.training_triples, R.TRAINING_TRIPLES_SQL),
    (R.enriched_scores, R.ENRICHED_SCORES_SQL),
    (R.ranked_top_k, R.RANKED_TOP_K_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert spark_rows(job(spark, tables_dir)) == duck_rows(duck_views(tables_dir), sql)


@pytest.mark.parametrize(
    "approx,exact,share",
    [(R.approx_recommend_top_k, R.ALL_USERS_TOP_K_SQL, 0.95), (R.approx_similar_movies, R.SIMILAR_MOVIES_SQL, 0.9)],
)
def test_approximate_jobs_meet_their_bounds(spark, sf001, approx, exact, share):
    got = approx(spark, sf001).collect()
    truth = duck_views(sf001).execute(exact).fetchall()
    truth_pairs = {(r[0], r[2]) for r in truth}
    got_pairs = {(r[0], r[2]) for r in got}
    assert len(got_pairs & truth_pairs) >= share * len(truth_pairs)
    assert {r[0] for r in truth} <= {r[0] for r in got}
    # Every returned score is the true one, and positions run best first.
    exact_scores = {(r[0], r[2]): r[-1] for r in truth}
    for row in got:
        if (row[0], row[2]) in exact_scores:
            assert abs(row[-1] - exact_scores[(row[0], row[2])]) <= 1e-6 * max(1.0, abs(row[-1]))
    by_key: dict = {}
    for row in got:
        by_key.setdefault(row[0], []).append((row[1], row[-1]))
    for rows in by_key.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
