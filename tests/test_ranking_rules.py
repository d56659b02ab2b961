"""The catalogue join comes before the cut, ties are settled by id, and lists nest best first."""

from __future__ import annotations

from reelrank.operators import ranking


def test_join_before_cut_with_duplicates_and_ties(spark):
    # Made-up catalogue: movies 1-7, movie 7 listed twice, movie 99 missing.
    movies = spark.createDataFrame(
        [(i, f"T{i}", ["g"]) for i in range(1, 8)] + [(7, "T7b", ["h", ""])],
        "movieId bigint, title string, genres array<string>",
    )
    scores = spark.createDataFrame(
        [
            (1, 99, 9.0), (1, 1, 5.5), (1, 2, 4.0), (1, 3, 4.0), (1, 4, 3.0), (1, 5, 2.0), (1, 6, 2.0),
            (2, 1, -0.5), (2, 2, 1.0),
            (3, 99, 4.0),
            (4, 7, 3.0), (4, 1, 2.0),
        ],
        "userId bigint, movieId bigint, predicted_rating double",
    )
    nested = {r.userId: r.recommendation for r in ranking.nested_top_k(scores, movies, 5).collect()}
    assert set(nested) == {1, 2, 4}
    assert [e.title for e in nested[1]] == ["T1", "T2", "T3", "T4", "T5"]
    assert [e.predicted_rating for e in nested[1]][0] == 5.5
    assert [e.title for e in nested[2]] == ["T2", "T1"]
    assert [e.title for e in nested[4]] == ["T7", "T7b", "T1"]
    assert nested[4][1].genres == ["h", ""]


def test_cohort_takes_lowest_ids_including_zero(spark):
    ratings = spark.createDataFrame(
        [(5, 1, 1.0, 0), (0, 1, float("nan"), 0), (3, 2, 2.0, 0), (5, 2, 3.0, 0), (1 << 41, 1, 4.0, 0)],
        "userId bigint, movieId bigint, rating double, timestamp bigint",
    )
    assert [r.userId for r in ranking.select_cohort(ratings, 3).collect()] == [0, 3, 5]


def test_sampled_bound_keeps_the_exact_cohort(spark):
    from pyspark.sql import functions as F

    # Made-up ratings: 3000 users, user 0 holding a third of the rows.
    ratings = spark.range(0, 60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise((F.col("id") * 7919) % 3000).alias("userId"),
        (F.col("id") % 97).alias("movieId"),
    )
    bound = ranking.cohort_bound(ratings, 100)
    assert bound is not None
    exact = [r.userId for r in ratings.select("userId").distinct().orderBy("userId").limit(100).collect()]
    assert bound >= exact[-1]
    assert [r.userId for r in ratings.select("userId").where(f"userId <= {bound}").distinct().orderBy("userId").limit(100).collect()] == exact
    assert [r.userId for r in ranking.select_cohort(ratings, 100).collect()] == exact


def test_scores_are_cut_before_they_meet_the_catalogue(spark):
    scores = spark.range(2000).selectExpr("id % 2 AS userId", "id DIV 2 AS movieId", "double(id DIV 2 % 50) AS predicted_rating")
    movies = spark.range(500).selectExpr("id * 2 AS movieId", "string(id) AS title", "array('a') AS genres")
    best = ranking.best_catalogued(scores, movies, 3)
    found = sorted((r.userId, r.movieId, r.predicted_rating) for r in best.collect())
    assert found == [(u, m, 48.0) for u in (0, 1) for m in (48, 98, 148)]
    assert sorted(ranking.nested_top_k(best, movies, 3).collect()) == sorted(ranking.nested_top_k(scores, movies, 3).collect())


def test_vectors_are_not_sorted_to_find_the_catalogued_ones(spark):
    factors = spark.range(20).selectExpr("id AS movieId", "array(float(id)) AS features")
    movies = spark.range(5).selectExpr("id * 7 AS movieId", "'a' AS title")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ranking.catalogued_factors(factors, movies.union(movies))
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.movieId for r in found.collect()) == [0, 7, 14]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
