"""Data-quality and merge jobs against SQL statements, and the distinct-count estimate against exact counts."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from conftest import duck_rows, duck_views, spark_rows
from reelrank.plans import quality as Q
from reelrank.sources.tables import take_snapshot

CASES = [
    (Q.dedupe_ratings_latest, Q.DEDUPE_LATEST_SQL),
    (Q.validate_ratings, Q.VALIDATE_RATINGS_SQL),
    (Q.catalogue_duplicates, Q.CATALOGUE_DUPLICATES_SQL),
    (Q.uncatalogued_model_movies, Q.UNCATALOGUED_MODEL_MOVIES_SQL),
    (Q.penalty_counts, Q.PENALTY_COUNTS_SQL),
    (Q.upsert_rating_updates, Q.UPSERT_RATING_UPDATES_SQL),
    (Q.build_rating_history, Q.RATING_HISTORY_SQL),
    (Q.merge_duplicate_films, Q.MERGED_FILMS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert spark_rows(job(spark, tables_dir)) == duck_rows(duck_views(tables_dir), sql)


def test_the_last_versions_are_the_merged_ratings(spark, odd):
    history = Q.build_rating_history(spark, odd)
    last = history.where("valid_to IS NULL AND NOT (rating IS NULL AND update_id IS NOT NULL)")
    merged = Q.upsert_rating_updates(spark, odd).select("userId", "movieId", "rating", "timestamp", "update_id")
    assert spark_rows(last.select("userId", "movieId", "rating", "valid_from", "update_id")) == spark_rows(merged)


def test_films_are_found_whatever_the_spelling(spark, tmp_path):
    # Made-up titles: 1, 2 and 3 are one film, 5 joins 4 and 6 by its two listings; the others stand alone.
    titles = [
        (1, "The  Harbor (1997)"), (2, " harbor, THE\u00a0(1997) "), (3, "the harbor(1997)"), (4, "Anna (2001)"), (5, "ANNA (2001)"),
        (5, "An Older Name (1999)"), (6, "older name, an (1999)"), (7, "The Harbor (1998)"), (8, "(1997)"), (9, "Harb\u00f6r, The (1997)"),
        (10, "(1997)"), (11, "The Harbor"), (12, "The Harbor (\u0661\u0669\u0669\u0667)"),
    ]
    spark.createDataFrame([(i, t, ["g"]) for i, t in titles], "movieId long, title string, genres array<string>").write.parquet(f"{tmp_path}/movies.parquet")
    rated = [(1, 2, 3.0, 10), (1, 3, 4.0, 20), (1, 3, 2.0, 5), (2, 3, 1.0, 1), (2, 7, 5.0, 1), (3, 1, 5.0, 1)]
    spark.createDataFrame(rated, "userId long, movieId long, rating double, timestamp long").write.parquet(f"{tmp_path}/ratings.parquet")
    merged = Q.merge_duplicate_films(spark, str(tmp_path), str(tmp_path / "stored"))
    assert spark_rows(merged) == sorted([(3, (1, 2), 3, 1), (4, (5, 6), 0, 0)], key=repr)
    assert spark_rows(merged) == duck_rows(duck_views(str(tmp_path)), Q.MERGED_FILMS_SQL)
    stored = take_snapshot(spark, str(tmp_path / "stored"))
    assert sorted(r.movieId for r in stored.read("movies").collect()) == [3, 4, 7, 8, 9, 10, 11, 12]
    assert spark_rows(stored.read("ratings")) == sorted([(1, 3, 4.0, 20), (2, 3, 1.0, 1), (2, 7, 5.0, 1), (3, 3, 5.0, 1)], key=repr)


def test_validation_reports_every_reason(spark, sf001):
    reasons = {r["reason"] for r in Q.validate_ratings(spark, sf001).collect()}
    assert reasons == {"not_finite", "off_scale", "unknown_movie", "repeated_row"}


def test_upsert_rerun_changes_nothing(spark, sf001, tmp_path):
    first = spark_rows(Q.upsert_rating_updates(spark, sf001, root=str(tmp_path)))
    again = spark_rows(Q.upsert_rating_updates(spark, sf001, root=str(tmp_path)))
    assert first == again


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_user_counts_within_bounds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = dict(
        duck_views(tables_dir)
        .execute("SELECT movieId, count(DISTINCT userId) FROM ratings GROUP BY ROLLUP (movieId)")
        .fetchall()
    )
    got = {r["movieId"]: r["approx_users"] for r in Q.approx_user_counts(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    close = 0
    for movie, truth in exact.items():
        estimate = got[movie]
        if truth < 100:
            assert estimate == truth
        assert abs(estimate - truth) <= 0.10 * truth
        close += abs(estimate - truth) <= 0.05 * truth
    assert close >= 0.95 * len(exact)


def test_new_ratings_are_added_to_stored_counts(spark, sf001, tmp_path):
    root = str(tmp_path)
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    late = F.pmod(F.xxhash64("userId", "timestamp"), F.lit(3)) == 0
    ratings.where(~late).write.parquet(f"{root}/early/ratings.parquet")
    Q.approx_user_counts(spark, f"{root}/early", root)
    counts = {r.movieId: r.approx_users for r in Q.add_to_user_counts(ratings.where(late), root).collect()}
    exact = {r.movieId: r.n for r in ratings.rollup("movieId").agg(F.countDistinct("userId").alias("n")).collect()}
    assert counts.keys() == exact.keys()
    assert all(counts[m] == n if n < 100 else abs(counts[m] - n) <= 0.05 * n for m, n in exact.items())
    # Adding the same ratings again changes nothing.
    again = Q.add_to_user_counts(ratings.where(late), root)
    assert {r.movieId: r.approx_users for r in again.collect()} == counts


def test_small_tables_are_counted_exactly(spark):
    from reelrank.operators.quality import approx_user_counts

    # Made-up ratings: 150 users on movie 1, 30 on movie 2, one user rating movie 3 many times.
    rows = [(u, 1, 4.0, 0) for u in range(150)] + [(u, 2, 3.0, 0) for u in range(30)] + [(7, 3, 1.0, t) for t in range(500)]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    got = {r.movieId: r.approx_users for r in approx_user_counts(ratings).collect()}
    assert got == {1: 150, 2: 30, 3: 1, None: 150}


def test_rescaled_penalty_equals_the_job(spark, sf001):
    from reelrank.operators.quality import rescaled_penalty

    row = Q.penalty_counts(spark, sf001).first()
    assert rescaled_penalty(9.83, row.n_ratings, row.n_users, row.n_items) == row.reg_param


def test_distant_timestamps_do_not_stop_the_merge(spark):
    from reelrank.operators.updates import base_events

    # Made-up ratings whose times exceed the range of microseconds.
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, 2**62), (1, 2, 3.0, -(2**62)), (1, 3, 3.0, 5)], "userId bigint, movieId bigint, rating double, timestamp bigint"
    )
    times = {r.movieId: r.ev.ts_us for r in base_events(ratings).collect()}
    assert times[2] < times[3] == 5_000_000 < times[1]
