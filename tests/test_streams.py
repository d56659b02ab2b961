"""Streaming jobs end equal to their batch counterparts, whatever the batching and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck_rows, duck_views, spark_rows
from reelrank.plans import ingest
from reelrank.plans import quality as Q
from reelrank.plans import streams as S
from reelrank.sources.tables import take_snapshot
from reelrank.streaming import feeds


@pytest.fixture()
def feed_files(spark, sf001, tmp_path):
    """The feed cut into arrival-ordered files, to be released in two waves."""
    feed = spark.read.parquet(f"{sf001}/rating_updates.parquet")
    ordered = feed.withColumn("chunk", F.ntile(6).over(Window.orderBy("received_at", "update_id")))
    chunks = {}
    for n in range(1, 7):
        part = tmp_path / "chunks" / f"part-{n:02d}"
        ordered.where(F.col("chunk") == n).drop("chunk").coalesce(1).write.parquet(str(part))
        chunks[n] = next(part.glob("*.parquet"))
    return chunks


def _release(chunks, numbers, landing: Path):
    landing.mkdir(parents=True, exist_ok=True)
    for n in numbers:
        (landing / f"feed-{n:02d}.parquet").write_bytes(chunks[n].read_bytes())


@pytest.mark.parametrize("compact_every", [0, 2])
def test_stream_merge_survives_restart(spark, sf001, feed_files, tmp_path, compact_every):
    landing = tmp_path / "landing"
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    _release(feed_files, [1, 2, 3], landing)
    feeds.stream_rating_merge(spark, str(landing), ratings, root, checkpoint, 1, compact_every)
    _release(feed_files, [4, 5, 6], landing)
    final = feeds.stream_rating_merge(spark, str(landing), ratings, root, checkpoint, 2, compact_every)
    assert spark_rows(final) == duck_rows(duck_views(sf001), Q.UPSERT_RATING_UPDATES_SQL)
    feeds.compact(spark, root)
    assert spark_rows(feeds.current_ratings(spark, root)) == spark_rows(final)


def test_hourly_counts_survive_restart(spark, sf001, feed_files, tmp_path):
    landing = tmp_path / "landing"
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _release(feed_files, [1, 2], landing)
    feeds.stream_update_counts(spark, str(landing), root, checkpoint, max_files_per_trigger=1)
    _release(feed_files, [3, 4, 5, 6], landing)
    final = feeds.stream_update_counts(spark, str(landing), root, checkpoint, max_files_per_trigger=3)
    assert spark_rows(final) == duck_rows(duck_views(sf001), S.STREAM_UPDATE_COUNTS_SQL)
    assert feeds.late_report(spark, root).agg(F.sum("n_late_deliveries")).first()[0] > 0


def test_table_jobs_match_batch(spark, sf001):
    con = duck_views(sf001)
    assert spark_rows(S.stream_rating_updates(spark, sf001)) == duck_rows(con, Q.UPSERT_RATING_UPDATES_SQL)
    assert spark_rows(S.stream_update_counts_by_hour(spark, sf001)) == duck_rows(con, S.STREAM_UPDATE_COUNTS_SQL)


def test_rating_files_appended_once_across_restarts(spark, sf001, tmp_path):
    sources = spark.read.parquet(f"{sf001}/sources.parquet")
    responses = spark.read.parquet(f"{sf001}/archives.parquet")
    releases = sorted({(r.url, r.dataset) for r in sources.collect()})
    root = str(tmp_path / "stage")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for url, dataset in releases:
        one = sources.where((F.col("url") == url) & (F.col("dataset") == dataset))
        ingest.stage_releases(one, responses, root)
        feeds.stream_rating_files(spark, root, out, checkpoint)
    # Staging the same release again rewrites the same paths: nothing is appended twice.
    ingest.stage_releases(sources, responses, root)
    appended = feeds.stream_rating_files(spark, root, out, checkpoint)
    expected = ingest.parse_ratings_csv(spark, sf001)
    assert sorted(r[:4] for r in spark_rows(appended)) == sorted(spark_rows(expected))


def test_refresh_gives_lists_to_changed_users(spark, sf001):
    lists = S.stream_refresh_recommendations(spark, sf001).collect()
    assert lists and all(1 <= len(r.recommendation) <= 5 for r in lists)
    for r in lists:
        scores = [e.predicted_rating for e in r.recommendation]
        assert scores == sorted(scores, reverse=True)


def test_refresh_equals_one_batch_refold(spark, sf001, feed_files, tmp_path):
    from reelrank.operators import model, ranking, updates
    from reelrank.plans.recommend import top_k_for_users

    landing = tmp_path / "landing"
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    movie_factors = spark.read.parquet(f"{sf001}/movie_factors.parquet")
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    _release(feed_files, [1, 2], landing)
    feeds.stream_refresh_recommendations(spark, str(landing), ratings, movie_factors, movies, root, checkpoint,
                                         max_files_per_trigger=1)
    _release(feed_files, [3, 4, 5, 6], landing)
    live = feeds.stream_refresh_recommendations(spark, str(landing), ratings, movie_factors, movies, root,
                                                checkpoint, max_files_per_trigger=2)
    feed = spark.read.parquet(f"{sf001}/rating_updates.parquet")
    merged = updates.upsert_rating_updates(ratings, feed)
    rows = model.finite_ratings(merged.join(feed.select("userId").distinct(), "userId", "left_semi"))
    factors = model.solve_factors(rows, "userId", "movieId", movie_factors, 0.284).select(
        "userId", F.col("features").cast("array<float>")
    )
    expected = ranking.nest_ranked(top_k_for_users(factors, movie_factors, movies, 5))

    def lists(df):
        return {r.userId: [(e.title, round(e.predicted_rating, 9)) for e in r.recommendation] for r in df.collect()}

    assert lists(live) == lists(expected)


def test_a_few_users_are_read_from_their_buckets(spark, sf001, tmp_path):
    root = str(tmp_path)
    ratings, feed = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("ratings", "rating_updates"))
    feeds.init_rating_state(ratings, root)
    for compacting in (0, 1):
        feeds.merge_batch(feed.where(F.pmod("update_id", F.lit(2)) == compacting), compacting, root, compact_every=2)
        # The import account, whose rows lie in several files, and another user.
        users = spark.createDataFrame([(0,), (ratings.agg(F.max("userId")).first()[0],)], "userId long")
        some = feeds.current_ratings(spark, root, users)
        assert spark_rows(some) == spark_rows(feeds.current_ratings(spark, root).join(users, "userId", "left_semi"))
        base = take_snapshot(spark, root)
        read = {f for f in some.inputFiles() if feeds.EVENTS_TABLE in f}
        assert 0 < len(read) <= 2 * feeds.BUCKET_FILES < len(base.version(feeds.EVENTS_TABLE).files)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_late_report_matches_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert spark_rows(S.late_updates_by_hour(spark, tables_dir)) == duck_rows(
        duck_views(tables_dir), S.LATE_UPDATES_BY_HOUR_SQL
    )


def test_stream_merge_on_odd_tables(spark, odd):
    assert spark_rows(S.stream_rating_updates(spark, odd)) == duck_rows(duck_views(odd), Q.UPSERT_RATING_UPDATES_SQL)
    assert spark_rows(S.stream_update_counts_by_hour(spark, odd)) == duck_rows(duck_views(odd), S.STREAM_UPDATE_COUNTS_SQL)


def test_streamed_rejects_equal_the_batch_quarantine(spark, odd, tmp_path):
    """Files with hidden names count: the odd releases hold ratings files that start with a dot."""
    S.stream_ingest_rating_files(spark, odd, str(tmp_path))
    streamed = spark.read.parquet(f"{tmp_path}/appended/{feeds.STREAM_QUARANTINE}").drop("batch", "path")
    batch = ingest.quarantine_csv_rows(spark, odd).where(F.col("target") == "ratings").select(*streamed.columns)
    assert spark_rows(streamed) == spark_rows(batch) != []


def test_files_out_of_order_lose_nothing(spark, sf001, feed_files, tmp_path):
    landing = tmp_path / "landing"
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    for numbers in ([5, 6], [1, 2, 3, 4]):
        _release(feed_files, numbers, landing)
        final = feeds.stream_rating_merge(spark, str(landing), ratings, root, checkpoint)
    assert spark_rows(final) == duck_rows(duck_views(sf001), Q.UPSERT_RATING_UPDATES_SQL)


def test_a_repeat_in_a_later_batch_does_not_change_the_first_delivery(spark, tmp_path):
    """A made-up change delivered with rating 2 and again, in the next file, with rating 5."""
    ratings = spark.createDataFrame([(7, 8, 1.0, 5)], "userId long, movieId long, rating double, timestamp long")
    feed, root, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "ckpt"))
    for rating, received in ((2.0, 10200), (5.0, 11400)):
        delivery = spark.createDataFrame([(1, 7, 8, rating)], "update_id long, userId long, movieId long, rating double")
        delivery.select("*", F.timestamp_seconds(F.lit(9000)).alias("rated_at"),
                        F.timestamp_seconds(F.lit(received)).alias("received_at"),
                        F.lit("web").alias("origin")).write.mode("append").parquet(feed)
        merged = feeds.stream_rating_merge(spark, feed, ratings, f"{root}/merge", f"{checkpoint}/merge")
        counts = feeds.stream_update_counts(spark, feed, f"{root}/counts", f"{checkpoint}/counts")
        assert [r.rating for r in merged.collect()] == [2.0]
        assert [r.n_changes for r in counts.collect()] == [1]
