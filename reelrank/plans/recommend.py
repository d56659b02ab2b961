"""Recommendation jobs over stored factor models.

Each job reads its input tables from a folder holding ``<name>.parquet``
files and returns a DataFrame. Scoring goes through the blocked operators of
:mod:`reelrank.operators.scoring`; ranking and nesting through
:mod:`reelrank.operators.ranking`.

The ``*_SQL`` constants state the same results in plain SQL over the input
tables (DuckDB dialect); the tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ranking, scoring
from ..operators.quality import dedupe_latest
from ..schemas import SCORES
from ..session import checkpoint_root, work_dir
from ..sources.tables import Tables, read_input, replace_table

DEFAULT_N_USERS = 1000
DEFAULT_K = 5


def _inputs(spark: SparkSession, tables_dir: Tables, *names: str) -> list[DataFrame]:
    return [read_input(spark, tables_dir, n) for n in names]


def _as_scores(top: DataFrame) -> DataFrame:
    return top.select(
        F.col("qid").alias("userId"), F.col("cid").alias("movieId"), F.col("score").alias("predicted_rating")
    )


# ---------------------------------------------------------------------------
# Cohort and full cohort scores

SELECT_USER_COHORT_SQL = """
SELECT DISTINCT userId FROM ratings ORDER BY userId LIMIT 1000
"""


def select_user_cohort(spark: SparkSession, tables_dir: Tables, n_users: int = DEFAULT_N_USERS) -> DataFrame:
    """The users to score: the lowest ``n_users`` distinct user ids with at least one rating."""
    (ratings,) = _inputs(spark, tables_dir, "ratings")
    return ranking.select_cohort(ratings, n_users)


def cohort_factors(ratings: DataFrame, user_factors: DataFrame, n_users: int = DEFAULT_N_USERS) -> DataFrame:
    """Factors of the cohort users that the model knows (at most ``n_users`` rows)."""
    return user_factors.join(ranking.select_cohort(ratings, n_users), "userId", "left_semi")


def score_cohort(ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, n_users: int) -> DataFrame:
    """Every (cohort user, model movie) score; the cohort bounds the row count to n_users x movies."""
    scores = scoring.all_scores(cohort_factors(ratings, user_factors, n_users), movie_factors, "userId", "movieId")
    return _as_scores(scores).to(SCORES)


COHORT_SCORES_SQL = """
WITH cohort AS (SELECT DISTINCT userId FROM ratings ORDER BY userId LIMIT 1000)
SELECT u.userId, m.movieId,
       list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
FROM cohort c JOIN user_factors u ON c.userId = u.userId CROSS JOIN movie_factors m
"""


def generate_recommendations(
    spark: SparkSession,
    tables_dir: Tables,
    n_users: int = DEFAULT_N_USERS,
    root: str | None = None,
    table: str = "recommendations",
) -> DataFrame:
    """Score every model movie for each cohort user and store all scores as a table.

    The table is replaced in one step (a failed write keeps the old version);
    the returned DataFrame reads the stored rows back.
    """
    ratings, user_factors, movie_factors = _inputs(spark, tables_dir, "ratings", "user_factors", "movie_factors")
    scores = score_cohort(ratings, user_factors, movie_factors, n_users)
    return replace_table(scores, root or work_dir(spark, "warehouse"), table)


# ---------------------------------------------------------------------------
# Nested top k for a cohort

COHORT_TOP_K_SQL = """
WITH cohort AS (SELECT DISTINCT userId FROM ratings ORDER BY userId LIMIT 1000),
scores AS (
  SELECT u.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
  FROM cohort c JOIN user_factors u ON c.userId = u.userId CROSS JOIN movie_factors m),
ranked AS (
  SELECT s.userId, s.movieId, s.predicted_rating, mv.title, mv.genres,
         row_number() OVER (PARTITION BY s.userId
                            ORDER BY s.predicted_rating DESC, s.movieId, mv.title, mv.genres) AS pos
  FROM scores s JOIN movies mv ON s.movieId = mv.movieId)
SELECT userId,
       list({'title': title, 'genres': genres, 'predicted_rating': predicted_rating} ORDER BY pos) AS recommendation
FROM ranked WHERE pos <= 5 GROUP BY userId
"""


def top_k_for_users(
    users: DataFrame, movie_factors: DataFrame, movies: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Flat ranked rows (userId, pos, movieId, title, genres, predicted_rating) of each user's k best titles.

    Only catalogued movies are scored, and the operator keeps each user's k
    best distinct movies. Any row of the final top k belongs to one of those
    movies (a catalogue duplicate only adds rows after its movie), so joining
    them to the catalogue and cutting again gives exactly the top k of the full
    join without materialising every score.
    """
    candidates = ranking.catalogued_factors(movie_factors, movies)
    top = scoring.top_k_scores(users, candidates, "userId", "movieId", k)
    return ranking.cut_catalogue_top_k(_as_scores(top), movies, k)


def format_recommendations(
    spark: SparkSession, tables_dir: Tables, n_users: int = DEFAULT_N_USERS, k: int = DEFAULT_K
) -> DataFrame:
    """Each cohort user's k best catalogue titles as one nested, best-first list."""
    ratings, user_factors, movie_factors, movies = _inputs(
        spark, tables_dir, "ratings", "user_factors", "movie_factors", "movies"
    )
    users = cohort_factors(ratings, user_factors, n_users)
    return ranking.nest_ranked(top_k_for_users(users, movie_factors, movies, k))


# ---------------------------------------------------------------------------
# Every user

ALL_USERS_TOP_K_SQL = """
WITH scores AS (
  SELECT u.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
  FROM user_factors u CROSS JOIN movie_factors m),
ranked AS (
  SELECT s.userId, s.movieId, s.predicted_rating, mv.title,
         CAST(row_number() OVER (PARTITION BY s.userId
              ORDER BY s.predicted_rating DESC, s.movieId, mv.title, mv.genres) AS INTEGER) AS pos
  FROM scores s JOIN movies mv ON s.movieId = mv.movieId)
SELECT userId, pos, movieId, title, predicted_rating FROM ranked WHERE pos <= 5
"""


def score_all_users_top_k(spark: SparkSession, tables_dir: Tables, k: int = DEFAULT_K) -> DataFrame:
    """Every user the model knows with their k best catalogue movies, as flat ranked rows."""
    user_factors, movie_factors, movies = _inputs(spark, tables_dir, "user_factors", "movie_factors", "movies")
    flat = top_k_for_users(user_factors, movie_factors, movies, k)
    return flat.select("userId", "pos", "movieId", "title", "predicted_rating")


def approx_recommend_top_k(spark: SparkSession, tables_dir: Tables, k: int = DEFAULT_K) -> DataFrame:
    """Fast top k for every user: candidates are chosen with single-precision scores.

    Selection runs in float32 (half the memory traffic of the exact path) and
    keeps a margin of extra candidates; returned scores are recomputed exactly,
    so every row carries its true score and only borderline ties may differ
    from the exact ranking.
    """
    user_factors, movie_factors, movies = _inputs(spark, tables_dir, "user_factors", "movie_factors", "movies")
    candidates = ranking.catalogued_factors(movie_factors, movies)
    top = scoring.top_k_scores(user_factors, candidates, "userId", "movieId", k, single_precision=True)
    flat = ranking.cut_catalogue_top_k(_as_scores(top), movies, k)
    return flat.select("userId", "pos", "movieId", "title", "predicted_rating")


# ---------------------------------------------------------------------------
# Variants of the cohort ranking

UNSEEN_TOP_K_SQL = """
WITH cohort AS (SELECT DISTINCT userId FROM ratings ORDER BY userId LIMIT 1000),
scores AS (
  SELECT u.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
  FROM cohort c JOIN user_factors u ON c.userId = u.userId CROSS JOIN movie_factors m),
unseen AS (
  SELECT * FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = s.userId AND r.movieId = s.movieId)),
ranked AS (
  SELECT s.userId, s.movieId, s.predicted_rating, mv.title, mv.genres,
         row_number() OVER (PARTITION BY s.userId
                            ORDER BY s.predicted_rating DESC, s.movieId, mv.title, mv.genres) AS pos
  FROM unseen s JOIN movies mv ON s.movieId = mv.movieId)
SELECT userId,
       list({'title': title, 'genres': genres, 'predicted_rating': predicted_rating} ORDER BY pos) AS recommendation
FROM ranked WHERE pos <= 5 GROUP BY userId
"""


def recommend_unseen_top_k(
    spark: SparkSession, tables_dir: Tables, n_users: int = DEFAULT_N_USERS, k: int = DEFAULT_K
) -> DataFrame:
    """Each cohort user's k best catalogue movies among those they have not rated.

    The movies each cohort user rated (any value, NaN included) are passed to
    the scorer as exclusions, packed per block of users, so rated pairs are
    masked inside the kernel and never become rows. Rated pairs are
    de-duplicated map-side first, so an account that rates one movie many
    times contributes one exclusion.
    """
    ratings, user_factors, movie_factors, movies = _inputs(
        spark, tables_dir, "ratings", "user_factors", "movie_factors", "movies"
    )
    cohort = ranking.select_cohort(ratings, n_users)
    users = user_factors.join(cohort, "userId", "left_semi")
    candidates = ranking.catalogued_factors(movie_factors, movies)
    rated = (
        ratings.join(cohort, "userId", "left_semi")
        .select(F.col("userId").alias("qid"), F.col("movieId").alias("cid"))
        .distinct()
    )
    top = scoring.top_k_scores(users, candidates, "userId", "movieId", k, exclude=rated)
    return ranking.nested_top_k(_as_scores(top), movies, k)


EXPLAINED_SQL = """
WITH titles AS (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId),
items AS (
  SELECT movieId, title, CAST(features AS DOUBLE[]) AS f FROM movie_factors JOIN titles USING (movieId)),
ranked AS (
  SELECT userId, movieId, title, f, predicted_rating,
         CAST(row_number() OVER (PARTITION BY userId ORDER BY predicted_rating DESC, movieId) AS INTEGER) AS pos
  FROM (SELECT u.userId, i.*, list_dot_product(CAST(u.features AS DOUBLE[]), i.f) AS predicted_rating
        FROM user_factors u CROSS JOIN items i) s
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = s.userId AND r.movieId = s.movieId)),
liked AS (
  SELECT userId, movieId, title, f
  FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn FROM ratings) r
  JOIN items USING (movieId) WHERE rn = 1 AND rating BETWEEN 4 AND 5),
reasons AS (
  SELECT r.userId, r.pos, l.movieId AS because_id, l.title AS because_title,
         list_dot_product(r.f, l.f) / sqrt(list_dot_product(r.f, r.f)) / sqrt(list_dot_product(l.f, l.f)) AS similarity
  FROM ranked r JOIN liked l USING (userId) WHERE r.pos <= 5),
best AS (
  SELECT *, row_number() OVER (PARTITION BY userId, pos ORDER BY similarity DESC, because_id) AS rn
  FROM reasons WHERE similarity > 0 AND isfinite(similarity))
SELECT r.userId, r.pos, r.movieId, r.title, r.predicted_rating, b.because_id, b.because_title, b.similarity
FROM ranked r LEFT JOIN best b ON r.userId = b.userId AND r.pos = b.pos AND b.rn = 1 WHERE r.pos <= 5
"""


def explain_recommendations(spark: SparkSession, tables_dir: Tables, k: int = DEFAULT_K) -> DataFrame:
    """Every user's k best catalogue movies they have not rated, each with the movie they liked that resembles it most.

    Only ids are shuffled: tasks read the movies' vectors to compare a user's recommended movies with the liked ones.
    """
    ratings, users, factors, movies = _inputs(spark, tables_dir, "ratings", "user_factors", "movie_factors", "movies")
    titles = movies.groupBy("movieId").agg(F.min("title").alias("title"))
    items = ranking.catalogued_factors(factors, movies)
    # Each user's rated movies and, among them, the liked ones.
    latest = dedupe_latest(ratings).select("userId", "movieId", F.col("rating").between(4, 5).alias("liked"))
    latest = replace_table(latest, work_dir(spark, "explained"), "latest")
    rated = latest.select(F.col("userId").alias("qid"), F.col("movieId").alias("cid"))
    top = scoring.top_k_scores(users, items, "userId", "movieId", k, exclude=rated)
    checkpoint_root(spark)
    top = top.withColumnsRenamed({"qid": "userId", "cid": "movieId", "score": "predicted_rating"}).checkpoint()
    liked = latest.where("liked").select("userId", F.col("movieId").alias("because_id"))
    reasons = scoring.most_alike(top.select("userId", "pos", "movieId"), liked, items)
    because = titles.select(F.col("movieId").alias("because_id"), F.col("title").alias("because_title"))
    return (
        top.join(titles, "movieId")
        .join(reasons.join(because, "because_id"), ["userId", "pos"], "left")
        .select("userId", "pos", "movieId", "title", "predicted_rating", "because_id", "because_title", "similarity")
    )


DEFAULT_SINCE = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc)

RECENT_RATERS_TOP_K_SQL = """
WITH cohort AS (
  SELECT DISTINCT userId FROM rating_updates WHERE rated_at >= TIMESTAMPTZ '2017-03-01 00:00:00+00'),
scores AS (
  SELECT u.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
  FROM cohort c JOIN user_factors u ON c.userId = u.userId CROSS JOIN movie_factors m),
ranked AS (
  SELECT s.userId, s.movieId, s.predicted_rating, mv.title, mv.genres,
         row_number() OVER (PARTITION BY s.userId
                            ORDER BY s.predicted_rating DESC, s.movieId, mv.title, mv.genres) AS pos
  FROM scores s JOIN movies mv ON s.movieId = mv.movieId)
SELECT userId,
       list({'title': title, 'genres': genres, 'predicted_rating': predicted_rating} ORDER BY pos) AS recommendation
FROM ranked WHERE pos <= 5 GROUP BY userId
"""


def recent_raters(rating_updates: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Distinct users with a rating change (removals included) at or after ``since`` (UTC)."""
    since_us = int(since.astimezone(dt.timezone.utc).timestamp() * 1_000_000)
    recent = rating_updates.where(F.unix_micros("rated_at") >= F.lit(since_us)).select("userId").distinct()
    # Read several times by the scorer: stored once instead of rescanning the feed.
    checkpoint_root(rating_updates.sparkSession)
    return recent.checkpoint()


def recommend_for_recent_raters(
    spark: SparkSession, tables_dir: Tables, since: dt.datetime = DEFAULT_SINCE, k: int = DEFAULT_K
) -> DataFrame:
    """Nested top k titles for every user who changed a rating since ``since``; no cap on users."""
    updates, user_factors, movie_factors, movies = _inputs(
        spark, tables_dir, "rating_updates", "user_factors", "movie_factors", "movies"
    )
    users = user_factors.join(recent_raters(updates, since), "userId", "left_semi")
    return ranking.nest_ranked(top_k_for_users(users, movie_factors, movies, k))


BY_GENRE_TOP_K_SQL = """
WITH cohort AS (SELECT DISTINCT userId FROM ratings ORDER BY userId LIMIT 1000),
scores AS (
  SELECT u.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
  FROM cohort c JOIN user_factors u ON c.userId = u.userId CROSS JOIN movie_factors m),
joined AS (
  SELECT s.userId, s.movieId, s.predicted_rating, mv.title, UNNEST(list_distinct(mv.genres)) AS genre
  FROM scores s JOIN movies mv ON s.movieId = mv.movieId),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY userId, genre
                  ORDER BY predicted_rating DESC, movieId, title) AS INTEGER) AS pos
  FROM joined)
SELECT userId, genre, pos, movieId, title, predicted_rating FROM ranked WHERE pos <= 3
"""


def recommend_by_genre(
    spark: SparkSession, tables_dir: Tables, n_users: int = DEFAULT_N_USERS, k: int = 3
) -> DataFrame:
    """For each cohort user, the k best catalogue titles within each genre.

    A joined row belongs to each distinct element of its genres, compared
    exactly. Candidates are (movie, genre) pairs with the genre as a scoring
    group, so the kernel keeps k movies per (user, genre); those are joined
    to the catalogue listings of that genre and ranked per (userId, genre) by
    score, movieId and title.
    """
    ratings, user_factors, movie_factors, movies = _inputs(
        spark, tables_dir, "ratings", "user_factors", "movie_factors", "movies"
    )
    users = cohort_factors(ratings, user_factors, n_users)
    listings = movies.select("movieId", "title", F.explode(F.array_distinct("genres")).alias("genre"))
    # Genres are catalogue vocabulary (bounded); number them for the scorer.
    codes = (
        listings.select("genre")
        .distinct()
        .withColumn("grp", F.row_number().over(Window.orderBy("genre")).cast("int"))
    )
    candidates = movie_factors.join(
        listings.select("movieId", "genre").distinct().join(codes, "genre"), "movieId"
    ).select("movieId", "grp", "features")
    top = scoring.top_k_scores(users, candidates, "userId", "movieId", k, cand_group="grp")
    scored = top.join(codes, "grp").select(
        F.col("qid").alias("userId"), "genre", F.col("cid").alias("movieId"), F.col("score").alias("predicted_rating")
    )
    joined = scored.join(listings, ["movieId", "genre"])
    w = Window.partitionBy("userId", "genre").orderBy(
        F.col("predicted_rating").desc(), F.col("movieId").asc(), F.col("title").asc()
    )
    return (
        joined.withColumn("pos", F.row_number().over(w).cast("int"))
        .where(F.col("pos") <= k)
        .select("userId", "genre", "pos", "movieId", "title", "predicted_rating")
    )


# ---------------------------------------------------------------------------
# Movie-side rankings

TOP_USERS_FOR_MOVIE_SQL = """
WITH items AS (SELECT * FROM movie_factors WHERE movieId IN (SELECT movieId FROM movies)),
scores AS (
  SELECT i.movieId, u.userId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS predicted_rating
  FROM items i CROSS JOIN user_factors u),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movieId ORDER BY predicted_rating DESC, userId) AS INTEGER) AS pos
  FROM scores)
SELECT movieId, pos, userId, predicted_rating FROM ranked WHERE pos <= 10
"""


def top_users_for_movie(spark: SparkSession, tables_dir: Tables, k: int = 10) -> DataFrame:
    """For each catalogue movie the model knows, the k users with the highest predicted rating."""
    user_factors, movie_factors, movies = _inputs(spark, tables_dir, "user_factors", "movie_factors", "movies")
    items = ranking.catalogued_factors(movie_factors, movies)
    top = scoring.top_k_scores(items, user_factors, "movieId", "userId", k)
    return top.select(
        F.col("qid").alias("movieId"), "pos", F.col("cid").alias("userId"), F.col("score").alias("predicted_rating")
    )


SIMILAR_MOVIES_SQL = """
WITH items AS (
  SELECT movieId, CAST(features AS DOUBLE[]) AS f FROM movie_factors
  WHERE list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[])) > 0),
pairs AS (
  SELECT a.movieId, b.movieId AS neighbour,
         list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f)))
           AS similarity
  FROM items a JOIN items b ON a.movieId <> b.movieId),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, neighbour) AS INTEGER) AS pos
  FROM pairs)
SELECT movieId, pos, neighbour, similarity FROM ranked WHERE pos <= 10
"""


def _nonzero_factors(movie_factors: DataFrame) -> DataFrame:
    return movie_factors.where(F.exists("features", lambda x: x != F.lit(0.0)))


def similar_movies(spark: SparkSession, tables_dir: Tables, k: int = 10) -> DataFrame:
    """For each model movie, the k other movies with the highest factor cosine (ties: smaller id)."""
    (movie_factors,) = _inputs(spark, tables_dir, "movie_factors")
    items = _nonzero_factors(movie_factors)
    top = scoring.top_k_scores(items, items, "movieId", "movieId", k, cosine=True, exclude_same_id=True)
    return top.select(F.col("qid").alias("movieId"), "pos", F.col("cid").alias("neighbour"), F.col("score").alias("similarity"))


def approx_similar_movies(spark: SparkSession, tables_dir: Tables, k: int = 10) -> DataFrame:
    """Near neighbours by factor cosine, selected with single-precision arithmetic.

    Candidates are picked in float32 with a margin and their similarities
    recomputed exactly, so every returned similarity is true to double
    precision and only near-ties at the cut may differ from the exact list.
    """
    (movie_factors,) = _inputs(spark, tables_dir, "movie_factors")
    items = _nonzero_factors(movie_factors)
    top = scoring.top_k_scores(
        items, items, "movieId", "movieId", k, cosine=True, exclude_same_id=True, single_precision=True
    )
    return top.select(F.col("qid").alias("movieId"), "pos", F.col("cid").alias("neighbour"), F.col("score").alias("similarity"))


# ---------------------------------------------------------------------------
# Single steps of the cohort ranking

DISTINCT_USERS_SQL = """
SELECT DISTINCT userId FROM ratings
"""


def distinct_users(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Users with at least one rating (any value)."""
    (ratings,) = _inputs(spark, tables_dir, "ratings")
    return ratings.select("userId").distinct()


TRAINING_TRIPLES_SQL = """
SELECT userId, movieId, rating FROM ratings
"""


def training_triples(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The training input: every rating row (any value, repeats kept) without its timestamp."""
    (ratings,) = _inputs(spark, tables_dir, "ratings")
    return ratings.select("userId", "movieId", "rating")


ENRICHED_SCORES_SQL = """
WITH cohort AS (SELECT DISTINCT userId FROM ratings ORDER BY userId LIMIT 1000),
scores AS (
  SELECT u.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
  FROM cohort c JOIN user_factors u ON c.userId = u.userId CROSS JOIN movie_factors m)
SELECT s.userId, s.movieId, s.predicted_rating, mv.title, mv.genres
FROM scores s JOIN movies mv ON s.movieId = mv.movieId
"""


def enriched_scores(spark: SparkSession, tables_dir: Tables, n_users: int = DEFAULT_N_USERS) -> DataFrame:
    """Every cohort score joined to the catalogue: uncatalogued movies vanish, duplicate listings repeat."""
    ratings, user_factors, movie_factors, movies = _inputs(
        spark, tables_dir, "ratings", "user_factors", "movie_factors", "movies"
    )
    scores = score_cohort(ratings, user_factors, movie_factors, n_users)
    return scores.join(movies.select("movieId", "title", "genres"), "movieId").select(
        "userId", "movieId", "predicted_rating", "title", "genres"
    )


RANKED_TOP_K_SQL = """
WITH cohort AS (SELECT DISTINCT userId FROM ratings ORDER BY userId LIMIT 1000),
scores AS (
  SELECT u.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS predicted_rating
  FROM cohort c JOIN user_factors u ON c.userId = u.userId CROSS JOIN movie_factors m),
ranked AS (
  SELECT s.userId, s.movieId, s.predicted_rating, mv.title, mv.genres,
         CAST(row_number() OVER (PARTITION BY s.userId
              ORDER BY s.predicted_rating DESC, s.movieId, mv.title, mv.genres) AS INTEGER) AS pos
  FROM scores s JOIN movies mv ON s.movieId = mv.movieId)
SELECT userId, pos, movieId, title, genres, predicted_rating FROM ranked WHERE pos <= 5
"""


def ranked_top_k(spark: SparkSession, tables_dir: Tables, n_users: int = DEFAULT_N_USERS, k: int = DEFAULT_K) -> DataFrame:
    """Each cohort user's k best catalogue entries as flat ranked rows (the list before nesting)."""
    ratings, user_factors, movie_factors, movies = _inputs(
        spark, tables_dir, "ratings", "user_factors", "movie_factors", "movies"
    )
    users = cohort_factors(ratings, user_factors, n_users)
    flat = top_k_for_users(users, movie_factors, movies, k)
    return flat.select("userId", "pos", "movieId", "title", "genres", "predicted_rating")
