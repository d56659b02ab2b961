"""Data-quality and clean-up jobs over the loaded tables.

Each job reads its inputs from a folder of ``<name>.parquet`` tables. The
``*_SQL`` constants state the same results in plain SQL (DuckDB dialect) for
the tests; jobs whose result is an estimate or an open mapping have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import films, quality, updates
from ..session import work_dir
from ..sources.tables import Tables, read_input, read_table, replace_table, replace_tables

DEDUPE_LATEST_SQL = """
SELECT userId, movieId, rating, timestamp, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY userId, movieId) AS n_rows
  FROM ratings) t
WHERE rn = 1
"""


def dedupe_ratings_latest(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """One current rating per (userId, movieId): the most recent, with the count of rows it replaced."""
    return quality.dedupe_latest(read_input(spark, tables_dir, "ratings"))


VALIDATE_RATINGS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, rating, timestamp) AS copy_no FROM ratings),
flags AS (
  SELECT 'not_finite' AS reason, userId FROM r WHERE NOT isfinite(rating)
  UNION ALL
  SELECT 'off_scale', userId FROM r
  WHERE isfinite(rating) AND NOT (rating * 2 = floor(rating * 2) AND rating >= 0.5 AND rating <= 5.0)
  UNION ALL
  SELECT 'unknown_movie', userId FROM r WHERE movieId NOT IN (SELECT movieId FROM movies)
  UNION ALL
  SELECT 'repeated_row', userId FROM r WHERE copy_no > 1),
reasons AS (SELECT * FROM (VALUES ('not_finite'), ('off_scale'), ('unknown_movie'), ('repeated_row')) v(reason))
SELECT reasons.reason, count(f.userId) AS n_rows, count(DISTINCT f.userId) AS n_users
FROM reasons LEFT JOIN flags f ON reasons.reason = f.reason
GROUP BY reasons.reason
"""


def validate_ratings(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Counts of loaded ratings that training and ranking cannot use as they are, by reason."""
    return quality.validate_ratings(read_input(spark, tables_dir, "ratings"), read_input(spark, tables_dir, "movies"))


CATALOGUE_DUPLICATES_SQL = """
SELECT movieId, count(*) AS n_listings,
       count(DISTINCT {'title': title, 'genres': genres}) AS n_distinct,
       list_sort(list(DISTINCT title)) AS titles
FROM movies GROUP BY movieId HAVING count(*) >= 2
"""


def catalogue_duplicates(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Catalogue ids listed more than once: each extra listing multiplies that movie's recommendations."""
    return quality.catalogue_duplicates(read_input(spark, tables_dir, "movies"))


UNCATALOGUED_MODEL_MOVIES_SQL = """
WITH f AS (SELECT DISTINCT movieId FROM movie_factors),
c AS (SELECT movieId, count(*) AS n FROM movies GROUP BY movieId)
SELECT coalesce(f.movieId, c.movieId) AS movieId,
       CASE WHEN c.movieId IS NULL THEN 'model_only' ELSE 'catalogue_only' END AS side,
       coalesce(c.n, 0) AS n_listings
FROM f FULL OUTER JOIN c ON f.movieId = c.movieId
WHERE f.movieId IS NULL OR c.movieId IS NULL
"""


def uncatalogued_model_movies(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Movies only the model knows and catalogue movies the model cannot score."""
    return quality.uncatalogued_model_movies(
        read_input(spark, tables_dir, "movie_factors"), read_input(spark, tables_dir, "movies")
    )


USER_SKETCHES = "user_sketches"


def approx_user_counts(spark: SparkSession, tables_dir: Tables, root: str | None = None) -> DataFrame:
    """Estimated distinct users per movie and overall; the sketches behind them are stored, to be added to later."""
    sketches = quality.user_sketches(read_input(spark, tables_dir, "ratings"))
    return quality.sketched_counts(replace_table(sketches, root or work_dir(spark, "warehouse"), USER_SKETCHES))


def add_to_user_counts(new_ratings: DataFrame, root: str) -> DataFrame:
    """The estimates after more ratings came in: only these are read, and their sketches merged with the stored ones."""
    stored = read_table(new_ratings.sparkSession, root, USER_SKETCHES)
    merged = quality.merged_sketches(stored, quality.user_sketches(new_ratings))
    return quality.sketched_counts(replace_table(merged, root, USER_SKETCHES))


PENALTY_COUNTS_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_items,
       9.83 * sqrt(CAST(count(DISTINCT userId) AS DOUBLE) * count(DISTINCT movieId)) / count(*) AS reg_param
FROM ratings WHERE isfinite(rating)
"""


def penalty_counts(spark: SparkSession, tables_dir: Tables, l2_reg: float = 9.83) -> DataFrame:
    """The counts that rescale a plain L2 penalty weight into MLlib's per-rating penalty."""
    return quality.penalty_counts(read_input(spark, tables_dir, "ratings"), l2_reg)


UPSERT_RATING_UPDATES_SQL = """
WITH base AS (
  SELECT userId, movieId, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
    FROM ratings) t
  WHERE rn = 1),
events AS (
  SELECT userId, movieId, rating, timestamp, CAST(timestamp AS HUGEINT) * 1000000 AS ts_us,
         0 AS is_change, CAST(NULL AS BIGINT) AS update_id
  FROM base
  UNION ALL
  SELECT userId, movieId, rating, CAST(floor(epoch_us(rated_at) / 1000000) AS BIGINT),
         epoch_us(rated_at), 1, update_id
  FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS delivery
        FROM rating_updates) d
  WHERE delivery = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY ts_us DESC, is_change DESC, update_id DESC) AS rn
  FROM events)
SELECT userId, movieId, rating, timestamp, update_id FROM ranked
WHERE rn = 1 AND NOT (is_change = 1 AND rating IS NULL)
"""


def upsert_rating_updates(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, table: str = "ratings"
) -> DataFrame:
    """Merge the rating feed into the current ratings and store the result as the new rating table."""
    merged = updates.upsert_rating_updates(
        read_input(spark, tables_dir, "ratings"), read_input(spark, tables_dir, "rating_updates")
    )
    return replace_table(merged, root or work_dir(spark, "warehouse"), table)


RATING_HISTORY_SQL = """
WITH events AS (
  SELECT userId, movieId, max(rating) AS rating, timestamp AS valid_from, 0 AS micros, CAST(NULL AS BIGINT) AS update_id
  FROM ratings GROUP BY userId, movieId, timestamp
  UNION ALL
  SELECT userId, movieId, rating, epoch_us(rated_at) // 1000000, epoch_us(rated_at) % 1000000, update_id
  FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS delivery FROM rating_updates) d
  WHERE delivery = 1)
SELECT userId, movieId, CAST(row_number() OVER w AS INTEGER) AS version, rating, valid_from,
       lead(valid_from) OVER w AS valid_to, update_id
FROM events
WINDOW w AS (PARTITION BY userId, movieId ORDER BY valid_from, micros, update_id NULLS FIRST)
"""


def build_rating_history(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, table: str = "rating_history"
) -> DataFrame:
    """Every value each rating has had and when it held, stored as a table: any past state can be rebuilt from it."""
    history = updates.rating_history(
        read_input(spark, tables_dir, "ratings"), read_input(spark, tables_dir, "rating_updates")
    )
    return replace_table(history, root or work_dir(spark, "warehouse"), table)


MERGED_FILMS_SQL = r"""
WITH RECURSIVE plain AS (
  SELECT movieId, trim(regexp_replace(title, '[\s\v\p{Z}\x{85}\x{1C}-\x{1F}]+', ' ', 'g')) AS title FROM movies),
named AS (
  SELECT DISTINCT movieId, regexp_extract(title, '\(([0-9]{4})\)$', 1) AS year,
         regexp_replace(lower(regexp_extract(title, '^(.+?) ?\([0-9]{4}\)$', 1)), '^(.*[^ ]) ?, (the|an?)$', '\2 \1') AS name
  FROM plain WHERE regexp_matches(title, '^.+? ?\([0-9]{4}\)$')),
links AS (SELECT DISTINCT a.movieId AS a, b.movieId AS b FROM named a JOIN named b USING (year, name)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
films AS (SELECT a AS movieId, min(b) AS film FROM reached GROUP BY a HAVING count(*) > 1),
pairs AS (SELECT DISTINCT film, movieId, userId FROM ratings JOIN films USING (movieId)),
users AS (SELECT film, count(*) AS n_users, count(*) FILTER (n > 1) AS n_twice
          FROM (SELECT film, userId, count(*) AS n FROM pairs GROUP BY film, userId) u GROUP BY film),
ordered AS (
  SELECT film, movieId, row_number() OVER (PARTITION BY film ORDER BY coalesce(n, 0) DESC, movieId) AS place
  FROM films LEFT JOIN (SELECT movieId, count(*) AS n FROM pairs GROUP BY movieId) r USING (movieId))
SELECT min(movieId) FILTER (place = 1) AS movieId, list(movieId ORDER BY movieId) FILTER (place > 1) AS merged_ids,
       coalesce(any_value(n_users), 0) AS n_users, coalesce(any_value(n_twice), 0) AS n_twice
FROM ordered LEFT JOIN users USING (film) GROUP BY film
"""


def merge_duplicate_films(spark: SparkSession, tables_dir: Tables, root: str | None = None) -> DataFrame:
    """Films catalogued under several ids, each brought under the id that most users rated.

    The catalogue and the ratings are stored under the kept ids, replaced together: a film keeps the listings of its kept
    id, and a user has one rating of a film, the latest.
    """
    movies, ratings = read_input(spark, tables_dir, "movies"), read_input(spark, tables_dir, "ratings")
    merged = films.merged_films(films.films_by_id(movies), ratings).checkpoint()
    gone = merged.select(F.explode("merged_ids").alias("movieId"))
    latest = quality.dedupe_latest(films.under_kept_ids(ratings, merged)).select(*ratings.columns)
    replace_tables(
        {"movies": movies.join(F.broadcast(gone), "movieId", "left_anti").select(*movies.columns), "ratings": latest},
        root or work_dir(spark, "warehouse"),
    )
    return merged
