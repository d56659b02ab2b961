"""Rankings from the ratings themselves, and a backtest that measures the model against them.

These jobs serve visitors and movies that the factor model knows nothing
about. The ``*_SQL`` constants state the same results in plain SQL (DuckDB
dialect); the tests compare each job with its statement.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import on_star_scale
from ..operators import ranking, scoring, updates
from ..operators.model import StoredVectors, store_vectors
from ..operators.quality import dedupe_latest
from ..session import checkpoint_root, work_dir
from ..sources.tables import Tables, read_input, replace_table

# Ratings from 4 to 5 stars count as liking a movie.
LIKED = (4.0, 5.0)

TOP_RATED_BY_GENRE_SQL = """
WITH kept AS (
  SELECT userId, movieId, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn FROM ratings) t
  WHERE rn = 1 AND isfinite(rating) AND rating * 2 = floor(rating * 2) AND rating BETWEEN 0.5 AND 5.0),
per_movie AS (SELECT movieId, count(*) AS n, sum(rating) AS total FROM kept GROUP BY movieId),
scored AS (
  SELECT movieId, n, (total + 50 * (SELECT avg(rating) FROM kept)) / (n + 50) AS score FROM per_movie),
listed AS (SELECT DISTINCT movieId, UNNEST(genres) AS genre FROM movies),
titles AS (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId),
ranked AS (
  SELECT genre, movieId, title, n, score,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, n DESC, movieId) AS INTEGER) AS pos
  FROM scored JOIN listed USING (movieId) JOIN titles USING (movieId))
SELECT genre, pos, movieId, title, n AS n_ratings, score FROM ranked WHERE pos <= 10
"""


def top_rated_by_genre(spark: SparkSession, tables_dir: Tables, k: int = 10, weight: float = 50.0) -> DataFrame:
    """The k best-rated catalogue titles of each genre, as flat ranked rows.

    Each movie's mean rating is drawn towards the mean of all ratings as if
    ``weight`` more users had given it that, which holds rarely rated movies back. Only
    each user's latest rating of a movie counts, and only half stars from 0.5
    to 5. A movie listed repeatedly has the genres of all its listings and the first of its titles.
    """
    ratings, movies = read_input(spark, tables_dir, "ratings"), read_input(spark, tables_dir, "movies")
    checkpoint_root(spark)
    # One row per movie: stored, as both the overall mean and the scores come from it.
    per_movie = (
        dedupe_latest(ratings)
        .where(on_star_scale("rating"))
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"))
        .checkpoint()
    )
    mean = per_movie.agg(F.sum("total") / F.sum("n_ratings")).first()[0] or 0.0
    scored = per_movie.select(
        "movieId", "n_ratings", ((F.col("total") + weight * mean) / (F.col("n_ratings") + weight)).alias("score")
    )
    listed = movies.groupBy("movieId").agg(
        F.min("title").alias("title"), F.array_distinct(F.flatten(F.collect_set("genres"))).alias("genres")
    )
    order = Window.partitionBy("genre").orderBy(F.desc("score"), F.desc("n_ratings"), "movieId")
    return (
        scored.join(listed, "movieId")
        .withColumn("genre", F.explode("genres"))
        .withColumn("pos", F.row_number().over(order).cast("int"))
        .where(F.col("pos") <= k)
        .select("genre", "pos", "movieId", "title", "n_ratings", "score")
    )


MOVIES_LIKED_TOGETHER_SQL = """
WITH likes AS (
  SELECT userId, movieId FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn FROM ratings) t
  WHERE rn = 1 AND rating BETWEEN 4 AND 5),
likers AS (SELECT movieId, count(*) AS n FROM likes GROUP BY movieId),
pairs AS (
  SELECT a.movieId, b.movieId AS other, count(*) AS n_both
  FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId
  GROUP BY a.movieId, b.movieId HAVING count(*) >= 3),
scored AS (
  SELECT p.*, n_both / CAST(x.n + y.n - n_both AS DOUBLE) AS overlap
  FROM pairs p JOIN likers x ON p.movieId = x.movieId JOIN likers y ON p.other = y.movieId),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movieId ORDER BY overlap DESC, n_both DESC, other) AS INTEGER) AS pos
  FROM scored)
SELECT movieId, pos, other, n_both, overlap FROM ranked WHERE pos <= 10
"""

# A user's liked movies are sent in lists of about this many.
LIKES_PER_PART = 1000
# The movies are dealt into this many blocks, whose partners are counted one block at a time.
MOVIE_BLOCKS = 32


def movies_liked_together(spark: SparkSession, tables_dir: Tables, k: int = 10, min_users: int = 3) -> DataFrame:
    """For each movie, the k others most often liked by the same users, by the Jaccard overlap of their likers.

    Pairs of movies never become rows: each user's list of liked movies goes to the
    blocks that hold one of them, and a block's task counts the lists movie by movie. Movies with fewer than
    ``min_users`` likers are in no pair and are left out before.

    The ``min_users - 1`` users with the most likes, such as an import account that likes half the
    catalogue, cannot make a pair on their own. They are only added to pairs that some other user likes too.
    """
    likes = dedupe_latest(read_input(spark, tables_dir, "ratings")).where(F.col("rating").between(*LIKED))
    checkpoint_root(spark)
    root = work_dir(spark, "liked-together")
    likes = replace_table(likes.select("userId", "movieId"), root, "likes")
    per_user = likes.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    busiest = [r.userId for r in per_user.orderBy(F.desc("n"), "userId").limit(max(0, min_users - 1)).collect()]
    likers = likes.groupBy("movieId").agg(
        F.count(F.lit(1)).cast("double").alias("n"), *(F.max((F.col("userId") == u).cast("double")).alias(f"by_{u}") for u in busiest)
    ).where(F.col("n") >= min_users)
    likers = likers.select(F.col("movieId").alias("id"), F.array("n", *(f"`by_{u}`" for u in busiest)).alias("features"))
    catalogue = store_vectors(likers)

    others = likes.where(~F.col("userId").isin(busiest)).join(likers.select(F.col("id").alias("movieId")), "movieId", "left_semi")
    block = F.pmod(F.xxhash64("movieId"), F.lit(MOVIE_BLOCKS)).cast("int")
    mine = others.groupBy("userId", block.alias("block")).agg(F.collect_list("movieId").alias("mine"))
    part = F.pmod(F.xxhash64("movieId", F.lit(1)), F.ceil(F.col("n") / LIKES_PER_PART))
    lists = others.join(per_user, "userId").groupBy("userId", part.alias("part")).agg(F.collect_list("movieId").alias("liked"))
    return (
        mine.join(lists, "userId")
        .select("block", "mine", "liked")
        .repartitionById(MOVIE_BLOCKS, "block")
        .select("mine", "liked")
        .mapInArrow(_best_partners(catalogue, k, min_users), "movieId long, pos int, other long, n_both long, overlap double")
    )


def _best_partners(catalogue: StoredVectors, k: int, min_users: int) -> Callable:
    """Per movie of ``mine``, its k best partners in the ``liked`` lists beside it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, movies, places = [], [], []
        ids = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if ids is None:
                ids, order, about = catalogue.load()
                n_likers, busy = about[order, 0].astype(np.int64), about[order, 1:]
            mine, liked = batch.column("mine"), batch.column("liked")
            found = np.searchsorted(ids, liked.flatten().to_numpy()).astype(np.int32)
            ends = np.cumsum(liked.value_lengths().to_numpy())
            places.append(np.repeat(np.arange(len(lists), len(lists) + len(ends)), mine.value_lengths().to_numpy()))
            movies.append(np.searchsorted(ids, mine.flatten().to_numpy()).astype(np.int32))
            lists.extend(np.split(found, ends[:-1]))
        if ids is None:
            return
        movies, places = np.concatenate(movies), np.concatenate(places)
        order = np.argsort(movies, kind="stable")
        movies, places = movies[order], places[order]
        starts = np.flatnonzero(np.diff(movies, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(movies))):
            one = movies[start]
            seen = np.sort(np.concatenate([lists[i] for i in places[start:end]]))
            first = np.flatnonzero(np.diff(seen, prepend=-1))
            other, n_both = seen[first], np.diff(first, append=len(seen))
            n_both = n_both + (busy[other] @ busy[one]).astype(np.int64)
            keep = (n_both >= min_users) & (other != one)
            other, n_both = other[keep], n_both[keep]
            overlap = n_both / (n_likers[one] + n_likers[other] - n_both)
            best = np.lexsort((other, -n_both, -overlap))[:k]
            if len(best):
                yield pa.RecordBatch.from_pydict(
                    {
                        "movieId": np.full(len(best), ids[one]),
                        "pos": np.arange(1, len(best) + 1, dtype=np.int32),
                        "other": ids[other[best]],
                        "n_both": n_both[best],
                        "overlap": overlap[best],
                    }
                )

    return run


BACKTEST_SQL = """
WITH changes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS delivery FROM rating_updates) d
  WHERE delivery = 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY rated_at DESC, update_id DESC) AS rn
                 FROM changes) c
  WHERE rn = 1),
rated AS (SELECT DISTINCT userId, movieId FROM ratings),
catalogue AS (SELECT DISTINCT movieId FROM movies),
wanted AS (
  SELECT l.userId, l.movieId FROM latest l SEMI JOIN catalogue USING (movieId) SEMI JOIN user_factors USING (userId)
  ANTI JOIN rated r ON l.userId = r.userId AND l.movieId = r.movieId
  WHERE l.rating BETWEEN 4 AND 5),
tested AS (SELECT userId, count(*) AS n FROM wanted GROUP BY userId),
raters AS (SELECT movieId, count(*) AS n FROM rated GROUP BY movieId),
scores AS (
  SELECT 'model' AS recommender, t.userId, m.movieId,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score
  FROM tested t JOIN user_factors u ON t.userId = u.userId CROSS JOIN movie_factors m SEMI JOIN catalogue c ON m.movieId = c.movieId
  UNION ALL
  SELECT 'popular', t.userId, c.movieId, CAST(coalesce(r.n, 0) AS DOUBLE)
  FROM tested t CROSS JOIN catalogue c LEFT JOIN raters r ON c.movieId = r.movieId),
lists AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY recommender, s.userId ORDER BY score DESC, s.movieId) AS pos
    FROM scores s ANTI JOIN rated r ON s.userId = r.userId AND s.movieId = r.movieId) q
  WHERE pos <= 5),
gains AS (
  SELECT recommender, l.userId, count(*) AS hits, sum(1 / log2(pos + 1)) AS gain
  FROM lists l SEMI JOIN wanted w ON l.userId = w.userId AND l.movieId = w.movieId GROUP BY recommender, l.userId),
names AS (SELECT * FROM (VALUES ('model'), ('popular')) v(recommender))
SELECT n.recommender, count(t.userId) AS n_users, CAST(coalesce(sum(g.hits), 0) AS BIGINT) AS n_hits,
       count(g.userId) / nullif(CAST(count(t.userId) AS DOUBLE), 0) AS hit_rate,
       sum(CASE WHEN t.userId IS NOT NULL THEN
             coalesce(g.gain, 0) / list_sum(list_transform(range(1, least(5, t.n) + 1), lambda p: 1 / log2(p + 1))) END)
         / nullif(CAST(count(t.userId) AS DOUBLE), 0) AS ndcg
FROM names n LEFT JOIN tested t ON true LEFT JOIN gains g ON g.recommender = n.recommender AND g.userId = t.userId
GROUP BY n.recommender
"""


def newly_liked(ratings: DataFrame, rating_updates: DataFrame, movies: DataFrame) -> DataFrame:
    """(userId, movieId) of catalogue movies that users came to like in the feed without having rated them before."""
    latest = updates.latest_events(updates.change_events(updates.first_deliveries(rating_updates)))
    return (
        latest.where(F.col("ev.rating").between(*LIKED))
        .select("userId", "movieId")
        .join(movies.select("movieId"), "movieId", "left_semi")
        .join(ratings.select("userId", "movieId"), ["userId", "movieId"], "left_anti")
    )


def backtest_recommendations(spark: SparkSession, tables_dir: Tables, k: int = 5) -> DataFrame:
    """Whether the model recommends what users went on to like, beside recommending popular movies.

    Both recommenders give every tested user (known to the model, and with a
    newly liked movie) the k best catalogue movies that the user had not rated: by predicted
    rating, and by number of raters. One row per recommender: users, hits,
    the share of users with a hit, and the mean normalised discounted gain.
    """
    names = ("ratings", "rating_updates", "user_factors", "movie_factors", "movies")
    ratings, feed, user_factors, movie_factors, movies = (read_input(spark, tables_dir, n) for n in names)
    checkpoint_root(spark)
    wanted = newly_liked(ratings, feed, movies).join(user_factors.select("userId"), "userId", "left_semi").checkpoint()
    tested = wanted.groupBy("userId").agg(F.count(F.lit(1)).alias("n_wanted")).checkpoint()
    rated = ratings.select("userId", "movieId").distinct()
    exclude = (
        rated.join(tested, "userId", "left_semi")
        .select(F.col("userId").alias("qid"), F.col("movieId").alias("cid"))
        .checkpoint()
    )
    # The number of raters as a vector of length one makes popularity a score like any other.
    raters = (
        movies.select("movieId")
        .distinct()
        .join(rated.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")), "movieId", "left")
        .select("movieId", F.array(F.coalesce("n", F.lit(0)).cast("double")).alias("features"))
    )
    users = user_factors.join(tested, "userId", "left_semi")
    alike = tested.select("userId", F.array(F.lit(1.0)).alias("features"))
    lists = {
        "model": scoring.top_k_scores(
            users, ranking.catalogued_factors(movie_factors, movies), "userId", "movieId", k, exclude=exclude
        ),
        "popular": scoring.top_k_scores(alike, raters, "userId", "movieId", k, exclude=exclude),
    }
    best = [sum(1 / math.log2(p + 1) for p in range(1, n + 1)) for n in range(1, k + 1)]
    most = F.element_at(F.array(*map(F.lit, best)), F.least(F.col("n_wanted"), F.lit(k)).cast("int"))
    rows = None
    for name, top in lists.items():
        gains = (
            top.select(F.col("qid").alias("userId"), F.col("cid").alias("movieId"), "pos")
            .join(wanted, ["userId", "movieId"])
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(1 / F.log2(F.col("pos") + 1)).alias("gain"))
        )
        row = tested.join(gains, "userId", "left").agg(
            F.count(F.lit(1)).alias("n_users"),
            F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("n_hits"),
            F.avg(F.col("hits").isNotNull().cast("double")).alias("hit_rate"),
            F.avg(F.coalesce("gain", F.lit(0.0)) / most).alias("ndcg"),
        ).select(F.lit(name).alias("recommender"), "*")
        rows = row if rows is None else rows.unionByName(row)
    return rows
