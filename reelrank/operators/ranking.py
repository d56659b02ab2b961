"""Cohort selection, the catalogue join, the per-user cut and the nested result.

The catalogue join comes before the cut: a movie missing from the catalogue
must not take a slot, and a movie listed n times fills n slots. Ranking is by
predicted rating (descending), then movieId, title and genres (ascending), so
every tie is settled the same way on every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nested_item
from ..schemas import NESTED_RECOMMENDATIONS
from ..session import checkpoint_root


SAMPLE_ROWS_PER_USER = 64


def cohort_bound(ratings: DataFrame, n_users: int, user_col: str = "userId", seed: int = 17) -> int | None:
    """An id at or above the ``n_users``-th smallest distinct user id, from a row sample; None if unknown.

    The sample's ids are a subset of all ids, so its ``n_users``-th smallest
    distinct id is never below the true one: filtering ratings to ids up to
    it keeps every user of the exact cohort. A sample of half the rows or
    more would save nothing and is not drawn.
    """
    fraction = SAMPLE_ROWS_PER_USER * n_users / max(1, ratings.count())
    while fraction < 0.5:
        lowest = (
            ratings.select(user_col).sample(fraction=fraction, seed=seed).distinct()
            .orderBy(user_col).limit(n_users)
        )
        row = lowest.agg(F.count(F.lit(1)).alias("n"), F.max(user_col).alias("bound")).first()
        if row["n"] == n_users:
            return row["bound"]
        fraction *= 8
    return None


def select_cohort(ratings: DataFrame, n_users: int = 1000, user_col: str = "userId") -> DataFrame:
    """The ``n_users`` lowest distinct user ids that have at least one rating.

    A sampled upper bound on the answer (see :func:`cohort_bound`) is applied
    first as a filter, which Parquet can use
    to skip row groups and which keeps all but a sliver of the ids out of the
    shuffle. The rest plans as a partial + final distinct aggregate and a
    ``TakeOrderedAndProject``. The (small) result is
    checkpointed because the scoring jobs read it several times.
    """
    ids = ratings.select(user_col)
    bound = cohort_bound(ratings, n_users, user_col) if n_users > 0 else None
    if bound is not None:
        ids = ids.where(F.col(user_col) <= F.lit(bound))
    checkpoint_root(ratings.sparkSession)
    return ids.distinct().orderBy(user_col).limit(n_users).checkpoint()


def catalogued_factors(movie_factors: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie factors restricted to ids present in the catalogue (each id once)."""
    return movie_factors.join(_listed(movies), "movieId", "left_semi")


# A catalogue of this many ids is sent to every executor, so that what is joined to it needs no sorting.
SENT_MOVIES = 5_000_000


def _listed(movies: DataFrame) -> DataFrame:
    """The distinct ids of the catalogue."""
    ids = movies.select("movieId").distinct()
    return F.broadcast(ids) if movies.count() <= SENT_MOVIES else ids


def catalogue_order(score_col: str = "predicted_rating") -> list[Column]:
    """The ranking order of joined recommendation rows."""
    return [F.col(score_col).desc(), F.col("movieId").asc(), F.col("title").asc(), F.col("genres").asc()]


def cut_catalogue_top_k(
    scores: DataFrame, movies: DataFrame, k: int = 5, partition_cols: tuple[str, ...] = ("userId",)
) -> DataFrame:
    """Join scores to the catalogue, rank each user's rows and keep positions 1..k.

    ``scores`` has ``userId, movieId, predicted_rating``; the result adds
    ``pos INT, title, genres``. ``row_number() <= k`` is planned as a
    ``WindowGroupLimit`` on both sides of the shuffle, so each partition sends
    at most k rows per user.
    """
    joined = scores.join(movies.select("movieId", "title", "genres"), "movieId", "inner")
    w = Window.partitionBy(*partition_cols).orderBy(*catalogue_order())
    return joined.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)


def best_catalogued(scores: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Of each user's scores, those of the k best movies that the catalogue lists, ties to the smaller id.

    Any row of the top k after the join to the catalogue belongs to one of them, so that join need not see
    every score. Tasks drop most scores batch by batch, before anything is sorted or shuffled.
    """
    rows = scores.select("userId", "movieId", "predicted_rating").join(_listed(movies), "movieId", "left_semi")
    rows = rows.select("userId", "movieId", "predicted_rating")

    def cut(batches):
        for batch in batches:
            user, movie, score = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            order = np.lexsort((movie, -score, user))
            user = user[order]
            place = np.arange(len(user)) - np.searchsorted(user, user)
            yield batch.take(pa.array(np.sort(order[place < k])))

    w = Window.partitionBy("userId").orderBy(F.col("predicted_rating").desc(), F.col("movieId").asc())
    best = rows.mapInArrow(cut, rows.schema).withColumn("place", F.row_number().over(w))
    return best.where(F.col("place") <= k).drop("place")


def nest_ranked(ranked: DataFrame) -> DataFrame:
    """One row per user: ``recommendation`` as an array of (title, genres, predicted_rating), best first.

    ``collect_list`` promises no order, so elements are collected with their
    position and sorted by it; the grouping reuses the window's partitioning.
    """
    return ranked.groupBy("userId").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("pos"), nested_item()))),
            lambda e: e["item"],
        ).alias("recommendation")
    ).to(NESTED_RECOMMENDATIONS)


def nested_top_k(scores: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Scores of any number of movies per user to each user's nested top k catalogue titles."""
    return nest_ranked(cut_catalogue_top_k(scores, movies, k))
