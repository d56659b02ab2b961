"""Data-quality reports and clean-ups of the loaded catalogue and rating tables.

All of these are aggregations keyed so that a hot key cannot pin one task:
per-pair work is partially aggregated before its shuffle, and
report-level groupings (four reasons, one overall row) only ever see
pre-aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_finite, on_star_scale

PAIR = ["userId", "movieId"]


def dedupe_latest(ratings: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the latest rating, plus ``n_rows`` it replaced.

    The kept row has the largest timestamp; among equal timestamps the
    largest rating, NaN above every number (Spark's ordering of doubles).
    Values are kept whatever they are.

    Two hash aggregations, both partial before their shuffle: first the
    largest rating per (pair, timestamp), then per pair the rating at the
    largest timestamp (timestamps are unique by then, so ``max_by`` is
    exact). A pair rated thousands of times spreads over the first shuffle
    by timestamp and is collapsed map-side before the second.
    """
    per_instant = ratings.groupBy(*PAIR, "timestamp").agg(
        F.max("rating").alias("rating"), F.count(F.lit(1)).alias("n")
    )
    return per_instant.groupBy(*PAIR).agg(
        F.max_by("rating", "timestamp").alias("rating"),
        F.max("timestamp").alias("timestamp"),
        F.sum("n").alias("n_rows"),
    )


def rating_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs whose current rating differs between two rating tables: added, removed or changed.

    Both sides are reduced to each pair's latest rating first. NaN equals NaN.
    """
    values = ["rating", "timestamp"]
    sides = [
        dedupe_latest(df).select(*PAIR, *(F.col(v).alias(f"{name}_{v}") for v in values), F.lit(True).alias(name))
        for name, df in (("old", old), ("new", new))
    ]
    alike = F.col("old_rating").eqNullSafe(F.col("new_rating")) & F.col("old_timestamp").eqNullSafe(F.col("new_timestamp"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~alike, "changed")
    return (
        sides[0]
        .join(sides[1], PAIR, "full_outer")
        .withColumn("change", change)
        .where("change IS NOT NULL")
        .select(*PAIR, "change", *(f"{name}_{v}" for v in values for name in ("old", "new")))
    )


VALIDATION_REASONS = ("not_finite", "off_scale", "unknown_movie", "repeated_row")


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows that training and ranking cannot use as they are, per reason.

    Reasons: ``not_finite`` (NaN or infinite rating), ``off_scale`` (finite
    but not a half star from 0.5 to 5.0), ``unknown_movie`` (id missing from
    the catalogue) and ``repeated_row`` (all but one row of each group of
    identical rows). A row counts under every reason that applies; every
    reason is reported, with zeros when nothing is flagged.
    """
    known = movies.select("movieId").distinct().withColumn("known", F.lit(True))
    flagged = ratings.select("userId", "movieId", "rating").join(known, "movieId", "left")
    per_row = flagged.select(
        "userId",
        F.explode(
            F.array(
                F.when(~is_finite("rating"), F.lit("not_finite")),
                F.when(is_finite("rating") & ~on_star_scale("rating"), F.lit("off_scale")),
                F.when(F.col("known").isNull(), F.lit("unknown_movie")),
            )
        ).alias("reason"),
    ).where(F.col("reason").isNotNull())
    row_counts = per_row.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("userId").alias("n_users")
    )
    repeats = (
        ratings.groupBy("userId", "movieId", "rating", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.sum(F.col("n") - 1).alias("n_rows"), F.countDistinct("userId").alias("n_users"))
        .select(F.lit("repeated_row").alias("reason"), "n_rows", "n_users")
    )
    counts = row_counts.unionByName(repeats)
    spark = ratings.sparkSession
    reasons = spark.createDataFrame([(r,) for r in VALIDATION_REASONS], "reason string")
    return reasons.join(counts, "reason", "left").select(
        "reason",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
    )


def catalogue_duplicates(movies: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once, with their distinct listings and titles."""
    return (
        movies.groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.countDistinct(F.struct("title", "genres")).alias("n_distinct"),
            F.sort_array(F.collect_set("title")).alias("titles"),
        )
        .where(F.col("n_listings") >= 2)
        .select("movieId", "n_listings", F.col("n_distinct").cast("long"), "titles")
    )


def uncatalogued_model_movies(movie_factors: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies the model scores but the catalogue lacks, and catalogued movies the model cannot score."""
    model = movie_factors.select("movieId").distinct().withColumn("in_model", F.lit(True))
    listed = movies.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_listings"))
    both = model.join(listed, "movieId", "full_outer")
    return both.where(F.col("in_model").isNull() | F.col("n_listings").isNull()).select(
        "movieId",
        F.when(F.col("n_listings").isNull(), F.lit("model_only")).otherwise(F.lit("catalogue_only")).alias("side"),
        F.coalesce(F.col("n_listings"), F.lit(0)).cast("long").alias("n_listings"),
    )


# 2**13 registers: a relative standard error of 1.2%.
SKETCH_BITS = 13


def user_sketches(ratings: DataFrame) -> DataFrame:
    """``movieId, overall, sketch``: a HyperLogLog sketch of each movie's users, and one of all users (movieId null).

    Sketches are merged before the shuffle, so a movie holding a third of all rows costs one per task. A sketch starts as a list
    of hashes and only takes its full 8 KB for movies with many users.
    """
    return ratings.rollup("movieId").agg(
        (F.grouping_id() == 1).alias("overall"), F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("sketch")
    )


def merged_sketches(sketches: DataFrame, more: DataFrame) -> DataFrame:
    """The sketches of two sets of ratings as those of both together."""
    return sketches.unionByName(more).groupBy("movieId", "overall").agg(F.hll_union_agg("sketch").alias("sketch"))


def sketched_counts(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users per movie, and overall (movieId null).

    Up to some hundred users, the count is exact but for users whose 26-bit hashes meet: one movie in 10,000.
    """
    return sketches.select("movieId", F.hll_sketch_estimate("sketch").alias("approx_users"))


def approx_user_counts(ratings: DataFrame) -> DataFrame:
    """The estimated counts of one table of ratings, in one pass."""
    return sketched_counts(user_sketches(ratings))


def rescaled_penalty(l2_reg: float, n_ratings: int, n_users: int, n_items: int) -> float:
    """``l2_reg * sqrt(n_users * n_items) / n_ratings``, the per-rating penalty for MLlib."""
    return float(l2_reg) * math.sqrt(float(n_users) * float(n_items)) / float(n_ratings) if n_ratings else 0.0


def penalty_counts(ratings: DataFrame, l2_reg: float = 9.83) -> DataFrame:
    """Counts that turn a plain L2 penalty into MLlib's per-rating ``regParam``.

    MLlib scales each factor's penalty by its number of ratings, whereas the
    source penalises every factor once. With n ratings over U users and I
    movies, ``reg_param = l2_reg * sqrt(U * I) / n`` gives the same optimum
    when ratings are spread evenly. Non-finite ratings are left out.
    """
    finite = ratings.where(is_finite("rating"))
    return finite.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("userId").alias("n_users"),
        F.countDistinct("movieId").alias("n_items"),
    ).select(
        "n_ratings",
        "n_users",
        "n_items",
        (
            F.lit(float(l2_reg))
            * F.sqrt(F.col("n_users").cast("double") * F.col("n_items").cast("double"))
            / F.col("n_ratings").cast("double")
        ).alias("reg_param"),
    )
