"""Films that the catalogue lists under several ids, and their ratings under one.

Two listings are the same film when their titles give the same name and year, whatever
the case, the spacing and the place of a leading article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def film_key(title: str) -> Column:
    """``year`` and ``name`` of a title that ends in a year in brackets, else null."""
    plain = F.trim(F.regexp_replace(title, r"(?U)\s+", " "))
    parts = r"^(.+?) ?\(([0-9]{4})\)$"
    name = F.regexp_replace(F.lower(F.regexp_extract(plain, parts, 1)), "^(.*[^ ]) ?, (the|an?)$", "$2 $1")
    return F.when(plain.rlike(parts), F.struct(F.regexp_extract(plain, parts, 2).alias("year"), name.alias("name")))


def films_by_id(movies: DataFrame) -> DataFrame:
    """``movieId, film`` of every id that shares a film with another one; ``film`` is the smallest id of them all.

    An id listed repeatedly can have several keys, so films are joined through chains of ids: in each round, an id
    takes the smallest film of all ids it shares a key with, until nothing changes.
    """
    checkpoint_root(movies.sparkSession)
    keys = movies.select("movieId", film_key("title").alias("key")).where("key IS NOT NULL").distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keys = keys.join(shared, "key", "left_semi").withColumn("film", F.col("movieId")).checkpoint()
    while True:
        by_key = keys.withColumn("seen", F.min("film").over(Window.partitionBy("key")))
        stepped = by_key.withColumn("next", F.min("seen").over(Window.partitionBy("movieId"))).checkpoint()
        keys = stepped.select("movieId", "key", F.col("next").alias("film"))
        if stepped.where("next <> film").isEmpty():
            return keys.select("movieId", "film").distinct()


def merged_films(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per film with several ids: the id to keep, the others, and how many users rated any and several of them."""
    pairs = ratings.join(F.broadcast(films), "movieId").select("film", "movieId", "userId").distinct()
    raters = pairs.groupBy("movieId").agg(F.count("*").alias("n"))
    users = (
        pairs.groupBy("film", "userId")
        .agg(F.count("*").alias("n_ids"))
        .groupBy("film")
        .agg(F.count("*").alias("n_users"), F.count_if(F.col("n_ids") > 1).alias("n_twice"))
    )
    # Most raters first, then the smallest id.
    order = F.struct((-F.coalesce("n", F.lit(0))).alias("fewest"), "movieId")
    ids = films.join(raters, "movieId", "left").groupBy("film").agg(
        F.min(order)["movieId"].alias("kept"), F.sort_array(F.collect_set("movieId")).alias("ids")
    )
    return ids.join(users, "film", "left").select(
        F.col("kept").alias("movieId"),
        F.array_remove("ids", F.col("kept")).alias("merged_ids"),
        *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_users", "n_twice")),
    )


def under_kept_ids(table: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows of a table with each merged id replaced by the one that is kept."""
    others = merged.select(F.explode("merged_ids").alias("_merged"), F.col("movieId").alias("_kept"))
    return (
        table.join(F.broadcast(others), F.col("movieId") == F.col("_merged"), "left")
        .withColumn("movieId", F.coalesce("_kept", "movieId"))
        .select(*table.columns)
    )
