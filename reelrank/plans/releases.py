"""From the release manifest to every user's best titles, on one version of the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model, ranking, scoring
from ..session import checkpoint_root, work_dir
from ..sources.tables import Snapshot, Tables, read_input, replace_table, take_snapshot
from .ingest import ingest
from .model import DEFAULT_MODEL, train_recommender

DATABASE = "films"


def best_titles(tables: Snapshot, k: int = 5) -> DataFrame:
    """The ``k`` best catalogued movies of every user the model knows, with the number of the user's ratings.

    The snapshot holds the ratings, the catalogue and a model of theirs. A movie listed repeatedly takes one
    place, under the first of its titles.
    """
    ratings, movies, users, factors = (tables.read(n) for n in ("ratings", "movies", "user_factors", "movie_factors"))
    top = scoring.top_k_scores(users, ranking.catalogued_factors(factors, movies), "userId", "movieId", k)
    titles = movies.groupBy(F.col("movieId").alias("cid")).agg(F.min("title").alias("title"))
    counts = ratings.groupBy(F.col("userId").alias("qid")).agg(F.count("*").alias("n_ratings"))
    return (
        top.join(titles, "cid")
        .join(counts, "qid")
        .select(
            F.col("qid").alias("userId"),
            "pos",
            F.col("cid").alias("movieId"),
            "title",
            F.col("score").alias("predicted_rating"),
            "n_ratings",
        )
    )


def recommend_from_releases(
    spark: SparkSession,
    tables_dir: Tables,
    root: str | None = None,
    database: str = DATABASE,
    k: int = 5,
    name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Ingest every release of the manifest, train on the loaded ratings and store every user's ``k`` best titles.

    Training and ranking read one snapshot, taken after the load: both see one matching version of the
    tables, even if these are replaced meanwhile. Tables, model and recommendations are each
    replaced in one step, so whatever fails keeps its previous version.
    """
    checkpoint_root(spark)
    root = root or work_dir(spark, "releases")
    sources, responses = (read_input(spark, tables_dir, n) for n in ("sources", "archives"))
    ingest(sources, responses, root, database=database)
    loaded = take_snapshot(spark, root)
    factors = train_recommender(spark, loaded, root, name)
    titles = best_titles(loaded.adding(**model.sides(factors)), k)
    return replace_table(titles, root, "recommendations", database)
