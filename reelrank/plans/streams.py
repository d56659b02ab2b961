"""Streaming jobs over the input tables.

Each job treats the ``rating_updates`` table file (or, for rating files, the
staging area filled from the release archives) as a stream source, runs the
streaming query until everything available has been processed
(``availableNow`` trigger), and returns the resulting table. Outputs and
stream checkpoints go under ``root`` (a fresh folder in the session's
checkpoint folder unless given); running a job again with the same ``root``
continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_dir
from ..sources.tables import Tables, input_path, read_input
from ..streaming import feeds
from . import ingest

STREAM_UPDATE_COUNTS_SQL = """
WITH on_time AS (
  SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS delivery
  FROM rating_updates
  WHERE epoch_us(received_at) - epoch_us(rated_at) <= 7200000000)
SELECT movieId, to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_changes, count(*) FILTER (WHERE rating IS NULL) AS n_removals,
       count(DISTINCT userId) AS n_users
FROM on_time WHERE delivery = 1
GROUP BY movieId, to_timestamp(floor(epoch(rated_at) / 3600) * 3600)
"""


def _root(spark: SparkSession, root: str | None, job: str) -> str:
    checkpoint_root(spark)
    return root or work_dir(spark, job)


def stream_rating_updates(spark: SparkSession, tables_dir: Tables, root: str | None = None) -> DataFrame:
    """Apply the rating feed as a stream to the current ratings; ends equal to the batch merge."""
    root = _root(spark, root, "stream-ratings")
    ratings = read_input(spark, tables_dir, "ratings")
    return feeds.stream_rating_merge(
        spark, input_path(tables_dir, "rating_updates"), ratings, f"{root}/tables", f"{root}/checkpoint"
    )


def stream_update_counts_by_hour(spark: SparkSession, tables_dir: Tables, root: str | None = None) -> DataFrame:
    """Per movie and UTC event hour, changes counted as a stream; deliveries over two hours late are left out."""
    root = _root(spark, root, "stream-counts")
    return feeds.stream_update_counts(
        spark, input_path(tables_dir, "rating_updates"), f"{root}/tables", f"{root}/checkpoint"
    )


def stream_ingest_rating_files(spark: SparkSession, tables_dir: Tables, root: str | None = None) -> DataFrame:
    """Stage the releases, then append every staged ratings file's rows once through a file stream."""
    root = _root(spark, root, "stream-files")
    sources, responses = read_input(spark, tables_dir, "sources"), read_input(spark, tables_dir, "archives")
    ingest.stage_releases(sources, responses, root, ingest.DEFAULT_PREFIX)
    return feeds.stream_rating_files(spark, root, f"{root}/appended", f"{root}/checkpoint")


def stream_refresh_recommendations(spark: SparkSession, tables_dir: Tables, root: str | None = None) -> DataFrame:
    """Keep changed users' five best titles current while the rating feed streams in."""
    root = _root(spark, root, "stream-refresh")
    ratings, movie_factors, movies = (read_input(spark, tables_dir, n) for n in ("ratings", "movie_factors", "movies"))
    return feeds.stream_refresh_recommendations(
        spark,
        input_path(tables_dir, "rating_updates"),
        ratings,
        movie_factors,
        movies,
        f"{root}/tables",
        f"{root}/checkpoint",
    )


LATE_UPDATES_BY_HOUR_SQL = """
SELECT to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_late_deliveries, count(DISTINCT update_id) AS n_updates,
       CAST(max(epoch_us(received_at) - epoch_us(rated_at)) / 1000000 AS BIGINT) AS max_delay_seconds
FROM rating_updates
WHERE epoch_us(received_at) - epoch_us(rated_at) > 7200000000
GROUP BY to_timestamp(floor(epoch(rated_at) / 3600) * 3600)
"""


def late_updates_by_hour(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Deliveries of rating changes more than two hours late, per UTC event hour.

    The batch form of the hourly stream's side report: how many deliveries
    (and distinct changes) the stream leaves out, and the longest delay.
    """
    updates = read_input(spark, tables_dir, "rating_updates")
    delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
    return (
        updates.where(delay > F.lit(feeds.ON_TIME_MICROS))
        .groupBy(feeds.utc_hour("rated_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_late_deliveries"),
            F.countDistinct("update_id").alias("n_updates"),
            (F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )
