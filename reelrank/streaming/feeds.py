"""Structured Streaming jobs over the rating-change feed and the staging area.

Common pattern: a file source (parquet feed files, or the markers of staged
releases) read as a stream, and a ``foreachBatch`` sink whose effect is
idempotent, so that replaying a batch after a restart (Structured Streaming
gives at-least-once batches with stable batch ids) cannot double-count:

* the rating merge is a per-pair maximum over events, so applying a batch
  twice changes nothing;
* appends are written to a folder named after the batch id in overwrite
  mode, so a replayed batch replaces its own output.

Repeated deliveries of one update_id need no streaming state: within a batch
they are collapsed before the write, and across batches the merge and the
hourly counts rank the earlier delivery of a change first. Nothing grows with
the age of the stream, and no delivery is dropped for arriving out of order.
The rating merge relies on a repeat naming the same user, movie and time.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import model, ranking, updates
from ..plans.recommend import top_k_for_users
from ..schemas import NESTED_RECOMMENDATIONS
from ..session import checkpoint_root
from ..sources import csv_records as csvr
from ..sources.archives import MARKER_SCHEMA, RELEASE_MARKERS
from ..sources.tables import filesystem, publish, take_snapshot, write_version

FEED_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
    ]
)

ON_TIME_MICROS = 2 * 3600 * 1_000_000


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating-change feed as a stream: parquet files under the folder ``path``, or the one file ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = filesystem(path)
    if fs.get_file_info(p).type == pafs.FileType.File:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def _exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


# ---------------------------------------------------------------------------
# Rating merge


EVENTS_TABLE = "rating_events"
CHANGES = "rating_changes"
THROUGH = "through_batch"
BUCKETS = "buckets"
DEFAULT_COMPACT_EVERY = 20


EVENTS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8
# A bucket's rows lie in this many files by movie, so that one user's rows are never in one task.
BUCKET_FILES = 4


def _store_base(events: DataFrame, at_most: int, root: str, through: int) -> None:
    """A new base version of ``at_most`` so many events, dealt into buckets by user; it notes the last change batch in it."""
    checkpoint_root(events.sparkSession)
    buckets = max(MIN_BUCKETS, -(-at_most // EVENTS_PER_BUCKET))
    file = _bucket(buckets) * BUCKET_FILES + F.pmod(F.xxhash64("movieId"), F.lit(BUCKET_FILES))
    dealt = events.repartitionById(buckets * BUCKET_FILES, file.cast("int"))
    version = write_version(dealt, root, EVENTS_TABLE, note={THROUGH: through, BUCKETS: buckets})
    publish({EVENTS_TABLE: version}, root)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("userId"), F.lit(buckets))


def init_rating_state(ratings: DataFrame, root: str) -> None:
    """Store the base ratings as merge events, once per output folder."""
    if EVENTS_TABLE not in take_snapshot(ratings.sparkSession, root).versions:
        _store_base(updates.base_events(ratings), ratings.count(), root, through=-1)


def _changes_since(spark: SparkSession, root: str, users: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The base version of the events, and the change batches that are not in it yet; with ``users``, only theirs."""
    tables = take_snapshot(spark, root)
    note, files = tables.version(EVENTS_TABLE).note, None
    if users is not None:
        buckets = [row.bucket for row in users.select(_bucket(note[BUCKETS]).alias("bucket")).distinct().collect()]
        files = {bucket * BUCKET_FILES + i for bucket in buckets for i in range(BUCKET_FILES)}
    base = tables.read(EVENTS_TABLE, files)
    if not _exists(f"{root}/{CHANGES}"):
        changes = None
    else:
        changes = spark.read.parquet(f"{root}/{CHANGES}").where(F.col("batch") > F.lit(note[THROUGH]))
    if users is not None:
        base = base.join(users, "userId", "left_semi")
        if changes is not None:
            changes = changes.join(users, "userId", "left_semi")
    return base, changes


def current_events(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame:
    """Winning event per pair: the base version merged with every change batch after it."""
    base, changes = _changes_since(spark, root, users)
    return base if changes is None else updates.latest_events(base.unionByName(changes.select(*updates.PAIR, "ev")))


def current_ratings(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame:
    """The merged rating table: pairs whose winning event is not a removal.

    With ``users`` (a column ``userId``), only theirs: of the base table, no more than their buckets are read.
    """
    return updates.surviving_rows(current_events(spark, root, users))


def compact(spark: SparkSession, root: str) -> None:
    """Fold every change batch so far into a new base version, which notes the last one (readers switch in one step)."""
    base, changes = _changes_since(spark, root)
    last = None if changes is None else changes.agg(F.max("batch")).first()[0]
    if last is None:
        return
    folded = changes.where(F.col("batch") <= F.lit(last)).select(*updates.PAIR, "ev")
    merged = updates.latest_events(base.unionByName(folded))
    _store_base(merged, base.count() + folded.count(), root, through=last)


def merge_batch(batch: DataFrame, batch_id: int, root: str, compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    """Append one batch of changes to the change log; every ``compact_every`` batches, compact.

    The batch's folder is overwritten when the batch is replayed, and the
    merge is a per-pair maximum, so replays cannot double-apply a change.
    Work per batch is proportional to the batch, not to the table.
    """
    updates.latest_events(updates.change_events(updates.first_deliveries(batch))).write.mode("overwrite").parquet(f"{root}/{CHANGES}/batch={batch_id}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(batch.sparkSession, root)


def stream_rating_merge(
    spark: SparkSession,
    feed_path: str,
    ratings: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> DataFrame:
    """Apply the feed to the ratings as a stream until it is drained; returns the current table.

    Restartable: progress lives in ``checkpoint`` and the change log under
    ``root``; running again with the same folders continues where it stopped.
    """
    init_rating_state(ratings, root)
    changes = read_feed(spark, feed_path, max_files_per_trigger)
    builder = changes.writeStream.foreachBatch(
        lambda batch, batch_id: merge_batch(batch, batch_id, root, compact_every)
    )
    _run(builder, checkpoint)
    return current_ratings(spark, root)


# ---------------------------------------------------------------------------
# Hourly change counts

COUNTED = "counted_changes"
LATE = "late_deliveries"


HOUR_MICROS = 3600 * 1_000_000


def utc_hour(col: str) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def stream_update_counts(
    spark: SparkSession,
    feed_path: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count changes per movie and event hour, ignoring deliveries more than two hours late.

    Each on-time change is appended to ``counted_changes`` and each
    late delivery to ``late_deliveries`` (one folder per batch, overwritten on
    replay). The counts are an aggregation over the counted changes, each taken
    from its earliest delivery.
    """
    feed = read_feed(spark, feed_path, max_files_per_trigger)
    latency = F.unix_micros("received_at") - F.unix_micros("rated_at")
    on_time = feed.where(latency <= F.lit(ON_TIME_MICROS))

    def sink_counted(batch: DataFrame, batch_id: int) -> None:
        updates.first_deliveries(batch).write.mode("overwrite").parquet(f"{root}/{COUNTED}/batch={batch_id}")

    def sink_late(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{LATE}/batch={batch_id}")

    _run(on_time.writeStream.foreachBatch(sink_counted), f"{checkpoint}/counted")
    _run(feed.where(latency > F.lit(ON_TIME_MICROS)).writeStream.foreachBatch(sink_late), f"{checkpoint}/late")
    return hourly_counts(spark, root)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """``movieId, hour_start, n_changes, n_removals, n_users`` over the counted changes so far."""
    if not _exists(f"{root}/{COUNTED}"):
        schema = "movieId bigint, hour_start timestamp, n_changes bigint, n_removals bigint, n_users bigint"
        return spark.createDataFrame([], schema)
    counted = updates.first_deliveries(spark.read.parquet(f"{root}/{COUNTED}"))
    return counted.groupBy("movieId", utc_hour("rated_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("rating").isNull(), F.lit(1))).alias("n_removals"),
        F.countDistinct("userId").alias("n_users"),
    )


def late_report(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries per event hour (the side report)."""
    late = spark.read.parquet(f"{root}/{LATE}")
    return late.groupBy(utc_hour("rated_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_late_deliveries"), F.countDistinct("update_id").alias("n_updates")
    )


# ---------------------------------------------------------------------------
# Staged rating files

APPENDED = "streamed_ratings"
STREAM_QUARANTINE = "streamed_quarantine"


def stream_rating_files(
    spark: SparkSession,
    staging_root: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch the releases staged under ``staging_root`` and append the rows of each new ratings file exactly once.

    The stream reads the completion markers, which name every staged file:
    Spark's own file listing would leave out names that start with a dot or an
    underscore. It remembers the markers it has read (in ``checkpoint``), so a
    release staged again is not read twice, and an unfinished release has no
    marker yet. Each batch parses its files with the exact CSV rules and writes
    accepted rows (tagged with their path) and rejects to folders named after
    the batch.
    """
    markers = f"{staging_root}/{RELEASE_MARKERS}"
    fs, path = filesystem(markers)
    fs.create_dir(path, recursive=True)
    reader = spark.readStream.schema(MARKER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.json(markers).select("path", "n_bytes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        routes = batch.where(F.col("path").contains(csvr.TARGET_TOKENS["ratings"])).select(
            "path", F.lit("ratings").alias("target"), F.col("n_bytes").alias("size")
        )
        parsed = csvr.parse_routed(routes, "ratings")
        parsed.where(F.col("reason").isNull()).select("userId", "movieId", "rating", "timestamp", "path").write.mode(
            "overwrite"
        ).parquet(f"{root}/{APPENDED}/batch={batch_id}")
        csvr.rejected(parsed, "ratings").write.mode("overwrite").parquet(f"{root}/{STREAM_QUARANTINE}/batch={batch_id}")

    _run(files.writeStream.foreachBatch(sink), checkpoint)
    return appended_ratings(spark, root)


def appended_ratings(spark: SparkSession, root: str) -> DataFrame:
    """All rows appended so far by :func:`stream_rating_files`."""
    if not _exists(f"{root}/{APPENDED}"):
        return spark.createDataFrame([], "userId bigint, movieId bigint, rating double, timestamp bigint, path string")
    return spark.read.parquet(f"{root}/{APPENDED}").select("userId", "movieId", "rating", "timestamp", "path")


# ---------------------------------------------------------------------------
# Refreshing recommendations

RECOMMENDATIONS = "live_recommendations"


def refresh_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    movie_factors: DataFrame,
    movies: DataFrame,
    reg_param: float,
    k: int = 5,
) -> None:
    """Merge a batch of changes, refold its users' factors and write their new top-k lists.

    Only the batch's users are written, to a folder named by the batch id
    (overwritten on replay): a new list, or a null list when the user has no
    usable rating left. :func:`live_recommendations` reads the latest entry
    per user, so the work per batch follows the batch, not the table.
    """
    spark = batch.sparkSession
    users = batch.select("userId").distinct()
    merge_batch(batch, batch_id, root)
    rows = model.finite_ratings(current_ratings(spark, root, users))
    factors = model.solve_factors(rows, "userId", "movieId", movie_factors, reg_param).select(
        "userId", F.col("features").cast("array<float>")
    )
    # Read several times by the scorer: solved once.
    checkpoint_root(spark)
    factors = factors.checkpoint()
    fresh = ranking.nest_ranked(top_k_for_users(factors, movie_factors, movies, k))
    entries = users.join(fresh, "userId", "left").withColumn("batch", F.lit(batch_id).cast("long"))
    entries.write.mode("overwrite").parquet(f"{root}/{RECOMMENDATIONS}/batch={batch_id}")


def live_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's list from the latest batch that refreshed them; users whose latest entry is empty drop out."""
    if not _exists(f"{root}/{RECOMMENDATIONS}"):
        return spark.createDataFrame([], NESTED_RECOMMENDATIONS)
    entries = spark.read.parquet(f"{root}/{RECOMMENDATIONS}")
    latest = entries.groupBy("userId").agg(F.max_by("recommendation", "batch").alias("recommendation"))
    return latest.where(F.col("recommendation").isNotNull()).to(NESTED_RECOMMENDATIONS)


def stream_refresh_recommendations(
    spark: SparkSession,
    feed_path: str,
    ratings: DataFrame,
    movie_factors: DataFrame,
    movies: DataFrame,
    root: str,
    checkpoint: str,
    reg_param: float = 0.284,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each changed user's five best titles current as the feed streams in.

    Per batch: merge the changes into the ratings, solve the changed users'
    factors against the fixed movie factors, rank their catalogue titles and
    write their lists. Users whose ratings all disappear keep no list.
    """
    init_rating_state(ratings, root)
    changes = read_feed(spark, feed_path, max_files_per_trigger)
    builder = changes.writeStream.foreachBatch(
        lambda batch, batch_id: refresh_batch(batch, batch_id, root, movie_factors, movies, reg_param)
    )
    _run(builder, checkpoint)
    return live_recommendations(spark, root)
