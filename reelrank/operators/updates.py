"""Merging the feed of rating changes into the rating table.

The merge is a per-pair maximum over events, which makes it order-free and
idempotent: every base row and every change delivery becomes an event keyed
by (userId, movieId) and ordered by

    (event time in microseconds, is_change, update_id, -arrival time)

so the latest event wins, a change beats a base row at the same instant, and
between changes at the same instant the larger update_id wins. Each
update_id counts once, with its first delivery; otherwise arrival time plays
no part. A winning change whose rating is
null deletes the pair. Because the merge is a maximum, the batch job and the
streaming job (which folds batches of changes into running maxima) agree
whatever the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quality import dedupe_latest

PAIR = ["userId", "movieId"]


def base_events(ratings: DataFrame) -> DataFrame:
    """The current rating of each pair (after de-duplication) as merge events."""
    latest = dedupe_latest(ratings)
    return latest.select(
        *PAIR,
        F.struct(
            # A time beyond the range of microseconds is later, or earlier, than any change.
            F.coalesce(
                F.try_multiply(F.col("timestamp"), F.lit(1_000_000).cast("long")),
                F.when(F.col("timestamp") > 0, F.lit(2**63 - 1)).when(F.col("timestamp") < 0, F.lit(-(2**63) + 1)),
            ).alias("ts_us"),
            F.lit(0).alias("is_change"),
            F.lit(None).cast("long").alias("update_id"),
            F.lit(None).cast("long").alias("before_us"),
            F.col("rating"),
            F.col("timestamp"),
        ).alias("ev"),
    )


def first_deliveries(rating_updates: DataFrame) -> DataFrame:
    """One row per update_id: its earliest delivery (by arrival time).

    Repeated deliveries normally carry equal values; when a later delivery
    differs, the change already took effect with the first one and the later
    copy is ignored. The minimum is a partial aggregate, so repeats collapse
    map-side.
    """
    first = rating_updates.groupBy("update_id").agg(
        F.min(F.struct("received_at", "userId", "movieId", "rating", "rated_at")).alias("d")
    )
    return first.select("update_id", "d.userId", "d.movieId", "d.rating", "d.rated_at", "d.received_at")


def change_events(deliveries: DataFrame) -> DataFrame:
    """Deliveries of changes as merge events; of one change delivered twice, the earlier delivery ranks higher."""
    return deliveries.select(
        *PAIR,
        F.struct(
            F.unix_micros("rated_at").alias("ts_us"),
            F.lit(1).alias("is_change"),
            F.col("update_id"),
            F.negative(F.unix_micros("received_at")).alias("before_us"),
            F.col("rating"),
            F.unix_seconds("rated_at").alias("timestamp"),
        ).alias("ev"),
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Per pair, the winning event (``max`` of the event struct, partially aggregated)."""
    return events.groupBy(*PAIR).agg(F.max("ev").alias("ev"))


def surviving_rows(latest: DataFrame) -> DataFrame:
    """Pairs whose winning event is not a removal, as rating rows with the winning update_id."""
    removed = (F.col("ev.is_change") == 1) & F.col("ev.rating").isNull()
    return latest.where(~removed).select(
        *PAIR,
        F.col("ev.rating").alias("rating"),
        F.col("ev.timestamp").alias("timestamp"),
        F.col("ev.update_id").alias("update_id"),
    )


def upsert_rating_updates(ratings: DataFrame, rating_updates: DataFrame) -> DataFrame:
    """One up-to-date rating per pair after applying every change of the feed."""
    events = base_events(ratings).unionByName(change_events(first_deliveries(rating_updates)))
    return surviving_rows(latest_events(events))


def rating_history(ratings: DataFrame, rating_updates: DataFrame) -> DataFrame:
    """Every value each rating has had: one row per (userId, movieId, version), with the seconds from and to which it held.

    At one instant, loaded ratings come before changes, and changes in order of their ids. Equal
    values in a row stay separate versions; a removal is one with a null rating. The last version of each pair is the merge's.
    """
    second = F.unix_seconds("rated_at")
    loaded = ratings.groupBy(*PAIR, F.col("timestamp").alias("valid_from")).agg(F.max("rating").alias("rating"))
    loaded = loaded.select(*PAIR, "rating", "valid_from", F.lit(0).alias("micros"), F.lit(None).cast("long").alias("update_id"))
    changes = first_deliveries(rating_updates).select(
        *PAIR, "rating", second.alias("valid_from"), (F.unix_micros("rated_at") - second * 1_000_000).alias("micros"), "update_id"
    )
    in_order = Window.partitionBy(*PAIR).orderBy("valid_from", "micros", F.col("update_id").asc_nulls_first())
    return loaded.unionByName(changes).select(
        *PAIR,
        F.row_number().over(in_order).alias("version"),
        "rating",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        "update_id",
    )
