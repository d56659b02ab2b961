"""Erasing everything kept about users who ask for it.

Staged files and raw release copies come first, then all stored tables, the model and
the recommendations in one step. A run that was stopped is simply started again.

Versions and files that are replaced stay where they are, since the library deletes nothing that it did not
make in the same run. The table ``files_to_delete`` under the output folder names them all: the erasure is complete once
their owner has deleted them. A release that is ingested again brings its users back, so erase after each ingest.
"""

from __future__ import annotations

from functools import reduce

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, ship_package
from ..sources.archives import read_markers
from ..sources.record_removal import record_owner, remove_records
from ..sources.tables import filesystem, replace_table, replace_tables, take_snapshot

TO_DELETE = "files_to_delete"
PLACES = "place string, n_removed long, n_left long"


def owner(table: DataFrame) -> Column | None:
    """The user that each row of a stored table is about (null: none); None for tables without users."""
    names = set(table.columns)
    if {"kind", "id"} <= names:
        return F.when(F.col("kind") == "user", F.col("id"))
    # Rejected records are kept as text. Those of movie files begin with a movie's id.
    if {"target", "raw"} <= names:
        return F.when(F.col("target") != "movies", record_owner(F.col("raw")))
    if {"userId", "raw"} <= names:
        return F.coalesce("userId", record_owner(F.col("raw")))
    return F.col("userId") if "userId" in names else None


def _files_under(root: str, folder: str) -> list[str]:
    fs, path = filesystem(f"{root}/{folder}")
    found = fs.get_file_info(pafs.FileSelector(path, recursive=True, allow_not_found=True))
    return [f"{root}/{folder}{info.path[len(path):]}" for info in found if info.type == pafs.FileType.File]


def erase_users(users: DataFrame, root: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Erases ``users`` (``userId``) from all that is kept under ``root``; one row per place that held any of their rows.

    ``tables`` are further tables by name, kept elsewhere; those that hold rows of the users are stored under ``root`` without them.
    ``place`` is a table's name or '<dataset>/<member>' of a staged file. A record is a user's when its first field reads as
    their id, whatever the rest holds. Null ids ask for nothing. Without requests, or in a second run, the result is empty.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    users = users.select(F.col("userId").cast("long")).where("userId IS NOT NULL").distinct().checkpoint()
    snapshot = take_snapshot(spark, root)
    streams = [name for name, version in snapshot.versions.items() if version.note]
    if streams:
        raise ValueError(f"{', '.join(streams)} belong to a stream; start it anew in another folder from the cleaned tables")

    # Read before the markers change: copies that do not open cannot be searched.
    closed = read_markers(spark, root).where("member IS NULL AND error IS NOT NULL").select(F.col("raw_path").alias("path"))
    unsearched = closed.distinct().checkpoint()
    files = remove_records(users, root)

    stored = {name: snapshot.read(name) for name in snapshot.versions if name != TO_DELETE}
    asked = users.select(F.col("userId").alias("_asked"))
    kept, counts = {}, []
    for name, table in {**stored, **(tables or {})}.items():
        about = owner(table)
        if about is None:
            continue
        marked = table.withColumn("_owner", about).join(asked, F.col("_owner") == F.col("_asked"), "left")
        removed, left = marked.agg(F.count("_asked"), F.count_if(F.col("_asked").isNull())).first()
        if removed:
            kept[name] = marked.where("_asked IS NULL").select(table.columns)
            counts.append((name, removed, left))
    old = [path for name in kept for path in _files_under(root, name)]
    listed = [files.select("path"), unsearched, spark.createDataFrame([(path,) for path in old], "path string")]
    if TO_DELETE in snapshot.versions:
        listed.append(snapshot.read(TO_DELETE))
    # Named before the tables change, so that a stop in between loses no name.
    replace_table(reduce(DataFrame.unionByName, listed).distinct(), root, TO_DELETE)
    if kept:
        replace_tables(kept, root)

    in_files = files.where("place IS NOT NULL").groupBy("place").agg(F.sum("n_removed").alias("n_removed"), F.min("n_left").alias("n_left"))
    return in_files.unionByName(spark.createDataFrame(counts, PLACES))
