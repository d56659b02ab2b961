"""Taking the records of given users out of staged CSV files and raw release copies.

A cleaned file is written under a new name, and the release's marker then points to it. The
files it replaces are left where they are: the library deletes nothing that it did not make in the same run.
Records that stay keep their bytes and their order.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import uuid
import zipfile
from collections import Counter
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import from_arrow_schema

from ..session import ship_package
from .archives import CHUNK, DAMAGED_MEMBER, atomic_write_chunks, read_markers, write_markers
from .csv_records import CHUNK_RECORDS, parse_int
from .tables import filesystem

# Members of these names hold records that begin with a user's id.
USER_FILES = ("ratings.csv", "tags.csv")
# Ids that a task holds at once (8 bytes each); more are taken in several passes over the files.
IDS_AT_ONCE = 5_000_000
_CLEANED = pa.schema(
    [
        ("path", pa.string()),
        ("place", pa.string()),
        ("kept_path", pa.string()),
        ("n_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("n_removed", pa.int64()),
        ("n_left", pa.int64()),
    ]
)


def first_id(fields: list[str]) -> int | None:
    """The first field of a record as an id, read as when parsing; None where it is none."""
    try:
        return parse_int(fields[0])
    except (ValueError, IndexError):
        return None


def record_owner(raw: Column) -> Column:
    """The id that the text of a record begins with."""

    @pandas_udf("long")
    def owner(texts):
        return texts.map(lambda text: first_id(next(csv.reader(io.StringIO(text or "")), [])), na_action=None).astype("Int64")

    return owner(raw)


def records(stream):
    """The records of a CSV byte stream: the bytes of each, unchanged, and its fields (none for a blank line)."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(stream, encoding="utf-8", errors="surrogateescape", newline="")
    held: list[str] = []

    def lines():
        for line in text:
            held.append(line)
            # All line ends read as \n, as they do when the file is parsed.
            yield line[: -len("\r\n")] + "\n" if line.endswith("\r\n") else line[:-1] + "\n" if line.endswith("\r") else line

    for fields in csv.reader(lines()):
        yield "".join(held).encode("utf-8", "surrogateescape"), fields
        held.clear()


def kept_chunks(stream, users: np.ndarray, tally: Counter):
    """The stream's bytes without the records of ``users`` (sorted, not empty); counts records as removed and left."""
    found = records(stream)
    while block := list(itertools.islice(found, CHUNK_RECORDS)):
        owners = [first_id(fields) for _, fields in block]
        ids = np.array([owner for owner in owners if owner is not None], dtype=np.int64)
        near = users[np.minimum(np.searchsorted(users, ids), len(users) - 1)]
        theirs = set(ids[near == ids].tolist())
        kept = [record for record, owner in zip(block, owners) if owner not in theirs]
        tally["removed"] += len(block) - len(kept)
        tally["left"] += sum(1 for _, fields in kept if fields)
        yield b"".join(data for data, _ in kept)


class _Parts:
    """A file for zipfile that can only be written forwards; what was written is taken from it in parts."""

    def __init__(self):
        self._held: list[bytes] = []

    def write(self, data) -> int:
        self._held.append(bytes(data))
        return len(data)

    def flush(self) -> None:
        pass

    def take(self) -> bytes:
        data = b"".join(self._held)
        self._held.clear()
        return data


def _readable(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    try:
        with archive.open(info) as source:
            while source.read(CHUNK):
                pass
    except DAMAGED_MEMBER:
        return False
    return True


def kept_archive(handle, dataset: str, users: np.ndarray, tally: Counter):
    """The bytes of a zip without the records of ``users``.

    A damaged member with users' records cannot be searched, so it is left out and counts as one record removed. Other damaged
    members are left out too when the zip is written anew.
    """
    parts = _Parts()
    with zipfile.ZipFile(handle) as old, zipfile.ZipFile(parts, "w") as new:
        for info in old.infolist():
            with_users = any(name in f"{dataset}/{info.filename}" for name in USER_FILES) and not info.is_dir()
            if not _readable(old, info):
                tally["removed"] += with_users
                continue
            entry = zipfile.ZipInfo(info.filename, info.date_time)
            entry.compress_type, entry.external_attr = info.compress_type, info.external_attr
            with old.open(info) as source, new.open(entry, "w", force_zip64=True) as out:
                chunks = kept_chunks(source, users, tally) if with_users else iter(lambda: source.read(CHUNK), b"")
                for chunk in chunks:
                    out.write(chunk)
                    yield parts.take()
    yield parts.take()


def _clean_files(files: DataFrame, users) -> DataFrame:
    """Writes each file (``path, dataset, place, kept_path``) anew without the users' records; one row per file that held any.

    A file without a ``place`` is a release's raw copy.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                dataset, tally = row.pop("dataset"), Counter()
                fs, path = filesystem(row["path"])
                with fs.open_input_file(path) as handle:
                    if row["place"] is None:
                        chunks = kept_archive(handle, dataset, users.value, tally)
                    else:
                        chunks = kept_chunks(handle, users.value, tally)
                    size, digest = atomic_write_chunks(row["kept_path"], chunks)
                if tally["removed"]:
                    rows.append({**row, "n_bytes": size, "sha256": digest, "n_removed": tally["removed"], "n_left": tally["left"]})
                else:
                    fs, path = filesystem(row["kept_path"])
                    fs.delete_file(path)
            yield pa.RecordBatch.from_pylist(rows, schema=_CLEANED)

    tasks = max(1, min(files.count(), 10 * files.sparkSession.sparkContext.defaultParallelism))
    return files.repartition(tasks, "path").mapInArrow(run, from_arrow_schema(_CLEANED))


def _clean_releases(spark: SparkSession, root: str, users) -> DataFrame:
    """One pass over all releases for as many users as a task holds; see :func:`remove_records`."""
    run = f"kept/{uuid.uuid4().hex}"
    # Checkpointed, since the markers are replaced below.
    markers = read_markers(spark, root).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    members = markers.where(F.col("member").isNotNull())
    place = F.concat("dataset", F.lit("/"), "member")
    staged = members.where(F.col("path").isNotNull()).select(
        "path", "dataset", place.alias("place"), F.concat(F.lit(f"{root}/{run}/"), place).alias("kept_path")
    )
    with_users = reduce(or_, [F.col("place").contains(name) for name in USER_FILES])
    copies = members.select(
        F.col("raw_path").alias("path"),
        "dataset",
        F.lit(None).cast("string").alias("place"),
        F.concat(F.lit(f"{root}/{run}/"), "dataset", F.lit(".zip")).alias("kept_path"),
    )
    files = staged.where(with_users).unionByName(copies).dropDuplicates(["path"])
    # Checkpointed, so that every file is written once.
    cleaned = _clean_files(files, users).checkpoint()

    def replaced(prefix: str) -> DataFrame:
        return cleaned.select(F.struct("*").alias(prefix))

    release = Window.partitionBy("url", "dataset")
    lines = (
        markers.join(replaced("_file"), F.col("path") == F.col("_file.path"), "left")
        .join(replaced("_copy"), F.col("raw_path") == F.col("_copy.path"), "left")
        .withColumn("_changed", F.max(F.coalesce("_file.path", "_copy.path").isNotNull()).over(release))
        .where("_changed")
        .withColumns(
            {
                "path": F.coalesce("_file.kept_path", "path"),
                "n_bytes": F.coalesce("_file.n_bytes", "n_bytes"),
                "sha256": F.coalesce("_file.sha256", "sha256"),
                "raw_path": F.coalesce("_copy.kept_path", "raw_path"),
                "raw_bytes": F.coalesce("_copy.n_bytes", "raw_bytes"),
                "raw_sha256": F.coalesce("_copy.sha256", "raw_sha256"),
            }
        )
        .select(markers.columns)
    )
    write_markers(lines, root).write.mode("overwrite").format("noop").save()
    return cleaned.select("path", "place", "n_removed", "n_left")


def remove_records(users: DataFrame, root: str, ids_at_once: int = IDS_AT_ONCE) -> DataFrame:
    """Takes the records of ``users`` (distinct ``userId``) out of every staged file and raw copy under ``root``.

    Returns the files that held any, now replaced: ``path``, ``place`` ('<dataset>/<member>', null for a raw copy), and
    the records removed and left. A stopped run leaves each release either as it was or
    clean, and the next one does the rest.
    """
    spark = users.sparkSession
    ship_package(spark)
    passes = -(-users.count() // ids_at_once)
    found = []
    for i in range(passes):
        some = users.where(F.pmod(F.xxhash64("userId"), F.lit(passes)) == i).toArrow()
        ids = np.sort(some["userId"].to_numpy())
        if len(ids):
            found.append(_clean_releases(spark, root, spark.sparkContext.broadcast(ids)))
    if not found:
        return spark.createDataFrame([], "path string, place string, n_removed long, n_left long")
    return reduce(DataFrame.unionByName, found)
