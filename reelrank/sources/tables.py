"""Reading input tables, and stored tables that are replaced in one step.

A version of a stored table is a list of its data files. The list is written last, in
one small file, which makes the version current; a file can list several tables,
which then change together::

    <root>/<table>/<sortable time>-<random>/<partition>-<random>.parquet
    <root>/_versions/<sortable time>-<random>.<table>+<table>.json

Data files are written under their final names, so nothing is ever renamed and
this works on object stores as they are. Files that a failed task or a stopped
run leaves behind are in no list, so no reader sees them. Old versions stay in place for
readers that began on them; removing them is left to the operator's retention policy.

A :class:`Snapshot` fixes one version of every table in a folder. Every job takes one in place of
its folder of input tables.

Files and folders are reached through ``pyarrow.fs``, which speaks to local disks, HDFS
and object stores alike.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import ship_package

VERSIONS = "_versions"
# Rows are held until they fill a row group of about this size; every task that writes holds this much.
ROW_GROUP_BYTES = 16 * 1024 * 1024
# What turns Arrow batches into others inside a task, and the schema of its rows.
Maker = tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], StructType]


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The pyarrow filesystem and in-filesystem path for a URI or plain path."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path if parsed.scheme == "file" else uri
    return pafs.FileSystem.from_uri(uri)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def _stamp() -> str:
    """A name that sorts by time and is not given twice."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------------------
# Reading


@dataclass(frozen=True)
class Version:
    """One version of a stored table: its folder, its data files in it, its schema, and what its writer noted."""

    folder: str
    files: list[str]
    schema: str
    note: dict


@dataclass(frozen=True)
class Snapshot:
    """One version of every table stored under a folder, fixed at the time it was taken.

    Tables replaced together are seen together, and replacements that come later are not seen.
    """

    spark: SparkSession
    root: str
    versions: dict[str, Version]
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def version(self, name: str) -> Version:
        if name not in self.versions:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        return self.versions[name]

    def read(self, name: str, partitions: set[int] | None = None) -> DataFrame:
        """A table, or only the files that certain partitions of it were written to."""
        if name in self.frames:
            return self.frames[name]
        version = self.version(name)
        schema = StructType.fromJson(json.loads(version.schema))
        files = [f for f in version.files if partitions is None or int(f.partition("-")[0]) in partitions]
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[_join(self.root, version.folder, f) for f in files])

    def adding(self, **frames: DataFrame) -> Snapshot:
        """The same snapshot with further tables, or others in their place."""
        return replace(self, frames={**self.frames, **frames})


# What every job takes: a folder of ``<name>.parquet`` files, or a snapshot of stored tables.
Tables = str | Snapshot


def take_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The current version of every table under ``root``, found in one listing."""
    fs, path = filesystem(_join(root, VERSIONS))
    listed = fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
    found: dict[str, Version] = {}
    for info in sorted(listed, key=lambda i: i.base_name, reverse=True):
        names = {unquote(n) for n in info.base_name.removesuffix(".json").partition(".")[2].split("+")}
        if names <= found.keys():
            continue
        with fs.open_input_stream(info.path) as f:
            try:
                tables = json.loads(f.read())
            except ValueError:
                continue  # still being written, or left behind by a stop
        found = {**{name: Version(**version) for name, version in tables.items()}, **found}
    return Snapshot(spark, root, found)


def input_path(tables: Tables, name: str) -> str:
    """Folder or file of one input table."""
    if isinstance(tables, Snapshot):
        return _join(tables.root, tables.version(name).folder)
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """One input table, of a folder of ``<name>.parquet`` files or of a snapshot of stored tables."""
    return tables.read(name) if isinstance(tables, Snapshot) else spark.read.parquet(input_path(tables, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a stored table; fails when the table was never stored."""
    return take_snapshot(spark, root).read(name)


# ---------------------------------------------------------------------------
# Writing


def write_version(df: DataFrame, root: str, name: str, note: dict | None = None, maker: Maker | None = None) -> Version:
    """Write the rows of ``df`` as data files of a new version of table ``name``, which no reader sees yet.

    Every task attempt writes a file of its own name and reports it when it is complete, so repeated tasks do no harm.
    With ``maker``, the rows written are those that it makes of ``df``. It runs in the Python process that writes
    them; as a step of its own (``mapInArrow``) it would take a second process in every task.
    """
    ship_package(df.sparkSession)
    make, schema = maker or (iter, df.schema)
    version = Version(f"{name}/{_stamp()}", [], schema.json(), note or {})
    folder = _join(root, version.folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        file = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.parquet"
        writer, held, size = None, [], 0

        def flush() -> None:
            writer.write_table(pa.Table.from_batches(held))
            held.clear()

        for batch in make(batches):
            if not batch.num_rows:
                continue
            if writer is None:
                fs.create_dir(path, recursive=True)
                writer = pq.ParquetWriter(_join(path, file), batch.schema, filesystem=fs, compression="zstd")
            held.append(batch)
            size += batch.nbytes
            if size >= ROW_GROUP_BYTES:
                flush()
                size = 0
        if writer is not None:
            if held:
                flush()
            writer.close()
            # The process stays for later tasks; what Arrow keeps for them would add up over all of an executor's.
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_pydict({"file": [file]})

    version.files.extend(sorted(row.file for row in df.mapInArrow(write, "file string").collect()))
    fs, path = filesystem(folder)
    if not version.files:
        version.files.append("000000-empty.parquet")
        fs.create_dir(path, recursive=True)
        pq.write_table(to_arrow_schema(schema).empty_table(), _join(path, version.files[0]), filesystem=fs)
    # A name in a catalogue stands for the whole folder, so what failed tasks of this run left there is removed.
    for info in fs.get_file_info(pafs.FileSelector(path)):
        if info.base_name not in version.files:
            fs.delete_file(info.path)
    return version


def publish(versions: dict[str, Version], root: str) -> None:
    """Make written versions current, all in one step."""
    fs, path = filesystem(_join(root, VERSIONS))
    fs.create_dir(path, recursive=True)
    names = "+".join(quote(name, safe="") for name in versions)
    with fs.open_output_stream(_join(path, f"{_stamp()}.{names}.json")) as out:
        out.write(json.dumps({name: vars(version) for name, version in versions.items()}).encode())


def replace_tables(frames: dict[str, DataFrame], root: str, database: str | None = None) -> dict[str, DataFrame]:
    """Replace several tables in one step, and only if every new version is written whole; returns the stored rows.

    A stop at any moment before leaves all tables at their previous versions. With
    ``database``, each table is also found there under its name. Those names follow afterwards one by one: readers that need
    tables of one version take a snapshot.
    """
    versions = {name: write_version(df, root, name) for name, df in frames.items()}
    publish(versions, root)
    spark = next(iter(frames.values())).sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, version in versions.items():
            folder = _join(root, version.folder)
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{folder}`")
    stored = Snapshot(spark, root, versions)
    return {name: stored.read(name) for name in frames}


def store_made(df: DataFrame, maker: Maker, root: str, name: str) -> DataFrame:
    """Replace one table with the rows that ``maker`` makes of ``df``, made and written by the same processes."""
    versions = {name: write_version(df, root, name, maker=maker)}
    publish(versions, root)
    return Snapshot(df.sparkSession, root, versions).read(name)


def replace_table(df: DataFrame, root: str, name: str, database: str | None = None) -> DataFrame:
    """Replace one table; see :func:`replace_tables`."""
    return replace_tables({name: df}, root, database)[name]
