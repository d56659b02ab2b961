"""Table replacement: readers see the old version or the new one, never a mix or nothing."""

from __future__ import annotations

import ctypes
import os
from pathlib import Path

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from reelrank.sources import tables
from reelrank.sources.tables import read_input, read_table, replace_table, replace_tables, take_snapshot, write_version


def test_replace_creates_then_replaces(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), root, "t")
    assert read_table(spark, root, "t").count() == 3
    replace_table(spark.range(5).withColumn("x", F.lit("new")), root, "t")
    assert read_table(spark, root, "t").columns == ["id", "x"]


def test_failed_write_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), root, "t")
    failing = spark.range(10).withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(1))
    with pytest.raises(Exception):
        replace_table(failing, root, "t")
    assert sorted(r.id for r in read_table(spark, root, "t").collect()) == [0, 1, 2]


def test_replacing_two_tables_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path)
    replace_tables({"a": spark.range(1), "b": spark.range(2)}, root)
    failing = spark.range(4).withColumn("x", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(1))
    with pytest.raises(Exception):
        replace_tables({"a": spark.range(9), "b": failing}, root)
    assert read_table(spark, root, "a").count() == 1 and read_table(spark, root, "b").count() == 2


def test_tables_switch_together_and_later_single_replacements_win(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    replace_tables({"a": spark.range(1), "b": spark.range(1)}, root)

    class Stopped:
        """A file system on which the run is stopped at the publishing step."""

        def __getattr__(self, name):
            return getattr(pafs.LocalFileSystem(), name)

        def open_output_stream(self, path):
            Path(path).write_text('{"a": {"fol')  # part of the file has arrived
            raise KeyboardInterrupt

        def move(self, *_):
            raise AssertionError("object stores cannot rename")

    versions = {name: write_version(spark.range(5), root, name) for name in "ab"}
    with monkeypatch.context() as patched:
        patched.setattr(tables, "filesystem", lambda uri: (Stopped(), uri))
        with pytest.raises(KeyboardInterrupt):
            tables.publish(versions, root)
    assert [read_table(spark, root, n).count() for n in "ab"] == [1, 1]
    replace_table(spark.range(3), root, "a")
    assert [read_table(spark, root, n).count() for n in "ab"] == [3, 1]
    replace_tables({"a": spark.range(7), "b": spark.range(7)}, root, database="joint")
    assert [read_table(spark, root, n).count() for n in "ab"] == [7, 7]
    assert spark.table("joint.b").count() == 7


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "nothing")


def test_catalog_entry_follows_the_current_version(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), root, "scores", database="films")
    assert spark.table("films.scores").count() == 3
    replace_table(spark.range(5), root, "scores", database="films")
    assert spark.table("films.scores").count() == 5
    replace_table(spark.range(2).withColumn("x", F.lit("changed")), root, "scores", database="films")
    assert spark.table("films.scores").columns == ["id", "x"] and spark.table("films.scores").count() == 2


def test_snapshot_holds_a_matching_pair(spark, tmp_path):
    root = str(tmp_path)
    replace_tables({"a": spark.range(1), "b": spark.range(1)}, root)
    began = take_snapshot(spark, root)
    first = began.read("a")
    replace_tables({"a": spark.range(5), "b": spark.range(5)}, root)
    write_version(spark.range(9), root, "a")
    # The reader opens its second table after the replacement, and still gets the first version.
    assert [first.count(), began.read("b").count()] == [1, 1]
    assert [take_snapshot(spark, root).read(n).count() for n in "ab"] == [5, 5]
    assert read_input(spark, began.adding(c=spark.range(3)), "c").count() == 3


def test_rows_of_every_kind_and_no_rows_come_back(spark, tmp_path):
    """Spark writes the comparison itself; a table of no rows keeps its columns."""
    rows = spark.sql(
        """SELECT id, cast(id AS decimal(20, 3)) AS d, timestamp_micros(id) AS t, date_from_unix_date(id) AS day, if(id % 2 = 0, null, 'é') AS s,
        array(struct(id AS x, cast(null AS string) AS y)) AS a, map(id, cast('b' AS binary)) AS m, cast('NaN' AS float) AS f FROM range(3000)"""
    ).repartition(5)
    stored = replace_table(rows, str(tmp_path), "t")
    assert stored.dtypes == rows.dtypes
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    empty = replace_table(rows.limit(0), str(tmp_path), "t", database="kinds")
    assert empty.dtypes == rows.dtypes and empty.count() == 0 and spark.table("kinds.t").count() == 0


def test_repeated_and_failed_tasks_leave_no_rows(spark, tmp_path):
    root = str(tmp_path)
    version = write_version(spark.range(4), root, "t")
    # A file that an attempt left behind after the version was written is in no list.
    spark.range(100).toPandas().to_parquet(f"{root}/{version.folder}/left-behind.parquet")
    tables.publish({"t": version}, root)
    assert read_table(spark, root, "t").count() == 4


IN_MOVED = 0x40 | 0x80


def test_nothing_is_renamed(spark, tmp_path, monkeypatch):
    """The kernel reports every rename out of or into a watched folder, whichever process makes it."""
    libc = ctypes.CDLL(None, use_errno=True)
    watch = libc.inotify_init1(os.O_NONBLOCK)
    names = iter(["1-a", "2-b", "3-both"])
    monkeypatch.setattr(tables, "_stamp", lambda: next(names))
    for folder in (".", "a", "b", "a/1-a", "b/2-b", tables.VERSIONS, "spark"):
        (tmp_path / folder).mkdir(exist_ok=True)
        assert libc.inotify_add_watch(watch, str(tmp_path / folder).encode(), IN_MOVED) >= 0
    replace_tables({"a": spark.range(50), "b": spark.range(50)}, str(tmp_path), database="unmoved")
    assert len(list((tmp_path / "a" / "1-a").iterdir())) > 1
    with pytest.raises(BlockingIOError):
        os.read(watch, 4096)
    # Spark's own writer moves its files into place, which the watch sees.
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/spark")
    assert os.read(watch, 4096)
    os.close(watch)
