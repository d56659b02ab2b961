"""One archive unzipped by many tasks; all files are made up for the test."""

from __future__ import annotations

import hashlib
import io
import json
import random
import warnings
import zipfile

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from reelrank.sources import archives


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """An archive of sixty members, one of them twice under one name, and how it looks as a raw copy."""
    rng = random.Random(4)
    members = [(f"d/part-{i}/ratings.csv", rng.randbytes(rng.choice([0, 10, 3_000_000 if i < 3 else 50_000]))) for i in range(60)]
    members += [("d/part-7/ratings.csv", b"the later one stays"), ("d/notes.txt", b"x"), ("/etc/other.csv", b"x")]
    body = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(body, "w", zipfile.ZIP_DEFLATED) as zf:
        warnings.simplefilter("ignore")  # zipfile mentions the repeated name
        for name, data in members:
            zf.writestr(name, data)
    return members, body.getvalue(), str(tmp_path_factory.mktemp("staging"))


def test_members_of_one_archive_are_dealt_out(spark, large):
    members, body, root = large
    bodies = spark.createDataFrame([("u", "set", body)], "url string, dataset string, content binary")
    lines = archives.process_releases(bodies, root).collect()
    want = {name: data for name, data in members if name.startswith("d/") and name.endswith(".csv")}
    for name, data in want.items():
        with open(f"{root}/tables/set/{name}", "rb") as f:
            assert f.read() == data
    listed = [name for name, _ in members if name.endswith(".csv")]
    with open(archives.marker_path(root, "u", "set")) as f:
        marked = [json.loads(line) for line in f]
    assert [m["member"] for m in marked] == [r.member for r in lines] == listed
    for line, (_, data) in zip(marked, [m for m in members if m[0].endswith(".csv")]):
        if line["member"].startswith("/"):
            assert line["path"] is None and line["error"] == archives.UNSAFE_NAME
        else:
            assert (line["n_bytes"], line["sha256"]) == (len(data), hashlib.sha256(data).hexdigest())
    copies = archives.read_markers(spark, root).select(*archives._COPY_FIELDS).distinct()
    staged = archives.stage_members(archives.member_entries(copies), f"{root}/again")
    tasks = staged.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == len(listed)


def test_releases_without_members(spark, tmp_path):
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    bodies = [("a", "a", empty.getvalue()), ("b", "b", b"no zip"), ("c", "c", empty.getvalue()[:9])]
    lines = archives.process_releases(spark.createDataFrame(bodies, "url string, dataset string, content binary"), str(tmp_path)).collect()
    assert {r.url: (r.member, bool(r.error)) for r in lines} == {"a": (None, False), "b": (None, True), "c": (None, True)}
    none = spark.createDataFrame([], "url string, dataset string, content binary")
    assert archives.process_releases(none, str(tmp_path)).count() == 0


def test_object_stores_get_files_without_a_rename(tmp_path, monkeypatch):
    class Store(pafs.SubTreeFileSystem):
        def move(self, *_):
            raise AssertionError("object stores cannot rename")

    store = Store(str(tmp_path), pafs.LocalFileSystem())
    monkeypatch.setattr(archives, "filesystem", lambda path: (store, path))
    archives.atomic_write_chunks("a/b.csv", [b"x", b"y"])
    assert (tmp_path / "a" / "b.csv").read_bytes() == b"xy"

    def damaged():
        yield b"x"
        raise EOFError

    with pytest.raises(EOFError):
        archives.atomic_write_chunks("a/c.csv", damaged())
    assert [p.name for p in (tmp_path / "a").iterdir()] == ["b.csv"]
