"""Erasing users: what stays in files and tables, byte for byte, after a whole ingest of made-up releases."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import numpy as np
import pytest

from reelrank.operators.model import load_model, store_model
from reelrank.plans import erasure, ingest
from reelrank.sources.archives import read_markers
from reelrank.sources.record_removal import kept_chunks, remove_records
from reelrank.sources.tables import read_table

# Made-up records: a missing header, odd line ends, quoted ids and line breaks, bytes that are not UTF-8, and ids that are none.
RATINGS = [
    (7, b"7,1,4.0,10\r\n"),
    (None, b"\r\n"),
    (8, b'"8",1,"3\r\n.5",11\n'),
    (7, b' 7 ,x,"not, a\nrating",\xff\r'),
    (None, b"7.0,1,3.5,12\n"),
    (9, b"+9,2,5.0,13\n"),
    (None, b"userId,movieId,rating,timestamp\n"),
    (7, b"0_7"),
]
MOVIES = b"movieId,title,genres\n7,Made up,Drama\n7,Too short\n"
TAGS = b"userId,movieId,tag,timestamp\n9,1,fun,3\n"


def _without(*users: int) -> bytes:
    return b"".join(data for user, data in RATINGS if user not in users)


def test_records_that_stay_keep_their_bytes():
    for users in ([7], [8], [7, 8, 9], [1, 10]):
        tally = Counter()
        data = io.BytesIO(b"".join(data for _, data in RATINGS))
        assert b"".join(kept_chunks(data, np.array(users), tally)) == _without(*users)
        gone = sum(user in users for user, _ in RATINGS)
        assert (tally["removed"], tally["left"]) == (gone, len(RATINGS) - 1 - gone)


@pytest.fixture
def root(spark, tmp_path):
    """An output folder after an ingest, with a model and recommendations."""
    body = io.BytesIO()
    with zipfile.ZipFile(body, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in {"ratings.csv": b"".join(d for _, d in RATINGS), "movies.csv": MOVIES, "tags.csv": TAGS, "notes.txt": b"7,1"}.items():
            zf.writestr(f"r/{name}", data)
    sources = spark.createDataFrame([("u", "d"), ("v", "cut")], "url string, dataset string")
    bodies = [("u", 200, body.getvalue()), ("v", 200, body.getvalue()[:50])]
    ingest.ingest(sources, spark.createDataFrame(bodies, "url string, status int, content binary"), str(tmp_path))
    store_model(spark.createDataFrame([("user", 7, [1.0]), ("movie", 7, [2.0])], "kind string, id long, features array<float>"), str(tmp_path), "m")
    return str(tmp_path)


def _zipped(path: str) -> dict[str, bytes]:
    with zipfile.ZipFile(path) as zf:
        assert zf.testzip() is None
        return {name: zf.read(name) for name in zf.namelist()}


def test_everything_about_a_user_goes_and_the_rest_stays(spark, root):
    users = spark.createDataFrame([(7,), (7,), (None,)], "userId long")
    before = _zipped(f"{root}/raw/d.zip")
    places = {row.place: (row.n_removed, row.n_left) for row in erasure.erase_users(users, root).collect()}
    assert places["d/r/ratings.csv"] == (3, 4)
    assert places["models/m"] == (1, 1)
    assert {"quarantine", "parsed_ratings"} <= places.keys() and "movies" not in places

    lines = {line.member: line for line in read_markers(spark, root).where("member IS NOT NULL").collect()}
    with open(lines["r/ratings.csv"].path, "rb") as f:
        assert f.read() == _without(7)
    assert _zipped(lines["r/movies.csv"].raw_path) == before | {"r/ratings.csv": _without(7)}
    assert [row.kind for row in load_model(spark, root, "m").collect()] == ["movie"]
    # A rejected record of a movie file begins with a movie's id.
    assert [row.raw for row in read_table(spark, root, "quarantine").where("raw LIKE '%7,%'").collect()] == ["7,Too short"]

    old = {row.path for row in read_table(spark, root, erasure.TO_DELETE).collect()}
    assert {f"{root}/raw/d.zip", f"{root}/raw/cut.zip", f"{root}/tables/d/r/ratings.csv"} <= old
    current = {line.path for line in lines.values()} | {line.raw_path for line in lines.values()}
    current |= {path.removeprefix("file://") for path in read_table(spark, root, "quarantine").inputFiles()}
    assert not old & current and any("/quarantine/" in path for path in old)
    assert erasure.erase_users(users, root).count() == 0


def test_many_users_are_taken_in_several_passes(spark, root):
    users = spark.createDataFrame([(7,), (8,), (9,), (10,)], "userId long")
    found = remove_records(users, root, ids_at_once=1).where("place = 'd/r/ratings.csv'")
    assert sum(row.n_removed for row in found.collect()) == 5
    path = read_markers(spark, root).where("member = 'r/ratings.csv'").first().path
    with open(path, "rb") as f:
        assert f.read() == _without(7, 8, 9)
    assert remove_records(users, root).count() == 0
