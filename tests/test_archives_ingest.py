"""Archives, staging, routing and the ingest round trip on archives built by the test."""

from __future__ import annotations

import csv
import hashlib
import io
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelrank.plans import ingest
from reelrank.sources import archives as arc
from reelrank.sources.tables import read_table


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def _csv(header, rows) -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    return out.getvalue().encode()


RESPONSES = "url string, status int, content binary"


@pytest.fixture(scope="module")
def shards(spark, sf0001):
    """Four releases cut from the smallest loaded tables, plus a broken and a missing one."""
    movies = spark.read.parquet(f"{sf0001}/movies.parquet").collect()
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet").collect()
    bodies = []
    for n in range(4):
        members = {
            "data/": b"",
            "data/movies.csv": _csv(
                ["movieId", "title", "genres"],
                [(m.movieId, m.title, "|".join(m.genres)) for m in movies if m.movieId % 4 == n],
            ),
            "data/ratings.csv": _csv(
                ["userId", "movieId", "rating", "timestamp"],
                [(r.userId, r.movieId, repr(r.rating), r.timestamp) for r in ratings if r.userId % 4 == n],
            ),
            "data/tags.csv": b"userId,movieId,tag,timestamp\n",
            "data/README.txt": b"made up for the test\n",
            "data/UPPER.CSV": b"a,b\n",
            "../outside.csv": b"x\n",
        }
        bodies.append((f"https://example.test/shard-{n}.zip", 200, _zip(members)))
    bodies.append(("https://example.test/cut.zip", 200, _zip({"d/ratings.csv": b"1,2,3,4\n"})[:40]))
    bodies.append(("https://example.test/gone.zip", 404, b"<html>not here</html>"))
    sources = spark.createDataFrame(
        [(u, f"shard-{i}") for i, (u, _, _) in enumerate(bodies)] + [(bodies[0][0], "shard-0"),
                                                                     ("https://example.test/none.zip", "none")],
        "url string, dataset string",
    )
    return sources, spark.createDataFrame(bodies, RESPONSES), movies, ratings


def test_ingest_round_trip_reproduces_tables(spark, shards, tmp_path):
    sources, responses, movies, ratings = shards
    root = str(tmp_path)
    loaded = ingest.ingest(sources, responses, root)
    got = sorted((r.userId, r.movieId, repr(r.rating), r.timestamp) for r in loaded.collect())
    assert got == sorted((r.userId, r.movieId, repr(r.rating), r.timestamp) for r in ratings)
    got_movies = sorted((m.movieId, m.title, tuple(m.genres)) for m in read_table(spark, root, "movies").collect())
    assert got_movies == sorted((m.movieId, m.title, tuple(m.genres)) for m in movies)
    # Raw copies are byte-exact, including the truncated body.
    for url, status, body in responses.collect():
        if status == 200:
            dataset = sources.where(F.col("url") == url).first().dataset
            assert (Path(root) / "raw" / f"{dataset}.zip").read_bytes() == body
    report = {r.dataset: r.outcome for r in read_table(spark, root, "release_report").collect()}
    assert report["shard-0"] == "ok" and report["shard-4"] == "not_zip"
    assert report["shard-5"] == "http_error" and report["none"] == "unreachable"


def test_staging_rejects_unsafe_names_and_skips_other_members(spark, shards, tmp_path):
    sources, responses, _, _ = shards
    staged = ingest.stage_releases(sources, responses, str(tmp_path)).where("member IS NOT NULL").collect()
    members = {r.member for r in staged}
    assert members == {"data/movies.csv", "data/ratings.csv", "data/tags.csv", "../outside.csv"}
    unsafe = [r for r in staged if r.member == "../outside.csv"]
    assert all(r.path is None and r.error for r in unsafe)
    assert not (tmp_path / "outside.csv").exists()
    for r in staged:
        if r.path:
            data = Path(r.path.replace("file:", "")).read_bytes()
            assert len(data) == r.n_bytes and hashlib.sha256(data).hexdigest() == r.sha256


def test_failed_ingest_keeps_previous_tables(spark, shards, tmp_path):
    sources, responses, _, ratings = shards
    root = str(tmp_path)
    ingest.ingest(sources, responses, root)
    only_movies = spark.createDataFrame(
        [("https://example.test/m.zip", 200, _zip({"d/movies.csv": b"movieId,title,genres\n1,a,b\n"}))], RESPONSES
    )
    with pytest.raises(ValueError):
        ingest.ingest(spark.createDataFrame([("https://example.test/m.zip", "m")], "url string, dataset string"),
                      only_movies, root)
    assert read_table(spark, root, "ratings").count() == len(ratings)


def test_list_members_and_fetch_status(spark, shards):
    sources, responses, _, _ = shards
    listed = arc.list_members(responses).collect()
    broken = [r for r in listed if r.url.endswith("cut.zip")]
    assert len(broken) == 1 and broken[0].member is None and broken[0].error
    assert sum(1 for r in listed if r.url.endswith("shard-0.zip")) == 4
    status = {r.url: r for r in arc.fetch_status(sources, responses).collect()}
    assert status["https://example.test/none.zip"].status is None and status["https://example.test/none.zip"].error
    assert status["https://example.test/gone.zip"].error == "http status 404"
    assert status["https://example.test/shard-1.zip"].error is None


class _Answer(io.BytesIO):
    """An HTTP answer made up for the test: ``announced`` bytes promised, ``body`` delivered."""

    def __init__(self, body: bytes, announced: int):
        super().__init__(body)
        self.status, self.headers = 200, {"Content-Length": str(announced)}


def test_download_repeats_cut_off_bodies_and_leaves_no_partial_file(tmp_path, monkeypatch):
    answers = [_Answer(b"abc", 6), _Answer(b"abcdef", 6)]
    monkeypatch.setattr(arc.urllib.request, "urlopen", lambda url, timeout: answers.pop(0))
    monkeypatch.setattr(arc.time, "sleep", lambda seconds: None)
    target = tmp_path / "raw" / "a.zip"
    attempts, answer = arc.download("https://example.test/a.zip", str(target), 1.0, 2)
    assert (attempts, answer.status, answer.size) == (2, 200, 6)
    assert target.read_bytes() == b"abcdef"
    answers.append(_Answer(b"abc", 6))
    other = tmp_path / "raw" / "b.zip"
    assert "3 of 6 bytes" in arc.download("https://example.test/b.zip", str(other), 1.0, 1)[1].error
    assert [p.name for p in other.parent.iterdir()] == ["a.zip"]


def _release_of(rows: str, extra: dict[str, bytes] | None = None) -> bytes:
    return _zip({"d/movies.csv": b"movieId,title,genres\n1,a,b\n",
                 "d/ratings.csv": b"userId,movieId,rating,timestamp\n" + rows.encode()} | (extra or {}))


def _damaged(body: bytes, member: bytes) -> bytes:
    """Deliberately corrupted for the test: a changed byte in the stored data of ``member``."""
    at = body.index(member) + len(member) + 2
    return body[:at] + bytes([body[at] ^ 0xFF]) + body[at + 1 :]


@pytest.mark.parametrize("resume", [False, True])
def test_only_releases_good_in_this_run_are_loaded(spark, tmp_path, resume):
    """The second run sees one release gone, one changed to another body of equal length and one unchanged."""
    root = str(tmp_path)
    urls = [f"https://example.test/{n}.zip" for n in "abc"]
    sources = spark.createDataFrame([(u, u[-5]) for u in urls], "url string, dataset string")
    first = [(u, 200, _release_of(f"{i},1,3.0,9\n")) for i, u in enumerate(urls, 1)]
    ingest.ingest(sources, spark.createDataFrame(first, RESPONSES), root)
    second = [(urls[0], 404, b"gone"), (urls[1], 200, _release_of("7,1,3.0,9\n")), first[2]]
    assert len(second[1][2]) == len(first[1][2])
    loaded = ingest.ingest(sources, spark.createDataFrame(second, RESPONSES), root, resume=resume)
    assert sorted(r.userId for r in loaded.collect()) == [3, 7]
    report = {r.dataset: r.outcome for r in read_table(spark, root, "release_report").collect()}
    assert report == {"a": "http_error", "b": "ok", "c": "ok"}


def test_a_damaged_member_is_rejected_and_the_rest_is_loaded(spark, tmp_path):
    body = _damaged(_release_of("1,1,3.0,9\n", {"d/old_ratings.csv": b"userId\n" + b"5,1,2.0,4\n" * 50}), b"d/old_ratings.csv")
    sources = spark.createDataFrame([("https://example.test/a.zip", "a")], "url string, dataset string")
    responses = spark.createDataFrame([("https://example.test/a.zip", 200, body)], RESPONSES)
    loaded = ingest.ingest(sources, responses, str(tmp_path))
    assert [r.userId for r in loaded.collect()] == [1]
    staged = {r.member: r for r in arc.read_markers(spark, str(tmp_path)).collect()}
    assert staged["d/old_ratings.csv"].path is None and "damaged" in staged["d/old_ratings.csv"].error
    assert {p.name for p in (tmp_path / "tables" / "a" / "d").iterdir() if p.suffix != ".crc"} == {"movies.csv", "ratings.csv"}


def test_a_damaged_member_can_end_the_job_and_keep_the_old_tables(spark, tmp_path):
    root, url = str(tmp_path), "https://example.test/a.zip"
    sources = spark.createDataFrame([(url, "a")], "url string, dataset string")
    ingest.ingest(sources, spark.createDataFrame([(url, 200, _release_of("1,1,3.0,9\n"))], RESPONSES), root)
    body = _damaged(_release_of("2,1,3.0,9\n", {"d/old_ratings.csv": b"userId\n" + b"5,1,2.0,4\n" * 50}), b"d/old_ratings.csv")
    responses = spark.createDataFrame([(url, 200, body)], RESPONSES)
    with pytest.raises(ValueError, match="old_ratings.csv"):
        ingest.ingest(sources, responses, root, on_error="fail")
    assert [r.userId for r in read_table(spark, root, "ratings").collect()] == [1]
    ingest.ingest(sources, responses, root, on_error="skip")
    report = {r.member: (r.outcome, r.n_movies, r.n_ratings) for r in ingest.member_report(arc.read_markers(spark, root), root).collect()}
    assert report == {"d/movies.csv": ("staged", 1, 0), "d/ratings.csv": ("staged", 0, 1), "d/old_ratings.csv": ("damaged", 0, 0)}


def test_report_from_markers_equals_report_from_bodies(spark, shards, odd, tmp_path):
    sources, responses, _, _ = shards
    tables = (spark.read.parquet(f"{odd}/{n}.parquet") for n in ("sources", "archives"))
    for n, (src, served) in enumerate([(sources, responses), tuple(tables)]):
        markers = ingest.stage_releases(src, served, f"{tmp_path}/{n}")
        staged = arc.staged_report(src, arc.answers_of(served), markers)
        assert sorted(map(repr, staged.collect())) == sorted(map(repr, arc.release_report(src, served).collect()))


def test_resume_skips_finished_releases_and_matches_clean_run(spark, shards, tmp_path):
    sources, responses, _, ratings = shards
    root = str(tmp_path)
    first = sources.where(F.col("dataset") == "shard-0")
    ingest.stage_releases(first, responses, root)
    marker = Path(arc.marker_path(root, "https://example.test/shard-0.zip", "shard-0"))
    before = marker.stat().st_mtime_ns
    loaded = ingest.ingest(sources, responses, root, resume=True)
    assert marker.stat().st_mtime_ns == before
    assert loaded.count() == len(ratings)


def test_ingest_from_file_urls_matches_table_served_ingest(spark, shards, tmp_path):
    sources, responses, _, ratings = shards
    served = tmp_path / "served"
    served.mkdir()
    url_of = {}
    for url, status, body in responses.collect():
        if status == 200:
            target = served / url.rsplit("/", 1)[1]
            target.write_bytes(body)
            url_of[url] = target.as_uri()
        else:
            url_of[url] = (served / "absent.zip").as_uri()
    local = spark.createDataFrame(
        [(url_of.get(r.url, (served / "absent.zip").as_uri()), r.dataset) for r in sources.collect()],
        "url string, dataset string",
    )
    root = str(tmp_path / "out")
    loaded = ingest.ingest_from_urls(local, root)
    got = sorted((r.userId, r.movieId, repr(r.rating), r.timestamp) for r in loaded.collect())
    assert got == sorted((r.userId, r.movieId, repr(r.rating), r.timestamp) for r in ratings)
    downloads = {r.dataset: r for r in read_table(spark, root, "downloads").collect()}
    assert downloads["shard-0"].error is None and downloads["shard-5"].error
    assert (Path(root) / "raw" / "shard-1.zip").read_bytes() == (served / "shard-1.zip").read_bytes()
    # A rerun with resume fetches nothing new and loads the same rows.
    again = ingest.ingest_from_urls(local, root, resume=True)
    assert sorted((r.userId, r.movieId, repr(r.rating), r.timestamp) for r in again.collect()) == got


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_release_report_on_the_tables(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    report = ingest.validate_archives(spark, tables_dir).collect()
    sources = spark.read.parquet(f"{tables_dir}/sources.parquet")
    assert len(report) == sources.select("url", "dataset").distinct().count()
    assert sum(r.listed for r in report) == sources.count()
    for r in report:
        assert r.outcome in {"unreachable", "http_error", "empty", "not_zip", "no_ratings", "ok"}
        assert (r.n_csv is None) == (r.outcome in {"unreachable", "http_error", "empty", "not_zip"})
    members = ingest.list_archive_members(spark, tables_dir).collect()
    for r in report:
        if r.n_csv is not None:
            assert r.n_csv == sum(1 for m in members if m.url == r.url and m.member is not None)
