"""Release archives: manifest, fetch, raw copies, member listing and staging.

A release is a zip served at a URL. The manifest (``url, dataset``) drives
everything; bodies are either fetched over HTTP(S)/file URLs by
:func:`download_releases` or read from a table of already-fetched responses
(``url, status, content``), which is how a crawl cache or a test serves them.

Bodies and members are handled inside Arrow tasks: the Catalyst optimiser cannot look
into a zip, so the CSV-suffix test is applied while listing members and skipped members
are never inflated. Staging first reads only each archive's directory, at its
end; the members are then dealt out over all tasks, each of which reads the byte ranges of
its own, so one large archive is unzipped by many tasks.

Where a file can be seen while it is written (local disks, HDFS), it is written under a
hidden temporary name and renamed into place, so a stopped task never leaves a half-written file under the
final name. Object stores show a file only once it is complete, and get it under its final name at once.
"""

from __future__ import annotations

import hashlib
import http.client
import io
import json
import re
import time
import urllib.error
import urllib.request
import uuid
import zipfile
import zlib
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import raw_copy_path, stage_dir_path
from ..session import checkpoint_root, ship_package
from .tables import filesystem

CHUNK = 1 << 20
CSV_SUFFIX = ".csv"
UNSAFE_NAME = "unsafe member name"
DAMAGED = "damaged member"
CUT_OFF = "cut off"
# An archive up to this size has no room for a member.
SMALLEST_MEMBER = 98
SHOWS_UNFINISHED = (pafs.LocalFileSystem, pafs.HadoopFileSystem)
# A task unzips about this much, unless there are fewer bytes than that for every core.
BYTES_PER_TASK = 256 << 20
# What reading a damaged, encrypted or oddly compressed member raises; a failed write raises OSError instead.
DAMAGED_MEMBER = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError)


# ---------------------------------------------------------------------------
# Helpers used inside tasks


def is_unsafe_member(name: str) -> bool:
    """True for an absolute member name or one with a '..' segment."""
    normalised = name.replace("\\", "/")
    return normalised.startswith("/") or bool(re.match(r"^[A-Za-z]:", normalised)) or ".." in normalised.split("/")


def csv_members(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Members whose stored name ends in '.csv' (case-sensitive), folders excluded."""
    return [i for i in zf.infolist() if not i.is_dir() and i.filename.endswith(CSV_SUFFIX)]


def open_zip(body: bytes | None) -> tuple[zipfile.ZipFile | None, str | None]:
    """The zip of a body, or the reason it does not open."""
    if not body:
        return None, "empty body"
    try:
        return zipfile.ZipFile(io.BytesIO(body)), None
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError) as exc:
        return None, f"not a complete zip: {exc}"


def atomic_write_chunks(path: str, chunks) -> tuple[int, str]:
    """Write byte chunks to ``path`` in one step; returns (size, sha256).

    When the chunks or the write fail, what was written is removed.
    """
    fs, fpath = filesystem(path)
    parent, name = fpath.rsplit("/", 1)
    fs.create_dir(parent, recursive=True)
    renamed = isinstance(fs, SHOWS_UNFINISHED)
    tmp = f"{parent}/.{name}.tmp-{uuid.uuid4().hex}" if renamed else fpath
    digest = hashlib.sha256()
    size = 0
    try:
        with fs.open_output_stream(tmp) as out:
            for chunk in chunks:
                digest.update(chunk)
                size += len(chunk)
                out.write(chunk)
    except Exception:
        if fs.get_file_info(tmp).type == pafs.FileType.File:
            fs.delete_file(tmp)
        raise
    if renamed:
        fs.move(tmp, fpath)
    return size, digest.hexdigest()


def _member_chunks(zf: zipfile.ZipFile, info: zipfile.ZipInfo):
    with zf.open(info) as src:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                return
            yield chunk


def _member_digest(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, str]:
    digest = hashlib.sha256()
    size = 0
    for chunk in _member_chunks(zf, info):
        digest.update(chunk)
        size += len(chunk)
    return size, digest.hexdigest()


def _batch(schema: T.StructType, rows: list[dict]) -> pa.RecordBatch:
    arrow_schema = pa.schema(
        [
            pa.field(
                f.name,
                {
                    T.StringType: pa.string(),
                    T.LongType: pa.int64(),
                    T.IntegerType: pa.int32(),
                    T.BooleanType: pa.bool_(),
                    T.BinaryType: pa.binary(),
                }[type(f.dataType)],
            )
            for f in schema.fields
        ]
    )
    return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)


# ---------------------------------------------------------------------------
# Manifest and fetch


def source_manifest(sources: DataFrame, root: str, prefix: str = "tables") -> DataFrame:
    """One row per distinct (url, dataset) with its listing count, raw-copy path and staging folder."""
    return sources.groupBy("url", "dataset").agg(F.count(F.lit(1)).alias("listed")).select(
        "url",
        "dataset",
        "listed",
        raw_copy_path(root, "dataset").alias("raw_path"),
        stage_dir_path(root, prefix, "dataset").alias("stage_dir"),
    )


def fetch_status(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Per distinct url of the manifest: status, body size and SHA-256, and the failure if any.

    ``responses`` (``url, status, content``) holds what each address served;
    an address without a row did not answer. Size and digest are computed on
    the response side before the join, so bodies never cross the shuffle.
    """
    served = responses.select(
        "url",
        F.col("status").cast("int").alias("status"),
        F.length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    urls = sources.select("url").distinct()
    joined = urls.join(served, "url", "left")
    error = (
        F.when(F.col("status").isNull(), F.lit("no answer"))
        .when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
        .when(F.coalesce(F.col("n_bytes"), F.lit(0)) == 0, F.lit("empty body"))
    )
    return joined.select("url", "status", "n_bytes", "sha256", error.alias("error"))


def good_bodies(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct (url, dataset) pairs whose response is status 200 with a non-empty body, with the body."""
    releases = sources.select("url", "dataset").distinct()
    ok = responses.where((F.col("status") == 200) & (F.length("content") > 0)).select("url", "content")
    return releases.join(ok, "url")


# ---------------------------------------------------------------------------
# Raw copies

_RAW_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)


def raw_copies(sources: DataFrame, responses: DataFrame, root: str) -> DataFrame:
    """Write each good body unchanged to ``<root>/raw/<dataset>.zip``; one row per written copy.

    Truncated zips are copied as they are: the copy keeps what was served.
    """
    ship_package(sources.sparkSession)
    bodies = good_bodies(sources, responses).withColumn("path", raw_copy_path(root, "dataset"))

    def run(batches):
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                body = batch.column("content")[i].as_py()
                path = batch.column("path")[i].as_py()
                n, digest = atomic_write_chunks(path, [body])
                rows.append(
                    {
                        "dataset": batch.column("dataset")[i].as_py(),
                        "url": batch.column("url")[i].as_py(),
                        "path": path,
                        "n_bytes": n,
                        "sha256": digest,
                    }
                )
            yield _batch(_RAW_SCHEMA, rows)

    return bodies.select("dataset", "url", "path", "content").repartition("url").mapInArrow(run, _RAW_SCHEMA)


# ---------------------------------------------------------------------------
# Members

_MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def list_members(responses: DataFrame) -> DataFrame:
    """CSV members of every status-200 body, with uncompressed size and SHA-256, without staging them.

    A body that is empty or not a complete zip gives one row with a null
    member and the reason in ``error``.
    """
    ship_package(responses.sparkSession)
    bodies = responses.where(F.col("status") == 200).select("url", "content")

    def run(batches):
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                url = batch.column("url")[i].as_py()
                zf, problem = open_zip(batch.column("content")[i].as_py())
                if zf is None:
                    rows.append({"url": url, "member": None, "n_bytes": None, "sha256": None, "error": problem})
                    continue
                with zf:
                    for info in csv_members(zf):
                        try:
                            n, digest = _member_digest(zf, info)
                            rows.append({"url": url, "member": info.filename, "n_bytes": n, "sha256": digest, "error": None})
                        except DAMAGED_MEMBER as exc:
                            rows.append(
                                {"url": url, "member": info.filename, "n_bytes": None, "sha256": None, "error": f"unreadable member: {exc}"}
                            )
            yield _batch(_MEMBERS_SCHEMA, rows)

    return bodies.repartition("url").mapInArrow(run, _MEMBERS_SCHEMA)


# ---------------------------------------------------------------------------
# Release report

_INSPECT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("opens", T.BooleanType()),
        T.StructField("empty", T.BooleanType()),
        T.StructField("n_csv", T.LongType()),
        T.StructField("unsafe", T.LongType()),
        T.StructField("has_ratings", T.BooleanType()),
    ]
)


def inspect_bodies(responses: DataFrame) -> DataFrame:
    """Per status-200 response: whether the body is empty, opens as a zip, and its CSV member counts."""
    ship_package(responses.sparkSession)
    bodies = responses.where(F.col("status") == 200).select("url", "content")

    def run(batches):
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                body = batch.column("content")[i].as_py()
                row = {"url": batch.column("url")[i].as_py(), "opens": False, "empty": not body,
                       "n_csv": None, "unsafe": None, "has_ratings": False}
                zf, _ = open_zip(body)
                if zf is not None:
                    with zf:
                        members = csv_members(zf)
                        row.update(
                            opens=True,
                            n_csv=len(members),
                            unsafe=sum(1 for m in members if is_unsafe_member(m.filename)),
                            has_ratings=any("ratings.csv" in m.filename for m in members),
                        )
                rows.append(row)
            yield _batch(_INSPECT_SCHEMA, rows)

    return bodies.repartition("url").mapInArrow(run, _INSPECT_SCHEMA)


def _report(releases: DataFrame) -> DataFrame:
    """The report's columns; ``outcome`` is the first of the failures that holds, else ok."""
    outcome = (
        F.when(F.col("status").isNull(), F.lit("unreachable"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("empty"), F.lit("empty"))
        .when(~F.col("opens"), F.lit("not_zip"))
        .when(~F.col("has_ratings"), F.lit("no_ratings"))
        .otherwise(F.lit("ok"))
    )
    return releases.select("url", "dataset", "listed", "status", outcome.alias("outcome"), "n_csv", "unsafe")


def _listed(sources: DataFrame) -> DataFrame:
    return sources.groupBy("url", "dataset").agg(F.count(F.lit(1)).alias("listed"))


def release_report(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Whether each distinct (url, dataset) of the manifest can be ingested, and why not.

    ``outcome`` is the first of: unreachable, http_error, empty, not_zip,
    no_ratings, ok. ``n_csv`` and ``unsafe`` are null unless the zip opens.
    """
    status = responses.select("url", F.col("status").cast("int").alias("status"))
    return _report(_listed(sources).join(status, "url", "left").join(inspect_bodies(responses), "url", "left"))


def staged_report(sources: DataFrame, answers: DataFrame, markers: DataFrame) -> DataFrame:
    """The same report for releases already staged, from their markers: no body is read again.

    ``answers`` holds ``url, status, raw_sha256`` (null for an empty body), and
    ``dataset`` when a url was asked once per dataset.
    """
    asked = [c for c in ("url", "dataset") if c in answers.columns]
    staged = markers.groupBy("url", "dataset").agg(
        F.max(F.col("member").isNotNull() | F.col("error").isNull()).alias("opens"),
        F.count("member").alias("members"),
        F.count_if(F.col("error") == UNSAFE_NAME).alias("unsafe_members"),
        F.coalesce(F.max(F.col("member").contains("ratings.csv")), F.lit(False)).alias("has_ratings"),
    )
    return _report(
        _listed(sources)
        .join(answers.withColumn("empty", F.col("raw_sha256").isNull()), asked, "left")
        .join(staged, ["url", "dataset"], "left")
        .withColumn("n_csv", F.when(F.col("opens"), F.col("members")))
        .withColumn("unsafe", F.when(F.col("opens"), F.col("unsafe_members")))
    )


def answers_of(responses: DataFrame) -> DataFrame:
    """``url, status, raw_sha256`` of each response; the digest is null for an empty body."""
    digest = F.when(F.length("content") > 0, F.sha2("content", 256))
    return responses.select("url", F.col("status").cast("int").alias("status"), digest.alias("raw_sha256"))


# ---------------------------------------------------------------------------
# Fused release processing with completion markers

RELEASE_MARKERS = "release_markers"

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("raw_path", T.StringType()),
        T.StructField("raw_bytes", T.LongType()),
        T.StructField("raw_sha256", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def marker_path(root: str, url: str, dataset: str) -> str:
    """Where the completion marker of one release lives."""
    key = hashlib.sha256(f"{url}\n{dataset}".encode()).hexdigest()[:32]
    return f"{root}/{RELEASE_MARKERS}/{key}.json"


_COPY_FIELDS = ("url", "dataset", "raw_path", "raw_bytes", "raw_sha256")
# A marker line with the member's place in the archive (null when there is nothing to write).
_ENTRY_SCHEMA = T.StructType([*MARKER_SCHEMA.fields, T.StructField("place", T.LongType())])


def process_releases(bodies: DataFrame, root: str, prefix: str = "tables") -> DataFrame:
    """Raw copy of each release's body (``url, dataset, content``), then its staging from that copy.

    See :func:`stage_raw_copies` for the result.
    """
    ship_package(bodies.sparkSession)
    with_paths = bodies.select("url", "dataset", "content", raw_copy_path(root, "dataset").alias("raw_path"))

    def copy(release: pa.Table) -> pa.Table:
        copies = []
        for url, dataset, content, raw_path in zip(*release.columns):
            # A view of the body, not another copy of it.
            raw_bytes, raw_sha = atomic_write_chunks(raw_path.as_py(), [memoryview(content.as_buffer())])
            values = (url.as_py(), dataset.as_py(), raw_path.as_py(), raw_bytes, raw_sha)
            copies.append(dict(zip(_COPY_FIELDS, values)))
        return pa.Table.from_batches([_batch(_ENTRY_SCHEMA, [entry for row in copies for entry in _entries_of(row)])])

    # Grouped, so that a task holds one release's body at a time instead of a batch of many.
    return _stage_entries(with_paths.groupBy("url", "dataset").applyInArrow(copy, _ENTRY_SCHEMA), root, prefix)


def _entries_of(copy: dict) -> list[dict]:
    """The marker lines of one raw copy before anything is staged, see :func:`member_entries`."""
    base = {**dict.fromkeys(_ENTRY_SCHEMA.names), **copy}
    fs, path = filesystem(copy["raw_path"])
    with fs.open_input_file(path) as handle:
        try:
            # zipfile looks for a longer directory before the start of an archive that holds nothing.
            source = handle if handle.size() > SMALLEST_MEMBER else io.BytesIO(handle.read())
            members = csv_members(zipfile.ZipFile(source))
        except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError) as exc:
            return [{**base, "error": f"not a complete zip: {exc}" if copy["raw_bytes"] else "empty body"}]
    rows = []
    for place, info in enumerate(members):
        unsafe = UNSAFE_NAME if is_unsafe_member(info.filename) else None
        rows.append({**base, "member": info.filename, "n_bytes": info.file_size, "error": unsafe, "place": place})
    return rows or [base]


def member_entries(copies: DataFrame) -> DataFrame:
    """The CSV members in the directory of each raw copy, one row each; no member is read.

    A copy that does not open or holds no CSV member has one row without a member.
    """

    def run(batches):
        for batch in batches:
            yield _batch(_ENTRY_SCHEMA, [entry for row in batch.to_pylist() for entry in _entries_of(row)])

    return copies.select(*_COPY_FIELDS).mapInArrow(run, _ENTRY_SCHEMA)


def stage_members(entries: DataFrame, root: str, prefix: str = "tables") -> DataFrame:
    """Write every safe member of the entries to the staging area, each archive's dealt out over many tasks.

    Returns the entries with path, size and digest of what was written. A damaged member is recorded with its reason and the
    others are staged; a write that fails ends the task, so that Spark runs it again.
    """
    spark = entries.sparkSession
    total = entries.agg(F.count("*").alias("n"), F.sum("n_bytes").alias("bytes")).first()
    wanted = max(spark.sparkContext.defaultParallelism, (total["bytes"] or 0) // BYTES_PER_TASK)
    release = ["url", "dataset"]
    dealt = (
        entries.withColumn("stage_dir", stage_dir_path(root, prefix, "dataset"))
        # Members of one name go to one task, in their order, so that the last one stays.
        .repartition(max(1, min(total["n"], wanted)), *release, "member")
        .sortWithinPartitions(*release, "place")
    )

    def run(batches):
        opened, handle, members = None, None, []
        for batch in batches:
            lines = []
            for row in batch.to_pylist():
                stage_dir = row.pop("stage_dir")
                if row["member"] is not None and row["error"] is None:
                    if opened != row["raw_path"]:
                        if handle is not None:
                            handle.close()
                        fs, path = filesystem(row["raw_path"])
                        opened, handle = row["raw_path"], fs.open_input_file(path)
                        zf = zipfile.ZipFile(handle)
                        members = csv_members(zf)
                    path = f"{stage_dir}/{row['member']}"
                    try:
                        row["n_bytes"], row["sha256"] = atomic_write_chunks(path, _member_chunks(zf, members[row["place"]]))
                        row["path"] = path
                    except DAMAGED_MEMBER as exc:
                        row["error"] = f"{DAMAGED}: {exc}"
                lines.append(row)
            yield _batch(_ENTRY_SCHEMA, lines)
        if handle is not None:
            handle.close()

    return dealt.mapInArrow(run, _ENTRY_SCHEMA)


def write_markers(lines: DataFrame, root: str) -> DataFrame:
    """Writes the completion marker of each release from its lines, in order of ``place``; returns the lines."""

    def mark(lines: pa.Table) -> pa.Table:
        lines = lines.sort_by("place").select(MARKER_SCHEMA.names)
        rows = lines.to_pylist()
        payload = "".join(json.dumps(row) + "\n" for row in rows).encode()
        atomic_write_chunks(marker_path(root, rows[0]["url"], rows[0]["dataset"]), [payload])
        return lines

    return lines.groupBy("url", "dataset").applyInArrow(mark, MARKER_SCHEMA)


def stage_raw_copies(copies: DataFrame, root: str, prefix: str = "tables") -> DataFrame:
    """Unzip and stage releases from their raw copies (``url, dataset, raw_path, raw_bytes, raw_sha256``).

    When all members of a release are staged, its completion marker is written, in one step: JSON lines of
    what was written, in the archive's order. Its presence proves that the release is finished.
    Returns one row per marker line (see ``MARKER_SCHEMA``); a release with no CSV member has one line with a null member.
    """
    ship_package(copies.sparkSession)
    return _stage_entries(member_entries(copies.where(F.col("raw_path").isNotNull())), root, prefix)


def _stage_entries(entries: DataFrame, root: str, prefix: str) -> DataFrame:
    checkpoint_root(entries.sparkSession)
    # Kept, so that copying and listing happen once.
    return write_markers(stage_members(entries.checkpoint(), root, prefix), root)


_DOWNLOAD_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("raw_path", T.StringType()),
        T.StructField("raw_bytes", T.LongType()),
        T.StructField("raw_sha256", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class CutOff(EOFError):
    """A body that ended, or whose connection broke, after ``size`` bytes and before the announced length."""

    def __init__(self, size: int, reason: str):
        super().__init__(reason)
        self.size = size


class Answer(NamedTuple):
    """What one request brought: ``size`` is the body's length; ``sha256`` is given only for a body that was kept."""

    status: int | None
    size: int | None
    sha256: str | None
    error: str | None
    again: bool = False


def _download_chunks(resp):
    """The body in chunks; raises CutOff when the connection breaks or ends before the announced length."""
    announced = resp.headers.get("Content-Length")
    size = 0
    while True:
        try:
            chunk = resp.read(CHUNK)
        except (http.client.HTTPException, OSError) as exc:
            raise CutOff(size, f"connection broke after {size} bytes: {exc}") from exc
        if not chunk:
            break
        size += len(chunk)
        yield chunk
    if announced is not None and size != int(announced):
        raise CutOff(size, f"{size} of {announced} bytes arrived")


def _download_once(url: str, path: str, timeout: float, open_url) -> Answer:
    try:
        resp = open_url(url, timeout=timeout)
    except urllib.error.HTTPError as exc:
        resp = exc  # an answer as well, with a status and a body
    except (http.client.HTTPException, OSError, ValueError) as exc:
        return Answer(None, None, None, f"no answer: {exc}", again=True)
    with resp:
        status = getattr(resp, "status", None) or 200
        try:
            if status != 200:
                size = sum(map(len, _download_chunks(resp)))
                return Answer(status, size, None, f"http status {status}", again=status >= 500)
            size, digest = atomic_write_chunks(path, _download_chunks(resp))
        except CutOff as exc:
            return Answer(status, exc.size, None, f"{CUT_OFF}: {exc}", again=True)
    return Answer(status, size, digest, None if size else "empty body")


def download(url: str, path: str, timeout: float, attempts: int, open_url=None, pause: float = 1.0) -> tuple[int, Answer]:
    """Streams one url into ``path``; returns the attempts made and the last answer.

    Connection faults, cut-off bodies and server errors (5xx) are tried again,
    after ``pause`` seconds and twice as long each time; other answers are final. A failed write raises.
    """
    for attempt in range(1, attempts + 1):
        answer = _download_once(url, path, timeout, open_url or urllib.request.urlopen)
        if not answer.again or attempt == attempts:
            break
        time.sleep(pause * 2 ** (attempt - 1))
    return attempt, answer


def download_releases(
    releases: DataFrame, root: str, timeout: float = 60.0, attempts: int = 3, open_url=None, pause: float = 1.0
) -> DataFrame:
    """Fetch each distinct url once, streaming the body into its raw copy(ies).

    ``releases`` holds ``url, dataset``. The body goes straight from the
    connection to ``<root>/raw/<dataset>.zip`` (hidden temporary name, then a
    rename), so its size is not bounded by memory or a binary cell; a url
    listed under several datasets is copied file-to-file for the others.
    Returns one row per (url, dataset): the attempts made, status and body
    length of the last answer, the raw copy with its size and SHA-256, and
    the failure, if any. Failed and cut-off downloads leave no copy behind.
    ``open_url`` takes (url, timeout) and answers like ``urllib.request.urlopen``, the default.
    """
    ship_package(releases.sparkSession)
    per_url = releases.select("url", "dataset").distinct().groupBy("url").agg(
        F.sort_array(F.collect_set("dataset")).alias("datasets")
    )

    def run(batches):
        for batch in batches:
            rows = []
            for url, datasets in zip(batch.column("url").to_pylist(), batch.column("datasets").to_pylist()):
                paths = [f"{root}/raw/{d}.zip" for d in datasets]
                made, (status, size, digest, error, _) = download(url, paths[0], timeout, attempts, open_url, pause)
                for d, path in zip(datasets, paths):
                    if error is None and path != paths[0]:
                        fs, src = filesystem(paths[0])
                        atomic_write_chunks(path, _file_chunks(fs, src))
                    rows.append({"url": url, "dataset": d, "attempts": made, "status": status, "n_bytes": size,
                                 "raw_path": path if error is None else None,
                                 "raw_bytes": size if error is None else None,
                                 "raw_sha256": digest if error is None else None, "error": error})
            yield _batch(_DOWNLOAD_SCHEMA, rows)

    return per_url.repartition("url").mapInArrow(run, _DOWNLOAD_SCHEMA)


def _file_chunks(fs, path):
    with fs.open_input_stream(path, compression=None) as src:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                return
            yield chunk


def read_markers(spark, root: str) -> DataFrame:
    """Lines of every completion marker under ``root`` (empty when none was written)."""
    fs, path = filesystem(f"{root}/{RELEASE_MARKERS}")
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return spark.createDataFrame([], MARKER_SCHEMA)
    return spark.read.schema(MARKER_SCHEMA).json(f"{root}/{RELEASE_MARKERS}")


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("raw_sha256", T.StringType()),
        T.StructField("intact", T.BooleanType()),
    ]
)


def _holds(path: str, digest: str) -> bool:
    """Whether the file at ``path`` exists and has the SHA-256 ``digest``."""
    fs, fpath = filesystem(path)
    if fs.get_file_info(fpath).type != pafs.FileType.File:
        return False
    found = hashlib.sha256()
    for chunk in _file_chunks(fs, fpath):
        found.update(chunk)
    return found.hexdigest() == digest


def intact_releases(markers: DataFrame) -> DataFrame:
    """``url, dataset, raw_sha256`` of finished releases whose raw copy and staged files still hold the recorded bytes."""
    ship_package(markers.sparkSession)
    release = ["url", "dataset", "raw_sha256"]
    staged = markers.where(F.col("path").isNotNull()).select(*release, "path", "sha256")
    copies = markers.select(*release, F.col("raw_path").alias("path"), F.col("raw_sha256").alias("sha256")).distinct()

    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            yield _batch(
                _CHECK_SCHEMA, [{**{k: r[k] for k in release}, "intact": _holds(r["path"], r["sha256"])} for r in rows]
            )

    checked = copies.unionByName(staged).mapInArrow(run, _CHECK_SCHEMA)
    return checked.groupBy(*release).agg(F.min("intact").alias("intact")).where("intact").select(*release)
