"""Ingest jobs: from a manifest of release archives to loaded catalogue and rating tables.

The pipeline, for every distinct (url, dataset) of the manifest:

1. take the release body (fetched over HTTP by
   :func:`reelrank.sources.archives.download_releases`, or served from a
   table of responses, as here);
2. keep a byte-exact raw copy at ``<root>/raw/<dataset>.zip``;
3. unzip and stage every safe '*.csv' member to
   ``<root>/<prefix>/<dataset>/<member>``, then mark the release finished;
4. route staged files to ``movies`` and ``ratings`` by path substring and
   parse them under the release files' CSV rules, rejects going to quarantine;
5. replace both tables together, only when every step succeeded.

Steps 2-3 run fused in one task pass per release and pass only paths
onwards. Parsed records are written once and both the tables and the
quarantine are read from that copy, so no file is parsed twice.

Each ``(spark, tables_dir)`` job below reads ``sources`` and ``archives``
from the table folder and runs the pipeline up to its step under a fresh
output folder (``root``) unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..session import checkpoint_root, work_dir
from ..sources import archives as arc
from ..sources import csv_records as csvr
from ..sources.tables import Tables, read_input, read_table, replace_table, replace_tables

DEFAULT_PREFIX = "tables"


def _root(spark: SparkSession, root: str | None) -> str:
    checkpoint_root(spark)
    return root or work_dir(spark, "ingest")


def _inputs(spark: SparkSession, tables_dir: Tables) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, tables_dir, "sources"), read_input(spark, tables_dir, "archives")


# ---------------------------------------------------------------------------
# Manifest, fetch and raw copies


def build_source_manifest(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """One row per distinct release with its listing count, raw-copy path and staging folder."""
    sources, _ = _inputs(spark, tables_dir)
    return arc.source_manifest(sources, _root(spark, root), prefix)


FETCH_ARCHIVES_SQL = """
WITH u AS (SELECT DISTINCT url FROM sources),
s AS (SELECT url, CAST(status AS INTEGER) AS status, CAST(octet_length(content) AS BIGINT) AS n_bytes,
             sha256(content) AS sha256
      FROM archives)
SELECT u.url, s.status, s.n_bytes, s.sha256,
       CASE WHEN s.status IS NULL THEN 'no answer'
            WHEN s.status <> 200 THEN 'http status ' || CAST(s.status AS VARCHAR)
            WHEN coalesce(s.n_bytes, 0) = 0 THEN 'empty body' END AS error
FROM u LEFT JOIN s ON u.url = s.url
"""


def fetch_archives(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Per distinct manifest url: served status, body size and SHA-256, and the failure if any."""
    sources, responses = _inputs(spark, tables_dir)
    return arc.fetch_status(sources, responses)


def archive_raw_copies(spark: SparkSession, tables_dir: Tables, root: str | None = None) -> DataFrame:
    """Byte-exact copy of each good release body at ``<root>/raw/<dataset>.zip``, one row per copy."""
    sources, responses = _inputs(spark, tables_dir)
    root = _root(spark, root)
    return replace_table(arc.raw_copies(sources, responses, root), root, "raw_copies")


def list_archive_members(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """CSV members of every fetched zip with uncompressed size and checksum, without staging them."""
    _, responses = _inputs(spark, tables_dir)
    return arc.list_members(responses)


def validate_archives(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Whether each distinct release of the manifest can be ingested, and why not."""
    sources, responses = _inputs(spark, tables_dir)
    return arc.release_report(sources, responses)


# ---------------------------------------------------------------------------
# Staging, routing and parsing


RELEASE = ["url", "dataset", "raw_sha256"]


def stage_releases(
    sources: DataFrame, responses: DataFrame, root: str, prefix: str = DEFAULT_PREFIX, resume: bool = False
) -> DataFrame:
    """Raw-copy and stage every good release; returns the marker lines of the releases served now.

    With ``resume``, releases are neither copied nor staged again when their
    marker matches the body served now and their files are intact. Markers of
    an earlier run whose release has since failed or changed are left out.
    """
    spark = sources.sparkSession
    releases = sources.select("url", "dataset").distinct()
    served = releases.join(arc.answers_of(responses).where("status = 200 AND raw_sha256 IS NOT NULL"), "url")
    # Stored once: it decides what to stage and, afterwards, which markers count.
    served = replace_table(served.select(*RELEASE), root, "served_releases")
    todo = served
    if resume:
        todo = served.join(arc.intact_releases(arc.read_markers(spark, root)), RELEASE, "left_anti")
    written = arc.process_releases(arc.good_bodies(todo, responses), root, prefix)
    # Run the release pass once; everything after it reads the durable markers.
    written.write.mode("overwrite").format("noop").save()
    return arc.read_markers(spark, root).join(served, RELEASE, "left_semi")


def staged_manifest(markers: DataFrame) -> DataFrame:
    """``url, dataset, member, path, n_bytes, error`` for every CSV member considered."""
    return markers.where(F.col("member").isNotNull()).select("url", "dataset", "member", "path", "n_bytes", "error")


def stage_csv_members(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Write each CSV member of every good release to the staging area; returns staged files and rejects."""
    sources, responses = _inputs(spark, tables_dir)
    markers = stage_releases(sources, responses, _root(spark, root), prefix)
    return staged_manifest(markers).select("dataset", "member", "path", "n_bytes", "error")


def route_staged_files(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Target table of each staged CSV file by path substring; fails when a target gets no file."""
    sources, responses = _inputs(spark, tables_dir)
    routes = csvr.route_paths(staged_manifest(stage_releases(sources, responses, _root(spark, root), prefix)))
    csvr.require_every_target(routes)
    return routes.select("path", "target")


def parse_all(routes: DataFrame, root: str) -> dict[str, DataFrame]:
    """Parse files of both targets once, store the parsed records, and return them per target."""
    parsed = {}
    for target in ("movies", "ratings"):
        parsed[target] = csvr.store_parsed(routes, target, root)
    return parsed


def _routes(spark: SparkSession, tables_dir: Tables, root: str, prefix: str) -> DataFrame:
    sources, responses = _inputs(spark, tables_dir)
    return csvr.route_paths(staged_manifest(stage_releases(sources, responses, root, prefix)))


def parse_movies_csv(spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed catalogue rows parsed from every staged movies file."""
    root = _root(spark, root)
    parsed = csvr.store_parsed(_routes(spark, tables_dir, root, prefix), "movies", root)
    return csvr.accepted(parsed, "movies")


def parse_ratings_csv(spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed rating rows parsed from every staged ratings file."""
    root = _root(spark, root)
    parsed = csvr.store_parsed(_routes(spark, tables_dir, root, prefix), "ratings", root)
    return csvr.accepted(parsed, "ratings")


def quarantine_of(parsed: dict[str, DataFrame]) -> DataFrame:
    return csvr.rejected(parsed["movies"], "movies").unionByName(csvr.rejected(parsed["ratings"], "ratings"))


def quarantine_csv_rows(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Every staged CSV record the movies or ratings parser rejects, with its origin and a reason."""
    root = _root(spark, root)
    parsed = parse_all(_routes(spark, tables_dir, root, prefix), root)
    return replace_table(quarantine_of(parsed), root, "quarantine")


# ---------------------------------------------------------------------------
# Loading


def load_table(rows: DataFrame, routes: DataFrame, target: str, root: str, table: str | None = None) -> DataFrame:
    """Replace ``table`` with ``rows`` in one step; fails (keeping the old table) when no file fed it."""
    fed = routes.where(F.col("target") == target).limit(1).count()
    if fed == 0:
        raise ValueError(f"no staged file routes to {target}; table left unchanged")
    return replace_table(rows, root, table or target)


def load_movies_table(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX, table: str = "movies"
) -> DataFrame:
    """Replace the catalogue table with freshly parsed movies and return its rows after the load."""
    root = _root(spark, root)
    routes = _routes(spark, tables_dir, root, prefix)
    parsed = csvr.store_parsed(routes, "movies", root)
    return load_table(csvr.accepted(parsed, "movies"), routes, "movies", root, table)


def load_ratings_table(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX, table: str = "ratings"
) -> DataFrame:
    """Replace the rating table with freshly parsed ratings and return its rows after the load."""
    root = _root(spark, root)
    routes = _routes(spark, tables_dir, root, prefix)
    parsed = csvr.store_parsed(routes, "ratings", root)
    return load_table(csvr.accepted(parsed, "ratings"), routes, "ratings", root, table)


def ingest(
    sources: DataFrame,
    responses: DataFrame,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    resume: bool = False,
    database: str | None = None,
    on_error: str = "skip",
) -> DataFrame:
    """The whole pipeline on given manifest and responses; returns the new rating table.

    Both tables are replaced together and only at the end; any failure before
    that (no file routed to a table, a write error) leaves the old tables.
    The quarantine and the per-release report are stored beside them. With
    ``database``, both tables are also found there under their names. A member that
    cannot be read whole is recorded and left out (``on_error`` 'skip'), or
    ends the job before any table changes ('fail'). What each member gave is
    found by :func:`member_report`.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error is 'skip' or 'fail', not {on_error!r}")
    markers = stage_releases(sources, responses, root, prefix, resume=resume)
    replace_table(arc.staged_report(sources, arc.answers_of(responses), markers), root, "release_report")
    if on_error == "fail":
        damaged = markers.where(F.col("error").startswith(arc.DAMAGED)).select("url", "member").first()
        if damaged:
            raise ValueError(f"{damaged['url']} holds a damaged member, {damaged['member']}; tables left unchanged")
    return load_from_markers(markers, root, database)


def ingest_from_urls(
    sources: DataFrame,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    resume: bool = False,
    timeout: float = 60.0,
    database: str | None = None,
    attempts: int = 3,
    open_url=None,
    pause: float = 1.0,
) -> DataFrame:
    """The whole pipeline fetching release bodies from their urls (http, https or file).

    Each distinct url is downloaded once, in at most ``attempts`` attempts (see
    :func:`reelrank.sources.archives.download_releases`), streamed into its raw copy; the
    releases are then unzipped from those copies. Downloads, failed ones too,
    are recorded in the ``downloads`` table, the outcome per release in
    ``release_report``, and what each brought in ``download_report``. With ``resume``, finished releases whose files are
    intact are not requested again, so a body changed at its url since then is
    only seen by a run without it.
    """
    spark = sources.sparkSession
    releases = sources.select("url", "dataset").distinct()
    finished = None
    if resume:
        finished = arc.intact_releases(arc.read_markers(spark, root)).join(releases, ["url", "dataset"], "left_semi")
        finished = replace_table(finished, root, "finished_releases")
        releases = releases.join(finished, ["url", "dataset"], "left_anti")
    downloads = replace_table(
        arc.download_releases(releases, root, timeout, attempts, open_url, pause), root, "downloads"
    )
    arc.stage_raw_copies(downloads, root, prefix).write.mode("overwrite").format("noop").save()
    # A body that never came whole counts as no answer.
    whole = F.when(~F.coalesce(F.col("error").startswith(arc.CUT_OFF), F.lit(False)), F.col("status"))
    answers = downloads.select(*RELEASE, whole.alias("status"))
    if finished is not None:
        answers = answers.unionByName(finished.withColumn("status", F.lit(200)))
    markers = arc.read_markers(spark, root).join(answers, RELEASE, "left_semi")
    replace_table(arc.staged_report(sources, answers, markers), root, "release_report")
    ratings = load_from_markers(markers, root, database)
    replace_table(download_report(downloads, markers, root), root, "download_report")
    return ratings


def _records_per_path(spark: SparkSession, root: str) -> DataFrame:
    """``path, n_movies, n_ratings, n_rejected`` of the files parsed by the latest load in ``root``."""
    counts = [
        read_table(spark, root, f"parsed_{target}").select("path", F.lit(target).alias("target"), "reason")
        for target in ("movies", "ratings")
    ]
    taken = F.col("reason").isNull()
    return counts[0].unionByName(counts[1]).groupBy("path").agg(
        F.count_if(taken & (F.col("target") == "movies")).alias("n_movies"),
        F.count_if(taken & (F.col("target") == "ratings")).alias("n_ratings"),
        F.count_if(~taken).alias("n_rejected"),
    )


def member_report(markers: DataFrame, root: str) -> DataFrame:
    """What became of each CSV member of the loaded releases: staged, unsafe or damaged, and the records it gave."""
    outcome = (
        F.when(F.col("error") == arc.UNSAFE_NAME, "unsafe").when(F.col("error").isNotNull(), "damaged").otherwise("staged")
    )
    members = markers.where(F.col("member").isNotNull())
    return members.join(_records_per_path(markers.sparkSession, root), "path", "left").select(
        "url",
        "dataset",
        "member",
        outcome.alias("outcome"),
        *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_movies", "n_ratings")),
    )


def download_report(downloads: DataFrame, markers: DataFrame, root: str) -> DataFrame:
    """Per release: the attempts, its last answer, whether it was ingested, and the records taken and rejected."""
    counts = ("n_movies", "n_ratings", "n_rejected")
    staged = (
        markers.join(_records_per_path(markers.sparkSession, root), "path", "left")
        .groupBy("url", "dataset")
        .agg(
            F.max(F.col("member").isNotNull() | F.col("error").isNull()).alias("opens"),
            *(F.sum(n).alias(n) for n in counts),
        )
    )
    return downloads.join(staged, ["url", "dataset"], "left").select(
        "url",
        "dataset",
        "attempts",
        "status",
        "n_bytes",
        F.coalesce("opens", F.lit(False)).alias("ingested"),
        *(F.coalesce(n, F.lit(0)).alias(n) for n in counts),
    )


def load_from_markers(markers: DataFrame, root: str, database: str | None = None) -> DataFrame:
    """Route, parse and load the staged files listed by release markers; returns the new ratings."""
    routes = csvr.route_paths(staged_manifest(markers))
    csvr.require_every_target(routes)
    parsed = parse_all(routes, root)
    replace_table(quarantine_of(parsed), root, "quarantine")
    tables = replace_tables(
        {"movies": csvr.accepted(parsed["movies"], "movies"), "ratings": csvr.accepted(parsed["ratings"], "ratings")},
        root,
        database,
    )
    return tables["ratings"]


def ingest_archives(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Ingest every release of the manifest and return the new rating table."""
    sources, responses = _inputs(spark, tables_dir)
    return ingest(sources, responses, _root(spark, root), prefix)


def resume_ingest(spark: SparkSession, tables_dir: Tables, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Finish an interrupted ingest in ``root``: finished releases are skipped, the rest processed.

    Ends with the same tables as one uninterrupted run: releases already
    copied and staged are taken from their completion markers, and the
    tables are rebuilt from all staged files and replaced in one step.
    """
    sources, responses = _inputs(spark, tables_dir)
    return ingest(sources, responses, root, prefix, resume=True)


# ---------------------------------------------------------------------------
# Previews and tags


def preview_ratings_refresh(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Ratings that a full refresh from the current releases would add, remove or change; no table is replaced."""
    fresh = parse_ratings_csv(spark, tables_dir, root, prefix)
    return quality.rating_changes(read_input(spark, tables_dir, "ratings"), fresh)


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per movie and tag: the users who gave it and when it was last used; case and white space make no difference."""
    plain = F.trim(F.regexp_replace(F.lower("tag"), r"(?U)\s+", " "))
    return (
        tags.withColumn("tag", plain)
        .where("tag <> ''")
        .groupBy("movieId", "tag")
        .agg(F.countDistinct("userId").alias("n_users"), F.max("timestamp").alias("last_used"))
    )


def load_movie_tags(
    spark: SparkSession, tables_dir: Tables, root: str | None = None, prefix: str = DEFAULT_PREFIX, table: str = "tags"
) -> DataFrame:
    """Replace the tags table with all staged tag files' records and return the counts per movie and tag.

    Rejected records go to ``<table>_quarantine``. Without a tag file the old table stays.
    """
    root = _root(spark, root)
    sources, responses = _inputs(spark, tables_dir)
    staged = staged_manifest(stage_releases(sources, responses, root, prefix))
    routes = csvr.route_paths(staged, csvr.TAGS_TOKEN)
    parsed = csvr.store_parsed(routes, "tags", root)
    replace_table(csvr.rejected(parsed, "tags"), root, f"{table}_quarantine")
    return tag_counts(load_table(csvr.accepted(parsed, "tags"), routes, "tags", root, table))
