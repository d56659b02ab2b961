"""Previews of a ratings refresh and the tag files, on made-up rows and on the tables."""

from __future__ import annotations

import csv
import io

from conftest import spark_rows
from reelrank.operators.quality import rating_changes
from reelrank.plans import ingest
from reelrank.sources.archives import read_markers
from reelrank.sources.tables import read_table

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"
NAN = float("nan")


def test_changes_between_two_rating_tables(spark):
    old = [(1, 1, 3.0, 5), (1, 1, 2.0, 4), (1, 2, NAN, 5), (1, 3, 4.0, 5), (1, 4, 4.0, 5)]
    new = [(1, 4, 4.0, 6), (1, 2, NAN, 5), (1, 1, 3.0, 5), (1, 1, 3.0, 5), (2, 1, 1.0, 1)]
    got = rating_changes(spark.createDataFrame(old, RATINGS), spark.createDataFrame(new, RATINGS))
    assert spark_rows(got) == [
        (1, 3, "removed", 4.0, None, 5, None),
        (1, 4, "changed", 4.0, 4.0, 5, 6),
        (2, 1, "added", None, 1.0, None, 1),
    ]
    assert got.columns == ["userId", "movieId", "change", "old_rating", "new_rating", "old_timestamp", "new_timestamp"]


def test_equal_sides_have_no_changes(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    assert rating_changes(ratings, ratings.union(ratings)).isEmpty()


def test_preview_adds_up(spark, odd):
    preview = ingest.preview_ratings_refresh(spark, odd)
    change = {r.change: r["count"] for r in preview.groupBy("change").count().collect()}
    old = spark.read.parquet(f"{odd}/ratings.parquet").select("userId", "movieId").distinct().count()
    new = ingest.parse_ratings_csv(spark, odd).select("userId", "movieId").distinct().count()
    assert old - change.get("removed", 0) + change.get("added", 0) == new


def test_tags_are_counted_in_one_form(spark):
    rows = [(1, 7, "Dark  Comedy", 3), (2, 7, " dark comedy\n", 9), (2, 7, "DARK COMEDY", 4), (1, 7, "dark-comedy", 1), (1, 7, " \t", 1)]
    tags = spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp bigint")
    assert spark_rows(ingest.tag_counts(tags)) == [(7, "dark comedy", 2, 9), (7, "dark-comedy", 1, 1)]


def test_every_tag_record_is_loaded_or_rejected(spark, sf0001, tmp_path):
    root = str(tmp_path)
    counts = ingest.load_movie_tags(spark, sf0001, root)
    assert counts.columns == ["movieId", "tag", "n_users", "last_used"] and counts.count()
    paths = [r.path for r in read_markers(spark, root).where("path like '%tags.csv%'").collect()]
    records = 0
    for path in paths:
        with open(path, "rb") as f:
            text = io.TextIOWrapper(f, "utf-8", "replace").read()
        records += sum(1 for r in list(csv.reader(io.StringIO(text)))[1:] if r)
    assert records == read_table(spark, root, "tags").count() + read_table(spark, root, "tags_quarantine").count()
