"""What tasks that parse and write hold at a time; all rows and files are made up for the test."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelrank.plans.ingest import parse_all
from reelrank.sources.tables import write_version


def test_parsing_and_writing_share_a_process(spark, tmp_path, monkeypatch):
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n1,A,x|y\nbad,B,x\n")
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n7,1,3.5,9\n")
    files = [(f"{tmp_path}/{target}.csv", target, 50) for target in ("movies", "ratings")]
    routes = spark.createDataFrame(files, "path string, target string, size long")
    plans = []
    frame = type(routes)
    collect = frame.collect

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return collect(df)

    monkeypatch.setattr(frame, "collect", noted)
    parsed = parse_all(routes, str(tmp_path / "root"))
    monkeypatch.undo()
    # Every such step of a plan is a further Python process in each running task.
    assert [plan.count("MapInArrow") for plan in plans if "MapInArrow" in plan] == [1, 1]
    assert [(r.movieId, r.genres, r.raw) for r in parsed["movies"].orderBy("record_no").collect()] == [
        (1, ["x", "y"], None),
        (None, None, "bad,B,x"),
    ]
    assert [tuple(r)[1:6] for r in parsed["ratings"].collect()] == [(2, 7, 1, 3.5, 9)]


def test_writers_hold_small_row_groups(spark, tmp_path):
    version = write_version(spark.range(0, 5_000_000, 1, 1).select(F.rand(1).alias("x")), str(tmp_path), "t")
    (name,) = version.files
    stored = pq.ParquetFile(tmp_path / version.folder / name).metadata
    assert stored.num_rows == 5_000_000
    assert max(stored.row_group(i).total_byte_size for i in range(stored.num_row_groups)) < 20 << 20
