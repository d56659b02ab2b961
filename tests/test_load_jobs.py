"""The two load jobs: their rows against a plain reading of the staged files, and what stays when no file arrives."""

from __future__ import annotations

import io
import zipfile

import pytest

from reelrank.plans import ingest
from reelrank.sources.tables import read_table

JOBS = {"movies": ingest.load_movies_table, "ratings": ingest.load_ratings_table}


def _zip(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return out.getvalue()


@pytest.mark.parametrize("target", JOBS)
def test_without_a_file_the_old_table_stays(spark, tmp_path, target):
    root, other = str(tmp_path / "root"), next(t for t in JOBS if t != target)
    rows = {"movies": b"movieId,title,genres\n1,Made up,Drama\n", "ratings": b"userId,movieId,rating,timestamp\n1,1,3.5,9\n"}
    spark.createDataFrame([("u", "d")], "url string, dataset string").write.parquet(f"{tmp_path}/sources.parquet")

    def serve(*members: str) -> None:
        bodies = [("u", 200, _zip({f"d/{m}.csv": rows[m] for m in members}))]
        spark.createDataFrame(bodies, "url string, status int, content binary").write.mode("overwrite").parquet(f"{tmp_path}/archives.parquet")

    serve("movies", "ratings")
    assert JOBS[target](spark, str(tmp_path), root).count() == 1
    serve(other)
    with pytest.raises(ValueError, match=target):
        JOBS[target](spark, str(tmp_path), root)
    assert read_table(spark, root, target).count() == 1
