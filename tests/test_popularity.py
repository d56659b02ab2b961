"""Rankings from ratings and the backtest against SQL statements."""

from __future__ import annotations

import duckdb
import pytest

from conftest import duck_rows, duck_views, spark_rows
from reelrank.plans import popularity as P

CASES = [
    (P.top_rated_by_genre, P.TOP_RATED_BY_GENRE_SQL),
    (P.movies_liked_together, P.MOVIES_LIKED_TOGETHER_SQL),
    (P.backtest_recommendations, P.BACKTEST_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    found = spark_rows(job(spark, tables_dir))
    assert found and found == duck_rows(duck_views(tables_dir), sql)


def test_busy_users_are_paired_in_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(P, "LIKES_PER_PART", 5)
    assert spark_rows(P.movies_liked_together(spark, sf0001)) == duck_rows(duck_views(sf0001), P.MOVIES_LIKED_TOGETHER_SQL)


def test_an_account_that_likes_everything_makes_no_pairs_alone(spark, tmp_path):
    # Made-up ratings: accounts 0 and 1 like all 3,000 movies; ten users like a few of them.
    rows = [(u, m, 5.0, 1) for u in (0, 1) for m in range(3000)]
    rows += [(u, m, 4.0, 2) for u in range(2, 12) for m in (u, u + 1, 2 * u, 50)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    found = P.movies_liked_together(spark, str(tmp_path))
    assert spark_rows(found) == duck_rows(duck_views_of(tmp_path), P.MOVIES_LIKED_TOGETHER_SQL)


def duck_views_of(folder):
    con = duckdb.connect()
    con.read_parquet(f"{folder}/ratings.parquet/*.parquet").create_view("ratings")
    return con
