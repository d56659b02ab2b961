"""Column helpers and the stated output schemas."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelrank.functions import columns as C


def test_rating_predicates(spark):
    values = [0.5, 5.0, 4.25, 0.0, -1.0, 10.0, math.nan, math.inf, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    rows = df.select("r", C.is_finite("r").alias("f"), C.on_star_scale("r").alias("s")).collect()
    assert [r.f for r in rows] == [True, True, True, True, True, True, False, False, True]
    assert [r.s for r in rows if r.f] == [True, True, False, False, False, False, True]


def test_paths_use_strings_as_given(spark):
    df = spark.createDataFrame([(" ml 20m ",)], "d string")
    row = df.select(C.raw_copy_path("s3://b", "d").alias("r"), C.stage_dir_path("s3://b", "t", F.col("d")).alias("s")).first()
    assert row.r == "s3://b/raw/ ml 20m .zip" and row.s == "s3://b/t/ ml 20m "


def test_time_rules_ignore_the_session_time_zone(spark):
    import datetime as dt

    from reelrank.plans.recommend import recent_raters
    from reelrank.streaming.feeds import utc_hour

    utc = dt.timezone.utc
    # Made-up changes around the cut-off instant and an hour boundary.
    rows = [
        (1, dt.datetime(2017, 2, 28, 23, 59, 59, tzinfo=utc)),
        (2, dt.datetime(2017, 3, 1, 0, 0, 0, tzinfo=utc)),
        (3, dt.datetime(2017, 3, 1, 5, 45, 0, tzinfo=utc)),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "userId bigint, rated_at timestamp")
            assert sorted(r.userId for r in recent_raters(df).collect()) == [2, 3]
            hours = df.select("userId", F.unix_seconds(utc_hour("rated_at")).alias("h")).collect()
            assert {r.userId: r.h for r in hours} == {
                1: int(dt.datetime(2017, 2, 28, 23, tzinfo=utc).timestamp()),
                2: int(dt.datetime(2017, 3, 1, 0, tzinfo=utc).timestamp()),
                3: int(dt.datetime(2017, 3, 1, 5, tzinfo=utc).timestamp()),
            }
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
