"""Small helpers on DataFrames that several corpus jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_dir

BROADCAST_ROWS = 200_000
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as a compressed table, which takes less room when rows hold long arrays."""
    spark = df.sparkSession
    path = work_dir(spark, "corpus")
    # The rows are read from the table from now on, so Spark may drop the shuffle files behind them at once.
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is counted to have at most ``rows`` narrow rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def uniform(*columns, seed: int = 0):
    """A number in (0, 1) fixed by the columns' values, so that a rerun draws the same."""
    bits = F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def drawn(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by a hash of ``keys``; no task returns more than its share."""
    return df.filter(uniform(*keys, seed=1) < F.lit(rows / max(1, df.count())))
