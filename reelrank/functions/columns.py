"""Column expressions shared by the jobs. All are built-in Spark functions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_item() -> Column:
    """One element of a nested recommendation list, in its field order."""
    return F.struct(F.col("title"), F.col("genres"), F.col("predicted_rating")).alias("item")


def is_finite(col: Column | str) -> Column:
    """True for a rating that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def on_star_scale(col: Column | str) -> Column:
    """True for the half-star values 0.5, 1.0, ..., 5.0."""
    c = F.col(col) if isinstance(col, str) else col
    doubled = c * F.lit(2.0)
    return (doubled == F.floor(doubled)) & (c >= F.lit(0.5)) & (c <= F.lit(5.0))


def raw_copy_path(root: str, dataset: Column | str) -> Column:
    """``<root>/raw/<dataset>.zip``, strings used exactly as given."""
    d = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.concat(F.lit(root), F.lit("/raw/"), d, F.lit(".zip"))


def stage_dir_path(root: str, prefix: str, dataset: Column | str) -> Column:
    """``<root>/<prefix>/<dataset>``, strings used exactly as given."""
    d = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.concat(F.lit(root), F.lit("/"), F.lit(prefix), F.lit("/"), d)
