"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for all nodes of the links (columns ``a`` and ``b``).

    Every round, a node takes the smallest root among its neighbours and then that
    root's own root, so long chains shorten by half or more. Rounds end when no root changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")))
    while True:
        seen = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        stepped = roots.join(seen, "node").select("node", F.least("root", "near").alias("step"), F.col("root").alias("old"))
        jumped = stored(
            stepped.join(roots.select(F.col("node").alias("step"), F.col("root").alias("jump")), "step").select(
                "node", F.least("step", "jump").alias("root"), "old"
            )
        )
        roots = jumped.select("node", "root")
        if jumped.filter("root <> old").isEmpty():
            return roots
