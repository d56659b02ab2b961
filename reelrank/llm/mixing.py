"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. Its documents are first taken whole as
often as the target covers the source; what then remains is drawn without
replacement. Every document has random odds divided by its inclusion odds, and
the documents of a source enter in that order until its remaining words are
reached, so the sample has a fixed size in words. Ranks within a source are never
sorted in one task: words are summed in cells of the ranking key first, and only the
cell that holds the cut is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_input
from .tables import small_side, stored, uniform

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
_CELLS = 1 << 12


def _with_draw(docs: DataFrame, seed: int, *more) -> DataFrame:
    """Id, source, words and random number of each document, and ``more`` columns."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("_words"), uniform("doc_id", "text", seed=seed).alias("_draw"), *more)


def _inclusion():
    """A document's chance of one copy more: its source's share of words still to take, by the root of its length.

    Long texts are preferred, but not so much that short ones are left out. From 1 on, the copy is certain.
    """
    return F.least(F.lit(1.0), F.col("lean") * F.sqrt("_words"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to a table of one row per source (``source``, ``source_size``).

    The sources in code-point order, null last, have the given weights in turn and
    share the sum of all sizes. No target exceeds ``most`` times its source; the
    excess goes to the others by weight. Sources are capped in order of the
    level at which they fill up; the level of the first one that stays below its cap holds for the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    levels = (
        sizes.withColumn("_weight", weight.cast("double"))
        .withColumn("_full_at", cap / F.col("_weight"))
        .withColumn("_order", F.row_number().over(by_level))
        .withColumn(
            "_level",
            (
                F.sum("source_size").over(everything)
                - F.coalesce(F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
            )
            / F.sum("_weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        )
    )
    open_from = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_order", "_level"))).over(everything)
    return levels.withColumn(
        "target", F.least(cap, F.col("_weight") * F.coalesce(open_from["_level"], F.lit(float("inf"))))
    ).select("source", "source_size", "target")


def _sampling_key(inclusion, draw):
    """Random odds over inclusion odds, mapped from (0, infinity) to (0, 1) in the same order."""
    odds = draw / (1 - draw) * (1 - inclusion) / F.greatest(inclusion, F.lit(1e-300))
    return odds / (1 + odds)


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """One row per source: its target, the whole copies of each document, and which documents come once more.

    These are the documents whose key does not exceed ``cut``, and the one with key ``closing``.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("_words").alias("source_size"), F.sum(F.pow("_words", F.lit(1.5))).alias("_spread")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(
        source_targets(sizes.drop("_spread"), weights, most)
        .join(F.broadcast(sizes.select(F.col("source").alias("_named"), "_spread")), F.col("source").eqNullSafe(F.col("_named")))
        .withColumn("whole", F.floor(rate))
        .withColumn("lean", F.when(F.col("_spread") > 0, (rate - F.floor(rate)) * F.col("source_size") / F.col("_spread")).otherwise(0.0))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    keyed = (
        sized.withColumnRenamed("source", "_source")
        .join(small_side(plan.filter("lean > 0")), F.col("_source").eqNullSafe(F.col("source")))
        .select("source", "missing", "_words", _sampling_key(_inclusion(), F.col("_draw")).alias("_key"))
        .withColumn("_cell", F.floor(F.col("_key") * _CELLS))
    )
    in_order = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        keyed.groupBy("source", "_cell", "missing")
        .agg(F.sum("_words").alias("_cell_words"))
        .withColumn("_before", F.coalesce(F.sum("_cell_words").over(in_order), F.lit(0)))
        .filter((F.col("_before") < F.col("missing")) & (F.col("_before") + F.col("_cell_words") >= F.col("missing")))
        .select(F.col("source").alias("_cut_source"), F.col("_cell").alias("_cut_cell"), "_before")
    )
    within = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = stored(
        keyed.join(
            small_side(stored(cells)),
            F.col("source").eqNullSafe(F.col("_cut_source")) & (F.col("_cell") == F.col("_cut_cell")),
        )
        .withColumn("_taken", F.col("_before") + F.sum("_words").over(within))
        .withColumn("_in", F.col("_taken") <= F.col("missing"))
        .groupBy(F.col("source").alias("_cut_source"))
        .agg(
            F.max(F.when(F.col("_in"), F.col("_key"))).alias("_last"),
            F.max(F.when(F.col("_in"), F.col("_taken")).otherwise(F.col("_before"))).alias("_taken"),
            F.min("_cut_cell").alias("_cut_cell"),
        )
        .select(
            "_cut_source",
            "_taken",
            F.coalesce("_last", F.col("_cut_cell") / F.lit(float(_CELLS)) - F.lit(1e-12)).alias("cut"),
        )
    )
    # The next document in order would exceed the target; of all that are left, the one nearest to the gap closes it.
    gap = F.col("missing") - F.col("_taken")
    last = (
        keyed.join(small_side(cuts), F.col("source").eqNullSafe(F.col("_cut_source")))
        .filter((F.col("_key") > F.col("cut")) & (F.abs(gap - F.col("_words")) < gap))
        .groupBy(F.col("source").alias("_last_source"))
        .agg(F.min(F.struct(F.abs(gap - F.col("_words")).alias("_off"), F.col("_key")))["_key"].alias("closing"))
    )
    return stored(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("_last_source")), "left")
        .select(
            "source",
            "source_size",
            "target",
            "whole",
            "lean",
            F.coalesce("cut", F.lit(-1.0)).alias("cut"),
            F.coalesce("closing", F.lit(-1.0)).alias("closing"),
        )
    )


def _apply_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``copies``, the times that the mix takes the document."""
    plan = plan.withColumnRenamed("source", "_plan_source")
    key = _sampling_key(_inclusion(), F.col("_draw"))
    drawn = (F.col("lean") > 0) & ((key <= F.col("cut")) | (key == F.col("closing")))
    return (
        sized.join(small_side(plan), F.col("source").eqNullSafe(F.col("_plan_source")))
        .withColumn("copies", F.col("whole") + F.when(drawn, 1).otherwise(0))
        .drop("_plan_source")
    )


def mix_report(docs: DataFrame, weights=WEIGHTS, most=MOST_COPIES, seed: int = 0) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words taken (repeats counted).

    Null texts have no words; a null source is a source of its own, last in
    order. Repeated rows draw the same number and so are taken alike. An
    empty table gives an empty result.
    """
    sized = stored(_with_draw(docs, seed))
    return _apply_plan(sized, plan_mix(sized, weights, most)).select(
        "doc_id",
        F.col("_words").alias("size"),
        "source_size",
        "target",
        (F.col("_words") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_documents(docs: DataFrame, weights=WEIGHTS, most=MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` with all their columns, each as often as the mix takes it.

    Columns may have any names. For nulls, repeated rows and an empty table, see :func:`mix_report`.
    """
    plan = plan_mix(stored(_with_draw(docs, seed)), weights, most)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row")
    taken = _apply_plan(_with_draw(docs, seed, row), plan).filter("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the mix takes each of the documents."""
    return mix_report(read_input(spark, tables_dir, "documents"))
