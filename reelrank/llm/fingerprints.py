"""Document fingerprints from closed syncmers.

A run of words is an anchor when the smallest of the word pairs in it, by hash, is its
first or its last. That depends on the run alone, so an edit changes only the anchors it
touches. The fingerprint holds every anchor with its position, so it shows how much two texts
have in common and where. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_input
from .tables import stored

RUN_WORDS = 5
_SPACE = r"[\x20\x09-\x0D]+"


def with_anchors(df: DataFrame, text: str, name: str, run: int = RUN_WORDS) -> DataFrame:
    """Adds array column ``name``: the anchors of column ``text`` from start to end; a null text has none.

    The upper 32 bits of an anchor are its hash, the lower ones the number of its first word, from 0.
    A text with fewer words than a run is one anchor, unless it has no words.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    pairs = F.zip_with("_hashes", F.slice("_hashes", 2, F.greatest(F.size("_hashes"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    last = run - 2

    def anchor(i: Column) -> Column:
        inner = [F.get("_pairs", i + j) for j in range(last + 1)]
        at_edge = F.least(inner[0], inner[last]) <= F.least(*inner[1:last])
        return F.when(at_edge, F.shiftleft(F.xxhash64(*inner[::2], inner[last]), 32).bitwiseOR(i.cast("long")))

    runs = F.transform(F.sequence(F.lit(0), F.size("_hashes") - run), anchor)
    whole = F.when(F.size("_hashes") > 0, F.array(F.shiftleft(F.xxhash64("_hashes"), 32)))
    found = F.when(F.size("_hashes") >= run, F.array_compact(runs)).otherwise(F.coalesce(whole, F.array().cast("array<bigint>")))
    return (
        df.withColumn("_hashes", F.coalesce(hashes, F.array().cast("array<bigint>")))
        .withColumn("_pairs", pairs)
        .withColumn(name, found)
        .drop("_hashes", "_pairs")
    )


def as_text(anchors: str) -> Column:
    """A fingerprint as a string: for each anchor, eight hexadecimal digits of its hash and eight of its position."""
    return F.lower(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 16, "0")), ""))


def anchor_hashes(anchors: str) -> Column:
    """The distinct hashes of anchors, without their positions."""
    return F.array_distinct(F.transform(anchors, lambda a: F.shiftright(a, 32).cast("int")))


def likeness(a: str, b: str) -> Column:
    """Share of the distinct anchor hashes that two texts have in common, from 0 to 1; two texts without words are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / F.greatest(both, F.lit(1)))


def next_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next larger id; the largest id is followed by the smallest.

    Ids are sorted in ranges, and only each range's first id is compared across ranges.
    """
    ids = docs.filter("doc_id is not null").select("doc_id").distinct()
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("_range", F.spark_partition_id()))
    firsts = ranged.groupBy("_range").agg(F.min("doc_id").alias("_first"))
    in_order = Window.orderBy("_range")
    following = firsts.select(
        "_range",
        F.coalesce(F.lead("_first").over(in_order), F.min("_first").over(Window.partitionBy())).alias("_following"),
    )
    within = F.lead("doc_id").over(Window.partitionBy("_range").orderBy("doc_id"))
    return (
        ranged.withColumn("_next", within)
        .join(F.broadcast(following), "_range")  # one row per range
        .select("doc_id", F.coalesce("_next", "_following").alias("next_id"))
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they are.

    The edited form of a text has its last quarter (rounded down, in code points)
    replaced by as much of the start of the next document by id. A null text is empty. A row
    without an id has no next document: its edited form just lacks the last quarter. Among
    rows that share the next id, the first text in order counts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below are inner joins on the id, so that Spark shuffles the texts once for the two. Anchors are found
    # after that, as they take as much room as the texts.
    texts = docs.filter("doc_id is not null")
    links = next_ids(docs)
    quarter = F.floor(F.length("text") / 4).cast("int")
    wanted = docs.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 4)).cast("int").alias("_most"))
    following = (
        links.join(wanted, "doc_id")
        .select(F.col("doc_id").alias("_owner"), "next_id", "_most")
        .join(texts, F.col("next_id") == F.col("doc_id"))
    )
    starts = (
        with_anchors(following, "text", "_anchors")
        .groupBy("_owner")
        .agg(F.min(F.struct(F.expr("substring(text, 1, _most)").alias("start"), anchor_hashes("_anchors").alias("hashes"))).alias("_next"))
    )
    followed = texts.join(starts, F.col("doc_id") == F.col("_owner")).select(
        "doc_id", "text", F.col("_next.start").alias("_start"), F.col("_next.hashes").alias("_next_hashes")
    )
    without_id = docs.filter("doc_id is null").select("doc_id", "text", F.lit(""), F.array().cast("array<int>"))
    edited = followed.union(without_id).select(
        "doc_id",
        "text",
        "_next_hashes",
        F.concat(
            F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("_start", F.lit(1), quarter)
        ).alias("_edited"),
    )
    return (
        with_anchors(with_anchors(edited, "text", "_anchors"), "_edited", "_edited_anchors")
        .withColumns({"_hashes": anchor_hashes("_anchors"), "_edited_hashes": anchor_hashes("_edited_anchors")})
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("_edited", 256).alias("edited_sha256"),
            as_text("_anchors").alias("fingerprint"),
            as_text("_edited_anchors").alias("edited_fingerprint"),
            likeness("_hashes", "_edited_hashes").alias("near_edited"),
            likeness("_hashes", "_next_hashes").alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the documents and of their edited forms."""
    return fingerprint_edits(read_input(spark, tables_dir, "documents"))
