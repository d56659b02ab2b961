"""A Merkle manifest of a dataset: proofs that a document belongs to it, unchanged.

A document's digest is a leaf. The leaves of a source, in order of their ids, are hashed together
three by three until one is left; the sources' digests likewise give the root.
The trees are stored as records from a digest to its children, in blocks of a few thousand
leaves. A proof starts at the root and follows the digits of the leaf's rank down the
records, gathering the children it doesn't take; the parts found in each block, reversed, lead
from the leaf up to the root.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import small_side, stored, written

FANOUT = 3
# A block holds the leaves below a node at this height: 2,187.
LEVELS = 7
SIBLINGS = "array<struct<before: string, after: string>>"
_BLOCK_SCHEMA = "tree string, rank long, total long, digest string, records array<struct<digest: string, children: array<string>>>"
_SIBLINGS_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


class Tree(NamedTuple):
    """The nodes each tier of blocks is built on (``tree``, ``rank``, ``total``, ``digest``), the blocks, and their levels."""

    nodes: list[DataFrame]
    blocks: list[DataFrame]
    levels: int


class Manifest(NamedTuple):
    """The leaves with their places, the trees of the sources and the tree over their digests."""

    sources: Tree
    top: Tree


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values one after another, each with its length in bytes; a null is a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``rank`` (from 0) and ``total`` within each ``tree``, in the given order.

    Rows are sorted across all tasks and counted per task, so a large tree is never in one task.
    """
    placed = stored(stored(rows).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    placed = placed.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("tree", part.alias("_part"))
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("total", F.sum("_n").over(Window.partitionBy("tree")))
        .drop("_n")
    )
    return (
        placed.withColumn("_part", part)
        .join(small_side(stored(parts)), ["tree", "_part"])
        .withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before"))
        .drop("_at", "_part", "_first", "_before")
    )


def block_height(total: int, levels: int) -> int:
    """Levels of a block in a tree with ``total`` nodes on its tier: as many as lead to one node, at most ``levels``."""
    height = 0
    while height < levels and FANOUT**height < total:
        height += 1
    return height


def hash_block(digests: list[str], height: int) -> tuple[str, list[dict]]:
    """The digest at the top of a block, and the records from each digest to its children."""
    records = []
    for _ in range(height):
        runs = [digests[i : i + FANOUT] for i in range(0, len(digests), FANOUT)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records += [{"digest": digest, "children": run} for digest, run in zip(digests, runs)]
    return digests[0], records


def _grown(nodes: DataFrame, levels: int) -> Tree:
    """All tiers of blocks over the nodes, until every tree has one digest."""
    size = FANOUT**levels

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        tree, rank, total = (rows.column(name)[0].as_py() for name in ("tree", "rank", "total"))
        digest, records = hash_block(rows.column("digest").to_pylist(), block_height(total, levels))
        made = {"tree": tree, "rank": rank // size, "total": -(-total // size), "digest": digest, "records": records}
        return pa.Table.from_pylist([made], schema=_BLOCK_ARROW)

    tiers = Tree([nodes], [], levels)
    while True:
        base = tiers.nodes[-1]
        keyed = base.select("tree", "rank", "total", "digest").groupBy("tree", F.floor(F.col("rank") / size).alias("_block"))
        tiers.blocks.append(written(keyed.applyInArrow(build, _BLOCK_SCHEMA)))
        if tiers.blocks[-1].filter("total > 1").isEmpty():
            return tiers
        tiers.nodes.append(tiers.blocks[-1].drop("records"))


_BLOCK_ARROW = pa.schema(
    [
        ("tree", pa.string()),
        ("rank", pa.int64()),
        ("total", pa.int64()),
        ("digest", pa.string()),
        ("records", pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))),
    ]
)


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> Manifest:
    """The manifest of a table of leaves: ``doc_id``, ``source`` and ``leaf``, the row's digest; further columns are carried along.

    A null source comes first. Rows that share an id are in order of their digests.
    """
    ship_package(leaves.sparkSession)
    # A letter before the name keeps a null source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    placed = stored(ranked(leaves.withColumn("tree", tree).withColumn("digest", F.col("leaf")), "doc_id", "digest"))
    sources = _grown(placed, levels)
    roots = sources.blocks[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    return Manifest(sources, _grown(stored(ranked(roots, "name")), levels))


def descend(records: dict[str, list[str]], digest: str, height: int, place: int) -> list[dict]:
    """The unselected children on the way from a block's digest down to its node at ``place``, lowest first."""
    found = []
    for level in reversed(range(height)):
        children, digit = records[digest], place // FANOUT**level % FANOUT
        found.append({"before": "".join(children[:digit]), "after": "".join(children[digit + 1 :])})
        digest = children[digit]
    return found[::-1]


def _proved(tree: Tree, paths: DataFrame) -> DataFrame:
    """The lowest nodes of the trees with ``siblings``, given those above each tree's root (``tree``, ``siblings``)."""
    levels, size = tree.levels, FANOUT**tree.levels
    above = paths.withColumn("rank", F.lit(0).cast("long"))
    for nodes, blocks in zip(reversed(tree.nodes), reversed(tree.blocks)):
        opened = blocks.select("tree", "rank", "digest", "records").join(above, ["tree", "rank"])

        def walk(block: pa.Table, asked: pa.Table) -> pa.Table:
            start = block.to_pylist()[0]
            records = {r["digest"]: r["children"] for r in start["records"]}
            height = block_height(asked.column("total")[0].as_py(), levels)
            ranks = asked.column("rank").to_pylist()
            found = [descend(records, start["digest"], height, rank % size) + start["siblings"] for rank in ranks]
            return asked.append_column("siblings", pa.array(found, _SIBLINGS_TYPE))

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
        proved = (
            opened.groupBy("tree", "rank")
            .cogroup(nodes.groupBy("tree", F.floor(F.col("rank") / size).alias("_block")))
            .applyInArrow(walk, f"{fields}, siblings {SIBLINGS}")
        )
        above = proved.select("tree", "rank", "siblings")
    return proved


def prove_leaves(manifest: Manifest) -> DataFrame:
    """Every leaf's row with ``subroot``, ``root`` and ``siblings``: what stands before and after it on each level, lowest first."""
    top = manifest.top.blocks[-1].select("tree", "digest", F.array().cast(SIBLINGS).alias("siblings"))
    root = top.first()
    subroots = stored(_proved(manifest.top, top.drop("digest"))).withColumn("tree", F.col("name"))
    return (
        _proved(manifest.sources, subroots.select("tree", "siblings"))
        .join(small_side(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
        .withColumn("root", F.lit(root.digest if root else None).cast("string"))
        .drop("tree", "rank", "total", "digest")
    )


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def verify_received(docs: DataFrame, received_text: str, levels: int = LEVELS) -> DataFrame:
    """Checks rows as they were received against the manifest of the rows as they are.

    ``docs`` has the columns of ``documents`` and, in the column named ``received_text``, the text that arrived. A row
    is verified when the digest of what arrived and the stored siblings lead to the root. Other columns are ignored.
    Nulls, empty texts and repeated rows have leaves like any other; an empty table has none.
    """

    def digest(text: str) -> Column:
        return row_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars", text)])

    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", digest("text").alias("leaf"), digest(received_text).alias("received"))
    proved = prove_leaves(build_manifest(leaves, levels))
    siblings = F.transform("siblings", lambda s: F.concat(s["before"], s["after"]))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
