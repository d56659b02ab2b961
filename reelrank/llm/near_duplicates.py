"""Near-duplicate documents by SetSketch registers.

A document's set of word shingles is summed up in registers: each holds the
smallest of exponentially distributed hashes, cut to steps of a constant
factor. Registers of a union are the larger ones of its parts, and similar sets
share many. Documents that agree in a band of registers are compared: first the
likelihood of their registers under each similarity tells whether the wanted one is possible,
then the full shingle sets decide. Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .components import smallest_reachable
from .tables import stored
from .words import WordHashes, lower_words, mix, shingle_set

SHINGLE_WORDS = 5
PERCENT = 80
# 64 bands of 8: a pair of the wanted similarity shares none of them twice in a million times.
REGISTERS = 512
BAND = 8
BASE = 1.1
RATE = 20.0
HIGHEST = 254
# Log-likelihood by which the wanted similarity may fall short of the best one: four and a half standard deviations.
SLACK = 10.0
# Documents, and shingles of them, that one task compares at most.
BLOCK = 2048
BLOCK_SHINGLES = 4_000_000
_COLUMNS = 512
_CACHED_SETS = 4000
_ODDS = np.random.default_rng(7).integers(0, 1 << 31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_MASKS = np.random.default_rng(8).integers(0, 1 << 32, REGISTERS, dtype=np.uint32)[:, None]


def set_registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), _COLUMNS):
        hashed = short[i : i + _COLUMNS] ^ _MASKS
        hashed *= _ODDS
        least = np.minimum(least, hashed.min(axis=1))
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, HIGHEST).astype(np.uint8)


def possible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For rows of registers and set sizes: whether a similarity of ``percent`` or more can't be ruled out.

    The counts of larger, smaller and equal registers have known probabilities
    for each Jaccard similarity, given the two sizes.
    """
    same = np.count_nonzero(a == b, axis=-1)
    found = same >= REGISTERS * (percent / 100 - 0.1)  # over five standard deviations below the wanted share
    a, b, same, size_a, size_b = (x[found] for x in (a, b, same, size_a, size_b))
    more = np.count_nonzero(a > b, axis=-1)
    less = REGISTERS - same - more
    share = (size_a / (size_a + size_b))[..., None]
    similarity = np.linspace(0, 1, 51)
    feasible = similarity <= np.minimum(share / (1 - share), (1 - share) / share) + 1e-9

    def unequal(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    p, q = unequal(share - (1 - share) * similarity), unequal((1 - share) - share * similarity)
    likelihood = more[..., None] * np.log(p) + less[..., None] * np.log(q) + same[..., None] * np.log(np.clip(1 - p - q, 1e-9, 1))
    likelihood = np.where(feasible, likelihood, -np.inf)
    wanted = np.where(similarity >= percent / 100 - 0.011, likelihood, -np.inf).max(axis=-1)
    found[found] = wanted >= likelihood.max(axis=-1) - SLACK
    return found


def sketch_documents(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit name of the set, and its registers (null for an empty set)."""
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, names, registers = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(hashes.of(lower_words(text)), width)
                sizes.append(len(found))
                names.append(np.array([found.sum(), mix(found).sum()]).tobytes() if len(found) else None)
                registers.append(set_registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(registers, pa.binary())],
                names=["doc_id", "n_shingles", "set_name", "registers"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_name binary, registers binary"
    )


def _registers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, REGISTERS)


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sizes and registers allow the similarity."""

    @F.pandas_udf("boolean")
    def allowed(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        return pd.Series(possible(_registers(a), _registers(b), size_a.to_numpy(), size_b.to_numpy(), percent))

    def side(name: str) -> DataFrame:
        return sets.select(
            F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("registers").alias(f"registers_{name}")
        )

    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        .filter(allowed("registers_a", "registers_b", "size_a", "size_b"))
        .select("a", "b")
    )


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sets = WordHashes(), {}

        def set_of(text: pa.StringScalar, doc_id: int) -> np.ndarray:
            # Members of a group come up again and again.
            if doc_id not in sets:
                if len(sets) >= _CACHED_SETS:
                    sets.clear()
                sets[doc_id] = shingle_set(hashes.of(lower_words(text.as_py())), width)
            return sets[doc_id]

        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            keep = []
            for i, (text_a, text_b) in enumerate(zip(batch.column("text_a"), batch.column("text_b"))):
                one, other = set_of(text_a, a[i]), set_of(text_b, b[i])
                common = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * common >= percent * (len(one) + len(other) - common):
                    keep.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[i] for i in keep], pa.int64()), pa.array([b[i] for i in keep], pa.int64())], names=["a", "b"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (
        pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
        .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and its shingle set as packed 64-bit hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            packed = [shingle_set(hashes.of(lower_words(t)), width).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "shingles"])

    return docs.mapInArrow(pack, "doc_id long, shingles binary")


def joining_links(
    root: np.ndarray, shingles: list[np.ndarray], percent: int, asked: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links between rows that join their components, one for each two components that a link joins.

    ``root`` names the component of each row. The rows marked in ``asked`` are compared with all others;
    if it isn't given, these are the rows outside the largest component.
    """
    root = root.copy()
    words, flat = np.unique(np.concatenate(shingles), return_inverse=True)
    size = np.array([len(s) for s in shingles])
    starts = np.cumsum(size) - size
    if asked is None:
        names, counts = np.unique(root, return_counts=True)
        asked = root != names[counts.argmax()]
    found, present = [], np.zeros(len(words), bool)
    for i in np.flatnonzero(asked):
        own = flat[starts[i] : starts[i] + size[i]]
        present[own] = True
        common = np.add.reduceat(present[flat], starts, dtype=np.int64)
        present[own] = False
        linked = (100 * common >= percent * (size + size[i] - common)) & (root != root[i])
        while linked.any():
            j = int(linked.argmax())
            found.append((int(i), j))
            linked &= root != root[j]
            root[root == root[j]] = root[i]
    return found


def _remaining_links(
    docs: DataFrame, sets: DataFrame, members: DataFrame, roots: DataFrame, width: int, percent: int, block: int
) -> DataFrame:
    """Links between documents that share a bucket but are not yet connected, as far as they join components.

    In each bucket, the documents outside its largest component are compared with all others. Both
    sides are split into blocks, and each pair of blocks is one task's work, so a bucket's size bounds no task
    and one unconnected document costs one pass over its bucket. Buckets whose documents all hang together are left out.
    """
    rooted = (
        members.join(sets.select("doc_id", "n_shingles"), "doc_id")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("bucket", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root"))
    )

    def blocks(n, shingles):
        return F.ceil(F.greatest(n / F.lit(block), shingles / F.lit(BLOCK_SHINGLES)))

    largest = F.max(F.struct("n", "shingles", "root"))
    parted = (
        rooted.groupBy("bucket", "root")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
        .groupBy("bucket")
        .agg(largest.alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
        # In a bucket of two, the only pair has been looked at.
        .filter("n > main.n and n > 2")
        .select(
            "bucket",
            F.col("main.root").alias("main"),
            blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("rows"),
            blocks(F.col("n"), F.col("shingles")).alias("columns"),
        )
    )
    row, column = F.pmod(F.xxhash64("doc_id", F.lit(1)), "rows"), F.pmod(F.xxhash64("doc_id"), "columns")
    every_row, every_column = (F.sequence(F.lit(0).cast("long"), F.col(side) - 1) for side in ("rows", "columns"))
    found = F.transform(every_row, lambda x: F.struct(x.alias("x"), column.alias("y")))
    asking = F.transform(every_column, lambda y: F.struct(row.alias("x"), y.alias("y")))
    outside = F.col("root") != F.col("main")
    dealt = stored(
        rooted.join(parted, "bucket")
        .withColumn("cell", F.explode(F.when(outside, F.array_union(found, asking)).otherwise(found)))
        .select("bucket", "cell.x", "cell.y", "doc_id", "root", (outside & (row == F.col("cell.x"))).alias("asked"))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shingles = _shingle_sets(texts.join(dealt.select("doc_id").distinct(), "doc_id"), width)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        ids = rows["doc_id"].to_numpy()
        links = joining_links(rows["root"].to_numpy(), held, percent, rows["asked"].to_numpy())
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return dealt.join(shingles, "doc_id").groupBy("bucket", "x", "y").applyInPandas(compare, "a long, b long").distinct()


def duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """One row per document: set size, the smallest id it is linked to (directly or not), and whether it is that one.

    Documents are linked when their sets of ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100. Null texts and texts without words
    are linked to none. A row without an id is linked to none and kept; its component_id is null. Rows
    that share an id are one document. An empty table gives an empty result. ``block`` sets how many
    documents one task compares at most; it changes no result.
    """
    sketches = stored(sketch_documents(docs, width))
    sets = stored(
        sketches.filter("set_name is not null and doc_id is not null")
        .groupBy("set_name")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("first"))
        .select("set_name", "first.*")
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * BAND + 1, F.lit(BAND))),
    )
    banded = sets.select("doc_id", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    members = stored(banded.join(shared.filter("first_id <> last_id"), "bucket").select("bucket", "doc_id", "first_id"))

    # Every document is compared with the first of its buckets; that connects most groups at once.
    pairs = members.filter("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).distinct()
    links = stored(confirmed(_plausible(pairs, sets, percent), docs, width, percent))
    # What is not connected by then is compared with everything else in its buckets.
    links = links.union(_remaining_links(docs, sets, members, smallest_reachable(links), width, percent, block))

    named = sets.select("set_name", F.col("doc_id").alias("node")).join(smallest_reachable(links), "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id"))
    return sketches.join(named, "set_name", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, with all columns, less the documents linked to one with a smaller id."""
    dropped = stored(duplicate_groups(docs, width, percent).filter("not kept").select(F.col("doc_id").alias("_dropped")))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, by shingles of four words."""
    return duplicate_groups(read_input(spark, tables_dir, "documents"), width=4)
