"""Packing documents into training sequences by conflict-constrained best fit.

Long documents are cut into pieces of the sequence length. Pieces are dealt by
hash into groups of a few thousand, and each group is packed on its own,
longest piece first. Near-duplicates are found within the group, as a sequence never holds pieces of two.
Open sequences are kept in order of the room they have left; each carries bitmaps of the
duplicate clusters in it and of the sources that have had their share. A piece
goes to the tightest sequence that has room and no conflict: the search starts
at the smallest sufficient room and moves on until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .near_duplicates import PERCENT, SHINGLE_WORDS, joining_links
from .words import WordHashes, lower_words, mix, shingle_set

SEQUENCE_WORDS = 2048
# A source may take this many times its even share of a sequence's pieces, and one more.
SOURCE_SHARE = 1.5
GROUP_PIECES = 4096
_PIECE_COLUMNS = ["doc_id", "source", "text", "piece"]
SEQUENCES_SCHEMA = (
    "sequence_id string, n_words long, parts array<struct<doc_id: long, piece: int, n_words: int>>, text string"
)
# Text whose words are longer than this on average counts a word for as many bytes.
WORD_BYTES = 8


def pack(lengths: list[int], sources: list, clusters: list, capacity: int, share: float = SOURCE_SHARE) -> list[int]:
    """Bin number of each piece, for pieces in the order they are to be placed; ``clusters`` lists those each is in.

    No bin holds more than ``capacity`` or two pieces of one cluster. A source's pieces are
    spread: a bin holds at most ``share`` times as many as there would be in each if they were dealt out evenly, rounded up, and one more.
    """
    least_bins = max(1, -(-sum(lengths) // capacity))
    limit = {source: 1 + ceil(share * n / least_bins) for source, n in Counter(sources).items()}
    source_bit: dict = defaultdict(lambda: 1 << len(source_bit))
    cluster_bit: dict = defaultdict(lambda: 1 << len(cluster_bit))
    open_bins: list[tuple[int, int]] = []
    in_bin: list[int] = []
    held_clusters: list[int] = []
    full_sources: list[int] = []
    held: list[Counter] = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s, c = source_bit[source], 0
        for name in cluster:
            c |= cluster_bit[name]
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins):
            number = open_bins[at][1]
            if not (held_clusters[number] & c or full_sources[number] & s):
                break
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(held)
            held_clusters.append(0)
            full_sources.append(0)
            held.append(Counter())
        in_bin.append(number)
        held_clusters[number] |= c
        held[number][source] += 1
        if held[number][source] >= limit[source]:
            full_sources[number] |= s
        if room > length:
            insort(open_bins, (room - length, number))
    return in_bin


def similar_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """A number for each set, equal for sets linked by a Jaccard similarity of ``percent`` / 100 or more.

    Two such sets share one of the rarest elements of each, so only sets that meet there are compared, and then in full.
    """
    size = np.array([len(s) for s in sets], np.int64)
    root = np.arange(len(sets))
    if not size.any():
        return root
    # Equal sets are one: all but the first of them take its number.
    names = np.array([(s.sum(), mix(s).sum()) if len(s) else (i, 0) for i, s in enumerate(sets)], np.uint64)
    _, first, same = np.unique(names, axis=0, return_index=True, return_inverse=True)
    root = first[same.ravel()]
    first = first[size[first] > 0]
    owner = np.repeat(first, size[first])
    _, element, count = np.unique(np.concatenate([sets[i] for i in first]), return_inverse=True, return_counts=True)
    # Sets with enough elements of their own have no partner.
    reach = size - -(-percent * size // 100) + 1
    own = np.bincount(owner[count[element] == 1], minlength=len(sets))
    open_ = (own < reach)[owner]
    owner, element = owner[open_], element[open_]
    order = np.lexsort((element, count[element], owner))
    owner, element = owner[order], element[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    rare = (place < reach[owner]) & (count[element] > 1)
    owner, element = owner[rare], element[rare]
    order = np.lexsort((owner, element))
    owner, element = owner[order], element[order]
    starts = np.flatnonzero(np.diff(element, prepend=-1))
    seen = set()
    for members in np.split(owner, starts[1:]):
        if len(members) < 2 or members.tobytes() in seen:
            continue
        seen.add(members.tobytes())
        roots = root[members]
        if (roots != roots[0]).any():
            for i, j in joining_links(roots, [sets[m] for m in members], percent):
                root[root == root[members[j]]] = root[members[i]]
    return root


def n_words(words: int, n_bytes: int) -> int:
    """Length of a text for packing: its words, but at least one for every eight bytes, as in scripts without spaces."""
    return max(words, -(-n_bytes // WORD_BYTES))


def cut_text(text: str, capacity: int) -> list[str]:
    """The text in pieces of at most ``capacity`` words, cut before a word wherever one starts in reach."""
    data = text.encode("utf-8", "replace")
    codes = np.frombuffer(data, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    pieces, at = [], 0
    while at < len(data):
        word = np.searchsorted(starts, at)
        end = int(starts[word + capacity]) if word + capacity < len(starts) else len(data)
        reach = at + capacity * WORD_BYTES
        if end > reach:
            last = int(starts[np.searchsorted(starts, reach, "right") - 1]) if len(starts) else 0
            end = last if at < last <= reach else reach
            while codes[end] & 0xC0 == 0x80:  # inside a character
                end -= 1
        pieces.append(data[at:end].decode())
        at = end
    return pieces


def _pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Documents cut into pieces of at most ``capacity`` words; white space alone is no piece."""
    # Half of a text's characters bound its words, and four times as many its bytes.
    short = 2 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_short = pc.less_equal(pc.utf8_length(batch.column("text")), short)
            whole = batch.filter(is_short)
            yield pa.RecordBatch.from_arrays([*whole.columns, pa.array(np.zeros(len(whole), np.int32))], names=_PIECE_COLUMNS)
            for doc_id, source, text in zip(*batch.filter(pc.invert(is_short)).columns):
                pieces = cut_text(text.as_py(), capacity)
                # A very long text leaves in several batches.
                for at in range(0, len(pieces), 1000):
                    some = pieces[at : at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([doc_id.as_py()] * len(some), pa.int64()),
                            pa.array([source.as_py()] * len(some), pa.string()),
                            pa.array(some, pa.string()),
                            pa.array(np.arange(at, at + len(some), dtype=np.int32)),
                        ],
                        names=_PIECE_COLUMNS,
                    )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").filter("text is not null")
    return rows.mapInArrow(cut, "doc_id long, source string, text string, piece int")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS, share: float = SOURCE_SHARE) -> DataFrame:
    """One row per training sequence: its words, the document pieces in it, and their joined text.

    A document of up to ``capacity`` words is one piece. Two pieces whose sets of five-word shingles have a
    similarity of 80% or more never share a sequence; nor do copies of a text (but for case and
    white space) or pieces of one document, so a repeated row ends up in another one. A source's pieces are spread over the sequences
    by its share of all (see :func:`pack`); a null source counts as one. Very long words, and text
    written without spaces, count as several words, so a sequence is bounded in bytes too.
    Documents that are null or have no words are in no sequence. An empty table gives no sequences; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    # The count bounds each group; a word has two characters or more, but for a few.
    length = F.coalesce(F.length("text"), F.lit(0))
    pieces = docs.agg(F.sum(1 + F.floor(length / (capacity * 2)))).first()[0] or 1
    groups = -(-pieces // GROUP_PIECES)

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words = [lower_words(t) for t in rows["text"]]
        rows["n_words"] = [n_words(len(w), len(t) if t.isascii() else len(t.encode("utf-8", "replace"))) for w, t in zip(words, rows["text"])]
        hashes = WordHashes()
        rows["near"] = similar_groups([shingle_set(hashes.of(w), SHINGLE_WORDS) for w in words])
        # The words are in lower case already, but for letters beyond A-Z.
        plain = (b"".join(w if t.isascii() else lower_words(t.lower())) for w, t in zip(words, rows["text"]))
        rows["copy"] = [blake2b(t, digest_size=16).digest() for t in plain]
        rows = rows[[len(w) > 0 for w in words]].sort_values(["n_words", "copy", "doc_id", "piece"], ascending=[False, True, True, True])
        sources = rows["source"].astype(object).where(rows["source"].notna(), None)
        own = rows["doc_id"].astype(object).where(rows["doc_id"].notna(), None)
        clusters = [
            (("text", c), ("near", n), ("document", c if d is None else d)) for c, n, d in zip(rows["copy"], rows["near"], own)
        ]
        bins = pack(rows["n_words"].tolist(), sources.tolist(), clusters, capacity, share)
        packed = defaultdict(list)
        for number, row in zip(bins, rows[["doc_id", "piece", "n_words", "text"]].itertuples(index=False)):
            packed[number].append(row)
        return pd.DataFrame(
            [
                (
                    f"{key[0]}-{number}",
                    sum(r.n_words for r in held),
                    [
                        {"doc_id": None if pd.isna(r.doc_id) else int(r.doc_id), "piece": r.piece, "n_words": r.n_words}
                        for r in held
                    ],
                    "\n\n".join(r.text for r in held),
                )
                for number, held in packed.items()
            ],
            columns=["sequence_id", "n_words", "parts", "text"],
        )

    # Copies are spread by their row's id, not by their text, so that a large cluster is dealt over all groups.
    group = F.pmod(F.xxhash64("doc_id", "piece", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(groups))
    return _pieces(docs, capacity).withColumn("_group", group).groupBy("_group").applyInPandas(pack_group, SEQUENCES_SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, near-duplicates apart."""
    return pack_documents(read_input(spark, tables_dir, "documents"))
