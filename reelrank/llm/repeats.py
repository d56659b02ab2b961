"""Removal of passages that an earlier document already holds, by suffix arrays.

Comparing all suffixes of a corpus at once takes many times its size. Here every
string of SPAN bytes has an anchor: the 16 bytes in it with the smallest hash.
Equal strings have equal anchors, so the strings are dealt out by anchor, and only
anchors that several documents have are looked at. Stretches that are equal as a whole are settled by hash. The
others go into suffix arrays, whose common-prefix intervals give the maximal repeats with all
their occurrences. An anchor that very many stretches have, such as a common phrase amid different
text, would make one large task: its strings are dealt out again one by one, by their own hash.
All rules follow from the input alone, not from the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .tables import written
from .words import mix

SPAN = 50
ANCHOR = 16
BUCKET_BYTES = 4 << 20
TEXT_AT_ONCE = 4 << 20
SUFFIXES_AT_ONCE = 100_000
# An anchor with more open stretches than this is common: about as many suffixes as are sorted at once.
COMMON = 5_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64(63)
# A stretch is a run of starts of SPAN-byte strings with one anchor: it covers the bytes from first to last + SPAN.
STRETCHES = "bucket long, settled boolean, anchor array<int>, content array<long>, doc array<long>, first array<int>, last array<int>"
PIECES = "bucket long, settled boolean, anchor array<int>, doc array<long>, first array<int>, last array<int>, piece array<binary>"


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as numbers."""
    n = len(data) - 7
    out = np.empty(n, np.uint64)
    for offset in range(min(8, n)):
        out[offset::8] = np.frombuffer(data, "<u8", (n - offset + 7) // 8, offset)
    return out


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first and last start of each stretch of a text; none if it is shorter than SPAN."""
    if len(data) < SPAN:
        nothing = np.empty(0, np.int64)
        return nothing.view(np.uint64), nothing.view(np.uint64), nothing, nothing
    eights = _eights(data)
    n = len(data) - ANCHOR + 1
    hashes = mix(eights[:n] * _A ^ eights[8 : 8 + n] * _B)
    # The low bits tell the place within a window, so the minimum also names its position.
    least = (hashes & ~_PLACE) | (np.arange(n).astype(np.uint64) & _PLACE)
    width, step = SPAN - ANCHOR + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[: step - width], least[width - step :])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:] - 1, len(least) - 1]
    content = (last - first).astype(np.uint64)
    for start in (first, last):
        for offset in (*range(0, SPAN - 8, 8), SPAN - 8):
            content = mix(content * _A + eights[start + offset])
    return mix(least[first] & ~_PLACE), content, first, last


def _settle(anchor, content, doc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts stretches by anchor, content and document; marks those whose content a smaller document has."""
    order = np.lexsort((doc, content, anchor))
    anchor, content, doc = anchor[order], content[order], doc[order]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])] if len(order) else np.empty(0, bool)
    smallest = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else doc
    return order, doc > smallest, new


def _dealt(texts: DataFrame, buckets: int) -> DataFrame:
    """All stretches of the texts in arrays by bucket, with those already settled among documents read together apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if doc_id is not None and text.is_valid:
                    data = text.as_buffer().to_pybytes()
                    anchor, content, first, last = stretches(data)
                    parts.append((anchor, content, np.full(len(first), doc_id), first, last))
                    size += len(data)
                if size >= TEXT_AT_ONCE:
                    yield from deal(parts)
                    parts, size = [], 0
            if parts:
                yield from deal(parts)

    def deal(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*parts)]
        order, settled, _ = _settle(*columns[:3])
        columns = [c[order] for c in columns]
        # Settled stretches only pass through, so they may go anywhere.
        bucket = np.where(settled, columns[1], columns[0]) % np.uint64(buckets)
        return _packed(bucket.astype(np.int64) * 2 + settled, columns)

    return texts.mapInArrow(cut, STRETCHES)


def _packed(key: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each key (bucket * 2 + settled), holding its stretches in order of document and place.

    Hashes hardly compress, so settled stretches, which are not compared again, leave them out.
    """
    order = np.lexsort((columns[3], columns[2], key))
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, int)
    held = np.diff(np.r_[starts, len(key)])
    settled = key[starts] % 2 == 1
    lists = []
    for column, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32())):
        column, sizes = column[order], held
        if len(lists) < 2:
            column, sizes = column[key % 2 == 0].view(np.int64), np.where(settled, 0, held)
        if not lists:
            column = column.astype(np.uint32).view(np.int32)  # unequal anchors may share a number: contents are compared
        lists.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(column).cast(kind)))
    names = ["bucket", "settled", "anchor", "content", "doc", "first", "last"]
    yield pa.RecordBatch.from_arrays([pa.array(key[starts] // 2), pa.array(settled), *lists], names=names)


def _doc_bucket(doc_id, buckets: int):
    """The bucket of a document, from its id; for NumPy arrays and, with the same result, in _bucketed."""
    return (doc_id ^ (doc_id >> 9) ^ (doc_id >> 19)) % buckets


def _bucketed(docs: DataFrame, buckets: int) -> DataFrame:
    """Adds ``bucket``; texts without an id, which have no spans, are spread by content."""
    doc_id = F.col("doc_id").cast("long")
    mixed = doc_id.bitwiseXOR(F.shiftright(doc_id, 9)).bitwiseXOR(F.shiftright(doc_id, 19))
    return docs.withColumn("_bucket", F.pmod(F.coalesce(mixed, F.xxhash64("text")), F.lit(buckets).cast("long")))


def _flat(table: pa.Table) -> list[np.ndarray]:
    """The stretches of all rows of a table."""
    return [table.column(c).combine_chunks().flatten().to_numpy() for c in ("anchor", "content", "doc", "first", "last")]


def _compare_stretches(table: pa.Table, by_doc: int, common: int) -> pa.Table:
    """Stretches that lie wholly in a smaller document, and those that share only their anchor with another document.

    The latter no longer need their content hash; 1 in its place marks an anchor that more than ``common`` of them have.
    """
    done = _flat(table.filter(table.column("settled")))
    columns = _flat(table.filter(pc.invert(table.column("settled"))))
    columns[0] = columns[0].astype(np.int64)
    order, settled, _ = _settle(*columns[:3])
    columns = [c[order] for c in columns]
    done = [np.concatenate([d, c[settled]]) for d, c in zip(done[2:], columns[2:])]
    done = [np.zeros(len(done[0]), np.int64)] * 2 + done
    columns = [c[~settled] for c in columns]
    anchor, doc = columns[0], columns[2]
    if len(anchor):
        group = np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]]) - 1
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        shared = (np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts))[group]
        columns[1] = (np.diff(np.r_[starts, len(group)]) > common)[group].astype(np.int64)
        columns = [c[shared] for c in columns]
    both = [np.concatenate(c) for c in zip(done, columns)]
    settled = np.repeat([1, 0], [len(done[0]), len(columns[0])])
    return pa.Table.from_batches(_packed(_doc_bucket(both[2], by_doc) * 2 + settled, both))


def maximal_repeats(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int = SPAN) -> list[tuple[np.ndarray, int]]:
    """Groups of equal strings of at least ``least`` bytes that can't all be extended alike: (suffix numbers, length).

    ``starts`` and ``ends`` give the suffixes to look at; each ends with its piece of text. A piece's
    suffixes follow one another, and a suffix whose left neighbour belongs to another piece counts as
    preceded by something unique.
    """
    longest = int((ends - starts).max(initial=0))
    padded = np.concatenate([text, np.zeros(longest + 8, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, -(-longest // 8) * 8)[starts]
    size = ends - starts
    rows[np.arange(rows.shape[1]) >= size[:, None]] = 0
    order = np.lexsort(rows.view(">u8").astype(np.uint64).T[::-1])
    rows, size = rows[order], size[order]
    unequal = rows[1:] != rows[:-1]
    common = np.where(unequal.any(axis=1), unequal.argmax(axis=1), rows.shape[1])
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    # What stands before each suffix: its byte, or a number of its own at the start of a piece.
    inner = np.r_[False, (ends[1:] == ends[:-1]) & (starts[1:] == starts[:-1] + 1)]
    before = np.where(inner, text[starts - 1], 256 + np.arange(len(starts)))[order]
    # Neighbours with enough in common form runs; a run with one and the same byte before it is part of a longer repeat.
    joined = np.flatnonzero(np.diff(np.r_[False, common >= least, False].astype(np.int8)))
    groups = []
    for low, high in zip(joined[::2], joined[1::2]):
        members = before[low : high + 1]
        if (members != members[0]).any():
            groups += [(order[i : j + 1], depth) for i, j, depth in _intervals(common[low:high], low) if (before[i : j + 1] != before[i]).any()]
    return groups


def _intervals(common: np.ndarray, offset: int) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals (first and last place in the suffix array, depth), found in one scan with a stack."""
    stack: list[tuple[int, int]] = []
    for place, depth in enumerate([*common.tolist(), 0], offset):
        left = place
        while stack and stack[-1][1] > depth:
            left, above = stack.pop()
            yield left, place, above
        if depth and (not stack or stack[-1][1] < depth):
            stack.append((left, depth))


def _string_hashes(data: bytes, at: np.ndarray) -> np.ndarray:
    """A hash of the SPAN bytes from each of the given positions on."""
    eights, hashed = _eights(data), np.zeros(len(at), np.uint64)
    for offset in (*range(0, SPAN - 8, 8), SPAN - 8):
        hashed = mix(hashed * _A + eights[at + offset])
    return hashed


def _pieces(texts: pa.Table, open_stretches: pa.Table, buckets: int) -> pa.Table:
    """The bytes of the stretches still to be compared, dealt by anchor, or string by string if the anchor is common.

    Of equal strings of common anchors, only those of the smallest document among
    ``texts`` are sent on. The others are settled: their rows hold spans and no bytes.
    """
    anchor, common, doc, first, last = _flat(open_stretches)
    order = np.argsort(doc, kind="stable")
    anchor, common, doc, first, last = (c[order] for c in (anchor, common == 1, doc, first, last))
    rows, pieces, held, strings = [np.empty(0, np.int64)], [], [], [(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)]
    for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text")):
        low, high = np.searchsorted(doc, [doc_id, doc_id + 1]) if doc_id is not None and text.is_valid else (0, 0)
        if low < high:
            data = text.as_buffer().to_pybytes()
            # Rows that share an id share their stretches, which can lie beyond the end of the shorter text.
            own = low + np.flatnonzero(last[low:high] + SPAN <= len(data))
            whole, apart = own[~common[own]], own[common[own]]
            pieces += [data[f : e + SPAN] for f, e in zip(first[whole].tolist(), last[whole].tolist())]
            rows.append(whole)
            if len(apart):
                count = last[apart] - first[apart] + 1
                at = np.arange(count.sum()) + np.repeat(first[apart] - np.cumsum(count) + count, count)
                strings.append((_string_hashes(data, at), np.full(len(at), doc_id), at, np.full(len(at), len(held))))
                held.append(data)
    rows = np.concatenate(rows)
    name, owner, at, text = (np.concatenate(c) for c in zip(*strings))
    order = np.lexsort((at, owner, name))
    name, owner, at, text = name[order], owner[order], at[order], text[order]
    new = np.flatnonzero(np.r_[True, name[1:] != name[:-1]]) if len(name) else np.empty(0, int)
    settled = owner > np.repeat(owner[new], np.diff(np.r_[new, len(name)]))
    pieces += [held[t][s : s + SPAN] for t, s in zip(text[~settled].tolist(), at[~settled].tolist())]
    numbers = np.r_[anchor[rows].astype(np.int64), (name[~settled] >> np.uint64(32)).astype(np.uint32).view(np.int32)]
    bucket = np.r_[anchor[rows].astype(np.int64) % buckets, (name[~settled] % np.uint64(buckets)).astype(np.int64)]
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, int)
    columns = [numbers, np.r_[doc[rows], owner[~settled]], np.r_[first[rows], at[~settled]]]
    columns = [pa.array(c[order]).cast(kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int32()))]
    offsets = pa.array(np.r_[starts, len(bucket)], pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, c) for c in (*columns, pa.array(pieces, pa.binary()).take(pa.array(order)))]
    nothing = pa.array([[]] * len(starts), pa.list_(pa.int32()))
    names = ["bucket", "settled", "anchor", "doc", "first", "last", "piece"]
    dealt = pa.table([pa.array(bucket[starts], pa.int64()), pa.array([False] * len(starts), pa.bool_()), *lists[:3], nothing, lists[3]], names=names)
    if not settled.any():
        return dealt
    spans = [pa.array([c], pa.list_(kind)) for c, kind in zip(_runs(owner[settled], at[settled]), (pa.int64(), pa.int32(), pa.int32()))]
    bucket = pa.array([int(_doc_bucket(owner[0], buckets))], pa.int64())
    done = [bucket, pa.array([True]), pa.array([[]], pa.list_(pa.int32())), *spans, pa.array([[]], pa.list_(pa.binary()))]
    return pa.concat_tables([dealt, pa.table(done, names=names).cast(dealt.schema)])


def _runs(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and last of each run of adjoining positions."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)])
    return doc[new], at[new], at[np.r_[new[1:], len(at)] - 1]


def _repeats_in_bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of every repeat whose string a smaller document holds too, and of the spans already settled."""
    done = table.filter(table.column("settled"))
    known = [done.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("doc", "first", "last")]
    known[2] += SPAN
    table = table.filter(pc.invert(table.column("settled")))
    if not len(table):
        return tuple(known)
    anchor, doc, first = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("anchor", "doc", "first"))
    pieces = table.column("piece").combine_chunks().flatten()
    length = pc.binary_length(pieces).to_numpy().astype(np.int64)
    text = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    begin = np.cumsum(length) - length
    order = np.argsort(anchor, kind="stable")
    cuts = np.flatnonzero(np.r_[True, anchor[order][1:] != anchor[order][:-1]])
    # Whole anchor groups are taken together until there are enough suffixes.
    suffixes = np.cumsum((length - SPAN + 1)[order])
    chosen, found = [], []
    for chunk in np.split(order, cuts[np.flatnonzero(np.diff(suffixes[cuts] // SUFFIXES_AT_ONCE)) + 1]):
        count = length[chunk] - SPAN + 1
        piece = np.repeat(chunk, count)
        starts = begin[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        for members, depth in maximal_repeats(text, starts, begin[piece] + length[piece]):
            owners = doc[piece[members]]
            later = members[owners > owners.min()]
            chosen.append(np.stack([doc[piece[later]], first[piece[later]] + starts[later] - begin[piece[later]]]))
            found.append(np.full(len(later), depth))
    if not found:
        return tuple(known)
    (docs, at), depth = np.concatenate(chosen, axis=1), np.concatenate(found)
    return tuple(np.concatenate(c) for c in zip(known, (docs, at, at + depth)))


def _removed(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of a text's bytes the spans cover."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, np.clip(start, 0, length), 1)
    np.add.at(change, np.clip(end, 0, length), -1)
    return np.cumsum(change[:-1]) > 0


def _spans_table(doc: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> pa.Table:
    nothing = np.zeros(len(doc), np.int64)
    return pa.Table.from_batches(_packed(_doc_bucket(doc, buckets) * 2 + 1, [nothing, nothing, doc, start, end - SPAN]))


def _with_spans(docs: DataFrame, handle, schema, common: int = COMMON) -> DataFrame:
    """Applies ``handle`` (texts, document per span, starts, ends) to buckets of the rows of ``docs``."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def compare(table: pa.Table) -> pa.Table:
        return _compare_stretches(table, buckets, common)

    def cut(rows: pa.Table, open_stretches: pa.Table) -> pa.Table:
        return _pieces(rows, open_stretches, buckets)

    def search(table: pa.Table) -> pa.Table:
        return _spans_table(*_repeats_in_bucket(table), buckets)

    def finish(rows: pa.Table, spans: pa.Table) -> pa.Table:
        _, _, doc, first, last = _flat(spans)
        order = np.argsort(doc, kind="stable")
        return handle(rows.drop_columns("_bucket"), doc[order], first[order], last[order] + SPAN)

    compared = written(_dealt(texts, buckets).groupBy("bucket").applyInArrow(compare, STRETCHES))
    pieces = (
        _bucketed(texts, buckets)
        .groupBy("_bucket")
        .cogroup(compared.filter("not settled").groupBy("bucket"))
        .applyInArrow(cut, PIECES)
    )
    spans = compared.filter("settled").union(pieces.groupBy("bucket").applyInArrow(search, STRETCHES))
    return _bucketed(docs, buckets).groupBy("_bucket").cogroup(spans.groupBy("bucket")).applyInArrow(finish, schema)


def _kept(rows: pa.Table, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each row's text as bytes, and which of them go."""
    for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        low, high = np.searchsorted(doc, [doc_id, doc_id + 1]) if doc_id is not None else (0, 0)
        yield data, _removed(len(data), start[low:high], end[low:high])


def _without(data: bytes, gone: np.ndarray) -> bytes:
    return np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data


def repeat_report(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """One row per document: its bytes, how many go in how many spans, and the checksum of what is left.

    A byte goes if it lies in a string of SPAN bytes that also starts in a document with a smaller id. Null
    texts are empty. Rows without an id lose nothing and count as no one's earlier document;
    rows that share an id lose the spans found in any of them. An empty table gives an empty result.
    ``common`` sets from how many stretches on an anchor is dealt out again; it changes no result.
    """

    def report(rows: pa.Table, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
        found = [
            (len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), sha256(_without(data, gone)).hexdigest())
            for data, gone in _kept(rows, doc, start, end)
        ]
        sizes, removed, spans, checksums = zip(*found) if found else ((), (), (), ())
        return pa.table(
            [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(checksums, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_spans(texts, report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", common)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, without the passages that an earlier document holds.

    A character of which only some bytes go is left out whole. ``n_chars``, if there, is brought up to date.
    """

    def clean(rows: pa.Table, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
        texts = [
            _without(data, gone).decode("utf-8", "ignore") if valid else None
            for (data, gone), valid in zip(_kept(rows, doc, start, end), rows.column("text").is_valid().to_pylist())
        ]
        at = rows.column_names.index("text")
        return rows.set_column(at, "text", pa.array(texts, pa.string()))

    cleaned = _with_spans(docs, clean, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the documents repeats of earlier ones."""
    return repeat_report(read_input(spark, tables_dir, "documents"))
