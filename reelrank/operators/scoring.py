"""Blocked scoring of factor vectors: all scores, or an exact top k per query vector.

Scoring users against movies is a product of two factor matrices. Emitting
every (user, movie) pair as a row and ranking them with a window costs one
row per pair; at the target scale that is far more rows than any result
needs. Instead both sides are packed into blocks of vectors:

1. Each side is hash-partitioned into blocks (``pmod(xxhash64(id), n)``);
   a block is one row holding up to a few thousand (id, features) structs.
   Hashing keeps blocks balanced whatever the id distribution.
2. Block pairs are formed with an equi-join on a block number. The
   candidate side is broadcast when its measured size is under
   ``broadcast_bytes`` (it is the catalogue in every recommendation job, and
   does not grow with users); otherwise the query side is broadcast if it
   fits, and if neither fits, the side whose replication moves fewer bytes is
   replicated through a shuffle (the other keeps its block partitioning).
3. Inside Arrow tasks a block pair becomes a NumPy matrix product in float64.
   Factors are small floats, so dot products are exact or correctly rounded.
4. For top-k queries by plain dot product, candidates are not joined at all: they are written as a table
   that every task reads piece by piece, up to ``READ_BYTES``. Most products are only made in float32, to see that
   they cannot reach a query's list. In all other cases each task keeps only k candidates per query vector (per
   candidate group, when candidates are grouped):

   * when the candidate side was broadcast (so it is bounded), one task per
     query block scans every candidate block and keeps a running top k, and
     no further shuffle is needed;
   * otherwise each task keeps a running top k per query block over the
     block pairs it sees and emits it once, and a window with
     ``row_number() <= k`` (planned as a partial ``WindowGroupLimit`` before
     its shuffle) merges the lists of different tasks.

Ties are broken by the candidate id, ascending, so results are repeatable.
Per-query exclusions (for example movies a user already rated) are packed per
query block and masked inside the kernel, so excluded pairs never become rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .model import read_vectors, store_vectors

DEFAULT_QUERY_BLOCK = 512
DEFAULT_CANDIDATE_BLOCK = 4096
# Scores a block pair yields when every score is kept; each pair is one task up to MAX_SCORE_TASKS.
DEFAULT_SCORES_PER_BLOCK = 250_000
MAX_SCORE_TASKS = 20_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Candidates of up to this size are written as a table that every task reads.
READ_BYTES = 1024 * 1024 * 1024
# Candidates that a task holds at once, and query blocks that it searches in one pass over the candidates.
HELD_CANDIDATES = 65_536
BLOCKS_PER_PASS = 16
# Extra candidates kept per row when selecting with float32 scores.
SINGLE_PRECISION_MARGIN = 5
# Bytes one packed vector takes beyond its features (id, struct and list headers).
ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class Side:
    """One side of a scoring product: ``id BIGINT, features ARRAY<FLOAT>`` (and ``grp INT`` if grouped)."""

    df: DataFrame
    rows: int
    rank: int

    @property
    def bytes(self) -> int:
        return self.rows * (4 * self.rank + ROW_OVERHEAD_BYTES)


def measure(df: DataFrame, id_col: str, features_col: str = "features", group_col: str | None = None) -> Side:
    """Normalise column names and measure a side: its row count and the length of one vector.

    The count needs no feature values (column pruning leaves them unread);
    vectors of another length are caught where blocks are unpacked.
    """
    cols = [F.col(id_col).cast("bigint").alias("id"), F.col(features_col).alias("features")]
    if group_col:
        cols.append(F.col(group_col).cast("int").alias("grp"))
    side = df.select(*cols)
    rows = side.count()
    first = side.select(F.size("features").alias("r")).first() if rows else None
    return Side(side, rows, int(first["r"]) if first else 0)


def _n_blocks(rows: int, block: int) -> int:
    return max(1, math.ceil(rows / block))


def _block_of(col: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(col).cast("bigint")), F.lit(n_blocks)).cast("int")


def _pack(side: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    """One row per block: ``block_col INT, <block_col>_vecs ARRAY<STRUCT<id, features[, grp]>>``."""
    return (
        side.withColumn(block_col, _block_of("id", n_blocks))
        .groupBy(block_col)
        .agg(F.collect_list(F.struct(*side.columns)).alias(f"{block_col}_vecs"))
    )


def _query_blocks(query: Side, nq: int, exclude: DataFrame | None) -> DataFrame:
    """The packed query blocks, each with its excluded pairs; a task gets about ``BLOCKS_PER_PASS`` of them."""
    rows = query.df.select(_block_of("id", nq).alias("qb"), F.struct(*query.df.columns).alias("vec"))
    lists = [F.collect_list("vec").alias("qb_vecs")]
    if exclude is not None:
        pairs = exclude.select(F.col("qid").cast("bigint").alias("qid"), F.col("cid").cast("bigint").alias("cid"))
        pairs = pairs.dropna().select(_block_of("qid", nq).alias("qb"), F.struct("qid", "cid").alias("pair"))
        rows = rows.unionByName(pairs, allowMissingColumns=True)
        lists.append(F.collect_list("pair").alias("excl"))
    # Dealt out before they are packed: few blocks to a task need no sorting.
    return rows.repartition(_tasks(query.df, nq), "qb").groupBy("qb").agg(*lists).where(F.size("qb_vecs") > 0)


def _tasks(df: DataFrame, n_blocks: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_blocks / BLOCKS_PER_PASS), min(n_blocks, 4 * cores))


def _block_pairs(
    query: Side,
    cand: Side,
    query_block: int,
    cand_block: int,
    broadcast_bytes: int,
    exclude: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Join query blocks to candidate blocks; returns the pairs and whether candidates were broadcast."""
    nq = _n_blocks(query.rows, query_block)
    nc = _n_blocks(cand.rows, cand_block)
    qb = _query_blocks(query, nq, exclude)
    cb = _pack(cand.df, "cb", nc)
    if cand.bytes <= broadcast_bytes:
        pairs = qb.withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(nc - 1)))).join(F.broadcast(cb), "cb")
        return pairs, True
    if query.bytes <= broadcast_bytes:
        pairs = cb.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)))).join(F.broadcast(qb), "qb")
        return pairs, False
    # Neither side fits a broadcast: replicate the side that moves fewer bytes.
    if nq * cand.bytes <= nc * query.bytes:
        pairs = cb.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)))).join(qb, "qb")
    else:
        pairs = qb.withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(nc - 1)))).join(cb, "cb")
    return pairs, False


# ---------------------------------------------------------------------------
# Arrow helpers running inside tasks


def _unpack(vecs: pa.StructArray, rank: int):
    """ids (int64), features (n x rank, float64) and groups (int64 or None) of one packed block."""
    ids = vecs.field("id").to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    lists = vecs.field("features")
    lengths = np.diff(lists.offsets.to_numpy(zero_copy_only=False))
    if len(lengths) and (lengths.min() != rank or lengths.max() != rank):
        raise ValueError(f"factor vectors must all hold {rank} numbers")
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    feats = flat.astype(np.float64).reshape(len(ids), rank) if len(ids) else np.zeros((0, rank))
    groups = None
    if vecs.type.get_field_index("grp") >= 0:
        groups = vecs.field("grp").to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    return ids, feats, groups


def _norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", x, x, dtype=np.float64))


def top_k_indices(s: np.ndarray, cids: np.ndarray, k: int) -> np.ndarray:
    """Per row of ``s``, column indices of the k best scores, best first; ties go to the smaller id.

    ``-inf`` marks excluded cells; rows may therefore return them last, and the
    caller drops them.
    """
    n, m = s.shape
    kk = min(k, m)
    if kk == 0 or n == 0:
        return np.zeros((n, 0), dtype=np.int64)
    if kk < m:
        part = np.argpartition(-s, kk - 1, axis=1)[:, :kk]
        thresh = np.take_along_axis(s, part, 1).min(axis=1)
        # Rows where ties at the threshold reach past the partition: settle them exactly.
        crowded = np.flatnonzero((s >= thresh[:, None]).sum(axis=1) > kk)
        for r in crowded:
            idx = np.flatnonzero(s[r] >= thresh[r])
            order = np.lexsort((cids[idx], -s[r, idx]))[:kk]
            part[r] = idx[order]
    else:
        part = np.broadcast_to(np.arange(m), (n, m)).copy()
    sel_s = np.take_along_axis(s, part, 1)
    order = np.lexsort((cids[part], -sel_s), axis=1)
    return np.take_along_axis(part, order, 1)


def _merge_top_k(ids_a, sc_a, ids_b, sc_b, k):
    """Merge two per-row candidate lists (n x ka, n x kb) into the best k per row."""
    ids = np.concatenate([ids_a, ids_b], axis=1)
    sc = np.concatenate([sc_a, sc_b], axis=1)
    order = np.lexsort((ids, -sc), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(sc, order, 1)


def _exclusion_mask(excl, qids: np.ndarray, cids: np.ndarray):
    """Row and column indices of excluded (query, candidate) cells present in this block pair."""
    if excl is None or len(excl) == 0:
        return None
    eq = excl.field("qid").to_numpy(zero_copy_only=False)
    ec = excl.field("cid").to_numpy(zero_copy_only=False)
    rows = pd.Index(qids).get_indexer(eq)
    cand_index = pd.Index(cids)
    if cand_index.is_unique:
        cols = cand_index.get_indexer(ec)
        keep = (rows >= 0) & (cols >= 0)
        return rows[keep], cols[keep]
    # A candidate id listed in several groups occupies several columns: mask all of them.
    pairs = pd.DataFrame({"row": rows, "cid": ec})
    pairs = pairs[pairs["row"] >= 0]
    cells = pairs.merge(pd.DataFrame({"cid": cids, "col": np.arange(len(cids))}), on="cid")
    return cells["row"].to_numpy(), cells["col"].to_numpy()


class _Kernel:
    """Scores one query block against a candidate block and keeps the best k per (query, group)."""

    def __init__(self, k, cosine, exclude_same_id, single_precision):
        self.k = k
        self.cosine = cosine
        self.exclude_same_id = exclude_same_id
        self.single_precision = single_precision

    def block(self, qids, qf, cids, cf, groups, excl):
        """Yield (group, best ids, best scores) for one candidate block."""
        qn = _norms(qf) if self.cosine else None
        cn = _norms(cf) if self.cosine else None
        if self.single_precision:
            s = qf.astype(np.float32) @ cf.astype(np.float32).T
            if self.cosine:
                s = s / (qn.astype(np.float32)[:, None] * cn.astype(np.float32)[None, :])
        else:
            s = qf @ cf.T
            if self.cosine:
                s = s / (qn[:, None] * cn[None, :])
        if self.exclude_same_id:
            s[qids[:, None] == cids[None, :]] = -np.inf
        if excl is not None:
            s[excl[0], excl[1]] = -np.inf
        if groups is None:
            segments = [(0, np.arange(len(cids)))]
        else:
            order = np.argsort(groups, kind="stable")
            sorted_groups = groups[order]
            starts = np.concatenate([[0], np.flatnonzero(np.diff(sorted_groups)) + 1])
            ends = np.append(starts[1:], len(order))
            segments = [(int(sorted_groups[a]), order[a:b]) for a, b in zip(starts, ends)]
        keep = self.k + SINGLE_PRECISION_MARGIN if self.single_precision else self.k
        for grp, cols in segments:
            sub = s[:, cols]
            idx = top_k_indices(sub, cids[cols], keep)
            chosen = cols[idx]
            if self.single_precision:
                exact = np.einsum("ij,ikj->ik", qf, cf[chosen])
                if self.cosine:
                    exact = exact / (qn[:, None] * cn[chosen])
                exact[np.isneginf(np.take_along_axis(sub, idx, 1))] = -np.inf
                order = np.lexsort((cids[chosen], -exact), axis=1)[:, : self.k]
                chosen = np.take_along_axis(chosen, order, 1)
                yield grp, cids[chosen], np.take_along_axis(exact, order, 1)
            else:
                yield grp, cids[chosen], np.take_along_axis(s, chosen, 1)


class _Excluded:
    """Excluded (query, candidate) pairs of one query block, sorted so that single pairs are found fast."""

    def __init__(self, excl, qids: np.ndarray):
        self.pairs = excl
        self.codes = None
        if excl is None or len(excl) == 0:
            return
        rows = pd.Index(qids).get_indexer(excl.field("qid").to_numpy(zero_copy_only=False))
        self.cids, places = np.unique(excl.field("cid").to_numpy(zero_copy_only=False), return_inverse=True)
        self.codes = np.sort((rows * len(self.cids) + places)[rows >= 0])

    def holds(self, rows: np.ndarray, cids: np.ndarray) -> np.ndarray:
        """Which of the pairs (row of the block, candidate id) are excluded."""
        if self.codes is None or not len(self.codes):
            return np.zeros(len(rows), bool)
        places = np.minimum(np.searchsorted(self.cids, cids), len(self.cids) - 1)
        codes = rows * len(self.cids) + places
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return (self.cids[places] == cids) & (self.codes[at] == codes)


class _Search:
    """The best k candidates so far of every query of one block, by plain dot product."""

    def __init__(self, kernel: _Kernel, qids: np.ndarray, qf: np.ndarray, excl, products: np.ndarray):
        """``products`` is room for one float32 per query and candidate of a step; several searches can share it."""
        self.kernel, self.qids, self.qf, self.products = kernel, qids, qf, products
        self.excluded = _Excluded(excl, qids)
        self.single = qf.astype(np.float32)
        # Above any rounding error of the products, so that ties are always looked at.
        self.reach = _norms(qf) * (1 + 1e-9)
        # A float32 product of two vectors is off by less than this times both lengths.
        self.error = 0.0 if kernel.single_precision else (qf.shape[1] + 4) * 2.0**-23
        self.ids = np.zeros((len(qids), kernel.k), np.int64)
        self.scores = np.full((len(qids), kernel.k), -np.inf)
        self.n_products = 0

    def look_through(self, cids: np.ndarray, cf: np.ndarray, lengths: np.ndarray, step: int) -> None:
        """Take in further candidates, longest vectors first.

        No product exceeds that of the two lengths, so a query is done with them when the next
        ``step`` candidates' longest vector cannot reach its k-th best score.
        """
        for start in range(0, len(cids), step):
            block = slice(start, start + step)
            left = np.flatnonzero(self.reach * lengths[start] >= self.scores[:, -1])
            if not len(left):
                break
            self.n_products += len(left) * len(cids[block])
            short = np.isneginf(self.scores[left, -1])
            if short.any():
                self._rank_all(left[short], cids[block], cf[block])
            if not short.all():
                self._rank_better(left[~short], cids[block], cf[block], lengths[start])

    def _rank_all(self, rows: np.ndarray, cids: np.ndarray, cf: np.ndarray) -> None:
        """For queries whose list is not full yet."""
        mask = _exclusion_mask(self.excluded.pairs, self.qids[rows], cids)
        for _, found, score in self.kernel.block(self.qids[rows], self.qf[rows], cids, cf, None, mask):
            self.ids[rows], self.scores[rows] = _merge_top_k(
                self.ids[rows], self.scores[rows], found, score, self.kernel.k
            )

    def _rank_better(self, rows: np.ndarray, cids: np.ndarray, cf: np.ndarray, longest: float) -> None:
        """For queries with a full list: only candidates that may enter it are scored exactly and ranked."""
        low = self.scores[rows, -1] - self.error * self.reach[rows] * longest
        # Rounded down, so that no candidate is lost.
        low = np.nextafter(low.astype(np.float32), np.float32(-np.inf))
        q = self.single if len(rows) == len(self.single) else self.single[rows]
        products = self.products[: len(rows) * len(cids)].reshape(len(rows), len(cids))
        np.matmul(q, cf.astype(np.float32, copy=False).T, out=products)
        # Most lists stay as they are: their rows need no closer look.
        some = np.flatnonzero(~(products.max(axis=1) < low))
        if not len(some):
            return
        at, col = np.nonzero(~(products[some] < low[some, None]))
        at, found = rows[some[at]], cids[col]
        score = np.einsum("ij,ij->i", self.qf[at], cf[col].astype(np.float64))
        last_score, last_id = self.scores[at, -1], self.ids[at, -1]
        enters = (score > last_score) | ((score == last_score) & (found < last_id))
        if self.kernel.exclude_same_id:
            enters &= self.qids[at] != found
        at, found, score = at[enters], found[enters], score[enters]
        free = ~self.excluded.holds(at, found)
        at, found, score = at[free], found[free], score[free]
        if not len(at):
            return
        k, changed = self.kernel.k, np.unique(at)
        at = np.concatenate([np.repeat(changed, k), at])
        found = np.concatenate([self.ids[changed].reshape(-1), found])
        score = np.concatenate([self.scores[changed].reshape(-1), score])
        order = np.lexsort((found, -score, at))
        first = np.searchsorted(at[order], changed)
        best = order[first[:, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = found[best], score[best]


def longest_first(cids: np.ndarray, cf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates by falling length of their vectors: ids, vectors and lengths."""
    lengths = _norms(cf)
    order = np.argsort(-lengths, kind="stable")
    return cids[order], cf[order], lengths[order]


def search_by_length(kernel: _Kernel, qids, qf, cids, cf, excl, step: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The best ids and scores of every query, and the number of products it took; ``excl`` lists excluded pairs."""
    search = _Search(kernel, qids, qf, excl, np.empty(len(qids) * step, np.float32))
    search.look_through(*longest_first(cids, cf), step)
    return search.ids, search.scores, search.n_products


def _rows(qids, grp, ids, sc, with_rank: bool, grouped: bool) -> dict:
    n, k = ids.shape
    flat_s = sc.reshape(-1)
    keep = ~np.isneginf(flat_s)
    out = {"qid": pa.array(np.repeat(qids, k)[keep], pa.int64())}
    if grouped:
        out["grp"] = pa.array(np.full(int(keep.sum()), grp, dtype=np.int32), pa.int32())
    if with_rank:
        out["pos"] = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)[keep], pa.int32())
    out["cid"] = pa.array(ids.reshape(-1)[keep], pa.int64())
    out["score"] = pa.array(flat_s[keep], pa.float64())
    return out


def _concat(parts: list[dict], names: list[str], types: list[pa.DataType]) -> pa.Table:
    schema = pa.schema(list(zip(names, types)))
    if not parts:
        return schema.empty_table()
    return pa.Table.from_batches([pa.RecordBatch.from_pydict(p) for p in parts]).select(names).cast(schema)


# ---------------------------------------------------------------------------
# Public operators


def all_scores(
    query: DataFrame,
    candidates: DataFrame,
    query_id: str,
    cand_id: str,
    *,
    features: str = "features",
    query_block: int = DEFAULT_QUERY_BLOCK,
    cand_block: int = DEFAULT_CANDIDATE_BLOCK,
    scores_per_block: int = DEFAULT_SCORES_PER_BLOCK,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Every (query, candidate) dot product as ``qid, cid, score`` rows.

    Use only where the result itself is every pair (a bounded cohort scored
    against the catalogue); ranking queries should use :func:`top_k_scores`.
    """
    q = measure(query, query_id, features)
    c = measure(candidates, cand_id, features)
    schema = T.StructType(
        [T.StructField("qid", T.LongType()), T.StructField("cid", T.LongType()), T.StructField("score", T.DoubleType())]
    )
    if q.rows == 0 or c.rows == 0:
        return query.sparkSession.createDataFrame([], schema)
    _check_rank(q, c)
    ship_package(query.sparkSession)
    rank = q.rank
    cand_block = min(cand_block, c.rows)
    query_block = max(1, min(query_block, scores_per_block // cand_block))
    pairs, _ = _block_pairs(q, c, query_block, cand_block, broadcast_bytes)
    # The output is far larger than the vectors: deal the pairs out evenly, a bounded number of scores to a task.
    nq, nc = _n_blocks(q.rows, query_block), _n_blocks(c.rows, cand_block)
    tasks = min(nq * nc, MAX_SCORE_TASKS)
    number = F.col("qb").cast("long") * F.lit(nc) + F.col("cb")
    pairs = pairs.repartitionById(tasks, F.pmod(number, F.lit(tasks)).cast("int"))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                qids, qf, _ = _unpack(batch.column("qb_vecs")[i].values, rank)
                cids, cf, _ = _unpack(batch.column("cb_vecs")[i].values, rank)
                yield pa.RecordBatch.from_pydict(
                    {
                        "qid": pa.array(np.repeat(qids, len(cids)), pa.int64()),
                        "cid": pa.array(np.tile(cids, len(qids)), pa.int64()),
                        "score": pa.array((qf @ cf.T).reshape(-1), pa.float64()),
                    }
                )

    return pairs.select("qb_vecs", "cb_vecs").mapInArrow(run, schema)


def top_k_scores(
    query: DataFrame,
    candidates: DataFrame,
    query_id: str,
    cand_id: str,
    k: int,
    *,
    features: str = "features",
    cand_group: str | None = None,
    exclude: DataFrame | None = None,
    cosine: bool = False,
    exclude_same_id: bool = False,
    single_precision: bool = False,
    query_block: int = DEFAULT_QUERY_BLOCK,
    cand_block: int = DEFAULT_CANDIDATE_BLOCK,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The k best candidates of every query vector: ``qid, pos, cid, score`` (plus ``grp``).

    Candidates are ordered by score descending, then candidate id ascending;
    ``pos`` runs 1..k.

    * ``cand_group``: an INT column of the candidates; the k best are kept
      per (query, group) and returned with a ``grp`` column. A candidate id
      may appear in several groups.
    * ``exclude``: ``qid, cid`` pairs that must not be returned.
    * ``cosine`` divides each dot product by both norms (zero vectors must be
      filtered out first); ``exclude_same_id`` drops the pair of a vector with
      itself when both sides hold the same ids.
    * ``single_precision`` selects candidates with float32 products and a
      margin of ``SINGLE_PRECISION_MARGIN`` extra candidates, then recomputes
      the selected scores in float64: returned scores are exact, and only
      candidates within float32 rounding of the cut can be missed.
    """
    q = measure(query, query_id, features)
    c = measure(candidates, cand_id, features, cand_group)
    grouped = cand_group is not None
    names = ["qid"] + (["grp"] if grouped else []) + ["pos", "cid", "score"]
    types = [pa.int64()] + ([pa.int32()] if grouped else []) + [pa.int32(), pa.int64(), pa.float64()]
    spark_types = {"qid": T.LongType(), "grp": T.IntegerType(), "pos": T.IntegerType(), "cid": T.LongType(),
                   "score": T.DoubleType()}
    schema = T.StructType([T.StructField(n, spark_types[n]) for n in names])
    if q.rows == 0 or c.rows == 0 or k <= 0:
        return query.sparkSession.createDataFrame([], schema)
    _check_rank(q, c)
    ship_package(query.sparkSession)
    rank = q.rank
    kernel = _Kernel(k, cosine, exclude_same_id, single_precision)
    if not grouped and not cosine and c.bytes <= READ_BYTES:
        return _top_k_by_length(q, c, kernel, query_block, cand_block, exclude, names, types, schema)
    pairs, cand_broadcast = _block_pairs(q, c, query_block, cand_block, broadcast_bytes, exclude)
    has_excl = exclude is not None
    cols = ["qb", "qb_vecs", "cb_vecs"] + (["excl"] if has_excl else [])

    if cand_broadcast:
        # Candidates are bounded: one task per query block keeps a running top k per group.
        def per_query_block(table: pa.Table) -> pa.Table:
            qids, qf, _ = _unpack(table.column("qb_vecs").chunk(0)[0].values, rank)
            excl = None
            if has_excl:
                excl_list = table.column("excl").chunk(0)[0]
                excl = excl_list.values if excl_list.is_valid else None
            best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for chunk in table.column("cb_vecs").chunks:
                for i in range(len(chunk)):
                    cids, cf, groups = _unpack(chunk[i].values, rank)
                    mask = _exclusion_mask(excl, qids, cids)
                    for grp, ids, sc in kernel.block(qids, qf, cids, cf, groups, mask):
                        best[grp] = _merge_top_k(*best[grp], ids, sc, k) if grp in best else (ids, sc)
            parts = [_rows(qids, grp, ids, sc, True, grouped) for grp, (ids, sc) in sorted(best.items())]
            return _concat(parts, names, types)

        return pairs.select(*cols).groupBy("qb").applyInArrow(per_query_block, schema)

    # Candidates are large: each block pair emits its own top k, a window merges them.
    part_names = [n for n in names if n != "pos"]
    part_types = [t for n, t in zip(names, types) if n != "pos"]
    part_schema = T.StructType([T.StructField(n, spark_types[n]) for n in part_names])

    def per_task(batches):
        # Keep a running top k per query block over every block pair this task sees,
        # and emit once at the end: one partial list per (query, group) per task.
        best: dict[int, tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                qb = batch.column("qb")[i].as_py()
                cids, cf, groups = _unpack(batch.column("cb_vecs")[i].values, rank)
                if qb not in best:
                    best[qb] = (_unpack(batch.column("qb_vecs")[i].values, rank), {})
                (qids, qf, _), lists = best[qb]
                mask = None
                if has_excl and batch.column("excl")[i].is_valid:
                    mask = _exclusion_mask(batch.column("excl")[i].values, qids, cids)
                for grp, ids, sc in kernel.block(qids, qf, cids, cf, groups, mask):
                    lists[grp] = _merge_top_k(*lists[grp], ids, sc, k) if grp in lists else (ids, sc)
        for (qids, _qf, _), lists in best.values():
            parts = [_rows(qids, grp, ids, sc, False, grouped) for grp, (ids, sc) in sorted(lists.items())]
            yield from _concat(parts, part_names, part_types).to_batches()

    partial = pairs.select(*cols).mapInArrow(per_task, part_schema)
    keys = ["qid"] + (["grp"] if grouped else [])
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("cid").asc())
    return partial.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k).select(*names)


def _top_k_by_length(q, c, kernel, query_block, cand_block, exclude, names, types, schema) -> DataFrame:
    """Search all candidates for some query blocks at a time; tasks read the candidates, so none is joined or sorted.

    A task holds ``HELD_CANDIDATES`` of them at once, however many there are.
    """
    stored = store_vectors(c.df)
    rank = q.rank
    has_excl = exclude is not None

    def searches(batch: pa.RecordBatch) -> list[_Search]:
        blocks = [_unpack(vecs.values, rank)[:2] for vecs in batch.column("qb_vecs")]
        excl = [pairs.values for pairs in batch.column("excl")] if has_excl else [None] * len(blocks)
        products = np.empty(max(len(qids) for qids, _ in blocks) * cand_block, np.float32)
        return [_Search(kernel, *block, pairs, products) for block, pairs in zip(blocks, excl)]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2 * BLOCKS_PER_PASS):
                blocks = searches(batch.slice(start, 2 * BLOCKS_PER_PASS))
                for cids, cf in stored.pieces(HELD_CANDIDATES):
                    if cf.shape[1] != rank:
                        raise ValueError(f"factor vectors must all hold {rank} numbers")
                    candidates = longest_first(cids, cf)
                    for search in blocks:
                        search.look_through(*candidates, cand_block)
                for search in blocks:
                    rows = _rows(search.qids, 0, search.ids, search.scores, True, False)
                    yield from _concat([rows], names, types).to_batches()

    blocks = _query_blocks(q, _n_blocks(q.rows, query_block), exclude)
    return blocks.drop("qb").mapInArrow(run, schema)


# Liked movies that a task compares at once.
COMPARED_AT_ONCE = 20_000


def most_alike(wanted: DataFrame, liked: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``wanted`` (userId, pos, movieId), the movie its user liked whose vector has the highest cosine with its own.

    ``liked`` holds ``userId, because_id``, and ``items`` the vectors as ``movieId, features``. Returns
    ``userId, pos, because_id, similarity``; ties go to the smaller id, and rows without a positive
    cosine are absent. Both sides meet by blocks of users, as ids; tasks read the vectors.
    """
    ship_package(wanted.sparkSession)
    n_blocks = _n_blocks(wanted.count(), 5 * DEFAULT_QUERY_BLOCK)
    stored = store_vectors(items.select(F.col("movieId").alias("id"), "features"))
    rows = wanted.select(_block_of("userId", n_blocks).alias("block"), F.struct("userId", "pos", "movieId").alias("want"))
    likes = liked.dropna().select(
        _block_of("userId", n_blocks).alias("block"), F.struct("userId", F.col("because_id").alias("movieId")).alias("like")
    )
    blocks = (
        rows.unionByName(likes, allowMissingColumns=True)
        .repartition(_tasks(wanted, n_blocks), "block")
        .groupBy("block")
        .agg(F.collect_list("want").alias("wants"), F.collect_list("like").alias("likes"))
    )

    def run(batches):
        for batch in batches:
            for wants, likes in zip(batch.column("wants"), batch.column("likes")):
                vectors = read_vectors(stored)
                if len(wants) and len(likes) and len(vectors[0]):
                    yield _reasons(wants.values, likes.values, *vectors)

    return blocks.select("wants", "likes").mapInArrow(run, "userId long, pos int, because_id long, similarity double")


def _reasons(wants: pa.StructArray, likes: pa.StructArray, ids, order, vectors) -> pa.RecordBatch:
    """The best liked movie of each wanted row of one block of users."""

    def known(rows: pa.StructArray) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """The rows whose movie has a vector, numbered, with the vectors and their lengths."""
        frame = pd.DataFrame({f.name: rows.field(f.name).to_numpy(zero_copy_only=False) for f in rows.type})
        at = np.minimum(np.searchsorted(ids, frame["movieId"]), len(ids) - 1)
        has = ids[at] == frame["movieId"].to_numpy()
        found = vectors[order[at[has]]].astype(np.float64)
        frame = frame[has].reset_index(drop=True)
        return frame.assign(row=np.arange(len(frame))), found, _norms(found)

    wanted, a, a_length = known(wants)
    best = pd.DataFrame({"row": [], "similarity": [], "because_id": []}).astype({"row": int, "because_id": int})
    for start in range(0, len(likes), COMPARED_AT_ONCE):
        liked, b, b_length = known(likes.slice(start, COMPARED_AT_ONCE))
        pairs = wanted[["userId", "row"]].merge(liked, on="userId", suffixes=("", "_liked"))
        i, j = pairs["row"].to_numpy(), pairs["row_liked"].to_numpy()
        with np.errstate(divide="ignore", invalid="ignore"):
            alike = np.einsum("ij,ij->i", a[i], b[j]) / a_length[i] / b_length[j]
        found = pd.DataFrame({"row": i, "similarity": alike, "because_id": pairs["movieId"].to_numpy()})
        best = pd.concat([best, found[(alike > 0) & np.isfinite(alike)]])
        best = best.sort_values(["row", "similarity", "because_id"], ascending=[True, False, True]).drop_duplicates("row")
    rows = wanted.iloc[best["row"]]
    return pa.RecordBatch.from_pydict(
        {
            "userId": pa.array(rows["userId"].to_numpy(), pa.int64()),
            "pos": pa.array(rows["pos"].to_numpy(), pa.int32()),
            "because_id": pa.array(best["because_id"].to_numpy(), pa.int64()),
            "similarity": pa.array(best["similarity"].to_numpy(), pa.float64()),
        }
    )


def _check_rank(q: Side, c: Side) -> None:
    if q.rank != c.rank:
        raise ValueError(f"factor lengths differ: {q.rank} against {c.rank}")
