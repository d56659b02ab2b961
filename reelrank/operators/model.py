"""Matrix-factorisation model: id indexing, training, storage and least-squares factor solves.

Training alternates least-squares solves of users and movies over 32-bit ids;
:func:`dense_index` maps 64-bit ids (including ones above 2**40) to dense indices and back.

The model's penalty is a plain L2 term on every factor vector, while the
solves multiply each factor's penalty by its number of ratings. The counts
of :func:`reelrank.operators.quality.penalty_counts` rescale one into the
other.

:func:`solve_factors` computes one side's factors with the other side held
fixed: for each key (a user, say) it solves

    (sum q q^T + reg * n * I) x = sum r q

over that key's ratings. It is the half-step of alternating least squares,
used to train, to fold new users into a stored model and to retrain from
published factors. Ratings are packed by key once, at a few bytes each, and never
move again; the fixed side's vectors are written as a table that tasks read, so no vector
is shuffled to the ratings it belongs to. A key with very many ratings has several
packed rows: tasks sum theirs, and the sums are added before the solve.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_finite
from ..schemas import FACTORS
from ..session import checkpoint_root, ship_package, work_dir
from ..sources.tables import Snapshot, filesystem, read_table, replace_table, write_version
from .quality import rescaled_penalty

INT32_LIMIT = 2**31 - 1


# ---------------------------------------------------------------------------
# Dense 32-bit ids


def dense_index(ids: DataFrame, id_col: str, partitions: int | None = None) -> DataFrame:
    """A dense, repeatable ``id -> idx`` mapping (idx 0..n-1, INT) of the distinct values of ``id_col``.

    Distinct ids are range-partitioned and sorted, numbered within each
    partition, and shifted by the sizes of the partitions before them (a
    table with one row per partition). Equal input gives equal mapping: the
    range boundaries come from a seeded sample and the order within a
    partition is the id order.
    """
    spark = ids.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = ids.select(F.col(id_col).cast("long").alias("id")).distinct()
    checkpoint_root(spark)
    # Stored, because the numbers hold only for one and the same partitioning.
    numbered = (
        distinct.repartitionByRange(n_parts, "id")
        .sortWithinPartitions("id")
        .withColumn("part", F.spark_partition_id())
        .withColumn("mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    local = F.col("mono") - F.shiftleft(F.col("part").cast("long"), 33)
    return numbered.join(F.broadcast(offsets), "part").select(
        "id", (F.col("offset") + local).cast("int").alias("idx")
    )


def id_index_table(ratings: DataFrame) -> DataFrame:
    """``kind, id, idx``: dense indices for every user and movie in ``ratings``."""
    users = dense_index(ratings, "userId").select(F.lit("user").alias("kind"), "id", "idx")
    movies = dense_index(ratings, "movieId").select(F.lit("movie").alias("kind"), "id", "idx")
    return users.unionByName(movies)


# ---------------------------------------------------------------------------
# Training


def finite_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_finite("rating")).select("userId", "movieId", "rating")


# An id and its index take about 24 bytes, so a map of this many ids is sent to every executor.
SENT_IDS = 5_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Finite ratings packed both by user and by movie, under 32-bit indices, with the maps back to the ids."""

    users: DataFrame
    movies: DataFrame
    by_user: DataFrame
    by_movie: DataFrame
    n_ratings: int
    n_users: int
    n_movies: int


def training_set(ratings: DataFrame) -> TrainingSet:
    """Every finite rating (repeats counted), stored in the form that training reads in each iteration."""
    spark = ratings.sparkSession
    train = finite_ratings(ratings)
    counts = train.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("userId").alias("n_users"),
        F.countDistinct("movieId").alias("n_items"),
        F.min("userId").alias("min_user"),
        F.max("userId").alias("max_user"),
        F.min("movieId").alias("min_movie"),
        F.max("movieId").alias("max_movie"),
    ).first()
    if max(counts["n_users"], counts["n_items"]) > INT32_LIMIT:
        raise ValueError("more distinct ids than a 32-bit index can hold")
    fits = all(
        counts[c] is not None and 0 <= counts[c] <= INT32_LIMIT
        for c in ("min_user", "max_user", "min_movie", "max_movie")
    )
    if fits:
        # Every id already is a valid index: no mapping join.
        users = train.select(F.col("userId").alias("id"), F.col("userId").cast("int").alias("idx")).distinct()
        movies = train.select(F.col("movieId").alias("id"), F.col("movieId").cast("int").alias("idx")).distinct()
        indexed = train.select(
            F.col("userId").cast("int").alias("uidx"), F.col("movieId").cast("int").alias("midx"), "rating"
        )
    else:
        # Each map is used twice: to index the ratings, and to map the factors back.
        users = dense_index(train, "userId").checkpoint()
        movies = dense_index(train, "movieId").checkpoint()
        indexed = train
        for ids, n, id_col, idx_col in (
            (users, counts["n_users"], "userId", "uidx"), (movies, counts["n_items"], "movieId", "midx")
        ):
            index = ids.select(F.col("id").alias(id_col), F.col("idx").alias(idx_col))
            indexed = indexed.join(F.broadcast(index) if n <= SENT_IDS else index, id_col)
        indexed = indexed.select("uidx", "midx", "rating")
    root = work_dir(spark, "training")
    return TrainingSet(
        users,
        movies,
        replace_table(packed_ratings(indexed, "uidx", "midx", counts["n_ratings"]), root, "by_user"),
        replace_table(packed_ratings(indexed, "midx", "uidx", counts["n_ratings"]), root, "by_movie"),
        counts["n_ratings"],
        counts["n_users"],
        counts["n_items"],
    )


def first_vectors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """``id, features``: for each index a vector of about unit length, the same on every run."""
    # A hash is spread evenly over the 64-bit integers; the mean square of numbers spread over -1 to 1 is a third.
    scale = (3 / rank) ** 0.5 / 2**63
    parts = [F.xxhash64(F.lit(seed), F.lit(i), F.col("idx")) * F.lit(scale) for i in range(rank)]
    return ids.select(F.col("idx").cast("long").alias("id"), F.array(*parts).cast("array<float>").alias("features"))


def train_factors(
    ratings: DataFrame | TrainingSet,
    rank: int = 34,
    l2_reg: float = 9.83,
    reg_param: float | None = None,
    max_iter: int = 10,
    seed: int = 42,
) -> tuple[DataFrame, float]:
    """Fit explicit-feedback ALS to every finite rating (repeats counted).

    Returns the factors as ``kind, id, features ARRAY<FLOAT>`` with original
    64-bit ids, and the penalty per rating used (``reg_param`` when given, else the
    rescaled ``l2_reg``). Several models of the same ratings share one :func:`training_set`.
    """
    data = ratings if isinstance(ratings, TrainingSet) else training_set(ratings)
    if reg_param is None:
        reg_param = rescaled_penalty(l2_reg, data.n_ratings, data.n_users, data.n_movies)
    user_f, movie_f = _alternate(
        data.by_movie, data.by_user, first_vectors(data.users, rank, seed), reg_param, max_iter, rank
    )[::-1]
    sides = [
        found.join(ids, F.col("key") == ids.idx).select(F.lit(kind).alias("kind"), ids.id.alias("id"), "features")
        for kind, found, ids in (("user", user_f, data.users), ("movie", movie_f, data.movies))
    ]
    return sides[0].unionByName(sides[1]).to(FACTORS), reg_param


def factors_table(user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """The two factor tables of a model as one ``kind, id, features ARRAY<FLOAT>`` table."""
    users = user_factors.select(
        F.lit("user").alias("kind"), F.col("userId").alias("id"), F.col("features").cast("array<float>")
    )
    movies = movie_factors.select(
        F.lit("movie").alias("kind"), F.col("movieId").alias("id"), F.col("features").cast("array<float>")
    )
    return users.unionByName(movies).to(FACTORS)


def side(factors: DataFrame, kind: str, id_name: str) -> DataFrame:
    """One side of a model table as ``<id_name>, features``."""
    return factors.where(F.col("kind") == kind).select(F.col("id").alias(id_name), "features")


def _model_table(name: str) -> str:
    return f"models/{name}"


def store_model(factors: DataFrame, root: str, name: str) -> DataFrame:
    """Store a model's factors under ``name``, replacing the previous version in one step."""
    return replace_table(factors, root, _model_table(name))


def load_model(spark, root: str, name: str) -> DataFrame:
    """The current version of a stored model."""
    return read_table(spark, root, _model_table(name))


def sides(factors: DataFrame) -> dict[str, DataFrame]:
    """A model as the two tables that ranking jobs read."""
    return {"user_factors": side(factors, "user", "userId"), "movie_factors": side(factors, "movie", "movieId")}


def with_model(tables: Snapshot, name: str) -> Snapshot:
    """The snapshot with the model stored beside its tables as ``user_factors`` and ``movie_factors``."""
    return tables.adding(**sides(tables.read(_model_table(name))))


def predict(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, rank: int) -> DataFrame:
    """Add ``prediction`` (dot product of the pair's ``rank`` factors) to rows with userId and movieId."""
    u = user_factors.select("userId", F.col("features").alias("uf"))
    m = movie_factors.select("movieId", F.col("features").alias("mf"))
    # One product per position: written out, Spark compiles it; a lambda over the arrays it would interpret.
    products = [F.col("uf")[i].cast("double") * F.col("mf")[i].cast("double") for i in range(rank)]
    return pairs.join(u, "userId").join(m, "movieId").withColumn("prediction", reduce(add, products)).drop("uf", "mf")


# ---------------------------------------------------------------------------
# Least-squares half-step


_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("a", T.ArrayType(T.DoubleType())),
        T.StructField("b", T.ArrayType(T.DoubleType())),
        T.StructField("q", T.ArrayType(T.DoubleType())),
        T.StructField("r", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
    ]
)

_SOLVED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("n_rows", T.LongType()),
    ]
)


def _segments(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order, unique keys and segment starts of a key column."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(sorted_keys)) + 1]) if len(keys) else np.zeros(0, int)
    return order, sorted_keys[starts] if len(keys) else sorted_keys, starts


def _list_column(m: np.ndarray) -> pa.Array:
    n, width = m.shape
    offsets = np.arange(0, (n + 1) * width, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(m.reshape(-1), pa.float64()))


def _ragged_column(parts: list[np.ndarray | None]) -> pa.Array:
    """A list<double> column from per-row arrays, null where the row has none."""
    lengths = np.array([0 if p is None else len(p) for p in parts], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    present = [p for p in parts if p is not None]
    values = np.concatenate(present) if present else np.zeros(0)
    mask = pa.array([p is None for p in parts], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.float64()), mask=mask)


# Summed keys that a task holds at once: with 34 factors, about 90 MB.
HELD_SUMS = 10_000


def _partial_sums(rank: int):
    """Per task, reduce each key's rows to what its normal equations need.

    A key that has at least ``rank`` rows in a batch is summed from there on
    (A = sum q q^T, b = sum r q) and sent once, at the end of the task; a key with fewer sends
    the rows themselves, which is smaller than a rank x rank matrix.
    """

    def partial(keys, a, b, q, r, n):
        columns = [pa.array(keys, pa.int64()), *(_ragged_column(part) for part in (a, b, q, r)), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=_PARTIAL_SCHEMA.names)

    def summed(held: dict[int, list]):
        none = [None] * len(held)
        a, b, n = zip(*held.values())
        return partial(list(held), [x.reshape(-1) for x in a], b, none, none, n)

    def run(batches):
        held: dict[int, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column("key").to_numpy(zero_copy_only=False).astype(np.int64)
            r = batch.column("rating").to_numpy(zero_copy_only=False).astype(np.float64)
            q = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            q = q.reshape(len(keys), rank)
            order, uniq, starts = _segments(keys)
            q, r = q[order], r[order]
            few = []
            for key, s, e in zip(uniq.tolist(), starts, np.append(starts[1:], len(keys))):
                qs, rs = q[s:e], r[s:e]
                if e - s < rank and key not in held:
                    few.append((key, qs.reshape(-1), rs, e - s))
                    continue
                a, b, n = held.get(key, (0.0, 0.0, 0))
                held[key] = [a + qs.T @ qs, b + qs.T @ rs, n + e - s]
            if few:
                ids, rows, ratings, counts = zip(*few)
                none = [None] * len(few)
                yield partial(ids, none, none, rows, ratings, counts)
            if len(held) >= HELD_SUMS:
                yield summed(held)
                held = {}
        if held:
            yield summed(held)

    return run


def _sums_of(batch: pa.RecordBatch, rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, A (rows x rank*rank), b (rows x rank) and counts of a batch of partials."""
    keys = batch.column("key").to_numpy(zero_copy_only=False).astype(np.int64)
    n = batch.column("n").to_numpy(zero_copy_only=False).astype(np.int64)
    a = np.zeros((len(keys), rank * rank))
    b = np.zeros((len(keys), rank))
    a_col, b_col = batch.column("a"), batch.column("b")
    summed = np.asarray(a_col.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    if summed.any():
        a[summed] = a_col.filter(pa.array(summed)).flatten().to_numpy(zero_copy_only=False).reshape(-1, rank * rank)
        b[summed] = b_col.filter(pa.array(summed)).flatten().to_numpy(zero_copy_only=False).reshape(-1, rank)
    if not summed.all():
        q_col, r_col = batch.column("q"), batch.column("r")
        for i in np.flatnonzero(~summed):
            qs = q_col[i].values.to_numpy(zero_copy_only=False).reshape(-1, rank)
            rs = r_col[i].values.to_numpy(zero_copy_only=False)
            a[i] = (qs.T @ qs).reshape(-1)
            b[i] = qs.T @ rs
    return keys, a, b, n


def _solve_sorted(rank: int, reg_param: float):
    """Sum the partials of each key (rows arrive sorted by key) and solve the normal equations."""

    def flush(keys, a, b, n):
        eye = np.eye(rank)
        lhs = a.reshape(-1, rank, rank) + reg_param * n[:, None, None] * eye
        x = np.linalg.solve(lhs, b[:, :, None])[:, :, 0]
        return pa.RecordBatch.from_pydict(
            {"key": pa.array(keys, pa.int64()), "features": _list_column(x), "n_rows": pa.array(n, pa.int64())}
        )

    def run(batches):
        carry = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys, a, b, n = _sums_of(batch, rank)
            if carry is not None:
                keys = np.concatenate([carry[0], keys])
                a = np.concatenate([carry[1], a])
                b = np.concatenate([carry[2], b])
                n = np.concatenate([carry[3], n])
            _, uniq, starts = _segments(keys)
            a_sum = np.add.reduceat(a, starts, axis=0)
            b_sum = np.add.reduceat(b, starts, axis=0)
            n_sum = np.add.reduceat(n, starts)
            # The last key may continue in the next batch: hold it back.
            last = starts[-1]
            carry = (keys[last:], a[last:], b[last:], n[last:])
            if len(uniq) > 1:
                yield flush(uniq[:-1], a_sum[:-1], b_sum[:-1], n_sum[:-1])
        if carry is not None and len(carry[0]):
            yield flush(
                carry[0][:1], carry[1].sum(axis=0, keepdims=True), carry[2].sum(axis=0, keepdims=True),
                np.array([carry[3].sum()]),
            )

    return run


# A key with more ratings than this has several packed rows, which different tasks can sum.
RATINGS_PER_ROW = 50_000
# Normal equations solved at once: with 34 factors, about 10 MB.
SOLVED_AT_ONCE = 1000


# Ratings that a task packs: it holds them at about 100 bytes each.
RATINGS_PER_TASK = 1_000_000


def packed_ratings(rows: DataFrame, key_col: str, other_col: str, n_rows: int | None = None) -> DataFrame:
    """``key, parts, others, ratings``: each key's ratings as two arrays, in ``parts`` rows if it has very many.

    Tasks put their ratings in order themselves: grouping them in Spark would sort, and spill, far larger rows.
    ``n_rows`` saves a count where the number of ratings is known.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(
        F.col(key_col).cast("long").alias("key"), F.col(other_col).alias("other"), F.col("rating").cast("double")
    ).where("key IS NOT NULL AND other IS NOT NULL")
    tasks = max(1, -(-(rows.count() if n_rows is None else n_rows) // RATINGS_PER_TASK))
    tasks = max(tasks, rows.sparkSession.sparkContext.defaultParallelism)
    parts = F.ceil(F.count(F.lit(1)) / RATINGS_PER_ROW).cast("int")
    busy = rows.groupBy("key").agg(parts.alias("parts")).where("parts > 1")
    dealt = (
        rows.join(F.broadcast(busy), "key", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("other"), "parts").cast("int"))
        .repartition(tasks, "key", "part")
    )
    other_type = rows.schema["other"].dataType.simpleString()
    return dealt.mapInArrow(_pack_task, f"key long, parts int, others array<{other_type}>, ratings array<double>")


def _pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All ratings of a task as one row per key and part."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    held.clear()
    key, part, parts, other, rating = (table.column(c).to_numpy() for c in ("key", "part", "parts", "other", "rating"))
    order = np.lexsort((part, key))
    key, part = key[order], part[order]
    starts = np.concatenate([[0], np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1])
    offsets = pa.array(np.append(starts, len(key)).astype(np.int32))
    columns = {
        "key": pa.array(key[starts]),
        "parts": pa.array(parts[order[starts]]),
        "others": pa.ListArray.from_arrays(offsets, pa.array(other[order])),
        "ratings": pa.ListArray.from_arrays(offsets, pa.array(rating[order])),
    }
    packed = pa.RecordBatch.from_pydict(columns)
    for start in range(0, packed.num_rows, SOLVED_AT_ONCE):
        yield packed.slice(start, SOLVED_AT_ONCE)


@dataclass(frozen=True)
class StoredVectors:
    """Vectors written as ``id, features``, which every task reads as a whole: 4 bytes a number, 136 a vector of 34."""

    folder: str
    files: list[str]

    def load(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted ids, the row of each, and the vectors by row."""
        fs, path = filesystem(self.folder)
        ids, vectors, at = None, None, 0
        opened = [pq.ParquetFile(fs.open_input_file(f"{path}/{name}")) for name in self.files]
        n = sum(f.metadata.num_rows for f in opened)
        for f in opened:
            table = f.read()
            if not table.num_rows:
                continue
            numbers = table.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            numbers = numbers.reshape(table.num_rows, -1)
            if vectors is None:
                ids, vectors = np.empty(n, np.int64), np.empty((n, numbers.shape[1]), numbers.dtype)
            ids[at : at + len(numbers)] = table.column("id").to_numpy()
            vectors[at : at + len(numbers)] = numbers
            at += len(numbers)
        if vectors is None:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0))
        order = np.argsort(ids, kind="stable")
        return ids[order], order, vectors

    def pieces(self, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and vectors, up to ``rows`` at a time."""
        fs, path = filesystem(self.folder)
        held, n = [], 0

        def joined():
            table = pa.Table.from_batches(held).combine_chunks()
            numbers = table.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table.column("id").to_numpy().astype(np.int64), numbers.reshape(table.num_rows, -1)

        for name in self.files:
            with fs.open_input_file(f"{path}/{name}") as opened:
                for batch in pq.ParquetFile(opened).iter_batches(rows):
                    if n and n + batch.num_rows > rows:
                        yield joined()
                        held, n = [], 0
                    if batch.num_rows:
                        held.append(batch)
                        n += batch.num_rows
        if held:
            yield joined()


def store_vectors(vectors: DataFrame) -> StoredVectors:
    """Write ``id, features`` where every task can read it."""
    root = work_dir(vectors.sparkSession, "vectors")
    version = write_version(vectors.select(F.col("id").cast("long"), "features"), root, "vectors")
    return StoredVectors(f"{root}/{version.folder}", version.files)


# The vectors that a Python worker read last: its next task of the same step needs them again.
_last_read: dict[str, tuple] = {}


def read_vectors(stored: StoredVectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``stored.load()`` gives, read once per Python worker."""
    if stored.folder not in _last_read:
        _last_read.clear()
        _last_read[stored.folder] = stored.load()
    return _last_read[stored.folder]


def _matched(batches, fixed: StoredVectors):
    """Per packed row: its key, and the vectors and ratings of those of its ratings that have a vector."""
    for batch in batches:
        ids, order, vectors = read_vectors(fixed)
        if not batch.num_rows or not len(ids):
            continue
        keys, others, ratings = (batch.column(name) for name in ("key", "others", "ratings"))
        ends = np.concatenate([[0], np.cumsum(others.value_lengths().to_numpy(zero_copy_only=False))])
        others = others.flatten().to_numpy(zero_copy_only=False)
        ratings = ratings.flatten().to_numpy(zero_copy_only=False)
        if ids[0] == 0 and ids[-1] == len(ids) - 1:
            at = np.clip(others, 0, len(ids) - 1)  # the ids are their own positions
        else:
            at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
        known = ids[at] == others
        rows = order[at]
        for key, s, e in zip(keys.to_pylist(), ends[:-1], ends[1:]):
            use = known[s:e]
            if use.all():
                yield key, vectors[rows[s:e]].astype(np.float64), ratings[s:e]
            elif use.any():
                yield key, vectors[rows[s:e][use]].astype(np.float64), ratings[s:e][use]


def _solve_whole(fixed: StoredVectors, rank: int, reg_param: float) -> Callable:
    """Solve the keys whose ratings all are in one packed row."""

    def solved(held):
        keys, a, b, n = zip(*held)
        x = np.linalg.solve(np.stack(a), np.stack(b)[:, :, None])[:, :, 0]
        return pa.RecordBatch.from_pydict(
            {"key": pa.array(keys, pa.int64()), "features": _list_column(x), "n_rows": pa.array(n, pa.int64())}
        )

    def run(batches):
        held = []
        for key, q, r in _matched(batches, fixed):
            a = q.T @ q
            a.flat[:: rank + 1] += reg_param * len(r)
            held.append((key, a, q.T @ r, len(r)))
            if len(held) == SOLVED_AT_ONCE:
                yield solved(held)
                held = []
        if held:
            yield solved(held)

    return run


def _sum_parts(fixed: StoredVectors, rank: int) -> Callable:
    """Sum the packed rows of keys that have several."""

    def rows(batches):
        for key, q, r in _matched(batches, fixed):
            yield pa.RecordBatch.from_pydict(
                {"key": np.full(len(r), key, np.int64), "rating": r, "features": _list_column(q)}
            )

    return lambda batches: _partial_sums(rank)(rows(batches))


def _solve_packed(packed: DataFrame, fixed: StoredVectors, rank: int, reg_param: float) -> DataFrame:
    """``key, features ARRAY<DOUBLE>, n_rows`` of packed ratings."""
    whole = packed.where("parts = 1").mapInArrow(_solve_whole(fixed, rank, reg_param), _SOLVED_SCHEMA)
    sums = packed.where("parts > 1").mapInArrow(_sum_parts(fixed, rank), _PARTIAL_SCHEMA)
    split = sums.repartition("key").sortWithinPartitions("key").mapInArrow(_solve_sorted(rank, reg_param), _SOLVED_SCHEMA)
    return whole.unionByName(split)


def solve_factors(
    rows: DataFrame,
    key_col: str,
    other_col: str,
    other_factors: DataFrame,
    reg_param: float,
    rank: int | None = None,
) -> DataFrame:
    """Least-squares factors of each ``key_col`` with the ``other_col`` side held fixed.

    ``rows`` holds ``key_col, other_col, rating`` (finite ratings, repeats
    counted); ``other_factors`` holds ``other_col, features``. Rows whose
    other id has no factors are not usable and are ignored. Returns
    ``key_col, features ARRAY<DOUBLE>, n_rows``; keys without usable rows
    are absent.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if rank is None:
        rank = _rank(other_factors)
    fixed = store_vectors(other_factors.select(F.col(other_col).alias("id"), "features"))
    packed = packed_ratings(rows, key_col, other_col)
    return _solve_packed(packed, fixed, rank, reg_param).withColumnRenamed("key", key_col)


def _rank(factors: DataFrame) -> int:
    first = factors.select(F.size("features").alias("r")).first()
    return int(first["r"]) if first else 0


def _alternate(
    by_one: DataFrame, by_other: DataFrame, other_vectors: DataFrame, reg_param: float, iterations: int, rank: int
) -> tuple[DataFrame, DataFrame]:
    """Solve one side from the other's vectors, then the other from the result, and so on: ``key, features`` of both.

    Every half-step is stored, so a lost executor repeats one step and not the whole chain.
    """
    spark = by_one.sparkSession
    ship_package(spark)
    stored = [None, store_vectors(other_vectors)]
    for _ in range(max(1, iterations)):
        for side, packed in enumerate((by_one, by_other)):
            solved = _solve_packed(packed, stored[1 - side], rank, reg_param)
            new = store_vectors(solved.select(F.col("key").alias("id"), F.col("features").cast("array<float>")))
            if stored[side]:
                # Written by this run, and replaced by the new vectors.
                fs, path = filesystem(stored[side].folder)
                fs.delete_dir(path)
            stored[side] = new
    one, other = (
        spark.read.schema("id long, features array<float>").parquet(*[f"{v.folder}/{name}" for name in v.files])
        for v in stored
    )
    return one.withColumnRenamed("id", "key"), other.withColumnRenamed("id", "key")


def alternate(
    ratings: DataFrame, movie_factors: DataFrame, reg_param: float, iterations: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Alternating least squares started from given movie factors.

    Each iteration solves users with movies fixed, then movies with users
    fixed, on every finite rating.
    """
    root = work_dir(ratings.sparkSession, "training")
    rows = finite_ratings(ratings)
    by_user = replace_table(packed_ratings(rows, "userId", "movieId"), root, "by_user")
    by_movie = replace_table(packed_ratings(rows, "movieId", "userId"), root, "by_movie")
    vectors = movie_factors.select(F.col("movieId").alias("id"), "features")
    users, movies = _alternate(by_user, by_movie, vectors, reg_param, iterations, _rank(movie_factors))
    return users.withColumnRenamed("key", "userId"), movies.withColumnRenamed("key", "movieId")
