"""Quality filter by importance resampling.

Two generative models over hashed word and word-pair counts are fitted: one to
text labelled as good, one to the whole raw corpus. A document's importance
weight is the ratio of its probabilities under the two. Adding Gumbel noise to
the log weights and keeping the k largest sums samples k documents without replacement in
proportion to their weights. k is the number of documents whose weight exceeds
the level that parts labelled good from labelled poor documents best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .tables import drawn, stored, uniform
from .words import WordHashes, mix

BUCKETS = 10_000
LABELLED_ROWS = 20_000
# Longer texts count as this many tokens, or length alone would decide their weight.
FULL_LENGTH = 100
_TOKENS = re.compile(r"\w+|[^\w\s]+").findall
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_SAME_NEXT, _SAME_AFTER_ONE = np.uint64(1), np.uint64(2)


def hashed_ngrams(text: str | None, hashes: WordHashes, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket numbers of a text's tokens (words and runs of signs) and of its adjacent token pairs.

    A token that repeats at once, or after one other, counts under a bucket of
    its own, whatever the token: rare words would hide such repetition.
    """
    tokens = hashes.of(_TOKENS(text.lower())) if text else np.empty(0, np.uint64)
    pairs = mix(tokens[:-1] * _PAIR + tokens[1:])
    pairs[tokens[:-1] == tokens[1:]] = _SAME_NEXT
    echoes = np.full(np.count_nonzero(tokens[:-2] == tokens[2:]), _SAME_AFTER_ONE)
    return (np.concatenate([tokens, pairs, echoes]) % np.uint64(buckets)).astype(np.int64)


def labelled_sample(labels: DataFrame, rows: int = LABELLED_ROWS) -> pd.DataFrame:
    """About ``rows`` labelled document ids, drawn by hash; a document is good if none of its labels says poor."""
    known = labels.filter("doc_id is not null and quality is not null")
    return drawn(known, rows, "doc_id").groupBy("doc_id").agg(F.min("quality").alias("good")).toPandas()


def fit_log_ratios(docs: DataFrame, good_ids: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Log of good-text over raw-text probability per bucket; the raw model counts every document."""
    good_ids = np.sort(good_ids.astype(np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sums = WordHashes(), np.zeros((2, buckets), np.int64)
        for batch in batches:
            good = np.isin(batch.column("doc_id").to_pandas().fillna(-1).to_numpy(np.int64), good_ids)
            for text, is_good in zip(batch.column("text").to_pylist(), good):
                counts = np.bincount(hashed_ngrams(text, hashes, buckets), minlength=buckets)
                sums[0] += counts
                if is_good:
                    sums[1] += counts
        seen = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(sums[0][seen]), pa.array(sums[1][seen])], names=["bucket", "raw", "good"]
        )

    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(count, "bucket long, raw long, good long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
        .toPandas()
    )
    counts = np.ones((2, buckets))
    counts[:, rows["bucket"].to_numpy(int)] += rows[["raw", "good"]].to_numpy(float).T
    if len(good_ids) == 0 or rows["good"].sum() == 0:
        return np.zeros(buckets)
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def log_weight(log_ratios: np.ndarray) -> Column:
    """The log importance weight of column ``text``; 0 for null and empty texts."""
    buckets = len(log_ratios)

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()

        def one(text: str | None) -> float:
            found = hashed_ngrams(text, hashes, buckets)
            if len(found) == 0:
                return 0.0
            return float(log_ratios[found].mean()) * min(len(found), 2 * FULL_LENGTH)

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=float)

    return weigh("text")


def parting_level(weights: np.ndarray, good: np.ndarray) -> float:
    """The level that parts good from poor with the least mean error rate; minus infinity without both kinds."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    w, g = weights[order], good[order]
    # Error when the first i rows fall below the level.
    errors = np.r_[0, np.cumsum(g)] / g.sum() + 1 - np.r_[0, np.cumsum(~g)] / (~g).sum()
    i = int(np.argmin(errors))
    return float(-np.inf if i == 0 else w[-1] + 1 if i == len(w) else (w[i - 1] + w[i]) / 2)


def kth_largest(keys: DataFrame, column: str, k: int, cells: int = 4096) -> float:
    """The k-th largest value of a column, found by counting in ever finer cells; k beyond the rows gives minus infinity."""
    low, high, n = keys.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0:
        return np.inf
    if k >= n:
        return -np.inf
    above = 0
    while low < high:
        width = (high - low) / cells
        cell = F.least(F.floor((F.col(column) - low) / width), F.lit(cells - 1))
        inside = keys.filter(F.col(column).between(low, high))
        if width <= abs(high) * 1e-15:
            break
        counts = dict(inside.groupBy(cell.alias("cell")).count().collect())
        for c in sorted(counts, reverse=True):
            if above + counts[c] >= k:
                low, high = inside.filter(cell == c).agg(F.min(column), F.max(column)).first()
                break
            above += counts[c]
    return low


class Resampler:
    """The fitted filter: log ratios, and the noisy weight from which documents are kept."""

    def __init__(self, docs: DataFrame, labels: DataFrame, seed: int = 0, rows: int = LABELLED_ROWS):
        spark = docs.sparkSession
        ship_package(spark)
        sample = labelled_sample(labels, rows)
        good = sample["good"].to_numpy(float) > 0
        self.seed = seed
        self.log_ratios = fit_log_ratios(docs, sample["doc_id"].to_numpy()[good])
        self.scores = stored(self.score(docs.select("doc_id", "text")).drop("text"))
        # The sample has about ``rows`` rows, so it is small enough to broadcast and its weights to collect.
        known = spark.createDataFrame(
            [(int(d), bool(g)) for d, g in zip(sample["doc_id"], good)], "known_id long, good boolean"
        )
        seen = self.scores.join(F.broadcast(known), F.col("doc_id") == F.col("known_id")).select("log_weight", "good")
        pairs = seen.toPandas()
        level = parting_level(pairs["log_weight"].to_numpy(float), pairs["good"].to_numpy(bool))
        self.size = self.scores.filter(F.col("log_weight") >= F.lit(level)).count()
        self.cut = kth_largest(self.scores, "sample_key", self.size)

    def score(self, docs: DataFrame) -> DataFrame:
        """Adds ``log_weight`` and ``sample_key``, the weight with its Gumbel noise."""
        noise = -F.log(-F.log(uniform("doc_id", "text", seed=self.seed)))
        return docs.withColumn("log_weight", log_weight(self.log_ratios)).withColumn(
            "sample_key", F.col("log_weight") + noise
        )

    def keeps(self) -> Column:
        return F.col("sample_key") >= F.lit(self.cut)


def resampled(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: its log weight, its key with noise, and whether the sample keeps it.

    ``labels`` has doc_id and quality (1 good, 0 poor); null labels are left
    out. Without labels of both kinds every document is kept. Null and empty
    texts have weight 1 (log 0). Rows with the key of the last place are kept together.
    """
    model = Resampler(docs, labels, seed)
    return model.scores.withColumn("kept", model.keeps())


def keep_good_documents(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the sample keeps; columns may have any names."""
    model = Resampler(docs, labels, seed)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row")
    return model.score(docs.select("doc_id", "text", row)).filter(model.keeps()).select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality filter keeps, for the whole documents table."""
    return resampled(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels"))
