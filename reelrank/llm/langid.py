"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of UTF-8 bytes. Filters of several
widths run over each window's byte embeddings, the largest response of each
filter is kept, and a softmax layer gives the window's language probabilities.
A document's probabilities are the mean over its windows, weighted by the bytes they hold. The
network is trained in NumPy on a bounded, stratified sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .tables import uniform

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
TEXTS_PER_LANGUAGE = 500
WINDOWS_PER_TEXT = 6
UNKNOWN = "und"
SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double"
_BATCH = 128


def has_letter(text: str) -> bool:
    """Whether any character is a letter in Unicode's sense; fractions and raised digits are not."""
    return any(map(str.isalpha, text))


def windows(text: str) -> np.ndarray:
    """The lower-cased text's UTF-8 bytes in rows of WINDOW, the last one filled up with spaces."""
    data = text.lower().encode("utf-8", "replace")
    data = data.ljust(-(-max(len(data), 1) // WINDOW) * WINDOW)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


class ByteConvNet:
    """Byte embeddings, filters of several widths, max pooling and a softmax layer."""

    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        widest, n = max(WIDTHS), FILTERS * len(WIDTHS)
        self.embed = rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        # Narrow filters are wide ones whose last rows stay zero.
        self.mask = np.zeros((widest * EMBEDDING, n), np.float32)
        for i, width in enumerate(WIDTHS):
            self.mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
        self.filters = rng.normal(0, 0.3, self.mask.shape).astype(np.float32) * self.mask
        self.bias = np.zeros(n, np.float32)
        self.out = rng.normal(0, 0.1, (n, len(labels))).astype(np.float32)
        self.out_bias = np.zeros(len(labels), np.float32)

    def _patches(self, rows: np.ndarray) -> np.ndarray:
        """Embedded bytes under every filter position: (rows, positions, widest * EMBEDDING)."""
        bytes_under = np.lib.stride_tricks.sliding_window_view(rows, max(WIDTHS), axis=1)
        return self.embed[bytes_under].reshape(len(rows), bytes_under.shape[1], -1)

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.out_bias
        logits -= logits.max(axis=1, keepdims=True)
        odds = np.exp(logits)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        found = []
        for i in range(0, len(rows), _BATCH):
            responses = self._patches(rows[i : i + _BATCH]) @ self.filters
            found.append(self._probabilities(np.maximum(responses.max(axis=1) + self.bias, 0)))
        return np.concatenate(found) if found else np.empty((0, len(self.labels)), np.float32)

    def train(self, rows: np.ndarray, wanted: np.ndarray, steps: int = 600, rate: float = 0.01, seed: int = 0) -> None:
        """Minimises cross-entropy with Adam over random batches, cutting some windows short so that brief texts are learnt too."""
        rng = np.random.default_rng(seed)
        weights = [self.embed, self.filters, self.bias, self.out, self.out_bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        by_label = [np.flatnonzero(wanted == c) for c in range(len(self.labels))]
        for step in range(1, steps + 1):
            label = rng.integers(0, len(self.labels), 64)
            pick = np.array([by_label[c][rng.integers(len(by_label[c]))] for c in label])
            batch = rows[pick].copy()
            for i in np.flatnonzero(rng.random(len(batch)) < 0.4):
                batch[i, rng.integers(8, WINDOW) :] = 32
            decay = rate * (1 - step / (steps + 1))
            for i, gradient in enumerate(self._gradients(batch, label)):
                first[i] = 0.9 * first[i] + 0.1 * gradient
                second[i] = 0.999 * second[i] + 0.001 * gradient**2
                scale = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                weights[i] -= decay * (first[i] / (1 - 0.9**step)) / scale

    def _gradients(self, batch: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        patches = self._patches(batch)
        responses = patches @ self.filters
        best = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0] + self.bias, 0)
        error = self._probabilities(pooled)
        error[np.arange(len(label)), label] -= 1
        error /= len(label)
        back = (error @ self.out.T) * (pooled > 0)
        # Only the patch with the largest response passes a gradient on to its filter.
        row = np.arange(len(batch))[:, None]
        chosen = patches[row, best]
        filters = np.einsum("bf,bfk->kf", back, chosen) * self.mask
        spread = (back[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
        under = np.lib.stride_tricks.sliding_window_view(batch, max(WIDTHS), axis=1)[row, best].reshape(-1)
        embed = np.stack([np.bincount(under, spread[:, k], 256) for k in range(EMBEDDING)], axis=1)
        return [embed.astype(np.float32), filters, back.sum(0), pooled.T @ error, error.sum(0)]


def training_texts(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About ``per_language`` (lang, text) pairs of each language, drawn by hash, each text cut to six random windows.

    The share to draw of each language follows from a count over all labelled
    rows, so the sample's size does not depend on the table's.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    spark = labelled.sparkSession
    counts = labelled.groupBy("lang").count().collect()
    shares = spark.createDataFrame([(r[0], min(1.0, per_language / r[1])) for r in counts], "_lang string, _share double")
    length = F.length("text")
    parts = []
    for i in range(WINDOWS_PER_TEXT):
        start = F.floor(uniform("doc_id", "text", seed=100 + i) * F.greatest(length - WINDOW, F.lit(1))) + 1
        parts.append(F.substring("text", start, F.lit(WINDOW)))
    drawn = labelled.join(F.broadcast(shares), F.col("lang") == F.col("_lang")).filter(
        uniform("doc_id", "text", seed=99) < F.col("_share")
    )
    rows = drawn.select("lang", F.array_distinct(F.array(*parts)).alias("parts")).collect()
    return sorted((r["lang"], part) for r in rows for part in r["parts"] if part and has_letter(part))


def train_language_net(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteConvNet:
    """A network fitted to a sample of the rows' ``text`` and ``lang``."""
    pairs = training_texts(labelled, per_language)
    labels = sorted({lang for lang, _ in pairs})
    net = ByteConvNet(labels)
    if len(labels) > 1:
        number = {lang: i for i, lang in enumerate(labels)}
        # One window each: the first bytes of the part.
        rows = np.concatenate([windows(text)[:1] for _, text in pairs])
        net.train(rows, np.array([number[lang] for lang, _ in pairs]))
    return net


def identify_texts(net: ByteConvNet, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The most probable language of each whole text and its probability; ``und`` and 0 without a letter or a trained label."""
    langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if not net.labels:
        return langs, scores
    known = [i for i, t in enumerate(texts) if t and has_letter(t)]
    for i in known:
        rows = windows(texts[i])
        held = np.full(len(rows), WINDOW, float)
        held[-1] = max(1, len(bytes(rows[-1]).rstrip()))
        mean = held @ net.predict(rows) / held.sum()
        best = int(mean.argmax())
        langs[i], scores[i] = net.labels[best], float(min(1.0, mean[best]))
    return langs, scores


def identify_languages(docs: DataFrame, net: ByteConvNet, held_out: Column | None = None) -> DataFrame:
    """One row per document: predicted language of the whole text and its probability.

    Texts that are null or hold no letter get ``und`` with score 0, as do all
    texts when no labelled text was there to learn from. ``held_out`` is copied to the result. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = identify_texts(net, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(langs), pa.array(scores, pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    flag = F.lit(False) if held_out is None else held_out
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), flag.alias("held_out"), "text").mapInArrow(
        identify, SCHEMA
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents; a third of the ids, by checksum, is held out from learning."""
    docs = read_input(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return identify_languages(docs, train_language_net(docs.filter(~held_out)), held_out)
