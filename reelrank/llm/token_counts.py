"""Token counts of whole texts under a byte-pair vocabulary, without making token ids.

Every word is taken apart into byte symbols held in a linked list. A heap
yields the adjacent pair of lowest merge rank again and again; the word's count
is its number of symbols less the merges made. The vocabulary file follows the
``tokenizers`` JSON layout with word ends (``</w>``), lower-casing and split
white space.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package
from ..sources.tables import read_input

VOCABULARY = "word_bpe_49k.json"
COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
_CACHE_LIMIT = 500_000
_LONGEST_CACHED = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PairMerger(dict):
    """Token count of each word, from the merge ranks of a vocabulary; remembers the words it has seen."""

    def __init__(self, spec: dict):
        super().__init__()
        model = spec["model"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.end = model.get("end_of_word_suffix") or ""
        self.symbols = byte_symbols()
        self.find = regex.compile(_split_pattern(spec)).findall
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, word: str) -> int:
        count = self.count_word(word)
        if len(word) <= _LONGEST_CACHED:
            if len(self) >= _CACHE_LIMIT:
                self.clear()
            self[word] = count
        return count

    def count_word(self, word: str) -> int:
        """Symbols of the word less the merges that its pairs allow, lowest rank first, leftmost on ties."""
        parts = [self.symbols[b] for b in word.encode("utf-8")]
        n = len(parts)
        parts[-1] += self.end
        ranks = self.ranks
        heap = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := ranks.get(pair)) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            # A pair whose symbols have changed since it was pushed is out of date.
            if j >= n or parts[i] is None or ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i] += parts[j]
            parts[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get((parts[i], parts[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
                heappush(heap, (rank, h))
        return n - merges

    def count_text(self, text: str) -> int:
        """Tokens of a text; the vocabulary's special strings count as one token each."""
        if self.special is None or "<" not in text:
            return self._count_plain(text)
        pieces = self.special.split(text)
        return len(pieces) - 1 + sum(map(self._count_plain, pieces))

    def _count_plain(self, text: str) -> int:
        if not text.isascii():
            # Sigma is lowered by character, not by its place in the word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.__getitem__, self.find(text.lower())))


def _split_pattern(spec: dict) -> str:
    """The word pattern of the file's split step."""
    step = spec["pre_tokenizer"]
    steps = step.get("pretokenizers", [step])
    return next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """One row per document: its UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``vocabulary`` is the path of the vocabulary file on the driver; its content
    (about 2 MB) is broadcast. Null and empty texts have no tokens. Rows are
    neither dropped nor merged, so repeated ids give repeated rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(vocabulary, spec)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [merger.count_text(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(t.encode("utf-8")) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([t > limit for t in tokens], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS_SCHEMA)


_loaded: dict[str, PairMerger] = {}


def _merger(name: str, spec) -> PairMerger:
    """The worker's merger for a vocabulary; kept between tasks, so that common words are merged once."""
    if name not in _loaded:
        _loaded[name] = PairMerger(json.loads(spec.value))
    return _loaded[name]


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary lies in ``tokenizer_dir``, by default $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_input(spark, tables_dir, "documents"), os.path.join(folder, VOCABULARY))
