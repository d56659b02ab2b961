"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.mixing import mix_documents
from reelrank.llm.near_duplicates import drop_duplicates
from reelrank.llm.packing import pack_documents
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.resampling import keep_good_documents
from reelrank.session import work_dir
from reelrank.sources.tables import read_input


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that importance resampling against the labelled good text rejects."""
    return keep_good_documents(docs, read_input(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 bytes and more that an earlier document holds."""
    return remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents as often as their source's target weight asks."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("filter quality", filter_quality),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``; each stage's result is kept in the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = read_input(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
