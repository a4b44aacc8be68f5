"""From raw documents to token ids for training, in stages.

Low-quality documents go, then all but one of near duplicates, then those that
hold benchmark items; personal data is replaced and what remains is tokenized.
Each stage is written before the next one reads it, so a failure costs one
stage and no plan grows across stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sabana.llm import byte_bpe, decontamination, near_duplicates, pii, quality
from sabana.llm.common import read, small_batches, tokenizer_file
from sabana.session import job_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    small_batches(spark)
    return near_duplicates.one_of_each(docs)


def documents_without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    small_batches(spark)
    return pii.anonymise(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the bytes that they decode to."""
    small_batches(spark)
    return byte_bpe.encode_documents(docs, tokenizer_file(byte_bpe.RANK_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", documents_without_benchmarks),
    ("personal data", anonymous_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last stage's table is returned."""
    docs = read(spark, sf_dir, "documents")
    target = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
