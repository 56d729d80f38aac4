"""Readers of the corpus tables: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    table = spark.read.parquet(f"{folder}/documents.parquet")
    return table.select(*columns) if columns else table


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1) of some documents."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """``benchmark``: ``item_id`` and ``text`` of test items that no training text should hold."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """``conversations``: ``conv_id``, ``turn``, ``role`` and ``text`` of each turn."""
    return spark.read.parquet(f"{folder}/conversations.parquet")


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def seeded_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """The ``size`` rows whose ``key`` hashes lowest: a repeatable bounded sample."""
    return rows.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(size)
