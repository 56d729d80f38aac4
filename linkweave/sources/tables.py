"""Input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("dump_lines", "page_lines", "link_lines", "adjacency_lines",
               "category_lines", "topic_pages")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines: ``file``, ``line_no`` (1-based), ``line``."""
    return read_table(spark, folder, "dump_lines").select("file", "line_no", "line")


def page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One page per line: ``file``, ``line_no``, ``xml``."""
    return read_table(spark, folder, "page_lines").select("file", "line_no", "xml")


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-layout link lines: ``file``, ``line_no``, ``line``."""
    return read_table(spark, folder, "link_lines").select("file", "line_no", "line")


def adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited link lines: ``file``, ``line_no``, ``line``."""
    return read_table(spark, folder, "adjacency_lines").select("file", "line_no", "line")


def category_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited category lines: ``file``, ``line_no``, ``line``."""
    return read_table(spark, folder, "category_lines").select("file", "line_no", "line")


def topic_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Seed list lines: ``topic``, ``file``, ``line_no``, ``line``."""
    return read_table(spark, folder, "topic_pages").select("topic", "file", "line_no", "line")


def rank_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank run settings: ``setting_id``, ``topics``, ``rounds``, ``reset_weight``."""
    return read_table(spark, folder, "rank_settings").select(
        "setting_id", "topics", "rounds", "reset_weight")
