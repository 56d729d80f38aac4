"""Shared derivations of the reports: pages, articles and link graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import links, pages
from linkweave.session import new_work_dir
from linkweave.sources import layouts, tables


def dump_records(spark: SparkSession, folder: str, *, keep_original: bool = False) -> DataFrame:
    """Page records cut from the dump lines of ``folder``."""
    lines = tables.dump_lines(spark, folder)
    return pages.split_dump_records(lines, keep_original=keep_original,
                                    chunks=stored(pages.closing_chunks(lines), "dump-chunks"))


def dump_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Dump records that parse: ``file``, ``end_line``, ``title``, ``ns``, ``text``, ..."""
    return pages.parsed_pages(dump_records(spark, folder))


def dump_strict_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-article records of the dumps."""
    return pages.strict_articles(dump_pages(spark, folder))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under a fresh work folder and read it back.

    Used where several later jobs read the same derived input (parsed
    articles feeding both the link graph and memberships of a rank run):
    the dump is cut and parsed once, and the lineage ends here.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_strict_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Strict articles (``file``, ``end_line``, ``title``, ``text``) parsed once and stored."""
    return stored(dump_strict_articles(spark, folder).select("file", "end_line", "title", "ns",
                                                             "text"), "articles")


def dump_link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links of strict articles, titles blank after trimming dropped."""
    return links.page_link_edges(dump_strict_articles(spark, folder))


def article_titles(articles: DataFrame) -> DataFrame:
    """Distinct titles of article records."""
    return articles.select("title").distinct()


def article_graph_edges(arts: DataFrame) -> DataFrame:
    """Links of article records whose target is an article title."""
    return links.restrict_targets(links.page_link_edges(arts), article_titles(arts))


def dump_article_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-article links whose target is a strict-article title."""
    return article_graph_edges(stored_strict_articles(spark, folder))


def dump_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct category memberships of strict articles."""
    return links.page_category_pairs(dump_strict_articles(spark, folder))


def page_line_records(spark: SparkSession, folder: str) -> DataFrame:
    """One-page-per-line records."""
    return tables.page_lines(spark, folder)


def parsed_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Page lines that parse: ``file``, ``line_no``, ``xml``, ``title``, ``ns``, ``text``."""
    return pages.parsed_pages(page_line_records(spark, folder), "xml")


def tab_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges of the tab-layout link lines."""
    return layouts.parse_tab_links(tables.link_lines(spark, folder))


def delimited_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges of the delimited link lines."""
    return layouts.parse_delimited_links(tables.adjacency_lines(spark, folder))


def category_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct memberships of the delimited category lines."""
    return layouts.parse_category_lines(tables.category_lines(spark, folder))


def seed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (topic, page) seeds of the per-topic seed lists."""
    return layouts.parse_seed_lines(tables.topic_pages(spark, folder))


def settings_rows(spark: SparkSession, folder: str) -> list:
    """The rank settings rows, each of which configures a run."""
    return tables.rank_settings(spark, folder).orderBy("setting_id").collect()


def topics_of(setting_topics: str) -> list[str]:
    """Split a comma-separated topic list: untrimmed, empty pieces dropped."""
    return [t for t in setting_topics.split(",") if t != ""]


def node_flags(edges: DataFrame) -> DataFrame:
    """Per title of the graph: ``n_out``, ``n_in`` (distinct edges) and ``n_self``."""
    out_side = edges.select(F.col("src").alias("page"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                            (F.col("src") == F.col("dst")).cast("int").alias("s"))
    in_side = edges.select(F.col("dst").alias("page"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                           F.lit(0).alias("s"))
    return out_side.unionByName(in_side).groupBy("page").agg(
        F.sum("o").cast("long").alias("n_out"), F.sum("i").cast("long").alias("n_in"),
        F.sum("s").cast("long").alias("n_self"))
