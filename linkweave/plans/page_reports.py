"""Reports over one-page-per-line XML (``page_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions.wikitext import link_targets
from linkweave.operators import links, pages
from linkweave.plans import common


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page lines that parse, as ``title``, ``ns`` and ``text``."""
    return common.parsed_page_lines(spark, folder).select("file", "line_no", "title", "ns", "text")


def page_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Stub, redirect and disambiguation flags of each parsed page line."""
    return pages.with_page_flags(common.parsed_page_lines(spark, folder)).select(
        "file", "line_no", "title", "is_stub", "is_redirect", "is_disambiguation")


def page_lines_to_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed page lines without stub, redirect or disambiguation markers."""
    return pages.loose_articles(common.parsed_page_lines(spark, folder)).select(
        "file", "line_no", "title", "text")


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct link targets of every parsed page line, pooled by title."""
    e = links.page_link_edges(common.parsed_page_lines(spark, folder), drop_blank_titles=False)
    return e.select(F.col("src").alias("title"), "dst")


def raw_xml_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets scanned over the raw, undecoded XML of each parsed line."""
    p = common.parsed_page_lines(spark, folder)
    return (p.select("title", F.explode(link_targets("xml")).alias("dst")).distinct())


def page_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct category memberships of parsed page lines."""
    return links.page_category_pairs(common.parsed_page_lines(spark, folder))
