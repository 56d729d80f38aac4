"""Reports over multi-line XML dumps (``dump_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions.text import CONTROL_CHARS
from linkweave.functions.wikitext import (
    category_names,
    first_link_target,
    link_targets,
    strict_article_flag,
)
from linkweave.operators import links, pages, rank, revisions, topk
from linkweave.plans import common
from linkweave.plans.topic_settings import settings_topic_ranks
from linkweave.session import grows
from linkweave.sources import tables
from linkweave.sources.sinks import unwritable_title


def dump_to_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Page records cut from the dumps, one flattened record per row."""
    return common.dump_records(spark, folder).select("file", "end_line", "record")


def split_dump_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page records with their original lines (joined with LF) and line span."""
    return common.dump_records(spark, folder, keep_original=True).select(
        "file", "end_line", "start_line", "n_lines", "xml")


def dump_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and page-closing lines per dump file, the splitter's progress counters."""
    return pages.dump_line_stats(tables.dump_lines(spark, folder))


def malformed_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: dump records that are not a well-formed XML ``page`` element."""
    return pages.malformed_records(common.dump_records(spark, folder)).select(
        "file", "end_line", "record")


def dump_to_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Dump records without stub, redirect or disambiguation markers (any namespace)."""
    return pages.loose_articles(common.dump_pages(spark, folder)).select(
        "file", "end_line", "title", "text")


def strict_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Dump records that are real articles: namespace 0, non-empty, no marker."""
    return common.dump_strict_articles(spark, folder).select("file", "end_line", "title", "text")


# Markers of the page library the rank job originally used: a redirect is
# text starting with one of these spellings; a stub holds the template end
# in the text or the project-namespace name anywhere in the record.
LIBRARY_REDIRECT_PREFIXES = ("#REDIRECT", "#redirect")
LIBRARY_STUB_TEMPLATE = "stub}}"
LIBRARY_STUB_NAMESPACE = "Wikipedia:Stub"
LIBRARY_DISAMBIGUATION = r"(?i)\{\{disambig\w*\}\}"


def library_article_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Articles by the page library's own tests, over the dump records.

    An article is in namespace ``0`` (after trimming), has text, and is not
    a redirect (text starting with ``#REDIRECT`` or ``#redirect``), a stub
    (case-sensitive ``stub}}`` in the text or ``Wikipedia:Stub`` anywhere in
    the record) or a disambiguation page (``{{disambig...}}`` in any case).
    Columns: ``file``, ``end_line``, ``title``, ``text``.
    """
    p = common.dump_pages(spark, folder)
    text = F.col("text")
    is_redirect = text.startswith(LIBRARY_REDIRECT_PREFIXES[0]) | text.startswith(
        LIBRARY_REDIRECT_PREFIXES[1])
    is_stub = text.contains(LIBRARY_STUB_TEMPLATE) | F.col("record").contains(
        LIBRARY_STUB_NAMESPACE)
    is_disamb = text.rlike(LIBRARY_DISAMBIGUATION)
    keep = ((F.btrim("ns", F.lit(CONTROL_CHARS)) == F.lit("0")) & (text != F.lit(""))
            & ~is_redirect & ~is_stub & ~is_disamb)
    return p.where(keep).select("file", "end_line", "title", "text")


def namespace_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed dump records and distinct titles per namespace."""
    return common.dump_pages(spark, folder).groupBy("ns").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("title").alias("n_titles"))


PAGE_CLASSES = ("record", "malformed", "stub", "redirect", "disambiguation",
                "loose_article", "strict_article")


def page_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dump records per class the filters distinguish (classes overlap)."""
    p = pages.with_page_flags(pages.parse_page_records(common.dump_records(spark, folder)))
    ok = F.col("is_parsed")
    flagged = F.col("is_stub") | F.col("is_redirect") | F.col("is_disambiguation")
    counts = p.agg(
        F.count(F.lit(1)).alias("record"),
        F.count_if(~ok).alias("malformed"),
        F.count_if(ok & F.col("is_stub")).alias("stub"),
        F.count_if(ok & F.col("is_redirect")).alias("redirect"),
        F.count_if(ok & F.col("is_disambiguation")).alias("disambiguation"),
        F.count_if(ok & ~flagged).alias("loose_article"),
        F.count_if(ok & strict_article_flag("ns", "text")).alias("strict_article"))
    stack = "stack(7, " + ", ".join(f"'{c}', {c}" for c in PAGE_CLASSES) + ") as (class, n_records)"
    return counts.selectExpr(stack)


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by two or more parsed records, with their distinct texts.

    Titles are counted first, so only records of repeated titles carry
    their text into the distinct count.
    """
    p = common.dump_pages(spark, folder).select("title", "text")
    repeated = p.groupBy("title").agg(F.count(F.lit(1)).alias("n_records")).where(
        F.col("n_records") >= 2)
    n_texts = p.join(repeated.select("title"), "title", "left_semi").groupBy("title").agg(
        F.countDistinct("text").alias("n_texts"))
    return repeated.join(n_texts, "title")


def redirect_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each main-namespace redirect record's title and its first link target."""
    return redirect_targets(common.dump_pages(spark, folder))


def redirect_targets(p: DataFrame) -> DataFrame:
    """Distinct ``title``, ``target`` of the redirects among parsed pages."""
    lead = F.ltrim(F.lower("text"), F.lit(CONTROL_CHARS))
    target = first_link_target("text")
    return (p.where((F.col("ns") == "0") & lead.startswith("#redirect"))
            .select("title", target.alias("target"))
            .where(F.col("target").isNotNull()).distinct())


def dump_to_link_files(spark: SparkSession, folder: str) -> DataFrame:
    """The link graph of strict articles: distinct ``src``, ``dst``."""
    return common.dump_link_edges(spark, folder)


def link_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of the dump link graph the delimited layout cannot write and read back."""
    e = common.dump_link_edges(spark, folder)
    side = (e.select(F.col("src").alias("title"), F.lit(True).alias("s"), F.lit(False).alias("t"))
            .unionByName(e.select(F.col("dst").alias("title"), F.lit(False).alias("s"),
                                  F.lit(True).alias("t"))))
    return (side.where(unwritable_title(F.col("title")))
            .groupBy("title").agg(F.max("s").alias("as_source"), F.max("t").alias("as_target")))


def title_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of graph titles that differ only by letter case."""
    e = common.dump_link_edges(spark, folder)
    titles = e.select(F.col("src").alias("t")).unionByName(e.select(F.col("dst").alias("t"))).distinct()
    return (titles.groupBy(F.lower("t").alias("folded"))
            .agg(F.count(F.lit(1)).alias("n_titles"), F.sort_array(F.collect_list("t")).alias("titles"))
            .where(F.col("n_titles") >= 2))


def wanted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets of strict articles that no parsed record holds as a title."""
    return wanted_titles(common.dump_pages(spark, folder))


def wanted_titles(parsed: DataFrame) -> DataFrame:
    """``page``, ``n_sources``: as :func:`wanted_pages`, from parsed records with ``title``, ``ns``, ``text``."""
    e = links.page_link_edges(pages.strict_articles(parsed))
    return (e.join(grows(parsed.select(F.col("title").alias("dst"))), "dst", "left_anti").groupBy(F.col("dst").alias("page"))
            .agg(F.count(F.lit(1)).alias("n_sources")))


def article_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Per strict-article title: distinct other articles linking to it (0 included)."""
    arts = common.dump_strict_articles(spark, folder)
    titles = common.article_titles(arts)
    e = links.restrict_targets(links.page_link_edges(arts), titles)
    n_in = (e.where(F.col("src") != F.col("dst")).groupBy(F.col("dst").alias("title"))
            .agg(F.count(F.lit(1)).alias("n_in")))
    return titles.join(n_in, "title", "left").select(
        "title", F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"))


def article_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per strict-article record: text length, distinct links and categories."""
    arts = common.dump_strict_articles(spark, folder)
    return arts.select(
        "file", "end_line", "title",
        F.length("text").cast("long").alias("n_chars"),
        F.size(link_targets("text")).cast("long").alias("n_links"),
        F.size(category_names("text")).cast("long").alias("n_categories"))


def dump_to_category_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per category over strict-article memberships."""
    return links.category_counts(common.dump_memberships(spark, folder))


def dump_to_global_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten global rounds over links among strict articles."""
    return rank.global_rank(common.dump_article_edges(spark, folder))


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest-ranked strict articles."""
    ranks = dump_to_global_ranks(spark, folder)
    return topk.top_k(ranks, topk.rank_order(), 20).select("position", "page", "rank")


def redirect_resolved_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Global ranks after pointing links at redirects to the redirect targets (one hop)."""
    e = common.dump_link_edges(spark, folder)
    redirects = redirect_map(spark, folder).select(F.col("title").alias("dst"), "target")
    resolved = (e.join(redirects, "dst", "left")
                .select("src", F.coalesce("target", "dst").alias("dst")))
    titles = common.article_titles(common.dump_strict_articles(spark, folder))
    kept = links.restrict_targets(resolved, titles).distinct()
    return rank.global_rank(kept)


def dump_to_category_topic_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per settings row and topic: ranks of strict articles biased toward the topic category."""
    arts = common.stored_strict_articles(spark, folder)
    return settings_topic_ranks(spark, common.article_graph_edges(arts),
                                links.page_category_pairs(arts),
                                common.settings_rows(spark, folder))


def latest_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current revision per title over all parsed dump records."""
    return revisions.latest_revisions(revisions.revision_rows(common.dump_pages(spark, folder)))


def incremental_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The article link graph of the current revisions."""
    current = latest_revision_upsert(spark, folder)
    return revisions.article_links(current)

