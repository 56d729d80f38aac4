"""Reports over link, category, seed and settings files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import links, topk
from linkweave.plans import common
from linkweave.sources import layouts, sinks, tables

# Relative standard deviation of the HyperLogLog++ sketches below: the
# 2% bound of the distinct-count estimates is four standard deviations.
SKETCH_RSD = 0.005


def read_tab_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges of the tab-layout link files."""
    return common.tab_edges(spark, folder)


def read_delimited_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges of the delimited link files."""
    return common.delimited_edges(spark, folder)


def read_category_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (title, category) memberships of the category files."""
    return common.category_memberships(spark, folder)


def read_seed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (topic, page) seeds of the per-topic seed lists."""
    return common.seed_lists(spark, folder)


def parse_topic_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Each settings row's topics in order, with rounds and reset weight."""
    return layouts.parse_topic_settings(tables.rank_settings(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct targets per source of the tab-layout link files."""
    return links.out_degrees(common.tab_edges(spark, folder))


def out_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sources per out-degree."""
    return (links.out_degrees(common.tab_edges(spark, folder)).groupBy("out_degree")
            .agg(F.count(F.lit(1)).alias("n_sources")))


def link_graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing the shape of the tab-layout link graph."""
    nodes = common.node_flags(common.tab_edges(spark, folder))
    return nodes.agg(
        F.coalesce(F.sum("n_out"), F.lit(0)).cast("long").alias("n_edges"),
        F.count_if(F.col("n_out") > 0).alias("n_sources"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if((F.col("n_out") > 0) & (F.col("n_in") == 0)).alias("n_no_inlinks"),
        F.count_if((F.col("n_in") > 0) & (F.col("n_out") == 0)).alias("n_dangling"),
        F.coalesce(F.sum("n_self"), F.lit(0)).cast("long").alias("n_self_loops"))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of different titles linking to each other."""
    e = common.tab_edges(spark, folder)
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (e.where(F.col("src") < F.col("dst")).join(back, ["src", "dst"], "left_semi")
            .select(F.col("src").alias("page_a"), F.col("dst").alias("page_b")))


def top_linked_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred titles linked from the most distinct sources."""
    deg = links.in_degrees(common.tab_edges(spark, folder))
    return topk.top_k(deg, [F.col("n_in").desc(), F.col("page").asc()], 100).select(
        "position", "page", "n_in")


def delimited_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: its delimited-layout line and whether that line reads back."""
    return sinks.delimited_item_lines(common.tab_edges(spark, folder), "src", "dst").select(
        "src", F.col("n_items").alias("n_targets"), "line", "readable")


def restrict_links_to_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-layout edges whose target is the title of a strict dump article."""
    titles = common.article_titles(common.dump_strict_articles(spark, folder))
    return links.restrict_targets(common.tab_edges(spark, folder), titles)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles per category of the category files."""
    return links.category_counts(common.category_memberships(spark, folder))


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by each unordered pair of categories.

    A self-join on title pairs up each page's own categories; the work is
    the sum over pages of their category count squared.
    """
    m = common.category_memberships(spark, folder)
    a = m.select("title", F.col("category").alias("category_a"))
    b = m.select("title", F.col("category").alias("category_b"))
    return (a.join(b, "title").where(F.col("category_a") < F.col("category_b"))
            .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("n_pages")))


def category_link_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges from pages of one category to pages of another.

    Edges are first counted per (source category, target), so the second
    join sees one row per target and category instead of one per edge.
    """
    e = common.delimited_edges(spark, folder)
    m = common.category_memberships(spark, folder)
    from_side = (e.join(m.select(F.col("title").alias("src"), F.col("category").alias("from_category")),
                        "src")
                 .groupBy("from_category", "dst").agg(F.count(F.lit(1)).alias("n")))
    to_side = m.select(F.col("title").alias("dst"), F.col("category").alias("to_category"))
    return (from_side.join(to_side, "dst").groupBy("from_category", "to_category")
            .agg(F.sum("n").cast("long").alias("n_links")))


def category_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Seed pages of every configured topic: members of exactly that category."""
    topics = layouts.parse_topic_settings(tables.rank_settings(spark, folder)).select(
        "setting_id", F.col("topic").alias("category"))
    m = common.category_memberships(spark, folder)
    return (topics.join(m, "category")
            .select("setting_id", F.col("category").alias("topic"), F.col("title").alias("page"))
            .distinct())


def split_topic_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge per topic, flagged when its target is a seed of the topic."""
    return links.split_topic_links(common.tab_edges(spark, folder), common.seed_lists(spark, folder))


def topic_seed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: seeds, seeds in the graph, seeds that are sources or targets."""
    seeds = common.seed_lists(spark, folder)
    nodes = common.node_flags(common.tab_edges(spark, folder))
    j = seeds.join(nodes, "page", "left")
    return j.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_seeds"),
        F.count_if(F.col("n_out").isNotNull()).alias("n_in_graph"),
        F.count_if(F.col("n_out") > 0).alias("n_sources"),
        F.count_if(F.col("n_in") > 0).alias("n_with_inlinks"))


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct link targets."""
    return common.tab_edges(spark, folder).agg(
        F.approx_count_distinct("dst", SKETCH_RSD).cast("double").alias("n_targets"))


def approx_category_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles of each category; memberships are distinct, so a plain count is exact."""
    return links.category_counts(common.category_memberships(spark, folder)).select(
        "category", F.col("n_pages").cast("double").alias("n_pages"))


def approx_top_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most-linked titles with their in-degree.

    In-degrees are counted exactly with map-side partial aggregation, which
    costs one row per target and map task, and the top hundred are taken
    per partition before merging; the error is therefore zero, inside the
    stated bound.
    """
    deg = links.in_degrees(common.tab_edges(spark, folder))
    return topk.top_k(deg, [F.col("n_in").desc(), F.col("page").asc()], 100).select(
        "page", F.col("n_in").cast("double").alias("n_in"))
