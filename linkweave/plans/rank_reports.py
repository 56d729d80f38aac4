"""Ranking reports: global and topic ranks and what is derived from them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.operators import graph as graph_ops
from linkweave.operators import rank, topk
from linkweave.operators.bounded import with_value_column
from linkweave.plans import common
from linkweave.plans.topic_settings import settings_topic_ranks
from linkweave.session import OwnedFolder

ROUNDS = rank.DEFAULT_ROUNDS
RESET = rank.DEFAULT_RESET


def _tab_run(spark: SparkSession, folder: str, reset_weight: float = RESET) -> rank.RankRun:
    return rank.RankRun(rank.prepare_graph(common.tab_edges(spark, folder)),
                        reset_weight=reset_weight)


def global_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Ten global rounds over the tab-layout link graph."""
    run = _tab_run(spark, folder)
    return rank.keep_result(run.global_ranks(ROUNDS), run)


def link_files_to_global_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten global rounds over the delimited link files."""
    return rank.global_rank(common.delimited_edges(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Share each page sends along each link after the final global round."""
    run = _tab_run(spark, folder)
    return rank.keep_result(rank.contributions(run, ROUNDS), run)


def inbound_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Shares received by each page from the final global ranks."""
    run = _tab_run(spark, folder)
    return rank.keep_result(rank.inbound_mass(run, ROUNDS), run)


def rank_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Global rank of every page after each round 0..10."""
    run = _tab_run(spark, folder)
    run.run_global(ROUNDS)
    parts = [run.global_round_nodes(k).select(F.lit(k).alias("round"), "node", "rank")
             for k in range(ROUNDS + 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return rank.keep_result(run.graph.titles(out), run)


def rank_mass_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with a rank, rank total and largest rank after each round."""
    return rank_by_round(spark, folder).groupBy("round").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
        F.coalesce(F.max("rank"), F.lit(0.0)).alias("rank_max"))


def rank_delta_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Per page and round 1..10: the change of its global rank since the round before.

    Rows exist where the page holds a rank in the round; ``previous`` is
    null (and ``delta`` equals the rank) when it held none the round before.
    The window per page spans at most eleven rounds.
    """
    ranks = rank_by_round(spark, folder)
    w = Window.partitionBy("page").orderBy("round")
    prev_round = F.lag("round").over(w)
    prev_rank = F.lag("rank").over(w)
    out = ranks.select("round", "page", "rank", prev_round.alias("_pr"), prev_rank.alias("_pv"))
    previous = F.when(F.col("_pr") == F.col("round") - 1, F.col("_pv"))
    return (out.where(F.col("round") > 0)
            .select("round", "page", "rank", previous.alias("previous"),
                    (F.col("rank") - F.coalesce(previous, F.lit(0.0))).alias("delta")))


def converged_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The rank recurrence run to its fixed point instead of ten rounds."""
    run = _tab_run(spark, folder)
    ranks, _ = graph_ops.converged_ranks(run)
    return rank.keep_result(ranks, run)


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles 1..99 of the global rank distribution (approximate, rank error 1e-4)."""
    ranks = global_rank(spark, folder)
    qs = [round(i / 100, 2) for i in range(1, 100)]
    row = ranks.agg(F.percentile_approx("rank", qs, 10_000).alias("v"))
    return row.select(F.posexplode("v").alias("i", "value")).select(
        ((F.col("i") + 1) / F.lit(100.0)).alias("q"), "value")


def rank_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Global rank of every distinct seed title, null when it has none."""
    ranks = global_rank(spark, folder)
    titles = common.seed_lists(spark, folder).select("page").distinct()
    return titles.join(ranks, "page", "left").select("page", "rank")


def topic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and ranked page: global rank split over links into the topic."""
    run = _tab_run(spark, folder)
    return rank.keep_result(rank.topic_share(run, ROUNDS, common.seed_lists(spark, folder)), run)


def _domain_ranks(spark: SparkSession, folder: str) -> tuple[rank.RankRun, DataFrame]:
    run = _tab_run(spark, folder)
    seeds = common.seed_lists(spark, folder)
    return run, run.dense_topic_ranks(seeds, seeds, ROUNDS, "domain")


def domain_topic_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds per topic of the tab-layout graph, biased toward its seed list."""
    run, ranks = _domain_ranks(spark, folder)
    return rank.keep_result(ranks, run)


def top_pages_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best pages of each topic's domain ranks."""
    ranks = domain_topic_ranks(spark, folder)
    return topk.top_k_per_group(ranks, ["topic"], topk.rank_order(), 20).select(
        "topic", "position", "page", "rank")


def topic_rank_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Topic rank against global rank for every ranked (topic, page)."""
    run, topic_ranks = _domain_ranks(spark, folder)
    global_ranks = run.global_ranks(ROUNDS).select("page", F.col("rank").alias("global_rank"))
    lift = (topic_ranks.select("topic", "page", F.col("rank").alias("topic_rank"))
            .join(global_ranks, "page")
            .select("topic", "page", "topic_rank", "global_rank",
                    (F.col("topic_rank") / F.col("global_rank")).alias("lift")))
    return rank.keep_result(lift, run)


def seed_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, pages within nine hops of a seed, with their least hop count."""
    g = rank.prepare_graph(common.tab_edges(spark, folder))
    hops = OwnedFolder(spark, "reach")
    reach = graph_ops.seed_reach(g, common.seed_lists(spark, folder), ROUNDS - 1, hops.path)
    return rank.keep_result(reach, g, hops)


def _normalize_title(c):
    spaced = F.btrim(F.replace(c, F.lit("_"), F.lit(" ")), F.lit(" "))
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substr(spaced, F.lit(2)))


def title_normalized_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Global ranks after merging spellings (underscores, padding, first letter)."""
    e = common.tab_edges(spark, folder).select(
        _normalize_title(F.col("src")).alias("src"), _normalize_title(F.col("dst")).alias("dst"))
    e = e.where((F.col("src") != "") & (F.col("dst") != "")).distinct()
    return rank.global_rank(e)


def category_files_to_topic_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Per settings row and topic: ranks from saved link and category files."""
    return settings_topic_ranks(spark, common.delimited_edges(spark, folder),
                                common.category_memberships(spark, folder),
                                common.settings_rows(spark, folder))


def category_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Members, ranked members and rank total of each category."""
    ranks = link_files_to_global_ranks(spark, folder)
    m = common.category_memberships(spark, folder)
    j = m.join(ranks.withColumnRenamed("page", "title"), "title", "left")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count("rank").alias("n_ranked"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"))


def category_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-ranked member pages of every category."""
    ranks = link_files_to_global_ranks(spark, folder)
    m = common.category_memberships(spark, folder)
    j = m.join(ranks.withColumnRenamed("page", "title"), "title").select(
        "category", F.col("title").alias("page"), "rank")
    return topk.top_k_per_group(j, ["category"], topk.rank_order(), 5).select(
        "category", "position", "page", "rank")


# Ranks that one batch of topics may hold, to size batches.
STATE_ROWS_PER_BATCH = 200_000_000


def all_category_top_pages(spark: SparkSession, folder: str, *,
                           topics_per_batch: int | None = None, k: int = 10) -> DataFrame:
    """Per category of the category files: its ten best pages when ranked
    toward its own members.

    Categories are processed in batches, each batch one topic run of
    ten rounds over the shared global run. Only the best pages of a batch are
    kept, so storage holds the rounds of one batch at a time. The top ``k`` keeps non-zero
    ranks first; a category with fewer non-zero ranks is filled with zero
    ranks of the first pages alive after the last round, by title, which
    only needs the ``2k`` smallest titles. Node ids follow title order, so
    ties are broken on ids and only the kept rows are turned into titles.
    """
    run = rank.RankRun(rank.prepare_graph(common.delimited_edges(spark, folder)))
    seeds = common.category_memberships(spark, folder).select(
        F.col("category").alias("topic"), F.col("title").alias("page"))
    alive = run.global_round_nodes(ROUNDS).select("node")
    n_alive = alive.count()
    n_topics = seeds.select("topic").distinct().count()
    per_batch = topics_per_batch or max(1, STATE_ROWS_PER_BATCH // max(n_alive, 1))
    n_batches = max(1, math.ceil(n_topics / per_batch))
    batch = F.pmod(F.xxhash64("topic"), F.lit(n_batches))
    first_nodes = [r.node for r in alive.orderBy("node").limit(2 * k).collect()]
    out, found = None, OwnedFolder(spark, "category-pages")
    for b in range(n_batches):
        folder_b = run.run_topics(seeds.where(batch == b), ROUNDS, f"categories-{b}")
        topics = run.topic_names(folder_b)
        sparse = run.sparse_topic_nodes(folder_b, ROUNDS)
        n_nonzero = sparse.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n"))
        short = (topics.join(n_nonzero, "topic_id", "left")
                 .where(F.coalesce("n", F.lit(0)) < k).select("topic_id"))
        fill = (with_value_column(short, "node", first_nodes)
                .join(sparse.select("topic_id", "node"), ["topic_id", "node"], "left_anti")
                .withColumn("rank", F.lit(0.0)))
        best = topk.top_k_per_group(sparse.unionByName(fill), ["topic_id"],
                                    [F.col("rank").desc(), F.col("node").asc()], k)
        part = run.graph.titles(best.join(topics, "topic_id").select(
            F.col("topic").alias("category"), "position", "node", "rank"))
        part = found.store(part.select("category", "position", "page", "rank"))
        run.forget_topics(folder_b)
        out = part if out is None else out.unionByName(part)
    return rank.keep_result(out, run, found)
