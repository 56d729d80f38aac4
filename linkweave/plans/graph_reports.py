"""Reports that compare, follow and extend link graphs, and indexes for looking things up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions.text import is_blank_title
from linkweave.functions.wikitext import disambiguation_flag
from linkweave.operators import graph as graph_ops
from linkweave.operators import category_tree, indexes, links, mentions, mutual, pages, rank, redirects, revisions, topk
from linkweave.operators.bounded import with_each_value
from linkweave.operators.rank_updates import StoredRanks
from linkweave.operators.reach import reach_sizes
from linkweave.plans import common, dump_reports, link_reports
from linkweave.session import OwnedFolder, grows, new_work_dir
from linkweave.sources import layouts, sinks, tables

CATEGORY_PREFIX = "Category:"


def dump_title_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed dump title with its records, namespaces and article status."""
    return indexes.title_index(common.dump_pages(spark, folder))


def ranked_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which strict articles hold a word, how often, and the rank of each article."""
    articles = common.stored_strict_articles(spark, folder)
    return indexes.word_index(articles, rank.global_rank(common.article_graph_edges(articles)))


def redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Final page of every redirect title, the steps to it, and whether it exists; null in a loop."""
    parsed = common.stored(common.dump_pages(spark, folder).select("title", "ns", "text"), "pages")
    steps = dump_reports.redirect_targets(parsed).groupBy("title").agg(F.min("target").alias("target"))
    titles = parsed.select(F.col("title").alias("final_title"), F.lit(True).alias("_exists")).distinct()
    return redirects.follow_redirects(steps).join(titles, "final_title", "left").select(
        "title", "target", "final_title", "n_hops",
        F.when(F.col("final_title").isNotNull(), F.coalesce("_exists", F.lit(False))).alias("final_exists"))


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten articles most often linked together with each strict article."""
    edges = common.stored(common.dump_article_edges(spark, folder).where("src <> dst"), "article-links")
    work = OwnedFolder(spark, "related-articles")
    return rank.keep_result(links.linked_together(edges, 10, work), work)


def mutual_link_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages of the tab-layout link graph that reach each other, and where each page lies to the largest."""
    graph, work = rank.prepare_graph(common.tab_edges(spark, folder)), OwnedFolder(spark, "mutual-groups")
    groups, reach = mutual.mutual_groups(graph.edges, work)
    flags = reach.groupBy("node").agg(F.max(~F.col("onward")).alias("reaches"), F.max("onward").alias("reached"))
    rows = (graph.nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
            .join(flags, "node", "left"))
    of_group = rows.groupBy("group").agg(F.min("page").alias("group_title"), F.count("*").alias("n_pages"))
    return rank.keep_result(rows.join(of_group, "group").select(
        "page", "group_title", "n_pages", F.coalesce("reaches", F.lit(False)).alias("reaches_core"),
        F.coalesce("reached", F.lit(False)).alias("in_core_reach")), graph, work)


def page_reach_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of pages that a reader gets to from each page within one to nine links."""
    work = OwnedFolder(spark, "reach-sizes")
    return rank.keep_result(reach_sizes(common.tab_edges(spark, folder), rank.DEFAULT_ROUNDS - 1, work), work)


def topic_link_paths(spark: SparkSession, folder: str) -> DataFrame:
    """A shortest chain of links from a topic's seeds to every page they reach, with the page's topic rank."""
    seeds = common.seed_lists(spark, folder)
    run, work = rank.RankRun(rank.prepare_graph(common.tab_edges(spark, folder))), OwnedFolder(spark, "link-paths")
    paths = graph_ops.shortest_paths(run.graph, seeds, work)
    ranks = run.dense_topic_ranks(seeds, seeds, rank.DEFAULT_ROUNDS, "paths")
    return rank.keep_result(paths.join(ranks, ["topic", "page"], "left"), run, work)


def wanted_page_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Existing titles one character away from each wanted page, to tell misspelled links from missing pages."""
    parsed = common.stored(common.dump_pages(spark, folder).select("title", "ns", "text"), "pages")
    wanted = common.stored(dump_reports.wanted_titles(parsed), "wanted")
    titles = indexes.title_index(parsed)
    near = indexes.titles_one_edit_apart(wanted.select("page"), titles.select("title"))
    return grows(near).join(grows(wanted), "page").join(grows(titles), "title").select(
        "page", F.col("title").alias("suggestion"), "n_sources", "is_strict_article")


def search_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important strict articles that hold all words of a seed title, from a saved word index."""
    path = new_work_dir(spark, "word-index")
    indexes.write_word_index(ranked_word_index(spark, folder), path)
    return indexes.search(spark.read.parquet(path), common.seed_lists(spark, folder).select(F.col("page").alias("phrase")), 10)


def ambiguous_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of strict articles to disambiguation pages, with what speaks for each meaning these offer."""
    parsed = common.stored(common.dump_pages(spark, folder).select("title", "ns", "text"), "pages")
    articles = pages.strict_articles(parsed)
    edges, titles = common.stored(links.page_link_edges(articles), "article-links"), common.article_titles(articles)
    unclear = (parsed.where((F.col("ns") == "0") & disambiguation_flag("text")).join(titles, "title", "left_anti"))
    meanings = links.restrict_targets(links.page_link_edges(unclear, drop_blank_titles=False), titles).select(
        F.col("src").alias("dst"), F.col("dst").alias("meaning"))
    asked = edges.join(unclear.select(F.col("title").alias("dst")).distinct(), "dst", "left_semi")
    pairs = common.stored(asked.join(meanings, "dst").where("meaning <> src").select("src", "dst", "meaning"), "meanings")
    linked = edges.select("src", F.col("dst").alias("meaning"), F.lit(True).alias("_linked"))
    found = (pairs.join(links.links_in_common(edges, pairs), ["src", "meaning"], "left").join(linked, ["src", "meaning"], "left")
             .select("src", "dst", "meaning", F.coalesce("n_common", F.lit(0)).alias("n_common"),
                     F.coalesce("_linked", F.lit(False)).alias("is_linked")))
    return asked.select("src", "dst").join(found, ["src", "dst"], "left")


def unlinked_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Strict articles that name another one without linking to it, to show where links are missing."""
    articles = common.dump_strict_articles(spark, folder).where(~is_blank_title("title"))
    # Ids are written down, as they would differ when computed again.
    numbered = common.stored(articles.select("title", "text").distinct().withColumn("id", F.monotonically_increasing_id()),
                             "numbered-articles")
    return mentions.unlinked_mentions(numbered, links.page_link_edges(numbered))


def seed_rank_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How much of a topic's ranks each of its seeds brings in.

    A seed gets the reset weight in every round in which it holds a rank, and a
    part of it is left in the last round. Both don't depend on the topic.
    """
    seeds, edges = common.seed_lists(spark, folder), common.stored(common.tab_edges(spark, folder), "links")
    run, work = rank.RankRun(rank.prepare_graph(edges)), OwnedFolder(spark, "seed-effects")
    ranks = run.dense_topic_ranks(seeds, seeds, rank.DEFAULT_ROUNDS, "effects")
    kept = graph_ops.mass_kept(edges, rank.DEFAULT_ROUNDS, run.w, work, seeds)
    nodes = run.graph.nodes.join(seeds.select("page").distinct(), "page")
    held = run.global_rounds_table().where("round > 0").join(nodes, "node").select(
        "page", (F.lit(rank.DEFAULT_ROUNDS) - F.col("round")).alias("steps"))
    given = held.join(kept, ["page", "steps"]).groupBy("page").agg((F.sum("kept") * run.w).alias("rank_given"))
    return rank.keep_result(seeds.join(given, "page", "left").join(ranks, ["topic", "page"], "left").select(
        "topic", "page", F.coalesce("rank_given", F.lit(0.0)).alias("rank_given"), "rank"), run, work)


def link_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when until when each article of the dumps linked to each title."""
    return revisions.link_spans(revisions.revision_rows(common.dump_pages(spark, folder)))


def yearly_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of the articles as the wiki stood at the end of each year (UTC).

    A page is another node in every year, so one run ranks all years side by side.
    """
    work = OwnedFolder(spark, "yearly-ranks")
    rows = work.store(revisions.revision_rows(common.dump_pages(spark, folder)))
    last = rows.agg(F.max(revisions.utc_year("revision_ts"))).first()[0]
    articles = revisions.at_year_ends(revisions.article_spans(rows), last).select("year", F.col("title").alias("dst"))
    edges = revisions.at_year_ends(revisions.link_spans(rows), last).join(articles, ["year", "dst"], "left_semi")
    ranks = rank.global_rank(edges.select(*[F.concat_ws(":", "year", side).alias(side) for side in ("src", "dst")]))
    return rank.keep_result(ranks.select(F.substring_index("page", ":", 1).cast("int").alias("year"),
                                         F.expr("substring(page, locate(':', page) + 1)").alias("page"), "rank"), work)


def category_tree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Articles and categories that each category of the dumps holds, with all categories below it."""
    work = OwnedFolder(spark, "category-tree")
    parsed = work.store(common.dump_pages(spark, folder).select("title", "ns", "text"))
    own_name = F.expr(f"substring(title, {len(CATEGORY_PREFIX) + 1})")
    of_categories = parsed.where((F.col("ns") == "14") & F.col("title").startswith(CATEGORY_PREFIX))
    memberships = work.store(links.page_category_pairs(pages.strict_articles(parsed)))
    subcategories = work.store(links.page_category_pairs(of_categories).select(own_name.alias("below"), "category"))
    return rank.keep_result(category_tree.tree_sizes(
        memberships, subcategories, of_categories.select(own_name.alias("category")), work), work)


def newest_dump_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose rank changed when the newest dump file arrived: ``page``, ``old_rank``, ``new_rank``.

    The newest file is the last by name. It is merged into tables that hold all
    other files, and only the pages that its revisions affect are ranked again.
    """
    work = OwnedFolder(spark, "newest-dump")
    parsed = work.store(common.dump_pages(spark, folder).select("file", "title", "page_id", "ns", "revisions"))
    newest, ranks = parsed.agg(F.max("file")).first()[0], StoredRanks(spark, f"{work.path}/ranks")
    version = 0
    for part in (parsed.where(F.col("file") != F.lit(newest)), parsed.where(F.col("file") == F.lit(newest))):
        revisions.upsert_page_table(spark, f"{work.path}/pages", part)
        revisions.catch_up_links(spark, f"{work.path}/pages", f"{work.path}/links")
        version = ranks.update(revisions.current_article_edges(spark, f"{work.path}/pages", f"{work.path}/links"))
    return rank.keep_result(ranks.changes(version).withColumnRenamed("rank", "new_rank"), work)


def topic_seed_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pages outside a topic's seed list with links from or to its seeds."""
    edges = common.stored(common.tab_edges(spark, folder), "links")
    seeds = common.seed_lists(spark, folder)
    near = None
    for seed, other in (("src", "dst"), ("dst", "src")):
        met = edges.join(seeds.withColumnRenamed("page", seed), seed).select(
            "topic", F.col(other).alias("page"), F.lit(seed == "src").alias("_from"))
        near = met if near is None else near.unionByName(met)
    counts = near.groupBy("topic", "page").agg(F.count_if("_from").alias("n_from_seeds"),
                                               F.count_if(~F.col("_from")).alias("n_to_seeds"))
    return (counts.join(seeds, ["topic", "page"], "left_anti").join(links.in_degrees(edges), "page", "left")
            .select("topic", "page", "n_from_seeds", "n_to_seeds", F.coalesce("n_in", F.lit(0)).alias("n_in")))


def snapshot_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Global ranks in the delimited (old) and tab-layout (new) links, with the links won and lost."""
    old = common.stored(common.delimited_edges(spark, folder), "old-links")
    new = common.stored(common.tab_edges(spark, folder), "new-links")
    ranks = rank.global_rank(old).withColumnRenamed("rank", "old_rank").join(
        rank.global_rank(new).withColumnRenamed("rank", "new_rank"), "page", "full")
    changed = (new.withColumn("side", F.lit(1)).unionByName(old.withColumn("side", F.lit(-1)))
               .groupBy("src", "dst").agg(F.sum("side").alias("side")).where("side <> 0")
               .groupBy(F.col("dst").alias("page"))
               .agg(F.count_if(F.col("side") > 0).alias("n_won"), F.count_if(F.col("side") < 0).alias("n_lost")))
    return ranks.join(changed, "page", "left").select(
        "page", "old_rank", "new_rank", (F.col("new_rank") / F.col("old_rank")).alias("ratio"),
        F.coalesce("n_won", F.lit(0)).alias("n_won"), F.coalesce("n_lost", F.lit(0)).alias("n_lost"))


def category_topic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds of each configured topic, and how many of them hold a rank after each round.

    Which pages hold a rank doesn't depend on the topic, so one global run serves all.
    """
    keys = ["setting_id", "topic"]
    topics = layouts.parse_topic_settings(tables.rank_settings(spark, folder)).select(*keys, "rounds").distinct()
    seeds = common.stored(link_reports.category_seeds(spark, folder), "category-seeds")
    run = rank.RankRun(rank.prepare_graph(common.delimited_edges(spark, folder)))
    run.run_global(topics.agg(F.coalesce(F.max("rounds"), F.lit(0))).first()[0])
    n_ranked = (run.global_rounds_table().select("round", "node").join(run.graph.node_ids(seeds), "node")
                .groupBy(*keys, "round").agg(F.count(F.lit(1)).alias("n_ranked")))
    n_seeds = seeds.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_seeds"))
    rows = topics.select(*keys, F.explode(F.sequence(F.lit(0), F.col("rounds"))).alias("round"))
    found = rows.join(n_seeds, keys, "left").join(n_ranked, [*keys, "round"], "left").select(
        *keys, "round", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_seeds", "n_ranked")])
    return rank.keep_result(found, run)


def normalized_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Share of time that a random reader of the tab-layout link graph spends on each page."""
    graph = rank.prepare_graph(common.tab_edges(spark, folder))
    return rank.keep_result(graph_ops.reader_ranks(graph), graph)


def dump_updates_to_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of the current articles, from page and link tables that the dumps were merged into."""
    work = new_work_dir(spark, "updates")
    revisions.upsert_page_table(spark, f"{work}/pages", common.dump_pages(spark, folder))
    revisions.catch_up_links(spark, f"{work}/pages", f"{work}/links")
    return rank.global_rank(revisions.current_article_edges(spark, f"{work}/pages", f"{work}/links"))


def saved_rank_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Best pages and looked-up seed titles of saved global and topic ranks."""
    saved = f"{new_work_dir(spark, 'saved-ranks')}"
    seeds = common.seed_lists(spark, folder)
    run = rank.RankRun(rank.prepare_graph(common.tab_edges(spark, folder)))
    topic_ranks = run.dense_topic_ranks(seeds, seeds, rank.DEFAULT_ROUNDS, "saved")
    sinks.save_rank_runs(run.global_ranks(), topic_ranks, saved)
    run.release()
    return answers_from_ranks(layouts.read_rank_runs(spark, saved), seeds.select("page"), 20)


def answers_from_ranks(saved: DataFrame, titles: DataFrame, k: int) -> DataFrame:
    """The first ``k`` pages of each run, and every asked title in every run.

    ``saved`` has ``run``, ``page``, ``rank``; ``titles`` has ``page``. Pages are
    ordered by rank to nine decimals, ties by title.
    """
    order = [F.round("rank", 9).desc(), F.col("page").asc()]
    top = topk.top_k_per_group(saved, ["run"], order, k).withColumnRenamed("rank", "_top_rank")
    asked = (with_each_value(titles.distinct(), saved, "run").join(saved, ["run", "page"], "left")
             .withColumn("asked", F.lit(True)))
    return asked.join(top, ["run", "page"], "full").select(
        "run", "page", F.coalesce("rank", "_top_rank").alias("rank"), "position",
        F.coalesce("asked", F.lit(False)).alias("asked"))
