"""The link graph and category memberships of pages, and their degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions.text import is_blank_title
from linkweave.functions.wikitext import category_names, link_targets
from linkweave.operators.bounded import numbered, with_each_value
from linkweave.operators.topk import top_k_per_group
from linkweave.session import OwnedFolder, grows, shuffle_partitions


def page_link_edges(pages: DataFrame, *, title_col: str = "title", text_col: str = "text",
                    drop_blank_titles: bool = True) -> DataFrame:
    """Distinct ``src``, ``dst`` links of pages; pages sharing a title pool links.

    Targets are de-duplicated inside each page before the explode, so a page
    that repeats a link sends one row into the shuffle. With
    ``drop_blank_titles`` titles empty after trimming U+0000..U+0020 go.
    """
    df = pages.select(F.col(title_col).alias("src"), link_targets(text_col).alias("dsts"))
    if drop_blank_titles:
        df = df.where(~is_blank_title("src"))
    return df.select("src", F.explode("dsts").alias("dst")).distinct()


def page_category_pairs(pages: DataFrame, *, title_col: str = "title",
                        text_col: str = "text") -> DataFrame:
    """Distinct ``title``, ``category`` memberships, titles other than ``""``."""
    return (pages.where(F.col(title_col) != F.lit(""))
            .select(F.col(title_col).alias("title"), category_names(text_col).alias("cats"))
            .select("title", F.explode("cats").alias("category"))
            .distinct())


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src``, ``out_degree``: distinct targets per source (edges are distinct)."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``page``, ``n_in``: distinct sources per target (edges are distinct)."""
    return edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("n_in"))


def restrict_targets(edges: DataFrame, titles: DataFrame, title_col: str = "title") -> DataFrame:
    """Edges whose ``dst`` equals a title of ``titles`` (a semi-join)."""
    keep = titles.select(F.col(title_col).alias("dst"))
    return edges.join(grows(keep), "dst", "left_semi").select("src", "dst")


def target_pairs(edges: DataFrame, block: int = 1000) -> DataFrame:
    """Every two targets of a source, once for each source: ``a`` before ``b``.

    A source's targets are dealt into blocks of about ``block``, and each two of
    its blocks meet by themselves. So a page with very many links is spread over
    many groups, none of which gives more than about ``block`` squared pairs.
    """
    n_blocks = F.ceil(F.col("out_degree") / F.lit(block))
    dealt = edges.join(out_degrees(edges), "src").select("src", "dst", F.pmod(F.xxhash64("dst"), n_blocks).alias("own"),
                                                         (n_blocks - 1).alias("last"))
    left = dealt.select("src", F.col("dst").alias("x"), F.col("own").alias("first"), F.explode(F.sequence("own", "last")).alias("second"))
    right = dealt.select("src", F.col("dst").alias("y"), F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("first"),
                         F.col("own").alias("second"))
    return (left.join(right, ["src", "first", "second"]).where("first < second OR x < y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))


def linked_together(edges: DataFrame, k: int, work: OwnedFolder) -> DataFrame:
    """Per ``title``, the ``k`` others with the most similar sets of sources.

    ``n_common`` sources link to both; ``similarity`` divides it by those that
    link to at least one. Each pair is counted once and then read both ways; the
    work is the sum over sources of their targets squared. Pairs are of numbers in
    title order that carry ``n_in``, so each pair is small and is shuffled only to
    be counted and to find the best; titles come back for the rows that are kept.
    """
    n_parts = shuffle_partitions(edges.sparkSession)
    titles = work.store(numbered(in_degrees(edges), "page", "node", n_parts))
    target = F.struct("node", "n_in").alias("dst")
    numbers = edges.join(titles.withColumnRenamed("page", "dst"), "dst").select("src", target)
    pairs = target_pairs(work.store(numbers)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
    both = F.explode(F.array(*[F.struct(F.col(f"{x}.node").alias("title"), F.col(f"{y}.node").alias("related")) for x, y in ("ab", "ba")]))
    similarity = F.col("n_common") / (F.col("a.n_in") + F.col("b.n_in") - F.col("n_common"))
    rows = pairs.select(both.alias("p"), "n_common", similarity.alias("similarity")).select("p.*", "n_common", "similarity")
    order = [F.col("similarity").desc(), F.col("n_common").desc(), F.col("related").asc()]
    best = top_k_per_group(rows, ["title"], order, k)
    for side in ("title", "related"):
        best = best.withColumnRenamed(side, "node").join(titles.select("node", F.col("page").alias(side)), "node").drop("node")
    return best.select("title", "position", "related", "n_common", "similarity")


def links_in_common(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Number of titles that both pages of each pair link to: ``src``, ``meaning``, ``n_common`` where there are any."""
    targets = edges.join(pairs.select("src", "meaning").distinct(), "src")
    return (targets.join(edges.withColumnRenamed("src", "meaning"), ["meaning", "dst"])
            .groupBy("src", "meaning").agg(F.count(F.lit(1)).alias("n_common")))


def category_counts(memberships: DataFrame) -> DataFrame:
    """``category``, ``n_pages``: distinct titles per category."""
    return memberships.groupBy("category").agg(F.count(F.lit(1)).alias("n_pages"))


def split_topic_links(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every (topic, edge) with ``in_topic``: whether ``dst`` is a seed of the topic.

    Edges are joined once, with the topics that their target is a seed of, and
    then paired with all topics.
    """
    of_target = (seeds.select("topic", F.col("page").alias("dst")).groupBy("dst")
                 .agg(F.collect_set("topic").alias("_topics")))
    flagged = edges.select("src", "dst").join(of_target, "dst", "left")
    return with_each_value(flagged, seeds, "topic").select(
        "topic", "src", "dst", F.coalesce(F.array_contains("_topics", F.col("topic")), F.lit(False)).alias("in_topic"))
