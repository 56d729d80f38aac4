"""Groups of pages that reach each other by links (strongly connected components).

Most link graphs have one large group, the core. It is found first: what a
well-linked page reaches and what reaches it are searched for at the same time,
and the pages in both are its group. Of the rest, pages without a link from or
to another remaining page are groups of one and are trimmed away round by round.
What is left is parted by colour: every page takes the least page that reaches
it, so a group has one colour, and the page that gave the colour forms a group
with all pages of the colour that reach it. All colours are worked on together.

Each round is written to shared storage. A round costs one pass over the links
of the pages that changed; the number of rounds grows with the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.session import OwnedFolder

# A search leaves out used links once it has reached a node for every so many links.
LINKS_PER_NODE = 32


def reach_both_ways(edges: DataFrame, start: DataFrame, work: OwnedFolder) -> DataFrame:
    """``node``, ``onward``: nodes that ``start`` (``node``) reaches, and with false those that reach it.

    Both searches are one: the bitwise complement of a node stands for it in the
    search against the links. Links to nodes that are reached already lead to
    nothing new; once they may be a good part of the links, they are left out, so
    later rounds read few links.
    """
    steps = edges.select(F.col("src").alias("node"), F.col("dst").alias("next")).union(
        edges.select(F.bitwise_not("dst"), F.bitwise_not("src")))
    front = reached = recent = work.store(start.select(F.explode(F.array("node", F.bitwise_not("node"))).alias("node")))
    n_steps, n_new, n_recent = steps.count(), front.count(), 0
    while n_new:
        n_recent += n_new
        if n_recent * LINKS_PER_NODE > n_steps:
            steps = work.store(steps.join(recent.select(F.col("node").alias("next")), "next", "left_anti").select("node", "next"))
            recent, n_steps, n_recent = front, steps.count(), 0
        front = work.store(steps.join(front, "node").select(F.col("next").alias("node")).distinct().join(recent, "node", "left_anti"))
        reached, recent, n_new = reached.union(front), recent.union(front), front.count()
    return work.store(reached.select(F.greatest("node", F.bitwise_not("node")).alias("node"), (F.col("node") >= 0).alias("onward")))


def _without_ends(edges: DataFrame, work: OwnedFolder) -> DataFrame:
    """Leave out, again and again, links of nodes that have none in or none out."""
    n, before = edges.count(), None
    while n and n != before:
        edges = work.store(edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                           .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        n, before = edges.count(), n
    return edges


def _colours(edges: DataFrame, work: OwnedFolder) -> DataFrame:
    """``node`` and ``colour``, the least node that reaches it."""
    colours = changed = work.store(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
                                   .withColumn("colour", F.col("node")))
    while not changed.isEmpty():
        offered = (edges.join(changed, edges["src"] == changed["node"]).groupBy(F.col("dst").alias("node"))
                   .agg(F.min("colour").alias("offered")))
        updated = work.store(colours.join(offered, "node", "left").select(
            "node", F.least("colour", "offered").alias("colour"), (F.col("offered") < F.col("colour")).alias("is_new")))
        colours, changed = updated.select("node", "colour"), updated.where("is_new").select("node", "colour")
    return colours


def _groups_by_colour(edges: DataFrame, work: OwnedFolder) -> DataFrame:
    """``node``, ``group`` of the nodes that reach the one their colour comes from."""
    colours = _colours(edges, work)
    inside = work.store(edges.join(colours.select(F.col("node").alias("src"), F.col("colour").alias("group")), "src")
                        .join(colours.select(F.col("node").alias("dst"), F.col("colour").alias("_other")), "dst")
                        .where("group = _other").select("src", "dst", "group"))
    front = found = work.store(colours.where("node = colour").select("node", F.col("colour").alias("group")))
    while not front.isEmpty():
        front = work.store(inside.join(front.select(F.col("node").alias("dst"), "group"), ["dst", "group"])
                           .select(F.col("src").alias("node"), "group").distinct().join(found, ["node", "group"], "left_anti"))
        found = found.union(front)
    return work.store(found)


def mutual_groups(edges: DataFrame, work: OwnedFolder) -> tuple[DataFrame, DataFrame]:
    """Groups of nodes that reach each other, and how all nodes lie to the largest group.

    ``edges`` are distinct ``src``, ``dst`` numbers, none below zero. The first result has
    ``node``, ``group`` (its least node) for nodes in groups of two or more, the
    second is :func:`reach_both_ways` from the largest group; of equally large
    ones that with the least node counts. It is empty if there are no edges.
    """
    links = rest = work.store(edges.where("src <> dst").select("src", "dst"))
    ends = links.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("n_out")).join(
        links.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("n_in")), "node")
    hub = work.store(ends.orderBy(F.least("n_in", "n_out").desc(), "node").limit(1).select("node"))
    reach = reach_both_ways(links, hub, work)
    both = reach.groupBy("node").agg(F.count("*").alias("n")).where("n = 2").select("node")
    hub_group = both.agg(F.min("node")).first()[0]
    groups = work.store(both.withColumn("group", F.lit(hub_group).cast("long")))
    found = groups
    while True:
        for end in ("src", "dst"):
            rest = rest.join(found.select(F.col("node").alias(end)), end, "left_anti")
        rest = _without_ends(work.store(rest.select("src", "dst")), work)
        if rest.isEmpty():
            break
        found = _groups_by_colour(rest, work)
        groups = groups.union(found)
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    groups = work.store(groups.join(sizes.where("n > 1"), "group", "left_semi").select("node", "group"))
    core = sizes.where("n > 1").orderBy(F.desc("n"), "group").first()
    if core and core["group"] == hub_group:
        return groups, reach
    least = edges.agg(F.least(F.min("src"), F.min("dst"))).first()[0]
    start = [] if least is None else [(core["group"] if core else least,)]
    return groups, reach_both_ways(links, edges.sparkSession.createDataFrame(start, "node long"), work)
