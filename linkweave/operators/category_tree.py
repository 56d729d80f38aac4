"""What categories hold together with all categories below them.

Category pages name the categories that they belong to, so the "tree" may hold
loops. Categories of one loop have the same ones below them and are treated as one
group; the rest has no loops. Articles that belong to the same groups are counted
once, with their number, before they meet the groups above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators.mutual import mutual_groups
from linkweave.operators.rank import ordered_ids
from linkweave.session import OwnedFolder, shuffle_partitions


def below_each(edges: DataFrame, work: OwnedFolder) -> DataFrame:
    """``src`` and every ``dst`` that it leads to over any number of ``edges``.

    The length of the known paths doubles with each round.
    """
    found = work.store(edges.select("src", "dst").distinct())
    n, before = found.count(), None
    while n != before:
        longer = found.join(found.select(F.col("src").alias("dst"), F.col("dst").alias("end")), "dst").select("src", F.col("end").alias("dst"))
        found = work.store(found.unionByName(longer).distinct())
        n, before = found.count(), n
    return found


def tree_sizes(memberships: DataFrame, subcategories: DataFrame, categories: DataFrame, work: OwnedFolder) -> DataFrame:
    """Articles and categories in and below each category.

    ``memberships`` are distinct ``title``, ``category`` of articles;
    ``subcategories`` has ``below`` and the ``category`` that it belongs to;
    ``categories`` are further ``category`` names to list. Returns ``category``,
    ``n_articles`` (directly in it), ``n_below`` (categories below it, without
    itself) and ``n_articles_below`` (in it or below), zeros included.
    """
    names = (memberships.select("category").union(subcategories.select("category"))
             .union(subcategories.select("below")).union(categories.select("category")))
    nodes = work.store(ordered_ids(names, "category", "node", shuffle_partitions(names.sparkSession)))
    edges = work.store(subcategories.join(nodes.withColumnRenamed("node", "src"), "category")
                       .join(nodes.select(F.col("category").alias("below"), F.col("node").alias("dst")), "below")
                       .select("src", "dst").distinct())
    loops, _ = mutual_groups(edges, work)
    group_of = work.store(nodes.join(loops, "node", "left").select("category", "node", F.coalesce("group", "node").alias("group")))

    between = (edges.join(group_of.select(F.col("node").alias("src"), F.col("group").alias("above")), "src")
               .join(group_of.select(F.col("node").alias("dst"), "group"), "dst").where("above <> group")
               .select(F.col("above").alias("src"), F.col("group").alias("dst")))
    sizes = group_of.groupBy("group").agg(F.count("*").alias("n"))
    tree = work.store(below_each(between, work).select(F.col("src").alias("above"), F.col("dst").alias("group"))
                      .unionByName(sizes.select(F.col("group").alias("above"), "group")))
    n_categories = tree.join(sizes, "group").groupBy("above").agg(F.sum("n").alias("n_all"))

    # Articles with the same groups, as one row.
    alike = work.store(memberships.join(group_of, "category").groupBy("title").agg(F.sort_array(F.collect_set("group")).alias("groups"))
                       .groupBy("groups").agg(F.count("*").alias("n")).withColumn("kind", F.monotonically_increasing_id()))
    n_titles = (alike.select("kind", "n", F.explode("groups").alias("group")).join(tree, "group")
                .select("above", "kind", "n").distinct().groupBy("above").agg(F.sum("n").alias("n_articles_below")))

    direct = memberships.groupBy("category").agg(F.count("*").alias("n_articles"))
    return (group_of.withColumnRenamed("group", "above").join(n_categories, "above").join(n_titles, "above", "left")
            .join(direct, "category", "left")
            .select("category", F.coalesce("n_articles", F.lit(0)).alias("n_articles"), (F.col("n_all") - 1).alias("n_below"),
                    F.coalesce("n_articles_below", F.lit(0)).alias("n_articles_below")))
