"""Following redirects to their final pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.plans.common import stored


def follow_redirects(steps: DataFrame) -> DataFrame:
    """Where each ``title`` ends when ``target`` is followed: adds ``final_title`` and ``n_hops``.

    ``steps`` has one row per title. Every round appends to each chain the one
    that starts where it stands, so chains double in length and n titles take
    log2(n) rounds. Chains still open then run into a loop and get nulls.
    """
    chains = stored(steps.select("title", "target", F.col("target").alias("at"), F.lit(1).cast("long").alias("hops"),
                                 F.lit(True).alias("open")), "redirects")
    for _ in range(chains.count().bit_length() + 1):
        onward = chains.select(F.col("title").alias("at"), F.col("at").alias("_at"), F.col("hops").alias("_hops"),
                               F.col("open").alias("_open"))
        chains = stored(chains.join(onward, "at", "left").select(
            "title", "target", F.coalesce("_at", "at").alias("at"),
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.coalesce("_open", F.lit(False)).alias("open")), "redirects")
        if chains.where("open").isEmpty():
            break
    return chains.select("title", "target", F.when(~F.col("open"), F.col("at")).alias("final_title"),
                         F.when(~F.col("open"), F.col("hops")).cast("int").alias("n_hops"))
