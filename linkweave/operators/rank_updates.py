"""Global ranks kept up to date: after a change of links only affected pages are computed.

The ranks of every round are stored. When a source's links change, what it
gave to its old targets in a round is taken back and what it gives to its new
ones is added. A page whose rank moved passes the difference on in the next
round. Pages that no difference reaches are neither read from the links nor
written again.

Each update is a version in a folder of its own, and a version lists only the
pages and sources that changed. Reading takes the newest row of each page. The
first version, and one after every ``full_every`` updates, lists everything. A
version counts once its marker is written, so a stopped update is repeated.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.rank import DEFAULT_RESET, DEFAULT_ROUNDS
from linkweave.session import grows, list_children, read_small_text, write_small_text

LINKS = "links"
LINK_SCHEMA = "src string, dst string, deg long, version int"
ROUND_SCHEMA = "page string, old_rank double, rank double, n_from long, version int"


def _link_digest(links: DataFrame, name: str) -> DataFrame:
    """Number of links of each source and two hashes of their targets, whatever their order."""
    return links.groupBy("src").agg(F.struct(
        F.count("dst").alias("n"), F.bit_xor(F.xxhash64("dst")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), "dst")).alias("b")).alias(name))


def _given(links: DataFrame, pages: DataFrame) -> DataFrame:
    """What ``pages`` (``src``, ``given``, ``n``) pass on along ``links``: ``page``, ``mass``, ``n``."""
    return links.where("dst IS NOT NULL").join(grows(pages), "src").select(
        F.col("dst").alias("page"), (F.col("given") / F.col("deg")).alias("mass"), "n")


def _whole(ranks: DataFrame, sign: int) -> DataFrame:
    """Pages with a rank, each giving all of it (``sign`` 1) or taking all of it back (-1)."""
    return ranks.where("rank IS NOT NULL").select(
        F.col("page").alias("src"), (F.col("rank") * sign).alias("given"), F.lit(sign).alias("n"))


class StoredRanks:
    """Ranks after ``rounds`` rounds, stored under ``path`` with what is needed to update them.

    A difference of at most ``tolerance`` is not passed on. One update changes a
    rank's relative error by at most ``tolerance / reset_weight``.
    """

    def __init__(self, spark: SparkSession, path: str, *, rounds: int = DEFAULT_ROUNDS,
                 reset_weight: float = DEFAULT_RESET, tolerance: float = 1e-13, full_every: int = 20):
        self.spark, self.path = spark, path.rstrip("/")
        self.rounds, self.w = rounds, float(reset_weight)
        self.tolerance, self.full_every = tolerance, full_every
        params, marker = {"rounds": rounds, "reset_weight": self.w}, f"{self.path}/params.json"
        found = read_small_text(spark, marker)
        if found is None:
            write_small_text(spark, marker, json.dumps(params))
        elif json.loads(found) != params:
            raise ValueError(f"{self.path} holds ranks of other rounds or another reset weight")

    def versions(self) -> list[int]:
        """Finished versions that are still read: the last full one and those after it."""
        names = list_children(self.spark, f"{self.path}/finished")
        full = max((n for n in names if n.endswith(".full")), default="")
        return [int(n.split(".")[0]) for n in names if n >= full]

    def _finish(self, version: int, kind: str) -> None:
        write_small_text(self.spark, f"{self.path}/finished/{version:06d}.{kind}", "")

    def _write(self, df: DataFrame, version: int, part: str) -> DataFrame:
        df.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(self._folder(version, part))
        return self._read([version], part)

    def _folder(self, version: int, part: str) -> str:
        return f"{self.path}/{version:06d}/{part}"

    def _read(self, versions: list[int], part: str) -> DataFrame:
        schema = ROUND_SCHEMA if part.startswith("round") else LINK_SCHEMA
        return self.spark.read.schema(schema).parquet(*[self._folder(v, part) for v in versions])

    def _newest(self, part: str, versions: list[int]) -> DataFrame:
        """For each source or page the rows of the newest version that lists it."""
        if not versions:
            return self.spark.createDataFrame([], LINK_SCHEMA if part == LINKS else ROUND_SCHEMA)
        rows = self._read(versions[:1], part)
        if len(versions) == 1:
            return rows
        key = rows.columns[0]
        changes = self._read(versions[1:], part)
        newest = grows(changes.groupBy(key).agg(F.max("version").alias("version")))
        return rows.join(newest, key, "left_anti").unionByName(changes.join(newest, [key, "version"], "left_semi"))

    def update(self, edges: DataFrame) -> int:
        """Bring the ranks in line with ``edges``, all distinct ``src``, ``dst`` links there are now.

        Returns the number of the new version, for :meth:`changes`. The links are
        compared by source in one pass; without a change nothing more is computed.
        """
        versions = self.versions()
        version, old_links = max(versions, default=0) + 1, self._newest(LINKS, versions)
        differs = ~F.col("now").eqNullSafe(F.col("before"))
        changed = (_link_digest(edges, "now").join(_link_digest(old_links.where("dst IS NOT NULL"), "before"), "src", "full")
                   .where(differs).select("src", F.coalesce("now.n", F.lit(0)).alias("deg")))
        new_links = self._write(changed.join(grows(edges.select("src", "dst")), "src", "left").select("src", "dst", "deg"), version, LINKS)
        sources = new_links.select("src", "deg").distinct()
        gone = self._write(old_links.join(grows(sources), "src", "left_semi"), version, "replaced") if versions else None

        is_source = F.col("deg") > 0
        started = sources.select(F.col("src").alias("page"), F.when(is_source, 0.0).alias("rank"), is_source.cast("long").alias("n_from"))
        before = self._newest("round=0", versions).select("page", F.col("rank").alias("old_rank"))
        moved = self._write(started.join(grows(before), "page", "left").where(~F.col("rank").eqNullSafe(F.col("old_rank")))
                            .select("page", "old_rank", "rank", "n_from"), version, "round=0")
        for k in range(1, self.rounds + 1):
            last = f"round={k - 1}"
            sent = _given(new_links, _whole(self._newest(last, [*versions, version]), 1))
            if versions:
                differences = moved.withColumnRenamed("page", "src").join(grows(sources), "src", "left_anti").select(
                    "src", (F.coalesce("rank", F.lit(0.0)) - F.coalesce("old_rank", F.lit(0.0))).alias("given"),
                    (F.col("rank").isNotNull().cast("int") - F.col("old_rank").isNotNull().cast("int")).alias("n"))
                sent = (sent.unionByName(_given(gone, _whole(self._newest(last, versions), -1)))
                        .unionByName(_given(old_links, differences)))
            moved = self._write(self._moved(sent, self._newest(f"round={k}", versions)), version, f"round={k}")
        self._finish(version, "changes" if versions else "full")
        if len(versions) >= self.full_every:
            self._write_full([*versions, version])
        return version

    def _moved(self, sent: DataFrame, before: DataFrame) -> DataFrame:
        """Pages whose rank, or number of ranked pages that link to them, differs from ``before``."""
        before = before.select("page", F.col("rank").alias("old_rank"), F.col("n_from").alias("_n"))
        n_from = F.coalesce("_n", F.lit(0)) + F.col("n")
        rank = F.when(n_from > 0, F.coalesce("old_rank", F.lit(self.w)) + F.lit(1.0 - self.w) * F.col("mass"))
        sums = sent.groupBy("page").agg(F.sum("mass").alias("mass"), F.sum("n").alias("n"))
        return (sums.join(grows(before), "page", "left").select("page", "old_rank", rank.alias("rank"), n_from.alias("n_from"), "n")
                .where((F.col("n") != 0) | (F.abs(F.col("rank") - F.col("old_rank")) > self.tolerance)).drop("n"))

    def _write_full(self, versions: list[int]) -> None:
        """Store all current rows as one version, so that reading doesn't have to merge ever more of them."""
        version = versions[-1] + 1
        self._write(self._newest(LINKS, versions).where("dst IS NOT NULL"), version, LINKS)
        for k in range(self.rounds + 1):
            rows = self._newest(f"round={k}", versions).where("rank IS NOT NULL")
            self._write(rows.withColumn("old_rank", F.col("rank")), version, f"round={k}")
        self._finish(version, "full")

    def ranks(self) -> DataFrame:
        """Ranks after the last round: ``page``, ``rank``."""
        return self._newest(f"round={self.rounds}", self.versions()).where("rank IS NOT NULL").select("page", "rank")

    def changes(self, version: int, k: int | None = None) -> DataFrame:
        """Pages whose rank after round ``k`` (the last) an update changed: ``page``, ``old_rank``, ``rank``.

        A rank is null where the page has none.
        """
        rows = self._read([version], f"round={self.rounds if k is None else k}")
        return rows.where(~F.col("rank").eqNullSafe(F.col("old_rank"))).select("page", "old_rank", "rank")
