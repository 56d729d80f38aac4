"""Mixing sources to target weights by min-cost flow over membership patterns.

A document can belong to several sources. Documents are summed by the set of
sources they belong to; words flow from these patterns to the sources' quotas,
where each further repetition of a pattern costs more than the one before. The
flow gives each pattern a number of words, which seeded documents then fill.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkweave.llm import tables
from linkweave.llm.expressions import WORD, with_names_free
from linkweave.plans.common import stored

Sources = tuple[str | None, ...]
#: Columns that a mix adds to the documents on its way.
WORKING_NAMES = ("_pattern", "_size", "_draw", "_whole", "_upto", "_extra", "_copies", "_copy", "_taken")


def cyclic_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words for each source: ``share`` of all words, dealt by weight.

    Sources take the ``weights`` in turn, by code point with null last. None
    gets over ``most`` times its size; what that leaves is dealt again.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets, left, open_ = {}, share * sum(sizes.values()), list(ordered)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weight[s]
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(patterns: dict[Sources, int], quotas: dict[str | None, float], repeats: int = 2) -> dict[Sources, int]:
    """Words to take from each pattern so that quotas fill with the fewest repetitions.

    Shortest augmenting paths over: start, pattern (its size once at cost 0,
    again at cost 1, and so on), source, end (its quota).
    """
    arcs: list[list] = []  # target, capacity, cost; arc i ^ 1 is the reverse of arc i
    leaving: dict[object, list[int]] = {}

    def connect(a: object, b: object, capacity: int, cost: int) -> None:
        for start, end, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving.setdefault(start, []).append(len(arcs))
            arcs.append([end, c, w])

    for pattern, size in patterns.items():
        for k in range(repeats):
            connect("start", ("pattern", pattern), size, k)
        for source in set(pattern):
            connect(("pattern", pattern), ("source", source), size * repeats, 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", round(quota), 0)
    while True:
        cost, by, waiting = {"start": 0}, {}, deque(["start"])
        while waiting:
            node = waiting.popleft()
            for i in leaving.get(node, ()):
                end, capacity, w = arcs[i]
                if capacity > 0 and cost[node] + w < cost.get(end, float("inf")):
                    cost[end], by[end] = cost[node] + w, i
                    waiting.append(end)
        if "end" not in by:
            break
        path, node = [], "end"
        while node != "start":
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    taken = dict.fromkeys(patterns, 0)
    for i in leaving.get("start", ()):
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def measured(docs: DataFrame, sources: Column, text: str = "text", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``_pattern`` (the sources as JSON), ``_size`` in words and the seeded ``_draw``."""
    return docs.withColumns({
        "_pattern": F.to_json(F.array_sort(F.array_distinct(sources))),
        "_size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
        "_draw": F.xxhash64(F.lit(seed), doc_id, text)})


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one stretch of draws: those below ``_upto`` fit in ``rest``, and so do the ``_extra`` ones."""
    rows = rows.sort_values("_draw")
    rest = int(rows.rest.iloc[0])
    fits = rows._size.cumsum() <= rest
    n = len(rows) if fits.all() else int((~fits).argmax())
    rest -= int(rows._size.iloc[:n].sum())
    extra = []
    for draw, size in zip(rows._draw.iloc[n:].tolist(), rows._size.iloc[n:].tolist()):
        if 0 < size <= rest:
            extra.append(draw)
            rest -= size
    upto = int(rows._draw.iloc[n]) if n < len(rows) else int(rows._draw.iloc[-1]) + 1
    return pd.DataFrame({"_pattern": [rows._pattern.iloc[0]], "_upto": [upto], "_extra": [extra]})


def choose(sized: DataFrame, quotas: Callable[[dict], dict], repeats: int = 2) -> DataFrame:
    """How to take each pattern: ``repeats`` of all its documents, and once more those drawn.

    ``sized`` holds ``_pattern``, ``_size`` and ``_draw``; ``quotas`` gives words
    by source from the sources' sizes. Patterns are few and pass through the
    driver; documents stay in Spark. Draws are cut into stretches, whose sums
    show where a pattern's last words lie; only that stretch is filled document
    by document. Exactly repeated rows share a draw and are taken together.
    """
    found = sized.groupBy("_pattern").agg(F.sum("_size").alias("words"), F.count("*").alias("n")).collect()
    patterns = {tuple(json.loads(r._pattern)): r.words for r in found}
    routed = route(patterns, quotas(source_sizes(patterns)), repeats)
    plan = []
    for r in found:
        taken = routed[tuple(json.loads(r._pattern))]
        whole, rest = divmod(taken, r.words) if r.words else (0, 0)
        plan.append((r._pattern, whole, rest, max(1, int(r.n ** 0.5 / 16))))
    spark = sized.sparkSession
    plan = spark.createDataFrame(plan, "_pattern string, whole long, rest long, stretches int")
    stretch = F.floor((F.col("_draw") / F.lit(2.0**64) + 0.5) * F.col("stretches")).cast("int")
    drawn = (sized.groupBy("_pattern", "_draw").agg(F.sum("_size").alias("_size"))
             .join(F.broadcast(plan.filter("rest > 0")), "_pattern").withColumn("stretch", stretch))
    order = W.partitionBy("_pattern").orderBy("stretch")
    last = (drawn.groupBy("_pattern", "stretch", "rest").agg(F.sum("_size").alias("own"))
            .withColumn("before", F.sum("own").over(order) - F.col("own"))
            .filter("before < rest AND before + own >= rest")
            .select("_pattern", "stretch", (F.col("rest") - F.col("before")).alias("rest")))
    filled = (drawn.drop("rest").join(F.broadcast(last), ["_pattern", "stretch"])
              .select("_pattern", "_draw", "_size", "rest").groupBy("_pattern")
              .applyInPandas(_fill, "_pattern string, _upto long, _extra array<long>"))
    return plan.select("_pattern", F.col("whole").alias("_whole")).join(filled, "_pattern", "left")


def source_sizes(patterns: dict[Sources, int]) -> dict[str | None, int]:
    """Words of each source, those of shared documents counted in every source."""
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    return sizes


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Append ``_copies``, the times that the mix takes each document."""
    drawn = (F.col("_draw") < F.col("_upto")) | F.array_contains("_extra", F.col("_draw"))
    return (sized.join(F.broadcast(plan), "_pattern", "left")
            .withColumn("_copies", (F.col("_whole") + F.coalesce(drawn, F.lit(False)).cast("long")))
            .drop("_whole", "_upto", "_extra"))


def mix(docs: DataFrame, sources: Column | None = None,
        quotas: Callable[[dict], dict] = cyclic_targets, *, text: str = "text", doc_id: str = "doc_id",
        repeats: int = 2, seed: int = 0, copy: str | None = None) -> DataFrame:
    """The documents that the mix takes, a row for each time it takes them.

    ``sources`` is the array of a document's sources, by default its
    ``source`` alone; null counts as a source. Texts without words take no room
    and go with the draws. The same rows and seed give the same mix. With
    ``copy``, a new column of that name counts a document's rows from 0.
    """
    return with_names_free(docs, WORKING_NAMES, lambda rows: _mix(
        rows, F.array("source") if sources is None else sources, quotas, text, doc_id, repeats, seed, copy))


def _mix(docs: DataFrame, sources: Column, quotas: Callable[[dict], dict], text: str, doc_id: str, repeats: int,
         seed: int, copy: str | None) -> DataFrame:
    keys = measured(docs, sources, text, doc_id, seed)
    plan = stored(choose(stored(keys.select("_pattern", "_size", "_draw"), "mix-sizes"), quotas, repeats), "mix-plan")
    copies = with_copies(keys, plan)
    rows = copies.select(*[f"`{c}`" for c in docs.columns],
                         F.posexplode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy", "_taken"))
    return rows.drop("_taken").withColumnRenamed("_copy", copy) if copy else rows.drop("_taken", "_copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with its source's size and target."""
    docs = tables.documents(spark, folder, "doc_id", "text", "source")
    sized = stored(measured(docs, F.array("source")).drop("text"), "mix-sizes")
    targets: list[tuple] = []

    def quotas(sizes: dict) -> dict:
        found = cyclic_targets(sizes)
        targets.extend((s, sizes[s], float(found[s])) for s in sizes)
        return found

    plan = stored(choose(sized, quotas), "mix-plan")
    by_source = spark.createDataFrame(targets, "_source string, source_size long, target double")
    return (with_copies(sized, plan).join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                    (F.col("_size") * F.col("_copies")).alias("taken")))
