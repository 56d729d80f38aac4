"""How many pages a reader can get to from each page within a number of links.

Every page holds a HyperLogLog sketch of what it reaches and joins it, round by
round, with those of the pages it links to. Sketches are large and links are
many, so pages are dealt into parts of up to :data:`PART_PAGES`, and a task holds
the sketches of one part as a matrix with a row for each page:

- For each page that links into it, a part joins the sketches of all the targets
  it holds and sends one row. A page with very many links to it is sent once to
  every part instead, which hands it on to the pages there.
- Only registers that grew since the round before are sent; the rest are zero,
  and rows are compressed together.

Pages that reach at most :data:`FEW` others are counted exactly, by sets, since
two pages that share a register would be a large error there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.session import OwnedFolder, grows

PART_PAGES = 200_000
MIN_PARTS = 8
# Rows of a matrix that are worked on or sent together.
ROWS = 4096
FEW = 64
# Kinds of rows a part is sent: its links, its own state, and sketches from other parts.
START, LINKS, SHARED_LINKS, SHARED_PAGES, SKETCHES, SIZES, JOINED, SHARED = range(8)
SCHEMA = "part int, other int, kind int, keys binary, n long, data binary"
ARROW_SCHEMA = pa.schema([("part", pa.int32()), ("other", pa.int32()), ("kind", pa.int32()),
                          ("keys", pa.binary()), ("n", pa.int64()), ("data", pa.binary())])


def _packed(part: int, other: int, kind: int, keys: np.ndarray, data: np.ndarray) -> dict:
    """A row with ascending ``keys`` and an array that belongs to them."""
    steps = np.diff(keys.astype(np.int32), prepend=np.int32(0))
    return {"part": part, "other": other, "kind": kind, "n": len(keys), "keys": pa.compress(steps.tobytes(), "zstd", asbytes=True),
            "data": pa.compress(np.ascontiguousarray(data).tobytes(), "zstd", asbytes=True)}


def _unpacked(row: dict, dtype: type, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    n = row["n"]
    keys = np.frombuffer(pa.decompress(row["keys"], 4 * n, "zstd", asbytes=True), np.int32).cumsum()
    data = pa.decompress(row["data"], n * width * np.dtype(dtype).itemsize, "zstd", asbytes=True)
    return keys, np.frombuffer(data, dtype).reshape(n, width)


def _first_sketches(part: int, n_pages: int, precision: int) -> np.ndarray:
    """Sketches that hold only the page itself."""
    x = (np.uint64(part) << np.uint64(33)) + np.arange(1, n_pages + 1, dtype=np.uint64)
    x = x * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    sketches = np.zeros((n_pages, 1 << precision), np.uint8)
    rest = np.frexp((x >> np.uint64(precision)).astype(float))[1]
    sketches[np.arange(n_pages), (x & np.uint64((1 << precision) - 1)).astype(int)] = 65 - precision - rest
    return sketches


def estimates(sketches: np.ndarray) -> np.ndarray:
    """Estimated sizes, by Ertl's estimator, which needs no correction for small or medium sizes."""
    m = sketches.shape[1]
    powers = np.ldexp(1.0, -np.arange(256)).astype(np.float32)
    powers[0] = 0
    filled, x, weight = powers[sketches].sum(1, dtype=float), (sketches == 0).mean(1), 0.5
    empty = x.copy()
    while x.max(initial=0.0) > 1e-12:
        x, weight = x * x, weight * 2
        empty += x * weight
    return m * m / (2 * np.log(2)) / (filled + m * empty)


def _joined(sketches: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The largest registers of each stretch of rows that begins at ``starts``."""
    sizes = np.diff(starts, append=len(sketches))
    joined = sketches[starts]
    for i in range(1, 8):
        more = np.flatnonzero(sizes > i)
        joined[more] = np.maximum(joined[more], sketches[starts[more] + i])
    for k in np.flatnonzero(sizes > 8):
        joined[k] = sketches[starts[k]:starts[k] + sizes[k]].max(0)
    return joined


def _grown(after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows that grew, and these rows without the registers that didn't."""
    new = after * (after > before)
    rows = np.flatnonzero(new.view(np.uint64).any(1))
    return rows, new[rows]


def _messages(part: int, n_parts: int, links: list[dict], shared: np.ndarray, old: np.ndarray, new: np.ndarray) -> Iterator[dict]:
    """What other pages have to learn of the sketches that grew in a part."""
    changed = np.concatenate([(new[i:i + ROWS] != old[i:i + ROWS]).any(1) for i in range(0, len(new), ROWS)])
    for row in links:
        pages, targets = _unpacked(row, np.int32)
        for i in range(0, len(pages), 2 * ROWS):
            page, target = pages[i:i + 2 * ROWS], targets[i:i + 2 * ROWS, 0]
            starts = np.flatnonzero(np.diff(page, prepend=-1))
            live = np.repeat(np.logical_or.reduceat(changed[target], starts), np.diff(starts, append=len(page)))
            if live.any():
                page, target = page[live], target[live]
                starts = np.flatnonzero(np.diff(page, prepend=-1))
                rows, grown = _grown(_joined(new[target], starts), _joined(old[target], starts))
                if len(rows):
                    yield _packed(row["other"], part, JOINED, page[starts][rows], grown)
    shared = shared[changed[shared]]
    for i in range(0, len(shared), ROWS):
        rows, grown = _grown(new[shared[i:i + ROWS]], old[shared[i:i + ROWS]])
        message = _packed(part, part, SHARED, shared[i:i + ROWS][rows], grown)
        for other in range(n_parts):
            yield message | {"part": other}


def _round(hops: int, max_hops: int, n_parts: int, n_pages: int, precision: int) -> Callable:
    """The work of one round on one part: join what was sent, note the sizes, send what grew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, part = 1 << precision, None
        old, new = np.zeros((n_pages, width), np.uint8), np.zeros((n_pages, width), np.uint8)
        kept: dict[int, list[dict]] = {kind: [] for kind in range(8)}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                part = row["part"]
                if row["kind"] not in (SKETCHES, JOINED):
                    kept[row["kind"]].append(row)
                    continue
                keys, sketches = _unpacked(row, np.uint8, width)
                new[keys] = np.maximum(new[keys], sketches)
                if row["kind"] == SKETCHES:
                    old[keys] = sketches
        if part is None:
            return
        if hops == 0:
            new = _first_sketches(part, n_pages, precision)
        links_from = {row["other"]: _unpacked(row, np.int32) for row in kept[SHARED_LINKS]}
        for row in kept[SHARED]:
            if row["other"] in links_from:
                targets, pages = links_from[row["other"]]
                keys, sketches = _unpacked(row, np.uint8, width)
                for sketch, a, b in zip(sketches, np.searchsorted(targets, keys), np.searchsorted(targets, keys, "right")):
                    for i in range(a, b, ROWS):
                        page = pages[i:min(i + ROWS, b), 0]
                        new[page] = np.maximum(new[page], sketch)
        found = np.concatenate([estimates(new[i:i + ROWS]) for i in range(0, n_pages, ROWS)])[:, None]
        every = np.arange(n_pages)
        sizes = np.hstack([_unpacked(row, np.float32, hops)[1] for row in kept[SIZES]] + [found.astype(np.float32)])
        if hops == max_hops:
            for i in range(0, n_pages, ROWS):
                yield pa.RecordBatch.from_pydict({"node": (part << 33) + every[i:i + ROWS],
                                                  "sizes": pa.array(list(sizes[i:i + ROWS, 1:].astype(float)), pa.list_(pa.float64()))})
            return

        def rows() -> Iterator[dict]:
            yield from kept[LINKS] + kept[SHARED_LINKS] + kept[SHARED_PAGES]
            yield _packed(part, part, SIZES, every, sizes)
            for i in range(0, n_pages, ROWS):
                yield _packed(part, part, SKETCHES, every[i:i + ROWS], new[i:i + ROWS])
            shared = [_unpacked(row, np.int32)[0] for row in kept[SHARED_PAGES]]
            yield from _messages(part, n_parts, kept[LINKS], np.concatenate([np.zeros(0, int), *shared]), old, new)

        for row in rows():
            yield pa.RecordBatch.from_pylist([row], ARROW_SCHEMA)

    return run


def _pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["key", "value"])
    return pd.DataFrame([_packed(*map(int, key), rows["key"].to_numpy(), rows["value"].to_numpy(np.int32))])[
        ["part", "other", "kind", "keys", "n", "data"]]


def _few_reached(links: DataFrame, pages: DataFrame, sizes: DataFrame, max_hops: int, work: OwnedFolder) -> DataFrame:
    """``node``, ``hops``, ``exact``: number of pages reached, where it is at most :data:`FEW`.

    Estimates in ``sizes`` tell up to how many hops a page is worth a search.
    """
    targets = links.where((F.col("n_out") < FEW) & (F.col("src") != F.col("dst"))).groupBy(F.col("src").alias("node")).agg(
        F.collect_list("dst").alias("targets"))
    until = F.size(F.filter("sizes", lambda size: size <= 1.5 * FEW))
    few = pages.where(F.col("n_out") < FEW).select("node")
    pages = work.store(few.join(grows(sizes.select("node", until.alias("until"))), "node").join(grows(targets), "node", "left").select(
        "node", "until", F.array_append(F.coalesce("targets", F.array().cast("array<long>")), F.col("node")).alias("targets")))
    reached, found, before, total = pages.select("node", F.col("targets").alias("reached")), None, (), None
    for hops in range(1, max_hops + 1):
        if hops > 1 and before != total:
            steps = pages.where(F.col("until") >= hops).select("node", F.size("targets").alias("n_steps"), F.explode("targets").alias("to"))
            reached = work.store(steps.join(grows(reached.withColumnRenamed("node", "to")), "to").groupBy("node", "n_steps").agg(
                F.count("*").alias("n"), F.array_distinct(F.flatten(F.collect_list("reached"))).alias("reached"))
                .where((F.col("n") == F.col("n_steps")) & (F.size("reached") <= FEW)).select("node", "reached"))
            before, total = total, tuple(reached.agg(F.count("*"), F.sum(F.size("reached"))).first())
        exact = reached.select("node", F.lit(hops).alias("hops"), F.size("reached").cast("double").alias("exact"))
        found = exact if found is None else found.unionByName(exact)
    return found


def reach_sizes(edges: DataFrame, max_hops: int, work: OwnedFolder, *, precision: int = 10) -> DataFrame:
    """Estimated number of pages within 1 to ``max_hops`` links of each page: ``page``, ``hops``, ``n_pages``.

    The standard error is 1.04 / sqrt(2^``precision``); small numbers are exact.
    The result is stored in ``work``.
    """
    spark = edges.sparkSession
    edges = work.store(edges.select("src", "dst").distinct())
    pages = work.store(edges.select(F.col("src").alias("page"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("page"), F.lit(0).alias("o"), F.lit(1).alias("i")))
        .groupBy("page").agg(F.sum("o").alias("n_out"), F.sum("i").alias("n_in")))
    n_parts = max(MIN_PARTS, -(-pages.count() // PART_PAGES))
    pages = work.store(pages.repartition(n_parts, "page").sortWithinPartitions("page")
                       .withColumn("node", F.monotonically_increasing_id()))
    part, place = (lambda c: F.shiftright(c, 33).cast("int")), (lambda c: F.col(c).bitwiseAND((1 << 33) - 1).cast("int"))
    n_pages = 1 + (pages.agg(F.max(place("node"))).first()[0] or 0)
    links = work.store(edges.join(grows(pages.select(F.col("page").alias("src"), F.col("node").alias("_src"), "n_out")), "src")
                       .join(grows(pages.select(F.col("page").alias("dst"), F.col("node").alias("_dst"), "n_in")), "dst")
                       .select(F.col("_src").alias("src"), F.col("_dst").alias("dst"), "n_out", "n_in"))
    is_shared = F.col("n_in") > 3 * n_parts
    held = (links.where(~is_shared).select(part("dst").alias("part"), part("src").alias("other"), F.lit(LINKS).alias("kind"),
                                           place("src").alias("key"), place("dst").alias("value"))
            .unionByName(links.where(is_shared).select(part("src").alias("part"), part("dst").alias("other"), F.lit(SHARED_LINKS).alias("kind"),
                                                       place("dst").alias("key"), place("src").alias("value")))
            .unionByName(pages.where(is_shared).select(part("node").alias("part"), part("node").alias("other"), F.lit(SHARED_PAGES).alias("kind"),
                                                       place("node").alias("key"), F.lit(0).alias("value")))
            .unionByName(pages.select(part("node").alias("part"), part("node").alias("other")).distinct().select(
                "part", "other", F.lit(START).alias("kind"), F.lit(0).alias("key"), F.lit(0).alias("value"))))
    rows = held.groupBy("part", "other", "kind").applyInPandas(_pack_group, SCHEMA)
    for hops in range(max_hops + 1):
        rows = rows.repartitionById(n_parts, "part").mapInArrow(
            _round(hops, max_hops, n_parts, n_pages, precision), SCHEMA if hops < max_hops else "node long, sizes array<double>")
    sizes = work.store(rows)
    exact = _few_reached(links, pages, sizes, max_hops, work)
    exact = exact.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("hops", "exact"))).alias("exact"))
    return (pages.select("node", "page").join(grows(sizes), "node").join(grows(exact), "node", "left")
                      .select("page", "exact", F.posexplode("sizes").alias("_before", "estimate"))
                      .withColumn("hops", F.col("_before") + 1)
                      .select("page", "hops", F.coalesce(F.col("exact")[F.col("hops")], F.round("estimate")).alias("n_pages")))
