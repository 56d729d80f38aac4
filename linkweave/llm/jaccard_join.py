"""N-gram Jaccard join: groups of documents whose word shingles largely agree.

Documents with the same set of shingles are one class, which takes part once.
Classes that agree in a MinHash band are brought together; the bands miss a
link with a chance below one in a billion. The classes brought together are
compared in tiles: a tile holds sets of one band of sizes, and at most two
blocks of bounded volume, so that a huge group becomes many tiles. In a tile,
counts of bits in hashed bitmaps bound the overlap of two sets from above, and
only pairs within the bound are intersected exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm import tables
from linkweave.llm.components import components
from linkweave.llm.expressions import with_names_free
from linkweave.llm.text_arrays import (FOLDED_VALUES, TextPart, mixed, segment_sums, shingle_hashes,
                                       with_text_results, word_hashes)
from linkweave.plans.common import stored

BAND_ROWS = 6
MISSED = 1e-9
BITMAP_WORDS = 32
#: Shingles in a block; a tile holds two blocks.
BLOCK_SHINGLES = 1 << 20
#: Sets in a block: the work of a tile grows with their square.
BLOCK_SETS = 2048
#: Sizes in a band differ by up to this factor.
SIZE_STEP = 4.0

LONGS = T.ArrayType(T.LongType(), False)


def _sets(part: TextPart, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the bounds of the texts."""
    starts, ends, words = part.words
    hashes, _, bounds = shingle_hashes(word_hashes(part.data, starts, ends, FOLDED_VALUES), words, size)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(bounds)))


def _list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    counts = np.diff(bounds)
    sums = segment_sums(mixed(hashes).view(np.int64), bounds).view(np.uint64)
    return pa.array(mixed(sums + counts.astype(np.uint64)).view(np.int64), mask=counts == 0)


def with_set_ids(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Append ``_set``, a hash of each text's set of shingles; null if that is empty."""
    return with_text_results(docs, text, [T.StructField("_set", T.LongType())],
                             lambda part: [_set_hashes(*_sets(part, size))])


def with_bands(docs: DataFrame, size: int, percent: int, text: str = "text") -> DataFrame:
    """Append the set's size ``_n``, its hash ``_set`` (null if empty) and its ``_bands``.

    Sets so small that no other set can be near enough have no bands; the
    nearest one has all their shingles and one more.
    """
    rows = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    seeds = np.random.default_rng(1).integers(1, 2**32, (rows, BAND_ROWS, 2), np.uint32) | np.uint32(1)

    def compute(part: TextPart) -> list:
        hashes, bounds = _sets(part, size)
        counts = np.diff(bounds)
        banded = np.flatnonzero(100 * counts >= percent * (counts + 1))
        banded = banded[counts[banded] > 0]
        keys = np.zeros((len(banded), rows), np.uint64)
        if len(banded):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            low, high = bounds[banded], bounds[banded + 1]
            places = np.column_stack([low, high]).ravel()
            short = np.append(short, np.uint32(0))
            for band in range(rows):
                key = np.full(len(banded), band, np.uint64)
                for shift, factor in seeds[band]:
                    least = np.minimum.reduceat((short ^ shift) * factor, places)[::2]
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + least)
                keys[:, band] = key
        has = np.zeros(len(counts), np.int64)
        has[banded] = rows
        return [counts, _set_hashes(hashes, bounds),
                _list_array(keys.ravel(), np.concatenate([[0], np.cumsum(has)]))]

    return with_text_results(docs, text, [T.StructField("_n", T.LongType()), T.StructField("_set", T.LongType()),
                                          T.StructField("_bands", LONGS)], compute)


def _with_shingles(docs: DataFrame, size: int, text: str) -> DataFrame:
    return with_text_results(docs, text, [T.StructField("_shingles", LONGS)],
                             lambda part: [_list_array(*_sets(part, size))])


def links_in_tile(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of a tile as all pairs at or above the threshold would.

    ``blocks`` tells sets of one block apart from those of another: when there
    are two, only pairs across them are compared. Pairs connected already are
    passed over.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for row, i in enumerate(order):
        slots = sets[i] >> np.uint64(64 - int(math.log2(BITMAP_WORDS * 64)))
        np.bitwise_or.at(bits[row], (slots >> np.uint64(6)).astype(int), np.uint64(1) << (slots & np.uint64(63)))
    across, blocks = len(set(blocks.tolist())) > 1, blocks[order]
    group, links = np.arange(len(sets)), []
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(sets)):
        others = np.arange(i + 1, ends[i])
        others = others[group[others] != group[i]]
        if across:
            others = others[blocks[others] != blocks[i]]
        if not len(others):
            continue
        most = np.minimum(sizes[i] - np.bitwise_count(bits[i] & ~bits[others]).sum(axis=1, dtype=np.int64),
                          sizes[others] - np.bitwise_count(bits[others] & ~bits[i]).sum(axis=1, dtype=np.int64))
        for j in others[100 * most >= percent * (sizes[i] + sizes[others] - most)]:
            if group[j] == group[i]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def _size_band(n: Column) -> Column:
    return F.floor(F.log(SIZE_STEP, n) + 1e-9).cast("int")


def set_links(docs: DataFrame, classes: DataFrame, size: int, percent: int, text: str = "text",
              doc_id: str = "doc_id") -> DataFrame:
    """Links ``a``, ``b`` between set ids that connect all sets at or above the threshold.

    ``classes`` has a row for each set: ``_set``, ``_n``, ``_bands`` and ``first``, the id of a
    document of the class.
    """
    banded = classes.select("_set", F.explode("_bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("_set").alias("low"), F.count("*").alias("n")).filter("n > 1")
    met = components(banded.join(shared, "band").select(F.col("_set").alias("a"), F.col("low").alias("b")).distinct())

    reach = F.array_distinct(F.array(_size_band(F.col("_n")), _size_band(F.floor(F.col("_n") * 100 / percent))))
    placed = (classes.drop("_bands").join(met, classes["_set"] == met["node"])
              .select("_set", "first", "_n", "component", F.explode(reach).alias("sizes")))
    volume = placed.groupBy("component", "sizes").agg(
        F.ceil(F.greatest(F.sum("_n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    own = F.pmod(F.xxhash64("_set"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    placed = placed.join(volume, ["component", "sizes"]).select(
        "_set", "first", F.struct("component", "sizes", own.alias("block"), tiles.alias("tiles")).alias("place"))
    wanted = placed.groupBy("_set", "first").agg(F.collect_list("place").alias("places"))

    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    found = texts.join(wanted, texts["_id"] == wanted["first"]).drop("_id", "first")
    rows = (_with_shingles(found, size, "_text").drop("_text").withColumn("place", F.explode("places"))
            .select("_set", "_shingles", "place.component", "place.sizes", "place.block",
                    F.explode("place.tiles").alias("tile")))

    def compare(tile: pa.Table) -> pa.Table:
        ids = tile.column("_set").to_numpy()
        _, firsts = np.unique(ids, return_index=True)
        ids, blocks = ids[firsts], tile.column("block").to_numpy()[firsts]
        column = tile.column("_shingles")
        sets = [column[int(i)].values.to_numpy().view(np.uint64) for i in firsts]
        links = np.array(links_in_tile(sets, blocks, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return rows.groupBy("component", "sizes", "tile").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, *, size: int = 5, percent: int = 80, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two more columns tell texts apart without their ids: ``_set`` is a hash of
    the shingles and ``_component`` the least one of the group; null without any.

    Texts are linked when their sets of ``size``-word shingles (A-Z lowered)
    have a Jaccard likeness of ``percent`` or more. ``component_id`` is the least
    id reachable by links. A text of fewer words has one shingle; an empty,
    blank or null one has none and is linked with nothing. Rows without an id
    link others only through equal sets. Other columns are not read.
    """
    rows = stored(with_bands(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), size, percent)
                  .drop("text"), "shingle-sets")
    classes = stored(rows.filter("_set IS NOT NULL").groupBy("_set").agg(
        F.min("doc_id").alias("first"), F.any_value("_n").alias("_n"), F.any_value("_bands").alias("_bands")),
        "shingle-classes")
    linked = components(stored(set_links(docs, classes, size, percent, text, doc_id), "shingle-links"))
    grouped = (classes.select("_set", "first").join(linked, F.col("_set") == F.col("node"), "left")
               .withColumn("component", F.coalesce("component", "_set")))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = grouped.join(least, "component").select("_set", "component_id", F.col("component").alias("_component"))
    return (rows.join(by_set, "_set", "left")
            .select("doc_id", F.col("_n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"), "_set", "_component"))


def one_of_each_group(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of :func:`similar_groups`: that of the least id.

    Rows whose text has no words all stay. Needs ``doc_id`` and ``text`` and
    keeps all columns.
    """
    return with_names_free(docs, ("_set", "_id", "_own", "_place"), lambda rows: _one_of_each_group(rows, size, percent))


def _one_of_each_group(docs: DataFrame, size: int, percent: int) -> DataFrame:
    groups = similar_groups(docs, size=size, percent=percent).filter("_set IS NOT NULL")
    chosen = (groups.groupBy("_component").agg(F.min(F.struct("doc_id", "_set")).alias("row"))
              .select(F.col("row.doc_id").alias("_id"), F.col("row._set").alias("_own")))
    rows = with_set_ids(docs, size)
    met = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_set") == F.col("_own")), "left")
    place = F.row_number().over(W.partitionBy("doc_id", "_set").orderBy("_own"))
    return (met.withColumn("_place", place).filter("_set IS NULL OR _own IS NOT NULL AND _place = 1")
            .select(*[f"`{c}`" for c in docs.columns]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document: four-word shingles that agree to 85 percent or more."""
    return similar_groups(tables.documents(spark, folder, "doc_id", "text"), size=4, percent=85).drop("_set", "_component")
