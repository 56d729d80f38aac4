"""The trie of conversation prefixes: what a cache of shared beginnings would save.

Each distinct sequence of first turns is a node. Conversations are sorted by
their turns and dealt to tasks by ranges, equal ones as one row. A task peels
its range: from the greatest depth down, conversations that end there join the
nodes that are left, all are counted, and their last turn is stripped, which
makes equal what has the same beginning. So nodes are found and summed up in
the same pass. Only prefixes of a range's first and last conversation can go on
in another range; these few are put together at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkweave.llm.text_arrays import mixed
from linkweave.plans.common import stored
from linkweave.session import shuffle_partitions

#: Distinct conversations that one task peels.
RANGE_ROWS = 100_000
_NONE = np.iinfo(np.int64).max
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")

#: Nodes as tasks find them. ``key`` is set where other tasks can hold a part of the
#: node, and ``parent_key`` where they can hold a part of its parent.
FOUND = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, ended long, n_bytes long, key long, parent_key long")


def turn_lists(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of each conversation from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    A turn is given by two hashes of role and text and the bytes of its text.
    Turns are in order of ``turn``, null first, then of role and text; null roles
    and texts are empty. Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    place = F.row_number().over(W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text))
    turns = rows.filter("conv_id IS NOT NULL").select("conv_id", F.struct(
        place.alias("place"), F.xxhash64(role, text).alias("hash"), F.xxhash64(F.lit(1), text, role).alias("check"),
        F.octet_length(text).cast("long").alias("n_bytes")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")),
                                                    lambda t: t.dropFields("place")).alias("turns"))


def _prefix_keys(hashes: np.ndarray) -> np.ndarray:
    """A key for every prefix of a conversation, the empty one first."""
    keys = [np.zeros(1, np.uint64)]
    for own in hashes:
        keys.append(mixed(keys[-1] * np.uint64(0x9E3779B97F4A7C15) + own + np.uint64(1)))
    return np.concatenate(keys).view(np.int64)


def peel(turns: pa.ListArray, n_convs: np.ndarray, conv_id: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Nodes (columns of :data:`FOUND`) of distinct conversations in order of their turns, by falling depth."""
    n = len(turns)
    lengths = turns.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(lengths) - lengths
    fields = turns.flatten().flatten()
    hashes = mixed(fields[0].to_numpy().view(np.uint64)) ^ fields[1].to_numpy().view(np.uint64)
    n_bytes = fields[2].to_numpy()
    shared = np.zeros(n, np.int64)  # turns that a conversation begins with as the one before it does
    rows = np.arange(1, n)
    while len(rows):
        rows = rows[np.minimum(lengths[rows], lengths[rows - 1]) > shared[rows]]
        a, b = first[rows] + shared[rows], first[rows - 1] + shared[rows]
        rows = rows[(hashes[a] == hashes[b]) & (n_bytes[a] == n_bytes[b])]
        shared[rows] += 1
    shared[:1] = -1
    own_keys = [_prefix_keys(hashes[first[i]:first[i] + lengths[i]]) for i in (0, n - 1)]
    by_length = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))

    nodes = None
    for depth in range(int(lengths.max()), -1, -1):
        ended = by_length[bounds[depth]:bounds[depth + 1]]
        zero = np.zeros(len(ended), np.int64)
        parts = {"low": ended, "high": ended, "conv_id": conv_id[ended], "ended": conv_id[ended], "n_convs": n_convs[ended],
                 "n_children": zero, "n_leaves": zero, "saved_bytes": zero}
        if nodes:
            whole = nodes["key_at"] < 0  # what is known of a node in parts is added when they are put together
            stripped = {"low": nodes["low"], "high": nodes["high"], "conv_id": nodes["conv_id"],
                        "ended": np.full(len(whole), _NONE), "n_convs": nodes["n_convs"], "n_children": whole.astype(np.int64),
                        "n_leaves": nodes["n_leaves"] * whole, "saved_bytes": nodes["saved_bytes"] * whole}
            parts = {c: np.concatenate([stripped[c], parts[c]]) for c in parts}
        order = np.argsort(parts["low"], kind="stable")
        new = shared[parts["low"][order]] < depth
        starts = np.flatnonzero(new)
        how = {"low": np.minimum, "high": np.maximum, "conv_id": np.minimum, "ended": np.minimum}
        found = {c: how.get(c, np.add).reduceat(values[order], starts) for c, values in parts.items()}
        found["key_at"] = np.where(found["low"] == 0, 0, np.where(found["high"] == n - 1, 1, -1))
        found["n_bytes"] = n_bytes[first[found["low"]] + depth - 1] if depth else np.zeros(len(starts), np.int64)
        whole = found["key_at"] < 0
        found["n_leaves"] += whole & (found["n_children"] == 0)
        found["saved_bytes"] += whole * (found["n_convs"] - 1) * found["n_bytes"]
        if nodes:
            parent = np.empty(len(order), np.int64)
            parent[order] = np.cumsum(new) - 1
            yield _as_found(nodes, depth + 1, own_keys, {c: v[parent[:len(nodes["low"])]] for c, v in found.items()})
        nodes = found
    yield _as_found(nodes, 0, own_keys, None)


def _as_found(nodes: dict, depth: int, own_keys: list[np.ndarray], parents: dict | None) -> dict:
    def keys(of: dict, at: int) -> pa.Array:
        values = np.array([k[min(at, len(k) - 1)] for k in own_keys])
        return pa.array(values[of["key_at"]], mask=of["key_at"] < 0)

    size = len(nodes["low"])
    none = pa.nulls(size, pa.int64())
    return {c: pa.array(nodes[c]) for c in ("conv_id", *_SUMS, "n_bytes")} | {
        "depth": pa.array(np.full(size, depth)), "ended": pa.array(nodes["ended"], mask=nodes["ended"] == _NONE),
        "key": keys(nodes, depth), "parent_key": keys(parents, depth - 1) if parents else none,
        "parent_conv_id": pa.array(parents["conv_id"], mask=parents["key_at"] >= 0) if parents else none}


def _put_together(parts: pa.Table) -> pa.Table:
    """Sum up the nodes that lay in several ranges, children before their parents."""
    column = {c: parts.column(c).to_numpy().copy() for c in ("key", "depth", "conv_id", "n_bytes", *_SUMS)}
    by_key = np.argsort(column["key"])
    parent_key = parts.column("parent_key").fill_null(0).to_numpy()
    parent = by_key[np.minimum(np.searchsorted(column["key"], parent_key, sorter=by_key), len(by_key) - 1)]
    for depth in range(int(column["depth"].max()), -1, -1):
        own = np.flatnonzero(column["depth"] == depth)
        column["n_leaves"][own] += column["n_children"][own] == 0
        column["saved_bytes"][own] += (column["n_convs"][own] - 1) * column["n_bytes"][own]
        if depth:
            np.add.at(column["n_children"], parent[own], 1)
            for c in ("n_leaves", "saved_bytes"):
                np.add.at(column[c], parent[own], column[c][own])
    above = pa.array(column["conv_id"][parent], mask=column["depth"] == 0)
    return pa.table({c: column[c] for c in column} | {"ended": parts.column("ended"), "parent_conv_id": above,
                                                      "parent_key": parts.column("parent_key")}).select(parts.column_names)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (``conv_id`` and ``turns``, as from :func:`turn_lists`).

    ``conv_id`` is the smallest of the node's ``n_convs`` conversations, ``depth``
    its number of turns, and ``parent_conv_id`` the ``conv_id`` of the node one
    turn shorter. ``n_children`` nodes are one turn longer. Summed over the node
    and all below it, ``n_leaves`` have no children, and ``saved_bytes`` is the
    text that need not be read again when beginnings are kept. ``ended`` is the
    smallest conversation with exactly these turns, null if all go on.
    Conversations without turns belong to the root alone; those without an id are
    left out; without conversations there is no node.
    """
    classes = stored(conversations.filter("conv_id IS NOT NULL").groupBy("turns").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "conversations")
    ranges = max(shuffle_partitions(classes.sparkSession), math.ceil(classes.count() / RANGE_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(found).combine_chunks() if (found := [b for b in batches if b.num_rows]) else None
        if rows:
            for nodes in peel(rows.column("turns").chunk(0), rows.column("n_convs").to_numpy(), rows.column("conv_id").to_numpy()):
                yield pa.RecordBatch.from_pydict({c.split()[0]: nodes[c.split()[0]] for c in FOUND.split(", ")})

    sorted_rows = classes.repartitionByRange(ranges, "turns").sortWithinPartitions("turns")
    found = stored(sorted_rows.mapInArrow(run, FOUND), "conversation-nodes")
    in_parts = (found.filter("key IS NOT NULL").groupBy("key", "depth", "parent_key", "n_bytes")
                .agg(F.min("conv_id").alias("conv_id"), F.min("ended").alias("ended"), *[F.sum(c).alias(c) for c in _SUMS])
                .withColumn("parent_conv_id", F.lit(None).cast("long")).select(*found.columns))
    together = stored(in_parts.groupBy(F.lit("all")).applyInArrow(_put_together, FOUND), "conversation-nodes")
    whole = found.filter("key IS NULL")
    parents = together.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = whole.join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent")).select(*found.columns)
    return whole.filter("parent_key IS NULL").union(below).union(together).drop("n_bytes", "key", "parent_key")
