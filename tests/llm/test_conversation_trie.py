"""Prefix nodes against a plain count of all prefixes. All chat turns are made up."""

from __future__ import annotations

import random

import pytest

from linkweave.llm import conversation_trie


def plain_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    members: dict = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = []
    for prefix, own in members.items():
        children = [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ended = min((c for c in own if conversations[c] == prefix), default=None)
        rows.append((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), len(children), len(leaves), saved, ended))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_nodes_match_all_prefixes(spark, partitions):
    rng, rows = random.Random(5), []
    for conv_id in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((conv_id, turn, rng.choice(["user", None]), rng.choice(["hi", "é", None]) if turn < 5 else "more"))
    rows += [(200, None, "user", "hi"), (200, 0, "user", "é"), (200, 0, "user", "é"), (None, 0, "user", "lost"), (-3, 0, "", "")]
    rows += [(300 + i, turn, "user", f"deep {turn}") for i in range(3) for turn in range(70 + i)]
    wanted: dict = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            wanted[conv_id] = (*wanted.get(conv_id, ()), (role or "", text or ""))
    table = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    lists = conversation_trie.turn_lists(table)
    turnless = lists.limit(1).selectExpr("999L AS conv_id", "slice(turns, 1, 0) AS turns")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = [tuple(r) for r in conversation_trie.prefix_nodes(lists.union(turnless)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(got, key=str) == plain_nodes(wanted | {999: ()})


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_nodes(conversation_trie.turn_lists(table)).count() == 0
