"""Reach sizes, link paths and title suggestions against plain searches. Links and titles are made up."""

from __future__ import annotations

import random
from collections import deque
from pathlib import Path

import pytest

from linkweave.operators.indexes import titles_one_edit_apart
from linkweave.operators.reach import reach_sizes
from linkweave.plans import graph_reports, rank_reports
from linkweave.session import OwnedFolder
from linkweave.sources.layouts import parse_seed_lines, parse_tab_links


def hops_from(onward: dict, starts: set) -> dict:
    hops, open_ = dict.fromkeys(starts, 0), deque(starts)
    while open_:
        page = open_.popleft()
        for other in onward.get(page, ()):
            if other not in hops:
                hops[other] = hops[page] + 1
                open_.append(other)
    return hops


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rng = str(tmp_path_factory.mktemp("links")), random.Random(8)
    edges = {(f"p{rng.randrange(300)}", f"p{rng.randrange(300)}") for _ in range(420)} | {(f"c{i}", f"c{i + 1}") for i in range(14)}
    edges |= {("hub", f"p{i}") for i in range(0, 300, 2)} | {("loop", "loop")}
    lines = [("f", i + 1, f"{a}\t[[{b}]]") for i, (a, b) in enumerate(sorted(edges))]
    spark.createDataFrame(lines, "file string, line_no long, line string").write.parquet(f"{root}/link_lines.parquet")
    seeds = [("t", "f", 1, "hub"), ("t", "f", 2, "c0"), ("t", "f", 3, "nowhere"), ("u", "g", 1, "p1")]
    spark.createDataFrame(seeds, "topic string, file string, line_no long, line string").write.parquet(f"{root}/topic_pages.parquet")
    return root


def onward_links(spark, folder: str) -> dict:
    onward: dict = {}
    for a, b in parse_tab_links(spark.read.parquet(f"{folder}/link_lines.parquet")).select("src", "dst").collect():
        onward.setdefault(a, set()).add(b)
        onward.setdefault(b, set())
    return onward


def test_reach_sizes_are_near_exact_ones(spark, folder):
    onward = onward_links(spark, folder)
    got = {(r.page, r.hops): r.n_pages for r in graph_reports.page_reach_sizes(spark, folder).collect()}
    assert len(got) == 9 * len(onward)
    for page in onward:
        hops = hops_from(onward, {page}).values()
        for k in range(1, 10):
            exact = sum(h <= k for h in hops)
            assert abs(got[page, k] - exact) <= 0.2 * exact


def test_reach_sizes_of_linked_pages_keep_no_sketches(spark):
    rng = random.Random(5)
    edges = {(f"p{i}", f"p{rng.randrange(3000)}") for i in range(2500) for _ in range(rng.randrange(1, 12))}
    edges |= {(f"p{i}", "known by all") for i in range(0, 2500, 3)} | {("known by all", "p7"), ("list", "list")}
    edges |= {("list", f"p{i}") for i in range(900)} | {(f"few{n}", f"few{n}-{i}") for n in range(60, 70) for i in range(n)}
    onward: dict = {}
    for a, b in edges:
        onward.setdefault(a, set()).add(b)
        onward.setdefault(b, set())
    work = OwnedFolder(spark, "reach-test")
    rows = reach_sizes(spark.createDataFrame(sorted(edges), "src string, dst string"), 9, work).collect()
    got = {(r.page, r.hops): r.n_pages for r in rows}
    assert len(rows) == len(got) == 9 * len(onward)
    for page in [*rng.sample(sorted(onward), 200), "known by all", "list", *(f"few{n}" for n in range(60, 70))]:
        hops = hops_from(onward, {page}).values()
        for k in range(1, 10):
            exact = sum(h <= k for h in hops)
            assert abs(got[page, k] - exact) <= (0.2 * exact if exact > 64 else 0)
    stored = sum(f.stat().st_size for f in Path(work.path.removeprefix("file:")).rglob("*.parquet"))
    assert 0 < stored < 1000 * len(onward)
    work.release()


def test_paths_are_shortest_links_from_seeds(spark, folder, sf001):
    for tables in (folder, sf001):
        onward = onward_links(spark, tables)
        seeds: dict = {}
        for topic, page in parse_seed_lines(spark.read.parquet(f"{tables}/topic_pages.parquet")).select("topic", "page").collect():
            seeds.setdefault(topic, set()).add(page)
        ranks = {(r.topic, r.page): r["rank"] for r in rank_reports.domain_topic_ranks(spark, tables).collect()}
        want = {(t, p): h for t, own in seeds.items() for p, h in hops_from(onward, own).items()}
        rows = graph_reports.topic_link_paths(spark, tables).collect()
        assert {(r.topic, r.page): r.hops for r in rows} == want and len(rows) == len(want)
        for r in rows:
            assert len(r.path) == r.hops + 1 and r.path[0] in seeds[r.topic] and r.path[-1] == r.page
            assert all(b in onward[a] and b not in seeds[r.topic] for a, b in zip(r.path, r.path[1:]))
            assert r["rank"] == pytest.approx(ranks.get((r.topic, r.page)))


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_titles_one_edit_apart_match_all_pairs(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("aab_é😀") for _ in range(rng.randrange(6))) for _ in range(250)})
    wanted, titles = words[::2], words[1::2]
    got = titles_one_edit_apart(*(spark.createDataFrame([(w,) for w in x], f"{c} string") for x, c in ((wanted, "page"), (titles, "title"))))
    assert sorted(map(tuple, got.collect())) == sorted((a, b) for a in wanted for b in titles if one_edit(a, b))


def test_suggestions_for_wanted_pages(spark, sf001):
    wanted = {r.page: r.n_sources for r in graph_reports.dump_reports.wanted_pages(spark, sf001).collect()}
    titles = {r.title: r.is_strict_article for r in graph_reports.dump_title_index(spark, sf001).collect()}
    want = sorted((a, b, wanted[a], titles[b]) for a in wanted for b in titles if one_edit(a, b))
    assert sorted(map(tuple, graph_reports.wanted_page_suggestions(spark, sf001).collect())) == want


def test_wanted_pages_are_never_gathered_in_one_place(spark, sf001):
    plan = graph_reports.wanted_page_suggestions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
