"""Groups of mutually reachable pages against a search from every page. Links are made up."""

from __future__ import annotations

import random

import pytest

from linkweave.operators.mutual import reach_both_ways
from linkweave.plans import graph_reports
from linkweave.session import OwnedFolder
from linkweave.sources.layouts import parse_tab_links


def plain_groups(edges: set[tuple[str, str]]) -> list[tuple]:
    """Reach of every page by depth-first search; pages that reach each other form a group."""
    onward: dict[str, list] = {p: [] for e in edges for p in e}
    for a, b in edges:
        onward[a].append(b)
    reach = {}
    for page in onward:
        seen, open_ = {page}, [page]
        while open_:
            new = [x for x in onward[open_.pop()] if x not in seen]
            seen.update(new)
            open_ += new
        reach[page] = seen
    groups = {p: sorted(q for q in reach[p] if p in reach[q]) for p in onward}
    core = min(groups.values(), key=lambda g: (-len(g), g[0]), default=None)
    return sorted((p, g[0], len(g), core[0] in reach[p], p in reach[core[0]]) for p, g in groups.items())


def ring(name: str, n: int) -> list[tuple[str, str]]:
    return [(f"{name}{i}", f"{name}{(i + 1) % n}") for i in range(n)]


def graphs() -> dict[str, list]:
    rng = random.Random(2)
    return {
        "chain": [(f"p{i}", f"p{i + 1}") for i in range(6)],
        "loops and rings": [("x", "x"), ("a0", "x"), *ring("a", 3), *ring("b", 3), ("b1", "c0"), *ring("c", 2), ("c1", "y")],
        "random": [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(75)],
        "hub outside the largest group": [*ring("r", 6), *[("h", f"k{i}") for i in range(4)], *[(f"k{i}", "h") for i in range(4)]],
        "nothing": [],
    }


@pytest.mark.parametrize("name", list(graphs()))
def test_groups_match_search_from_every_page(spark, tmp_path, name):
    edges = set(graphs()[name])
    rows = [("f", i + 1, f"{a}\t[[{b}]]") for i, (a, b) in enumerate(sorted(edges))]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(str(tmp_path / "link_lines.parquet"))
    assert sorted(map(tuple, graph_reports.mutual_link_groups(spark, str(tmp_path)).collect())) == plain_groups(edges)


def test_groups_of_link_files(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/link_lines.parquet")
    edges = {tuple(r) for r in parse_tab_links(lines).select("src", "dst").collect()}
    assert sorted(map(tuple, graph_reports.mutual_link_groups(spark, sf001).collect())) == plain_groups(edges)


def test_later_rounds_read_only_links_to_pages_not_reached(spark):
    class Recorder(OwnedFolder):
        links = []

        def store(self, df):
            stored = super().store(df)
            if "next" in df.columns:
                self.links.append(stored.count())
            return stored

    core, chain = range(30), [(i, i + 1) for i in range(29, 35)]
    edges = spark.createDataFrame([(a, b) for a in core for b in core if a != b] + chain, "src long, dst long")
    work = Recorder(spark, "reach-test")
    found = reach_both_ways(edges, spark.createDataFrame([(0,)], "node long"), work)
    assert sorted(map(tuple, found.collect())) == sorted([(n, True) for n in range(36)] + [(n, False) for n in core])
    assert work.links and work.links[-1] <= 2 * len(chain)
    work.release()
