"""Category sizes against a plain walk. All categories are made up for the tests."""

from __future__ import annotations

import random

import pytest

from linkweave.operators.category_tree import tree_sizes
from linkweave.plans import common, graph_reports
from linkweave.session import OwnedFolder
from tests.compare import same_rows


def plain_sizes(members: set, subs: set, more: set) -> list[tuple]:
    rows = []
    for x in {c for _, c in members} | {c for pair in subs for c in pair} | more:
        below, todo = {x}, [x]
        while todo:
            at = todo.pop()
            new = {b for b, c in subs if c == at} - below
            below |= new
            todo += new
        rows.append((x, len({t for t, c in members if c == x}), len(below) - 1, len({t for t, c in members if c in below})))
    return rows


@pytest.mark.parametrize("n_links", [0, 25])
def test_sizes_match_a_plain_walk(spark, n_links):
    rng = random.Random(n_links)
    members = {(f"t{rng.randrange(30)}", f"c{rng.randrange(24)}") for _ in range(n_links * 3)}
    subs = {(f"c{rng.randrange(24)}", f"c{rng.randrange(24)}") for _ in range(n_links)}
    work = OwnedFolder(spark, "category-test")
    got = tree_sizes(spark.createDataFrame(sorted(members), "title string, category string"),
                     spark.createDataFrame(sorted(subs), "below string, category string"),
                     spark.createDataFrame([("alone",)], "category string"), work)
    assert same_rows([tuple(r) for r in got.collect()], plain_sizes(members, subs, {"alone"})) is None


def test_sizes_in_dumps(spark, sf001):
    pages = common.dump_pages(spark, sf001).where("ns = '14' AND title LIKE 'Category:%'")
    subs = {(r.title[9:], r.category) for r in common.links.page_category_pairs(pages).collect()}
    members = {tuple(r) for r in common.dump_memberships(spark, sf001).select("title", "category").collect()}
    more = {r.title[9:] for r in pages.select("title").collect()}
    got = [tuple(r) for r in graph_reports.category_tree_sizes(spark, sf001).collect()]
    assert more and same_rows(got, plain_sizes(members, subs, more)) is None
