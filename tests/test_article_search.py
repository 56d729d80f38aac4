"""Search, ambiguous links and seed effects against plain versions over whole tables."""

from __future__ import annotations

import re

import pytest

from linkweave.operators.indexes import search
from linkweave.plans import common, graph_reports, link_reports
from tests.models import rank_rounds


def test_search_needs_all_words(spark):
    """A small index, made up for the test."""
    index = spark.createDataFrame([("a", "T1", 1, 2.0), ("b", "T1", 1, 2.0), ("a", "T2", 3, None), ("b", "T2", 1, None),
                                   ("a", "T3", 1, 5.0), ("é", "T3", 1, 5.0), ("a", "T0", 1, 2.0)],
                                  "word string, title string, n_uses long, rank double")
    phrases = spark.createDataFrame([("A b",), ("b, a a!",), ("a",), ("É",), ("a zzz",), ("--",), ("",)], "phrase string")
    got = sorted(map(tuple, search(index, phrases, 3).collect()))
    assert got == sorted([("A b", 1, "T1", 2.0, 2), ("A b", 2, "T2", None, 2), ("b, a a!", 1, "T1", 2.0, 2), ("b, a a!", 2, "T2", None, 2),
                          ("a", 1, "T3", 5.0, 4), ("a", 2, "T0", 2.0, 4), ("a", 3, "T1", 2.0, 4), ("É", 1, "T3", 5.0, 1)])


def test_articles_for_seed_titles(spark, sf001):
    index: dict = {}
    for r in graph_reports.ranked_word_index(spark, sf001).collect():
        index.setdefault(r.word, {})[r.title] = r["rank"]
    want = {}
    for phrase in {r.page for r in common.seed_lists(spark, sf001).collect()}:
        words = {w for w in index if re.search(rf"(?<!\w){re.escape(w)}(?!\w)", phrase.lower().replace("_", " "))}
        own = set(re.findall(r"[^\W_]+", phrase.lower()))
        titles = set.intersection(*[set(index.get(w, {})) for w in own]) if own and own <= words else set()
        if titles:
            want[phrase] = len(titles)
    rows = graph_reports.search_articles(spark, sf001).collect()
    assert {r.phrase: r.n_answers for r in rows} == want
    assert len(rows) == sum(min(10, n) for n in want.values())


def test_ambiguous_links(spark, sf001):
    records = [(r.title, r.ns, r.text) for r in common.dump_pages(spark, sf001).collect()]
    articles = {r.title for r in common.dump_strict_articles(spark, sf001).select("title").collect()}
    onward: dict = {}
    for src, dst in common.dump_link_edges(spark, sf001).select("src", "dst").collect():
        onward.setdefault(src, set()).add(dst)
    meanings: dict = {}
    for title, ns, text in records:
        if ns == "0" and title not in articles and re.search(r"\{\{disambig\w*\}\}", text.lower()):
            targets = {re.sub(r"[\r\n]", "", x.split("|")[0].split("#")[0]) for x in re.findall(r"(?s)\[\[(.*?)\]\]", text) if ":" not in x}
            meanings.setdefault(title, set()).update(targets & articles)
    want = []
    for src, targets in onward.items():
        for dst in targets & meanings.keys():
            own = meanings[dst] - {src}
            want += [(src, dst, m, len(targets & onward.get(m, set())), m in targets) for m in own] or [(src, dst, None, None, None)]
    got = [tuple(r) for r in graph_reports.ambiguous_links(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_seed_effects_are_those_of_leaving_a_seed_out(spark, sf001):
    edges = {tuple(r) for r in link_reports.read_tab_links(spark, sf001).select("src", "dst").collect()}
    seeds: dict = {}
    for topic, page in common.seed_lists(spark, sf001).select("topic", "page").collect():
        seeds.setdefault(topic, set()).add(page)
    got = {(r.topic, r.page): r for r in graph_reports.seed_rank_effects(spark, sf001).collect()}
    assert set(got) == {(t, p) for t, own in seeds.items() for p in own}
    for topic, own in seeds.items():
        ranks = rank_rounds(edges, 0.15, 10, seeds=own)[-1]
        assert sum(got[topic, p].rank_given for p in own) == pytest.approx(sum(ranks.values()))
        for page in sorted(own)[:12]:
            rest = sum(rank_rounds(edges, 0.15, 10, seeds=own - {page})[-1].values())
            assert got[topic, page].rank_given == pytest.approx(sum(ranks.values()) - rest, abs=1e-9)
            assert got[topic, page]["rank"] == pytest.approx(ranks.get(page))
