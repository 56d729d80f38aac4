"""Reports on tables small enough to state their rows by hand. All pages are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest

from linkweave.operators.links import target_pairs
from linkweave.operators.redirects import follow_redirects
from linkweave.plans import common, dump_reports, graph_reports, rank_reports
from tests.compare import same_rows
from tests.models import rank_rounds

PAGES = [  # title, namespace, day of the revision, text
    ("A", "0", 1, "[[B]] [[C]] Über x1, x1"), ("B", "0", 1, "[[C]] über"), ("C", "0", 2, "end [[Category:K]]"),
    ("C", "4", 1, "older"), ("D", "0", 1, "[[B]] [[C]] [[a]] [[D]]"), ("Talk:A", "1", 1, "[[B]]"),
    ("R1", "0", 1, "#REDIRECT [[R2]]"), ("R2", "0", 1, "#redirect [[A]]"), ("L1", "0", 1, "#redirect [[L2]]"),
    ("L2", "0", 1, "#redirect [[L1]]"), ("S", "0", 1, "#redirect [[L1]]"), ("M", "0", 1, "#redirect [[Missing]]"),
    ("P", "0", 1, "it mentions #redirect later")]
ARTICLE_LINKS = {("A", "B"), ("A", "C"), ("B", "C"), ("D", "B"), ("D", "C"), ("D", "D")}
OLD_LINKS = {("X", "Y"), ("Q", "Y"), ("Q", "X")}
NEW_LINKS = {("X", "Y"), ("X", "Z"), ("Y", "X"), ("Q", "Z")}
TABLES = {"link_lines": ["X\t[[Y]]\t[[Z]]", "Y\t[[X]]", "Q\t[[Z]]"], "adjacency_lines": ["X:::Y", "Q:::Y---X"],
          "category_lines": ["Y:::K", "W:::K"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    dump = []
    for title, ns, day, text in PAGES:
        dump += ["<page>", f"<title>{title}</title>", f"<ns>{ns}</ns>", "<id>1</id>", "<revision>", "<id>1</id>",
                 f"<timestamp>2020-01-0{day}T00:00:00Z</timestamp>", f"<text>{text}</text>", "</revision>", "</page>"]
    for name, lines in (TABLES | {"dump_lines": dump}).items():
        rows = [("f", i + 1, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("t", "t/f", 1, "X")], "topic string, file string, line_no long, line string").write.parquet(
        f"{root}/topic_pages.parquet")
    spark.createDataFrame([(1, "K,none,K", 2, 0.15)], "setting_id long, topics string, rounds int, reset_weight double"
                          ).write.parquet(f"{root}/rank_settings.parquet")
    return root


def check(df, want):
    assert same_rows([tuple(r) for r in df.collect()], want) is None


def test_title_index(spark, folder):
    others = [(t, 1, ["0"], t in "ABD") for t, ns, *_ in PAGES if ns == "0" and t != "C"]
    check(graph_reports.dump_title_index(spark, folder),
          [*others, ("C", 2, ["0", "4"], True), ("Talk:A", 1, ["1"], False)])


def test_word_index(spark, folder):
    ranks = rank_rounds(ARTICLE_LINKS, 0.15, 10)[-1]
    got = graph_reports.ranked_word_index(spark, folder).where("word IN ('über', 'x1', 'end')")
    check(got, [("über", "A", 1, ranks.get("A")), ("über", "B", 1, ranks["B"]), ("x1", "A", 2, ranks.get("A")),
                ("end", "C", 1, ranks["C"])])


def test_redirect_chains(spark, folder):
    check(graph_reports.redirect_chains(spark, folder), [
        ("R1", "R2", "A", 2, True), ("R2", "A", "A", 1, True), ("L1", "L2", None, None, None),
        ("L2", "L1", None, None, None), ("S", "L1", None, None, None), ("M", "Missing", "Missing", 1, False)])


def test_long_redirect_chain(spark):
    steps = spark.createDataFrame([(str(i), str(i + 1)) for i in range(37)], "title string, target string")
    check(follow_redirects(steps), [(str(i), str(i + 1), "37", 37 - i) for i in range(37)])
    assert follow_redirects(steps.limit(0)).count() == 0


def test_pairs_of_targets_across_blocks(spark):
    links = {("hub", f"t{i}") for i in range(23)} | {("small", "t1"), ("small", "t2"), ("one", "t1")}
    edges = spark.createDataFrame(sorted(links), "src string, dst string")
    own = {s: sorted(d for x, d in links if x == s) for s in ("hub", "small", "one")}
    check(target_pairs(edges, block=4), [pair for targets in own.values() for pair in combinations(targets, 2)])


def test_related_articles(spark, folder):
    check(graph_reports.related_articles(spark, folder), [("B", 1, "C", 2, 2 / 3), ("C", 1, "B", 2, 2 / 3)])


def test_topic_seed_candidates(spark, folder):
    check(graph_reports.topic_seed_candidates(spark, folder), [("t", "Y", 1, 1, 1), ("t", "Z", 1, 0, 2)])


def test_snapshot_rank_changes(spark, folder):
    old, new = (rank_rounds(x, 0.15, 10)[-1] for x in (OLD_LINKS, NEW_LINKS))
    won, lost = {"Z": 2, "X": 1}, {"Y": 1, "X": 1}
    check(graph_reports.snapshot_rank_changes(spark, folder), [
        (p, old.get(p), new.get(p), new[p] / old[p] if p in old and p in new else None, won.get(p, 0), lost.get(p, 0))
        for p in old.keys() | new.keys()])


def test_category_topic_coverage(spark, folder):
    check(graph_reports.category_topic_coverage(spark, folder), [
        *[(1, "none", k, 0, 0) for k in range(3)], (1, "K", 0, 2, 0), (1, "K", 1, 2, 1), (1, "K", 2, 2,
                                                     "Y" in rank_rounds(OLD_LINKS, 0.15, 2)[-1])])


def test_normalized_ranks(spark, folder):
    pages = {p for e in NEW_LINKS for p in e}
    out = {p: [d for s, d in NEW_LINKS if s == p] for p in pages}
    want = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        dangling = sum(want[p] for p in pages if not out[p])
        want = {v: 0.15 / len(pages) + 0.85 * (dangling / len(pages) + sum(want[u] / len(out[u]) for u in pages if v in out[u]))
                for v in pages}
    got = dict(map(tuple, graph_reports.normalized_ranks(spark, folder).collect()))
    assert got == pytest.approx(want, rel=1e-7)


def test_normalized_ranks_solve_their_equation(spark, sf001):
    links = {}
    for r in common.tab_edges(spark, sf001).collect():
        links.setdefault(r.src, []).append(r.dst)
    got = dict(map(tuple, graph_reports.normalized_ranks(spark, sf001).collect()))
    want = dict.fromkeys(got, 1 / len(got))
    for _ in range(200):
        lost = sum(v for p, v in want.items() if p not in links)
        new = dict.fromkeys(got, (0.15 + 0.85 * lost) / len(got))
        for src, targets in links.items():
            for dst in targets:
                new[dst] += 0.85 * want[src] / len(targets)
        want = new
    assert got == pytest.approx(want, rel=3e-7)


def test_updates_rank_current_articles(spark, folder):
    check(graph_reports.dump_updates_to_ranks(spark, folder), list(rank_rounds(ARTICLE_LINKS, 0.15, 10)[-1].items()))


def test_saved_rank_queries(spark, folder):
    want = []
    for run, seeds in (("global", None), ("topic/t", {"X"})):
        ranks = rank_rounds(NEW_LINKS, 0.15, 10, seeds=seeds)[-1]
        order = sorted(ranks, key=lambda p: (-round(ranks[p], 9), p))
        want += [(run, p, ranks[p], i + 1, p == "X") for i, p in enumerate(order)]
    check(graph_reports.saved_rank_queries(spark, folder), want)


def test_answers_list_unranked_titles_in_every_run(spark):
    saved = spark.createDataFrame([("r", "a", 2.0), ("r", "b", 1.0), ("s", "b", 0.0)], "run string, page string, rank double")
    asked = spark.createDataFrame([("b",), ("c",)], "page string")
    check(graph_reports.answers_from_ranks(saved, asked, 1), [
        ("r", "a", 2.0, 1, False), ("r", "b", 1.0, None, True), ("r", "c", None, None, True),
        ("s", "b", 0.0, 1, True), ("s", "c", None, None, True)])


def test_titles_that_differ_by_case(spark, folder):
    check(dump_reports.title_case_collisions(spark, folder), [("a", 2, ["A", "a"])])


def test_library_filter_looks_for_redirects_at_the_start(spark, folder):
    got = dump_reports.library_article_filter(spark, folder).select("title")
    check(got, [(t,) for t in "ABCDP"])


def test_article_link_counts(spark, folder):
    got = dump_reports.article_link_counts(spark, folder).select("title", "n_chars", "n_links", "n_categories")
    check(got, [("A", 23, 2, 0), ("B", 10, 1, 0), ("C", 18, 0, 1), ("D", 23, 4, 0)])


def test_topic_rank_lift(spark, folder):
    ranks, topic = rank_rounds(NEW_LINKS, 0.15, 10)[-1], rank_rounds(NEW_LINKS, 0.15, 10, seeds={"X"})[-1]
    check(rank_reports.topic_rank_lift(spark, folder), [("t", p, topic[p], ranks[p], topic[p] / ranks[p]) for p in topic])
