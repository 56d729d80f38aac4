"""Ranking reports against plain-Python models of the recurrence."""

from __future__ import annotations

from collections import deque

import pytest
from linkweave.operators import rank
from linkweave.plans import common, rank_reports
from linkweave.session import path_exists
from tests import models
from tests.compare import same_rows


def _edges(df):
    return {(r.src, r.dst) for r in df.collect()}


def topic_table(spark, *topics: str):
    return spark.createDataFrame([(t,) for t in topics], "topic string")


@pytest.fixture(scope="module")
def tab(spark, sf01):
    return _edges(common.tab_edges(spark, sf01)), {
        (r.topic, r.page) for r in common.seed_lists(spark, sf01).collect()}


@pytest.fixture(scope="module")
def delimited(spark, sf01):
    return (_edges(common.delimited_edges(spark, sf01)),
            {(r.title, r.category) for r in common.category_memberships(spark, sf01).collect()})


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_small_graph_fixture(spark):
    edges = spark.createDataFrame([tuple(e) for e in ["AB", "AC", "BC", "BX", "CA", "DE", "EA"]],
                                  "src string, dst string")
    run = rank.RankRun(rank.prepare_graph(edges, hot_degree=1))
    assert dict(map(tuple, run.global_round(2).collect())) == pytest.approx({
        "A": 0.405, "B": 0.21375, "C": 0.2775, "X": 0.21375})
    seeds = spark.createDataFrame([("t", "A"), ("d", "D")], "topic string, page string")
    dense = {(r.topic, r.page): r.rank for r in
             run.dense_topic_ranks(seeds, topic_table(spark, "t", "d"), 3, "fixture").collect()}
    assert dense[("t", "A")] == pytest.approx(0.2041875)
    assert dense[("t", "X")] == pytest.approx(0.02709375)
    assert all(v == 0 for (t, _), v in dense.items() if t == "d")
    ones = spark.createDataFrame([("s", "B"), ("s", "C")], "topic string, page string")
    share = {r.page: (r.share, r.n_topic_links) for r in rank.topic_share(run, 10, ones).collect()}
    assert share["A"][1] == 2 and share["B"][1] == 1 and share["C"][1] == 0


def test_salting_and_partitions_do_not_change_ranks(spark, tab):
    edges, _ = tab
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    base = dict(map(tuple, rank.global_rank(df).collect()))
    salted = dict(map(tuple, rank.RankRun(rank.prepare_graph(df, hot_degree=3, n_partitions=5))
                      .global_ranks(10).collect()))
    assert base.keys() == salted.keys()
    assert all(abs(base[k] - salted[k]) <= 1e-12 * max(1.0, abs(base[k])) for k in base)


def test_resume_gives_equal_ranks(spark, tab, scratch):
    edges, _ = tab
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    state = f"{scratch}/state"
    rank.RankRun(rank.prepare_graph(df), state_dir=state).run_global(4)
    resumed = rank.RankRun(rank.prepare_graph(df), state_dir=state).global_ranks(10)
    want = list(models.rank_rounds(edges, 0.15, 10)[-1].items())
    assert same_rows(_rows(resumed), want) is None
    with pytest.raises(ValueError):
        rank.RankRun(rank.prepare_graph(df), reset_weight=0.25, state_dir=state)


def test_topic_share(spark, sf01, tab):
    edges, seeds = tab
    r10 = models.rank_rounds(edges, 0.15, 10)[-1]
    topics = {t for t, _ in seeds}
    want = []
    for t in topics:
        s = {p for tt, p in seeds if tt == t}
        for page, r in r10.items():
            n = len({d for src, d in edges if src == page and d in s})
            want.append((t, page, r / n if n else 0.0, n))
    assert same_rows(_rows(rank_reports.topic_share(spark, sf01)), want) is None


def test_seed_reach(spark, sf01, tab):
    edges, seeds = tab
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    want = []
    for t in {t for t, _ in seeds}:
        dist = {p: 0 for tt, p in seeds if tt == t}
        q = deque(dist)
        while q:
            u = q.popleft()
            if dist[u] == 9:
                continue
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        want += [(t, p, h) for p, h in dist.items()]
    assert same_rows(_rows(rank_reports.seed_reach(spark, sf01)), want) is None


def _topic_model(edges, seeds, w, rounds):
    hist = models.rank_rounds(edges, w, rounds, seeds=seeds if seeds else None)
    return hist[-1]


def test_all_category_top_pages(spark, sf01, delimited):
    edges, memberships = delimited
    cats = {}
    for title, c in memberships:
        cats.setdefault(c, set()).add(title)
    want = []
    for c, members in cats.items():
        r = _topic_model(edges, members, 0.15, 10)
        top = sorted(r.items(), key=lambda x: (-x[1], x[0]))[:10]
        want += [(c, i + 1, p, v) for i, (p, v) in enumerate(top)]
    got = _rows(rank_reports.all_category_top_pages(spark, sf01, topics_per_batch=97))
    assert same_rows(got, want) is None


def test_category_files_to_topic_ranks(spark, sf01, delimited):
    from linkweave.sources import tables

    edges, memberships = delimited
    want = []
    for s in tables.rank_settings(spark, sf01).collect():
        for t in {t for t in s.topics.split(",") if t}:
            seeds = {title for title, c in memberships if c == t}
            r = _topic_model(edges, seeds, s.reset_weight, s.rounds)
            want += [(s.setting_id, t, p, v) for p, v in r.items()]
    got = _rows(rank_reports.category_files_to_topic_ranks(spark, sf01))
    assert same_rows(got, want) is None


def test_title_normalized_ranks(spark, sf01, tab):
    edges, _ = tab

    def norm(t):
        t = t.replace("_", " ").strip(" ")
        return t[:1].upper() + t[1:]

    normed = {(norm(s), norm(d)) for s, d in edges if norm(s) and norm(d)}
    want = list(models.rank_rounds(normed, 0.15, 10)[-1].items())
    assert same_rows(_rows(rank_reports.title_normalized_ranks(spark, sf01)), want) is None


def test_topic_with_seeds_outside_the_graph_is_all_zero(spark):
    edges = spark.createDataFrame([tuple(e) for e in ["AB", "BA", "BC"]], "src string, dst string")
    run = rank.RankRun(rank.prepare_graph(edges))
    seeds = spark.createDataFrame([("far", "Nowhere"), ("near", "A")], "topic string, page string")
    dense = {(r.topic, r.page): r.rank for r in
             run.dense_topic_ranks(seeds, topic_table(spark, "far", "near", "none"), 10, "outside").collect()}
    assert all(dense[("far", p)] == 0.0 for p in "ABC")
    assert dense[("near", "A")] > 0
    global_ranks = dict(map(tuple, run.global_ranks(10).collect()))
    assert all(dense[("none", p)] == pytest.approx(global_ranks[p]) for p in global_ranks)


def test_forgotten_topic_rounds_leave_storage(spark):
    run = rank.RankRun(rank.prepare_graph(spark.createDataFrame([("A", "B"), ("B", "A")], "src string, dst string")))
    folder = run.run_topics(spark.createDataFrame([("t", "A")], "topic string, page string"), 2, "t")
    run.forget_topics(folder)
    assert not path_exists(spark, folder) and path_exists(spark, run.state_dir)
