"""Estimates within their stated bounds, and a few exact reports."""

from __future__ import annotations


from linkweave.operators import links
from linkweave.plans import common, dump_reports, link_reports, rank_reports
from tests import models


def test_approx_distinct_targets(spark, sf01):
    exact = common.tab_edges(spark, sf01).select("dst").distinct().count()
    est = link_reports.approx_distinct_targets(spark, sf01).first().n_targets
    assert abs(est - exact) <= 0.02 * exact


def test_approx_category_sizes(spark, sf01):
    exact = {r.category: r.n_pages for r in link_reports.category_counts(spark, sf01).collect()}
    est = {r.category: r.n_pages for r in link_reports.approx_category_sizes(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.02 * exact[c] for c in exact)


def test_approx_top_targets(spark, sf01):
    deg = {r.page: r.n_in for r in links.in_degrees(common.tab_edges(spark, sf01)).collect()}
    t = sorted(deg.values(), reverse=True)[99]
    got = {r.page: r.n_in for r in link_reports.approx_top_targets(spark, sf01).collect()}
    assert len(got) <= 100
    assert all(abs(v - deg[p]) <= 0.01 * deg[p] for p, v in got.items())
    assert all(p in got for p, d in deg.items() if d >= 1.02 * t)
    assert all(deg[p] >= 0.98 * t for p in got)


def test_approx_rank_quantiles(spark, sf01):
    ranks = sorted(r.rank for r in rank_reports.global_rank(spark, sf01).collect())
    n = len(ranks)
    for r in rank_reports.approx_rank_quantiles(spark, sf01).collect():
        share = sum(1 for x in ranks if x <= r.value) / n
        assert abs(share - r.q) <= 0.01 + 1.0 / n, (r.q, share)


def test_duplicate_titles(spark, sf01):
    recs = common.dump_pages(spark, sf01).select("title", "text").collect()
    by = {}
    for r in recs:
        by.setdefault(r.title, []).append(r.text)
    want = {t: (len(v), len(set(v))) for t, v in by.items() if len(v) >= 2}
    got = {r.title: (r.n_records, r.n_texts) for r in
           dump_reports.duplicate_titles(spark, sf01).collect()}
    assert got == want


def test_restrict_links_to_articles(spark, sf01):
    titles = {r.title for r in common.dump_strict_articles(spark, sf01).select("title").collect()}
    edges = {(r.src, r.dst) for r in common.tab_edges(spark, sf01).collect()}
    got = {(r.src, r.dst) for r in link_reports.restrict_links_to_articles(spark, sf01).collect()}
    assert got == {(s, d) for s, d in edges if d in titles}


def test_rank_by_round_matches_model(spark, sf01):
    edges = {(r.src, r.dst) for r in common.tab_edges(spark, sf01).collect()}
    hist = models.rank_rounds(edges, 0.15, 10)
    got = rank_reports.rank_mass_by_round(spark, sf01).orderBy("round").collect()
    for r in got:
        h = hist[r["round"]]
        assert r.n_pages == len(h)
        assert abs(r.rank_sum - sum(h.values())) <= 1e-9 * max(1.0, r.rank_sum)
        assert abs(r.rank_max - max(h.values(), default=0.0)) <= 1e-12 * max(1.0, r.rank_max)


def test_rank_delta_by_round(spark, sf01):
    edges = {(r.src, r.dst) for r in common.tab_edges(spark, sf01).collect()}
    hist = models.rank_rounds(edges, 0.15, 10)
    want = []
    for k in range(1, 11):
        for page, r in hist[k].items():
            prev = hist[k - 1].get(page)
            want.append((k, page, r, prev, r - (prev or 0.0)))
    got = [tuple(r) for r in rank_reports.rank_delta_by_round(spark, sf01).collect()]
    from tests.compare import same_rows

    assert same_rows(got, want) is None
