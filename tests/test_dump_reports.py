"""Dump reports against a line-by-line model with an independent XML parser."""

from __future__ import annotations

import pytest

from linkweave.plans import dump_reports
from linkweave.sources import tables
from tests import models
from tests.compare import same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    by_file = {}
    for r in tables.dump_lines(spark, folder).collect():
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    recs = models.split_records(by_file)
    parsed = []
    for f, e, s, rec, _ in recs:
        p = models.parse_record(rec)
        parsed.append((f, e, rec, p))
    strict = [(f, e, p[0], p[4]) for f, e, _, p in parsed if p and models.is_strict(p[1], p[4])]
    edges = set()
    for _, _, title, text in strict:
        if title.strip(models.CTRL) == "":
            continue
        for d in models.link_targets(text):
            edges.add((title, d))
    titles = {t for _, _, t, _ in strict}
    art_edges = {(s, d) for s, d in edges if d in titles}
    return {"folder": folder, "records": recs, "parsed": parsed, "strict": strict,
            "edges": edges, "art_edges": art_edges, "titles": titles}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_strict_articles(spark, model):
    got = _rows(dump_reports.strict_articles(spark, model["folder"]))
    assert same_rows(got, model["strict"]) is None


def test_malformed(spark, model):
    want = [(f, e, rec) for f, e, rec, p in model["parsed"] if p is None]
    got = _rows(dump_reports.malformed_page_records(spark, model["folder"]))
    assert same_rows(got, want) is None


def test_dump_to_articles(spark, model):
    want = [(f, e, p[0], p[4]) for f, e, _, p in model["parsed"] if p and models.is_loose(p[4])]
    got = _rows(dump_reports.dump_to_articles(spark, model["folder"]))
    assert same_rows(got, want) is None


def test_link_files(spark, model):
    got = _rows(dump_reports.dump_to_link_files(spark, model["folder"]))
    assert same_rows(got, list(model["edges"])) is None


def test_namespace_counts(spark, model):
    acc = {}
    for _, _, _, p in model["parsed"]:
        if p:
            n, ts = acc.setdefault(p[1], [0, set()])
            acc[p[1]][0] += 1
            ts.add(p[0])
    want = [(ns, n, len(ts)) for ns, (n, ts) in acc.items()]
    assert same_rows(_rows(dump_reports.namespace_counts(spark, model["folder"])), want) is None


def test_page_class_counts(spark, model):
    ok = [p for _, _, _, p in model["parsed"] if p]
    want = [("record", len(model["parsed"])), ("malformed", len(model["parsed"]) - len(ok)),
            ("stub", sum(models.is_stub(p[4]) for p in ok)),
            ("redirect", sum(models.is_redirect(p[4]) for p in ok)),
            ("disambiguation", sum(models.is_disambiguation(p[4]) for p in ok)),
            ("loose_article", sum(models.is_loose(p[4]) for p in ok)),
            ("strict_article", sum(models.is_strict(p[1], p[4]) for p in ok))]
    assert same_rows(_rows(dump_reports.page_class_counts(spark, model["folder"])), want) is None


def test_global_ranks_and_top(spark, model):
    hist = models.rank_rounds(model["art_edges"], 0.15, 10)
    want = list(hist[-1].items())
    got = _rows(dump_reports.dump_to_global_ranks(spark, model["folder"]))
    assert same_rows(got, want) is None
    top = sorted(want, key=lambda r: (-r[1], r[0]))[:20]
    got_top = _rows(dump_reports.top_articles(spark, model["folder"]))
    assert [r[0] for r in got_top] == list(range(1, len(top) + 1))
    assert [r[1] for r in got_top] == [p for p, _ in top]


def test_article_in_degrees(spark, model):
    n_in = {t: set() for t in model["titles"]}
    for s, d in model["art_edges"]:
        if s != d:
            n_in[d].add(s)
    want = [(t, len(v)) for t, v in n_in.items()]
    assert same_rows(_rows(dump_reports.article_in_degrees(spark, model["folder"])), want) is None


def test_wanted_pages(spark, model):
    all_titles = {p[0] for _, _, _, p in model["parsed"] if p}
    want = {}
    for s, d in model["edges"]:
        if d not in all_titles:
            want.setdefault(d, set()).add(s)
    got = _rows(dump_reports.wanted_pages(spark, model["folder"]))
    assert same_rows(got, [(d, len(v)) for d, v in want.items()]) is None


def test_category_files(spark, model):
    pairs = set()
    for _, _, title, text in model["strict"]:
        if title != "":
            for c in models.category_names(text):
                pairs.add((title, c))
    counts = {}
    for _, c in pairs:
        counts[c] = counts.get(c, 0) + 1
    got = _rows(dump_reports.dump_to_category_files(spark, model["folder"]))
    assert same_rows(got, list(counts.items())) is None


def test_latest_revisions(spark, model):
    best = {}
    for _, _, _, p in model["parsed"]:
        if not p:
            continue
        title, ns, pid, revs, _ = p
        for rid, ts, text in revs:
            key = ((ts is not None and ts != "", ts or ""), (rid is not None, rid or 0))
            if title not in best or key > best[title][0]:
                best[title] = (key, (title, pid, ns, rid, text))
    want = [v[1] for v in best.values()]
    got = [(r.title, r.page_id, r.ns, r.revision_id, r.text) for r in
           dump_reports.latest_revision_upsert(spark, model["folder"]).collect()]
    assert same_rows(got, want) is None
