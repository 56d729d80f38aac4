"""Page-line reports, redirects and revision upserts against plain models."""

from __future__ import annotations

import pytest

from linkweave.operators import pages, revisions
from linkweave.plans import common, dump_reports, page_reports
from linkweave.sources import tables
from tests import models
from tests.compare import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def page_model(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    lines = {(r.file, r.line_no): r.xml for r in tables.page_lines(spark, folder).collect()}
    parsed = {k: models.parse_record(x) for k, x in lines.items()}
    return folder, lines, {k: p for k, p in parsed.items() if p}


def test_parse_pages(spark, page_model):
    folder, _, parsed = page_model
    want = [(f, n, p[0], p[1], p[4]) for (f, n), p in parsed.items()]
    assert same_rows(_rows(page_reports.parse_pages(spark, folder)), want) is None


def test_page_flags(spark, page_model):
    folder, _, parsed = page_model
    want = [(f, n, p[0], models.is_stub(p[4]), models.is_redirect(p[4]),
             models.is_disambiguation(p[4])) for (f, n), p in parsed.items()]
    assert same_rows(_rows(page_reports.page_flags(spark, folder)), want) is None


def test_page_links_and_raw_links(spark, page_model):
    folder, lines, parsed = page_model
    decoded, raw = set(), set()
    for k, p in parsed.items():
        decoded |= {(p[0], d) for d in models.link_targets(p[4])}
        raw |= {(p[0], d) for d in models.link_targets(lines[k])}
    assert same_rows(_rows(page_reports.page_links(spark, folder)), list(decoded)) is None
    assert same_rows(_rows(page_reports.raw_xml_links(spark, folder)), list(raw)) is None


def test_page_categories(spark, page_model):
    folder, _, parsed = page_model
    want = {(p[0], c) for p in parsed.values() if p[0] != "" for c in models.category_names(p[4])}
    assert same_rows(_rows(page_reports.page_categories(spark, folder)), list(want)) is None


def test_redirect_map(spark, sf01):
    recs = pages.parsed_pages(common.dump_records(spark, sf01)).collect()
    want = set()
    for r in recs:
        t = r.text.lstrip(models.CTRL)
        if r.ns == "0" and t.lower().startswith("#redirect"):
            first = _first_link(r.text)
            if first is not None:
                want.add((r.title, first))
    assert same_rows(_rows(dump_reports.redirect_map(spark, sf01)), list(want)) is None


def _first_link(text):
    i = 0
    while True:
        a = text.find("[[", i)
        if a < 0:
            return None
        b = text.find("]]", a + 2)
        if b < 0:
            return None
        span, i = text[a + 2:b], b + 2
        if span == "" or ":" in span:
            continue
        span = span.split("|", 1)[0].split("#", 1)[0]
        if span:
            return span.replace("\n", "").replace("\r", "")


def test_upserts_are_idempotent_and_replace_links(spark, sf01, scratch):
    parsed = pages.parsed_pages(common.dump_records(spark, sf01))
    files = sorted(r.file for r in parsed.select("file").distinct().collect())
    half = parsed.where(parsed.file.isin(files[: len(files) // 2]))
    page_table, link_table = f"{scratch}/pages", f"{scratch}/links"
    t1 = revisions.upsert_page_table(spark, page_table, half)
    revisions.upsert_link_table(spark, link_table, None, t1)
    t2 = revisions.upsert_page_table(spark, page_table, parsed)
    links2 = revisions.upsert_link_table(spark, link_table, t1, t2)
    t3 = revisions.upsert_page_table(spark, page_table, parsed)
    assert same_rows(_rows(t3), _rows(t2)) is None
    full = dump_reports.latest_revision_upsert(spark, sf01)
    assert same_rows(_rows(t2), _rows(full)) is None
    assert same_rows(_rows(links2), _rows(dump_reports.incremental_link_graph(spark, sf01))) is None


def test_latest_revision_never_goes_back(spark):
    rows = [("T", 1, "0", 10, "2015-01-01 00:00:00", "new"),
            ("T", 1, "0", 5, "2010-01-01 00:00:00", "old"),
            ("T", 1, "0", 11, "2015-01-01 00:00:00", "tie, larger id")]
    df = spark.createDataFrame(rows, "title string, page_id long, ns string, revision_id long, "
                                     "revision_ts string, text string")
    df = df.withColumn("revision_ts", df.revision_ts.cast("timestamp"))
    best = revisions.latest_revisions(df).first()
    assert (best.revision_id, best.text) == (11, "tie, larger id")


def test_redirect_resolved_ranks(spark, sf01):
    arts = common.dump_strict_articles(spark, sf01).select("title", "text").collect()
    titles = {r.title for r in arts}
    edges = {(r.title, d) for r in arts if r.title.strip(models.CTRL) != ""
             for d in models.link_targets(r.text)}
    redirects = {}
    for r in dump_reports.redirect_map(spark, sf01).collect():
        redirects.setdefault(r.title, set()).add(r.target)
    resolved = set()
    for s, d in edges:
        for t in redirects.get(d, {d}):
            if t in titles:
                resolved.add((s, t))
    want = list(models.rank_rounds(resolved, 0.15, 10)[-1].items())
    assert same_rows(_rows(dump_reports.redirect_resolved_ranks(spark, sf01)), want) is None
