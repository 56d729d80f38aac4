"""Dump splitting, parsing and page classification."""

from __future__ import annotations

from xml.etree import ElementTree

import pyspark.sql.functions as F
import pytest

from linkweave.operators import pages
from linkweave.sources import tables
from tests import models


def _lines_by_file(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.file, []).append((r.line_no, r.line))
    return out


@pytest.mark.parametrize("chunk", [7, 100, 1 << 16])
def test_split_matches_line_model(spark, sf01, chunk):
    lines = tables.dump_lines(spark, sf01)
    got = {(r.file, r.end_line): (r.start_line, r.record, r.xml) for r in
           pages.split_dump_records(lines, chunk_lines=chunk, keep_original=True).collect()}
    want = {(f, e): (s, rec, xml) for f, e, s, rec, xml in
            models.split_records(_lines_by_file(lines))}
    assert got == want


def test_split_odd_rows_with_copies(spark, odd_dir):
    lines = tables.dump_lines(spark, odd_dir)
    got = {(r.file, r.end_line): r.record for r in
           pages.split_dump_records(lines, chunk_lines=50).collect()}
    want = {(f, e): rec for f, e, _, rec, _ in models.split_records(_lines_by_file(lines))}
    assert got == want


def test_split_hand_made_dump(spark):
    text = ["<mediawiki>", "  <siteinfo>ignored</siteinfo>", "  <page>",
            "    <title>A &amp; B</title>", "    <ns>0</ns>", "    <revision>",
            "      <comment>see [[C]]</comment>",
            '      <text xml:space="preserve">foo', "        bar [[D &amp; E]]</text>",
            "    </revision>", "  </page>", "  <page>", "    <title>Never closed</title>"]
    lines = spark.createDataFrame([("d.xml", i + 1, s) for i, s in enumerate(text)],
                                  "file string, line_no long, line string")
    recs = pages.split_dump_records(lines, chunk_lines=4)
    parsed = pages.parsed_pages(recs).collect()
    assert len(parsed) == 1
    p = parsed[0]
    assert (p.title, p.ns, p.text) == ("A & B", "0", "foobar [[D & E]]")
    assert (p.start_line, p.end_line, p.n_lines) == (3, 11, 9)


def test_split_boundary_cases(spark):
    text = ["</page>", "<page>", "<title>A</title>", "<page>", "</page>", "junk",
            "</page>", "\t<page> \r", "<title>B</title>", "</page>\r", "<page>"]
    lines = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(text)],
                                  "file string, line_no long, line string")
    got = sorted((r.end_line, r.start_line, r.record) for r in
                 pages.split_dump_records(lines, chunk_lines=3).collect())
    assert got == [(1, None, "</page>"),
                   (5, 2, "<page><title>A</title><page></page>"),
                   (7, None, "</page>"),
                   (10, 8, "<page><title>B</title></page>")]


def test_parse_rejects_malformed(spark):
    recs = ["</page>",
            "<page><title>X</title><page><title>Y</title></page>",
            "<page><title>Bare & amp</title></page>",
            "<page><title>Open<ns>0</ns></page>",
            "<page><title>A</title></page><page><title>B</title></page>",
            "<other><title>A</title></other>",
            "<page><title>Two</title><revision><id>1</id><text>a</text></revision>"
            "<revision><id>2</id><text>b</text></revision></page>",
            "<page><title> Pad </title><ns>0</ns><revision><text xml:space=\"preserve\">"
            " &lt;x&gt; </text></revision></page>"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(recs)], "i int, record string")
    got = {r.i: (r.is_parsed, r.title, r.ns, r.text) for r in
           pages.parse_page_records(df).collect()}
    assert [got[i][0] for i in range(6)] == [False] * 6
    assert got[6] == (True, "Two", "", "ab")
    assert got[7] == (True, " Pad ", "0", " <x> ")


def test_parsing_agrees_with_a_plain_xml_parser(spark):
    """Unusual pages, made up for the test, against Python's own XML parser."""
    recs = ["<page><!-- <page> --><title>A</title><ns>0</ns></page>", "<page><title><![CDATA[</page><page> & <Title>]]>x</title></page>",
            " \t<page><title>A</title></page > ", "<page><Title>no</Title><title>yes</title><TEXT/></page>",
            "<page><title>one</title><ns>0</ns><title>two</title></page>", "<Page><title>A</title></Page>", "<page/>",
            "<page><revision><text>a &lt;Text> b</text><text>c</text></revision><revision><Text>d</Text></revision></page>",
            "<page></page>x", "<page></page><other/>", "<page><title>A</title></page><page/>", "<pages/>", "",
            "<page></linkweave_record><linkweave_record></page>", "<page></page></linkweave_record><linkweave_record>",
            "<page><title>A</page>", "<page a='1'><title b='<'>A</title></page>", "<page a='1'><title b='2'> A </title></page><!-- end -->"]

    def plain(record: str) -> tuple:
        try:
            page = ElementTree.fromstring(record.strip())
        except ElementTree.ParseError:
            return (False, None, None, None)
        if page.tag != "page":
            return (False, None, None, None)
        return (True, *["".join("".join(e.itertext()) for e in page.findall(p)) for p in ("title", "ns", "revision/text")])

    df = spark.createDataFrame([(i, r) for i, r in enumerate(recs)], "i int, record string")
    got = {r.i: (r.is_parsed, r.title, r.ns, r.text) for r in pages.parse_page_records(df).collect()}
    assert {recs[i]: row for i, row in got.items()} == {r: plain(r) for r in recs}


def test_flags_and_article_rules(spark):
    rows = [("0", "plain prose", True, True),
            ("0", "x {{Geo-Stub}}", False, False),
            ("0", "see Wikipedia:Stub", False, False),
            ("0", "{{stub|date=x}}", True, True),
            ("0", "#REDIRECT [[A]]", False, False),
            ("0", "prose about #redirect", False, False),
            ("0", "{{Disambiguation}}", False, False),
            ("0", "{{disambig|geo}} {{dab}}", True, True),
            ("1", "talk page", True, False),
            ("0", "", True, False)]
    df = spark.createDataFrame([(i, ns, t) for i, (ns, t, _, _) in enumerate(rows)],
                               "i int, ns string, text string")
    loose = {r.i for r in pages.loose_articles(df).collect()}
    strict = {r.i for r in pages.strict_articles(df).collect()}
    assert loose == {i for i, r in enumerate(rows) if r[2]}
    assert strict == {i for i, r in enumerate(rows) if r[3]}
    flags = pages.with_page_flags(df).where(F.col("i") == 1).first()
    assert (flags.is_stub, flags.is_redirect, flags.is_disambiguation) == (True, False, False)


def test_dump_line_stats(spark):
    lines = spark.createDataFrame(
        [("a", 1, "<page>"), ("a", 2, " </page>\r"), ("a", 3, ""), ("b", 1, "</page>x")],
        "file string, line_no long, line string")
    got = {r.file: (r.n_lines, r.n_closers) for r in pages.dump_line_stats(lines).collect()}
    assert got == {"a": (3, 1), "b": (1, 0)}
