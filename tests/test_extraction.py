"""Link and category extraction against a plain scanner, and text layouts."""

from __future__ import annotations

import pyspark.sql.functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from linkweave.functions.text import flatten_lines
from linkweave.functions.wikitext import category_names, link_targets
from linkweave.sources import layouts
from tests import models

CASES = [
    ("[[A]] [[A|x]] [[A#s]]", ["A"], []),
    ("[[a]] [[A]] [[ A ]] [[A_b]]", ["a", "A", " A ", "A_b"], []),
    ("[[]] [[#s|here]] [[|x]]", [], []),
    ("[[A|see: x]] [[Alien: Covenant]]", [], []),
    ("[[File:p.png|by [[A]] and [[B]]]]", ["B"], []),
    ("[[X of [[Y]]", ["X of [[Y"], []),
    ("[[A]] [[B", ["A"], []),
    ("[[A\nB]]", ["AB"], []),
    ("[[\n]]", [""], []),
    ("[[Category:F|key]] [[Category:F]]", [], ["F"]),
    ("[[Category:|k]] [[Category:]]", [], ["|k"]),
    ("[[category:F]] [[:Category:F]] [[Category: F#x]]", [], [" F#x"]),
]


def _extract(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", link_targets("t").alias("l"), category_names("t").alias("c")).collect()
    return {r.i: (set(r.l), set(r.c)) for r in out}


def test_hand_made_cases(spark):
    got = _extract(spark, [c[0] for c in CASES])
    for i, (_, links, cats) in enumerate(CASES):
        assert got[i] == (set(links), set(cats)), CASES[i][0]


ALPHABET = st.sampled_from(list("ab :|#[]\n") + ["[[", "]]", "Category:", "[[Category:"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=40))
def test_extraction_matches_scanner(spark, texts):
    got = _extract(spark, texts)
    for i, t in enumerate(texts):
        assert got[i] == (models.link_targets(t), models.category_names(t)), repr(t)


def test_tab_layout(spark):
    lines = ["A\t[[B]]\t[[B]]", "A\t[[[[C]]", "NoTab", "S \t[[T]]\t", "\t[[X]]", "", "D\t"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = sorted(map(tuple, layouts.parse_tab_links(df).collect()))
    assert got == [("", "X"), ("A", "B"), ("A", "[[C"), ("S ", "T")]
    assert layouts.tab_link_rejects(df).count() == 2


def test_delimited_layout(spark):
    lines = ["A:::B---C", "A:::B", "X:::a----b", "Y:::", "Nope", "Z::::q"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = sorted(map(tuple, layouts.parse_delimited_links(df).collect()))
    assert got == [("A", "B"), ("A", "C"), ("X", "-b"), ("X", "a"), ("Z", ":q")]
    assert layouts.delimited_rejects(df).count() == 1


def test_seed_lines_keep_spaces_and_blank(spark):
    df = spark.createDataFrame([("t", "X \r"), ("t", "X"), ("t", "\r"), ("t", "Y\r\r")],
                               "topic string, line string")
    got = sorted(r.page for r in layouts.parse_seed_lines(df).collect())
    assert got == ["", "X", "X ", "Y\r"]


# Awkward titles seen in real link files: quotes, padding, backslashes,
# non-ASCII letters, a doubled bracket, the empty title and a long dash run.
AWKWARD = ['John "Dixie" Deans', " Newcastle United ", "Spirit\\Light\\Speed",
           "Ákos Buzsáky", "[[Bilbao Basket", "", "Pre----Post"]


def test_flatten_lines_matches_line_trim(spark):
    texts = ["foo\n  bar", "  a \r\n\t b\n", "one", "x\n\n\ny ", "\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(flatten_lines("t").alias("f")).collect()]
    want = ["".join(part.strip(models.CTRL) for part in t.splitlines()) for t in texts]
    assert got == want
