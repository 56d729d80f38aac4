"""Titles named in texts, against a plain search of every title in every text. All texts are made up for the test."""

from __future__ import annotations

import unicodedata
from collections import Counter

from linkweave.operators.mentions import title_mentions
from linkweave.plans import common, graph_reports

TITLES = ["Sun", "Sun Sun", "New York", "York", "C++", "++", "...", ".", " lead", "é", "e", "東京", "a.b", "𝒳", "x\ny", "12",
          "Sun.", "-Sun", "absent", "", " \t", "New York"]
TEXTS = ["Sun Sun Sun, Sunday and the Sun.", "New York; Newer York, New  York", "C++ and C+++ and C++x ++", "wait.... a.b a.b.c .",
         "go lead  lead", "café é é e", "東京 東京都 x東京", "𝒳 𝒳𝒳 x\ny", "12 123 1.12", "-Sun --Sun a-Sun", "", None,
         "Sun", "Sun", ".", "word " * 3000 + "York"]


def _count(text, title):
    is_word = lambda c: unicodedata.category(c)[0] in "LMN" if c else False
    return sum(text.startswith(title, i) and not is_word(text[i - 1:i] if i else "") and not is_word(text[i + len(title):][:1])
               for i in range(len(text)) if text[i] == title[0])


def _all(texts, titles):
    named = [t for t in titles if t and t.strip("".join(map(chr, range(0x21))))]
    counts = {(i, t): _count(text or "", t) for i, text in texts for t in named}
    return {pair: n for pair, n in counts.items() if n}


def test_mentions_equal_a_plain_search(spark):
    texts = list(enumerate(TEXTS))
    got = title_mentions(spark.createDataFrame(texts, "id long, text string"),
                         spark.createDataFrame([(t,) for t in [*TITLES, None]], "title string")).collect()
    assert len(got) == len({(r.id, r.title) for r in got})
    assert {(r.id, r.title): r.n_mentions for r in got} == _all(texts, TITLES)


def test_unlinked_mentions_of_dumps(spark, odd_dir):
    articles = sorted({(r.title, r.text) for r in common.dump_strict_articles(spark, odd_dir).collect()})
    linked = {tuple(r) for r in common.dump_link_edges(spark, odd_dir).collect()}
    want = Counter()
    for (i, dst), n in _all([(i, text) for i, (_, text) in enumerate(articles)], {t for t, _ in articles}).items():
        src = articles[i][0]
        if src.strip("".join(map(chr, range(0x21)))) and src != dst and (src, dst) not in linked:
            want[src, dst] = max(want[src, dst], n)
    got = graph_reports.unlinked_mentions(spark, odd_dir).collect()
    assert want and {(r.src, r.dst): r.n_mentions for r in got} == want
