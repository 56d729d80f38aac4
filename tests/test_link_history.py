"""Spans of links against a replay of all revisions. Small revisions are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from linkweave.operators.revisions import link_spans, revision_rows
from linkweave.plans import common, graph_reports
from tests.models import link_targets


def replayed(rows: list[tuple]) -> list[tuple]:
    """``rows``: title, namespace, revision id, time, text."""
    by_title: dict = {}
    for title, ns, revision, at, text in rows:
        if at is not None and title.strip("".join(map(chr, range(33)))):
            key = (revision is not None, revision or 0, ns, text)
            own = by_title.setdefault(title, {})
            own[at] = max(own.get(at, key), key)
    spans = []
    for title, own in by_title.items():
        open_: dict = {}
        for at in sorted(own):
            _, _, ns, text = own[at]
            lower = text.lower()
            is_article = ns == "0" and text and not any(m in lower for m in ("stub}}", "wikipedia:stub", "#redirect", "{{disambig"))
            now = link_targets(text) if is_article else set()
            spans += [(title, dst, open_.pop(dst), at) for dst in list(open_) if dst not in now]
            open_ |= {dst: at for dst in now if dst not in open_}
        spans += [(title, dst, since, None) for dst, since in open_.items()]
    return sorted(spans, key=str)


def test_spans_match_a_replay(spark):
    rng, start = random.Random(6), datetime(2020, 1, 1)
    rows = [(rng.choice(["A", "B", " "]), rng.choice("0001"), rng.choice([None, 1, 2]),
             rng.choice([None, *[start + timedelta(days=d) for d in range(12)]]),
             " ".join(f"[[{x}]]" for x in rng.sample("XYZ", rng.randrange(4))) + rng.choice(["", " #redirect"])) for _ in range(60)]
    table = spark.createDataFrame(rows + rows[:9], "title string, ns string, revision_id long, revision_ts timestamp, text string")
    assert sorted(map(tuple, link_spans(table).collect()), key=str) == replayed(rows)


def test_history_of_dumps(spark, sf001):
    revisions = revision_rows(common.dump_pages(spark, sf001)).select("title", "ns", "revision_id", "revision_ts", "text")
    rows = [r for r in map(tuple, revisions.collect()) if "{{disambig|" not in r[4].lower()]
    titles = {r[0] for r in revisions.where("lower(text) LIKE '%{{disambig|%'").collect()}
    got = [tuple(r) for r in graph_reports.link_history(spark, sf001).collect()]
    assert sorted((r for r in got if r[0] not in titles), key=str) == [r for r in replayed(rows) if r[0] not in titles]
