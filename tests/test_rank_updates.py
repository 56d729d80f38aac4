"""Updated ranks against ranks computed anew. All links are made up for the tests."""

from __future__ import annotations

import random

import pytest

from linkweave.operators.rank_updates import StoredRanks
from linkweave.plans import graph_reports
from tests.compare import same_rows
from tests.models import rank_rounds


def frame(spark, links):
    return spark.createDataFrame(sorted(links), "src string, dst string")


def test_updates_match_ranks_computed_anew(spark, scratch):
    rng = random.Random(4)
    links = {(f"p{rng.randrange(40)}", f"p{int(40 * rng.random() ** 2)}") for _ in range(90)}
    stored = StoredRanks(spark, f"{scratch}/ranks", rounds=5, full_every=2)
    steps = [links, links - {e for e in links if e[0] in ("p1", "p2")} | {("new", "p3"), ("p3", "newer")},
             {("a", "b"), ("b", "c")}, set(), links]
    for now in steps:
        before = {tuple(r) for r in stored.ranks().collect()} if stored.versions() else set()
        version = stored.update(frame(spark, now))
        want = rank_rounds(now, 0.15, 5)[-1]
        assert same_rows([tuple(r) for r in stored.ranks().collect()], list(want.items())) is None
        changed = {r.page for r in stored.changes(version).collect()}
        assert {p for p, r in want.items() if abs(dict(before).get(p, -1) - r) > 1e-9} <= changed


def test_small_update_touches_few_pages(spark, scratch):
    links = {(f"{c}{i}", f"{c}{(i * 3 + j) % 20}") for c in "abcdefgh" for i in range(20) for j in range(3)}
    stored = StoredRanks(spark, f"{scratch}/ranks", rounds=4)
    stored.update(frame(spark, links))
    version = stored.update(frame(spark, links | {("a1", "a19")}))
    pages = [{r.page for r in stored.changes(version, k).collect()} for k in range(5)]
    assert not pages[0] and pages[4] and all(p.startswith("a") for found in pages for p in found)
    unchanged = stored.update(frame(spark, links | {("a1", "a19")}))
    assert all(stored.changes(unchanged, k).isEmpty() for k in range(5))


def test_updates_gather_no_table_in_one_place(spark, scratch, monkeypatch):
    plans, write = [], StoredRanks._write

    def noted(stored, df, *where):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(stored, df, *where)

    monkeypatch.setattr(StoredRanks, "_write", noted)
    stored = StoredRanks(spark, f"{scratch}/ranks", rounds=2)
    for links in ({("a", "b"), ("b", "a")}, {("a", "b"), ("b", "c")}, {("a", "c"), ("b", "c")}):
        stored.update(frame(spark, links))
    assert len(plans) == 14 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_other_parameters_are_refused(spark, scratch):
    StoredRanks(spark, f"{scratch}/ranks", rounds=4)
    with pytest.raises(ValueError):
        StoredRanks(spark, f"{scratch}/ranks", rounds=5)


REVISIONS = [  # file, title, namespace, year, text
    ("1.xml", "A", "0", 2018, "[[B]]"), ("1.xml", "B", "0", 2018, "[[A]] [[C]]"), ("1.xml", "C", "0", 2020, "[[A]]"),
    ("1.xml", "Q", "0", 2018, "[[R]]"), ("1.xml", "R", "0", 2018, "[[Q]]"),
    ("2.xml", "A", "0", 2021, "[[C]]"), ("2.xml", "B", "0", 2021, "#redirect [[A]]")]
QR = {("Q", "R"), ("R", "Q")}
LINKS_BY_YEAR = {2018: QR | {("A", "B"), ("B", "A")}, 2019: QR | {("A", "B"), ("B", "A")},
                 2020: QR | {("A", "B"), ("B", "A"), ("B", "C"), ("C", "A")}, 2021: QR | {("A", "C"), ("C", "A")}}


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory):
    root, lines = str(tmp_path_factory.mktemp("dumps")), []
    for file, title, ns, year, text in REVISIONS:
        lines += [(file, line) for line in (
            "<page>", f"<title>{title}</title>", f"<ns>{ns}</ns>", "<id>1</id>", "<revision>", f"<id>{year}</id>",
            f"<timestamp>{year}-12-31T23:59:59Z</timestamp>", f"<text>{text}</text>", "</revision>", "</page>")]
    rows = [(file, i, line) for i, (file, line) in enumerate(lines)]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{root}/dump_lines.parquet")
    return root


def test_ranks_of_each_year(spark, dumps):
    want = [(year, *row) for year, links in LINKS_BY_YEAR.items() for row in rank_rounds(links, 0.15, 10)[-1].items()]
    assert same_rows([tuple(r) for r in graph_reports.yearly_ranks(spark, dumps).collect()], want) is None


def test_changes_by_the_newest_dump(spark, dumps):
    old, new = (rank_rounds(LINKS_BY_YEAR[year], 0.15, 10)[-1] for year in (2020, 2021))
    want = [(p, old.get(p), new.get(p)) for p in "ABC"]
    assert same_rows([tuple(r) for r in graph_reports.newest_dump_rank_changes(spark, dumps).collect()], want) is None
