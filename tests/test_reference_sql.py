"""Reports against their DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from linkweave.plans import dump_reports, link_reports, page_reports, rank_reports
from linkweave.plans.reference_sql import QUERIES
from tests.compare import same_rows

MODULES = (dump_reports, link_reports, page_reports, rank_reports)
TABLES = ("link_lines", "adjacency_lines", "category_lines", "topic_pages", "rank_settings")


def _report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report_matches_reference_sql(spark, sf01, duck, name):
    df = _report(name)(spark, sf01)
    rel = duck.sql(QUERIES[name])
    assert [c.lower() for c in rel.columns] == df.columns
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in rel.fetchall()]
    problem = same_rows(got, want)
    assert problem is None, problem
