"""Tables in buckets: which of them a version writes, and what a stopped write leaves. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime

from linkweave.operators import revisions
from linkweave.sources.bucket_table import BucketTable

PARSED = ("title string, page_id long, ns string, "
          "revisions array<struct<revision_id:long,revision_ts:timestamp,text:string>>")


def _pages(spark, titles, revision):
    rows = [(t, 1, "0", [(revision, datetime(2020, 1, revision), f"[[Linked {revision}]]")]) for t in titles]
    return spark.createDataFrame(rows, PARSED)


def _values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_small_merge_writes_only_its_buckets(spark, scratch):
    pages, links = f"{scratch}/pages", f"{scratch}/links"
    titles = [f"Page {i}" for i in range(200)]
    for batch, revision in ((titles, 1), (["Page 7", "New page"], 2)):
        merged = revisions.upsert_page_table(spark, pages, _pages(spark, batch, revision))
        edges = revisions.catch_up_links(spark, pages, links)
    newer = {"Page 7", "New page"}
    assert _values(merged.select("title", "revision_id")) == sorted((t, 2 if t in newer else 1) for t in {*titles, *newer})
    assert _values(edges) == sorted((t, f"Linked {2 if t in newer else 1}") for t in {*titles, *newer})
    for table in revisions.page_table(spark, pages), revisions.link_table(spark, links):
        written = table.rewritten(2)
        assert len(table.folders()) == 8 and 1 <= len(written) <= 2
        key = spark.createDataFrame([(t,) for t in newer], f"{table.key} string")
        assert table.buckets_of(key) == written
        assert table.read(1).count() == 200  # the version before stays readable


def test_old_revisions_and_no_records_change_nothing(spark, scratch):
    first = _values(revisions.upsert_page_table(spark, scratch, _pages(spark, ["A", "B", None, ""], 5)))
    assert _values(revisions.upsert_page_table(spark, scratch, _pages(spark, ["A"], 3))) == first
    assert _values(revisions.upsert_page_table(spark, scratch, _pages(spark, [], 3))) == first
    assert revisions.page_table(spark, scratch).rewritten(3) == []


def test_stopped_write_can_be_repeated(spark, scratch):
    table = BucketTable(spark, scratch, "k", "k string, n long", n_buckets=3)
    put = lambda rows: table.replace([0, 1, 2], table.dealt(spark.createDataFrame(rows, table.schema)))
    assert table.read().count() == 0
    put([("a", 1), ("b", 1)])
    rows = table.dealt(spark.createDataFrame([("lost", 9)], table.schema))
    rows.write.partitionBy("bucket").parquet(f"{scratch}/rows/stopped")  # rows without a list of buckets
    spark.range(1).write.parquet(f"{scratch}/versions/000002-stopped")
    os.remove(f"{scratch}/versions/000002-stopped/_SUCCESS")
    assert table.latest_version() == 1 and _values(table.read()) == [("a", 1), ("b", 1)]
    assert put([("b", 2)]) == 2
    assert _values(table.read()) == [("b", 2)] and _values(table.read(1)) == [("a", 1), ("b", 1)]
