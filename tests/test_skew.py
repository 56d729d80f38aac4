"""Skew handling: a hub source, a huge group, one huge dump file."""

from __future__ import annotations

import pyspark.sql.functions as F

from linkweave.operators import pages, rank
from tests import models
from tests.compare import same_rows


def test_hub_source_spreads_over_buckets(spark, scratch):
    hub = [("Hub", f"T{i}") for i in range(600)]
    rest = [(f"S{i}", f"T{(i * 7) % 600}") for i in range(1200)]
    rest += [(f"T{i}", "Hub") for i in range(0, 600, 3)]
    edges = spark.createDataFrame(hub + rest, "src string, dst string")
    g = rank.prepare_graph(edges, hot_degree=50, work_dir=f"{scratch}/g")
    hub_node = g.nodes.where(F.col("page") == "Hub").first().node
    per_bucket = (g.edges.where(F.col("src") == hub_node)
                  .groupBy(F.spark_partition_id().alias("p")).count().collect())
    assert len(per_bucket) > 1
    assert max(r["count"] for r in per_bucket) < 600
    got = rank.RankRun(g).global_ranks(10).collect()
    want = models.rank_rounds(set(hub + rest), 0.15, 10)[-1]
    assert same_rows([tuple(r) for r in got], list(want.items())) is None


def test_one_huge_file_is_cut_in_chunks(spark):
    lines = []
    for p in range(300):
        lines += ["<page>", f"<title>P{p}</title>", "<ns>0</ns>",
                  f"<revision><text>x [[P{(p * 7) % 300}]]</text></revision>", "</page>"]
    df = spark.createDataFrame([("big.xml", i + 1, s) for i, s in enumerate(lines)],
                               "file string, line_no long, line string").repartition(8)
    recs = pages.split_dump_records(df, chunk_lines=16)
    assert recs.count() == 300
    want = {(f, e): r for f, e, _, r, _ in models.split_records(
        {"big.xml": [(i + 1, s) for i, s in enumerate(lines)]})}
    assert {(r.file, r.end_line): r.record for r in recs.collect()} == want
