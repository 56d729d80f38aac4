"""Streaming page assembly across micro-batches, with a stop and restart."""

from __future__ import annotations

import pyspark.sql.functions as F

from linkweave.plans import dump_reports
from linkweave.session import list_children
from linkweave.sources import tables
from linkweave.streaming import dump_stream
from tests.compare import same_rows

N_BATCHES = 5


def _stage(spark, folder, src_dir):
    """Cut every file's lines into batches at uneven line positions."""
    lines = tables.dump_lines(spark, folder)
    mx = lines.groupBy("file").agg(F.max("line_no").alias("mx"))
    cut = lines.join(mx, "file").withColumn(
        "b", F.least(F.lit(N_BATCHES - 1),
                     F.floor((F.col("line_no") * 7 % 11 / 11 + F.col("line_no") * N_BATCHES)
                             / (F.col("mx") + 1))).cast("int"))
    for b in range(N_BATCHES):
        (cut.where(F.col("b") == b).select("file", "line_no", "line").coalesce(1)
         .write.mode("overwrite").parquet(f"{src_dir}/part={b:03d}"))


def test_articles_across_batches_and_restart(spark, sf01, scratch):
    src = f"{scratch}/staged"
    _stage(spark, sf01, src)
    out, ckpt = f"{scratch}/articles", f"{scratch}/ckpt"
    first = dump_stream.dump_line_stream(spark, f"{src}/part={{000,001}}/*.parquet")
    q = dump_stream.start_article_stream(spark, first, out, ckpt)
    q.processAllAvailable()
    q.stop()
    every = dump_stream.dump_line_stream(spark, f"{src}/part=*/*.parquet")
    q = dump_stream.start_article_stream(spark, every, out, ckpt)
    q.processAllAvailable()
    q.stop()
    got = [tuple(r) for r in dump_stream.read_batches(spark, out, dump_stream.ARTICLE_SCHEMA)
           .select("file", "end_line", "title", "text").collect()]
    want = [tuple(r) for r in dump_reports.strict_articles(spark, sf01).collect()]
    assert same_rows(got, want) is None


def test_namespace_counts_across_batches_and_restart(spark, sf01, scratch):
    src = f"{scratch}/staged"
    _stage(spark, sf01, src)
    res, ckpt = f"{scratch}/result", f"{scratch}/ckpt"
    first = dump_stream.dump_line_stream(spark, f"{src}/part={{000,001,002}}/*.parquet")
    q = dump_stream.start_namespace_count_stream(spark, first, res, ckpt)
    q.processAllAvailable()
    q.stop()
    every = dump_stream.dump_line_stream(spark, f"{src}/part=*/*.parquet")
    q = dump_stream.start_namespace_count_stream(spark, every, res, ckpt)
    q.processAllAvailable()
    q.stop()
    got = [tuple(r) for r in dump_stream.latest_result(spark, res, dump_stream.NAMESPACE_SCHEMA)
           .collect()]
    want = [tuple(r) for r in dump_reports.namespace_counts(spark, sf01).collect()]
    assert same_rows(got, want) is None


def test_titles_are_written_once_and_merged(spark, scratch):
    seen, path = dump_stream.SeenTitles(spark, f"{scratch}/titles"), f"{scratch}/titles/first=000000000-batches=10"
    for batch_id in [*range(10), 9, 10, 11]:
        rows = [("0", "every batch"), (None, f"title {batch_id // 2}")]
        new = seen.add(spark.createDataFrame(rows, "ns string, title string"), batch_id)
        want = (["every batch"] if batch_id == 0 else []) + ([f"title {batch_id // 2}"] if batch_id % 2 == 0 else [])
        assert sorted(r.title for r in new.collect()) == want
    assert spark.read.parquet(path).count() == 6
    assert dump_stream._covering(213) == [(0, 100), (100, 100), (200, 10), (210, 1), (211, 1), (212, 1)]


def test_single_table_stream_reports(spark, sf01):
    got = dump_stream.streaming_dump_articles(spark, sf01)
    assert got.count() == dump_reports.strict_articles(spark, sf01).count()


def test_small_files_share_a_batch(spark, sf001, scratch):
    _stage(spark, sf001, f"{scratch}/staged")
    lines = dump_stream.dump_line_stream(spark, f"{scratch}/staged/part=*/*.parquet", bytes_per_trigger=dump_stream.BATCH_BYTES)
    q = dump_stream.start_namespace_count_stream(spark, lines, f"{scratch}/result", f"{scratch}/ckpt")
    q.processAllAvailable()
    q.stop()
    assert list_children(spark, f"{scratch}/result") == ["batch=000000000"]
