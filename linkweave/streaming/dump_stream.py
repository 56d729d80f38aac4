"""Dump lines as a stream: page assembly across micro-batches.

Lines of a file arrive in line order but a page may be split across
batches anywhere. Each micro-batch (``foreachBatch``) joins its lines to the
lines that earlier batches left open, the tail of every file after its last
``</page>``, and cuts complete records with the same splitter as the batch
jobs. The open tails are stored as a Parquet table per batch id, outputs are
written per batch id with overwrite, and Spark's checkpoint replays an
unfinished batch with the same id and data after a restart, so no row is
lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions.text import trim_control
from linkweave.functions.wikitext import strict_article_flag
from linkweave.operators import pages
from linkweave.session import grows, list_children, new_work_dir


LINE_SCHEMA = "file string, line_no long, line string"
# Size of the compressed files that one batch of a stored table takes.
BATCH_BYTES = 128 << 20


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:09d}"


def _latest_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    done = [int(n.split("=", 1)[1]) for n in list_children(spark, root)
            if n.startswith("batch=")]
    done = [b for b in done if b < batch_id]
    return _batch_dir(root, max(done)) if done else None


class PageAssembler:
    """Cuts complete page records out of consecutive batches of dump lines."""

    def __init__(self, spark: SparkSession, state_path: str, *,
                 chunk_lines: int = pages.DEFAULT_CHUNK_LINES):
        self.spark = spark
        self.state_path = state_path.rstrip("/")
        self.chunk_lines = chunk_lines

    def records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Complete records of ``batch`` plus the open lines of earlier batches."""
        spark = self.spark
        lines = batch.select("file", "line_no", "line")
        prev = _latest_before(spark, f"{self.state_path}/open", batch_id)
        if prev:
            lines = spark.read.parquet(prev).unionByName(lines)
        staged = _batch_dir(f"{self.state_path}/lines", batch_id)
        lines.write.mode("overwrite").parquet(staged)
        lines = spark.read.parquet(staged)
        last_close = (lines.where(trim_control("line") == F.lit(pages.CLOSE_TAG))
                      .groupBy("file").agg(F.max("line_no").alias("_last")))
        still_open = (lines.join(last_close, "file", "left")
                      .where(F.col("_last").isNull() | (F.col("line_no") > F.col("_last")))
                      .select("file", "line_no", "line"))
        still_open.write.mode("overwrite").parquet(_batch_dir(f"{self.state_path}/open", batch_id))
        return pages.split_dump_records(lines, chunk_lines=self.chunk_lines)


def dump_line_stream(spark: SparkSession, source_path: str, *, files_per_trigger: int = 1,
                     bytes_per_trigger: int | None = None, base_path: str | None = None) -> DataFrame:
    """A stream of dump lines from Parquet files added under ``source_path``.

    ``source_path`` may also name one Parquet file; give its folder as
    ``base_path`` then. A plain path is used as the partition base by the
    file stream source, so a single file is named as a one-item glob. With
    ``bytes_per_trigger`` a batch takes files of about that size together, however
    many they are; a batch costs the same few jobs for one small file as for many.
    """
    if base_path and not any(ch in source_path for ch in "{}[]*?"):
        head, _, name = source_path.rstrip("/").rpartition("/")
        source_path = f"{head}/{{{name}}}"
    reader = spark.readStream.schema(LINE_SCHEMA).option(
        *(("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source_path).select("file", "line_no", "line")


def start_article_stream(spark: SparkSession, lines: DataFrame, out_path: str,
                         checkpoint_path: str, *, quarantine_path: str | None = None):
    """Append strict articles of a dump-line stream to ``out_path``.

    Rows: ``file``, ``end_line``, ``title``, ``text``; malformed records go
    to ``quarantine_path``. Returns the running query.
    """
    assembler = PageAssembler(spark, f"{checkpoint_path}/assembly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = pages.parse_page_records(assembler.records(batch, batch_id))
        staged = _batch_dir(f"{checkpoint_path}/parsed", batch_id)
        parsed.write.mode("overwrite").parquet(staged)
        parsed = spark.read.parquet(staged)
        (parsed.where(F.col("is_parsed") & strict_article_flag("ns", "text"))
         .select("file", "end_line", "title", "text")
         .write.mode("overwrite").parquet(_batch_dir(out_path, batch_id)))
        if quarantine_path:
            (parsed.where(~F.col("is_parsed")).select("file", "end_line", "record")
             .write.mode("overwrite").parquet(_batch_dir(quarantine_path, batch_id)))

    return (lines.writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{checkpoint_path}/stream").start())


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch outputs under ``path`` (empty with ``schema`` when none)."""
    if not any(n.startswith("batch=") for n in list_children(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")


# This many tables of titles are merged into one.
MERGED_TABLES = 10


def _covering(n_batches: int) -> list[tuple[int, int]]:
    """Tables (first batch, number of batches) that together hold the first ``n_batches``."""
    tables, first, size = [], 0, 1
    while size * MERGED_TABLES <= n_batches:
        size *= MERGED_TABLES
    while first < n_batches:
        while first + size > n_batches:
            size //= MERGED_TABLES
        tables.append((first, size))
        first += size
    return tables


class SeenTitles:
    """The distinct (``ns``, ``title``) of a stream; each batch adds only those that are new.

    After every ten batches their tables are merged into one, after every hundred
    the ten merged ones, and so on. A title is so written once for each power of
    ten, and a batch reads few tables. A repeated batch writes the same tables again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, first: int, size: int) -> str:
        return f"{self.path}/first={first:09d}-batches={size}"

    def _read(self, tables: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema("ns string, title string").parquet(*[self._folder(*t) for t in tables])

    def add(self, titles: DataFrame, batch_id: int) -> DataFrame:
        """Store and return those of the distinct ``titles`` that no earlier batch had."""
        if batch_id:
            seen = self._read(_covering(batch_id)).select(F.col("ns").alias("_ns"), F.col("title").alias("_title"))
            titles = titles.join(grows(seen), (F.col("title") == F.col("_title")) & F.col("ns").eqNullSafe(F.col("_ns")), "left_anti")
        titles.write.mode("overwrite").parquet(self._folder(batch_id, 1))
        size = MERGED_TABLES
        while (batch_id + 1) % size == 0:
            part, first = size // MERGED_TABLES, batch_id + 1 - size
            (self._read([(first + i * part, part) for i in range(MERGED_TABLES)])
             .write.mode("overwrite").parquet(self._folder(first, size)))
            size *= MERGED_TABLES
        return self._read([(batch_id, 1)])


def start_namespace_count_stream(spark: SparkSession, lines: DataFrame, result_path: str,
                                 checkpoint_path: str):
    """Keep per-namespace record and distinct-title counts of a dump-line stream.

    A batch adds its records and its new titles to the result table (``ns``,
    ``n_records``, ``n_titles``) of the batch before. Counting distinct titles
    needs the titles themselves, which :class:`SeenTitles` keeps.
    """
    assembler = PageAssembler(spark, f"{checkpoint_path}/assembly")
    seen = SeenTitles(spark, f"{checkpoint_path}/titles")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts_path = _batch_dir(f"{checkpoint_path}/counts", batch_id)
        (pages.parsed_pages(assembler.records(batch, batch_id)).groupBy("ns", "title")
         .agg(F.count(F.lit(1)).alias("n_records")).write.mode("overwrite").parquet(counts_path))
        counts = spark.read.schema("ns string, title string, n_records long").parquet(counts_path)
        new = seen.add(counts.select("ns", "title"), batch_id)
        total = (latest_result(spark, result_path, NAMESPACE_SCHEMA, before=batch_id)
                 .unionByName(counts.select("ns", "n_records", F.lit(0).cast("long").alias("n_titles")))
                 .unionByName(new.select("ns", F.lit(0).cast("long").alias("n_records"), F.lit(1).cast("long").alias("n_titles"))))
        (total.groupBy("ns").agg(F.sum("n_records").alias("n_records"), F.sum("n_titles").alias("n_titles"))
         .write.mode("overwrite").parquet(_batch_dir(result_path, batch_id)))

    return (lines.writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{checkpoint_path}/stream").start())


def latest_result(spark: SparkSession, result_path: str, schema: str, *, before: int = 1 << 62) -> DataFrame:
    """The result table written after the latest batch, or the latest one ``before`` a batch."""
    last = _latest_before(spark, result_path, before)
    return spark.read.schema(schema).parquet(last) if last else spark.createDataFrame([], schema)


ARTICLE_SCHEMA = "file string, end_line long, title string, text string"
NAMESPACE_SCHEMA = "ns string, n_records long, n_titles long"


def streaming_dump_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Strict articles of the dump lines of ``folder``, read as a stream."""
    work = new_work_dir(spark, "stream-articles")
    src = f"{folder.rstrip('/')}/dump_lines.parquet"
    q = start_article_stream(spark, dump_line_stream(spark, src, bytes_per_trigger=BATCH_BYTES, base_path=folder),
                             f"{work}/articles",
                             f"{work}/checkpoint", quarantine_path=f"{work}/quarantine")
    q.processAllAvailable()
    q.stop()
    return read_batches(spark, f"{work}/articles", ARTICLE_SCHEMA)


def streaming_namespace_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-namespace counts of the dump lines of ``folder``, read as a stream."""
    work = new_work_dir(spark, "stream-namespaces")
    src = f"{folder.rstrip('/')}/dump_lines.parquet"
    q = start_namespace_count_stream(spark, dump_line_stream(spark, src, bytes_per_trigger=BATCH_BYTES, base_path=folder),
                                     f"{work}/result",
                                     f"{work}/checkpoint")
    q.processAllAvailable()
    q.stop()
    return latest_result(spark, f"{work}/result", NAMESPACE_SCHEMA)


