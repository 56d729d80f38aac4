"""Pages: cutting dumps into page records, parsing them and classifying them.

Cutting a dump is a per-file state machine over lines in order. It is run
here without putting a file into one task, so one huge dump file still
spreads over the cluster:

- A line's state (inside a page or not) depends only on the last boundary
  line at or before it: after ``</page>`` a page is closed, after ``<page>``
  it is open. So every line belongs to the segment that ends at the next
  ``</page>`` of its file, and the record of a segment starts at the
  segment's first ``<page>`` (a segment without one is a lone ``</page>``).
- Lines are dealt by chunks of line numbers, but those behind a chunk's last
  closer go to the next chunk that has one: first and last closers of all chunks
  are a table of 1/``chunk_lines`` the size of the input. So each record lies in
  one chunk, and page text is shuffled once.
- Inside a chunk a running window finds the next closer of each line, and
  records are assembled by grouping on it. Copies of a line (same file and line
  number) collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.functions.text import trim_control
from linkweave.functions.wikitext import (
    disambiguation_flag,
    redirect_flag,
    strict_article_flag,
    stub_flag,
)

OPEN_TAG = "<page>"
CLOSE_TAG = "</page>"

# Chunk size for locating record ends; large enough that the per-chunk
# summary stays small, small enough that a chunk is a modest task.
DEFAULT_CHUNK_LINES = 1 << 16


def closing_chunks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Where each chunk's lines belong: ``file``, ``chunk``, its ``last_close`` and the ``next_chunk`` with a closer."""
    closer = F.when(trim_control("line") == F.lit(CLOSE_TAG), F.col("line_no"))
    chunks = lines.groupBy("file", _chunk(chunk_lines)).agg(F.max(closer).alias("last_close"))
    later = Window.partitionBy("file").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn("next_chunk", F.min(F.when(F.col("last_close").isNotNull(), F.col("chunk"))).over(later))


def _chunk(chunk_lines: int) -> Column:
    return F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk")


def split_dump_records(lines: DataFrame, *, chunk_lines: int = DEFAULT_CHUNK_LINES,
                       keep_original: bool = False, chunks: DataFrame | None = None) -> DataFrame:
    """Cut dump lines (``file``, ``line_no``, ``line``) into page records.

    Each line is trimmed of U+0000..U+0020. A trimmed ``<page>`` opens a
    record (a second one inside an open record is appended), other lines
    are appended while a record is open, and a trimmed ``</page>`` is
    appended and closes the record; outside a record it alone forms the
    record ``</page>``. A record still open at the end of its file is
    dropped.

    Returns ``file``, ``end_line``, ``start_line`` (null for a lone closer),
    ``n_lines`` and ``record`` (trimmed lines joined with no separator); with
    ``keep_original`` also ``xml``, the original lines joined with LF.
    ``chunks`` is :func:`closing_chunks` of the same lines; a stored one has a
    known size, so Spark can broadcast it.
    """
    chunks = closing_chunks(lines, chunk_lines) if chunks is None else chunks
    trimmed = trim_control("line")
    owner = F.when(F.col("line_no") <= F.col("last_close"), F.col("chunk")).otherwise(F.col("next_chunk"))
    t = (lines.select("file", "line_no", "line", _chunk(chunk_lines)).join(chunks, ["file", "chunk"])
         .select("file", "line_no", "line", trimmed.alias("trimmed"), owner.alias("chunk")).where("chunk IS NOT NULL"))

    # Next closer at or after each line: a running min over the chunk read
    # backwards (linear, unlike a following frame).
    backwards = Window.partitionBy("file", "chunk").orderBy(F.desc("line_no")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("end_line", F.min(F.when(F.col("trimmed") == CLOSE_TAG, F.col("line_no"))).over(backwards))

    parts = [F.col("line_no"), F.col("trimmed")]
    if keep_original:
        parts.append(F.col("line"))
    seg = (t.groupBy("file", "chunk", "end_line")
           .agg(F.min(F.when(F.col("trimmed") == OPEN_TAG, F.col("line_no"))).alias("start_line"),
                F.collect_set(F.struct(*parts)).alias("parts")))
    first = F.coalesce(F.col("start_line"), F.col("end_line"))
    kept = F.array_sort(F.filter("parts", lambda p: p["line_no"] >= first))
    seg = seg.select("file", "end_line", "start_line", kept.alias("parts"))
    cols = [
        "file", "end_line", "start_line",
        F.size("parts").cast("long").alias("n_lines"),
        F.array_join(F.transform("parts", lambda p: p["trimmed"]), "").alias("record"),
    ]
    if keep_original:
        cols.append(F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("xml"))
    return seg.select(*cols)


def dump_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: ``n_lines`` (rows) and ``n_closers`` (lines that trim to ``</page>``)."""
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(trim_control("line") == F.lit(CLOSE_TAG)).alias("n_closers"))


# ------------------------------------------------------------------- parsing

# Fixed page schema: no inference pass over the data. Values stay strings;
# attributes are excluded so ``<text xml:space=...>`` reads as its content. A
# record is parsed inside an element of its own, whose other content
# (``_VALUE``, ``xs_any``) shows whether the record is a page and nothing else.
WRAPPER = "linkweave_record"
PAGE_SCHEMA = (
    "page array<struct<title:array<string>, ns:array<string>, id:string, "
    "revision:array<struct<id:string, timestamp:string, text:array<string>>>>>, "
    "_VALUE string, xs_any array<string>, _corrupt_record string")
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}
# The XML reader takes ``<Title>`` for ``<title>``; a prefix tells such names apart.
ELEMENTS = "(?:page|title|ns|id|revision|timestamp|text)"
OTHER_CASE = rf"<(/?)(?=(?i:{ELEMENTS})[\s/>])(?!{ELEMENTS}[\s/>])"
MARK = "linkweave_"


def _joined(parts: Column) -> Column:
    return F.coalesce(F.array_join(parts, ""), F.lit(""))


def parse_page_records(records: DataFrame, record_col: str = "record", *,
                       fail_on_malformed: bool = False) -> DataFrame:
    """Parse page XML records with a fixed schema.

    Adds ``is_parsed``: whether the record is one well-formed ``page`` element
    (white space and comments may surround it). Parsed records get ``title``,
    ``ns``, ``page_id``, ``revisions`` (``revision_id``, ``revision_ts``,
    ``text``) and ``text`` (the decoded revision texts joined in order). Elements
    given several times are joined, absent ones are ``""``; nothing is trimmed.
    With ``fail_on_malformed`` the first record that does not parse fails the job.
    """
    rec = F.col(record_col)
    has_other_case = rec.rlike(OTHER_CASE)
    marked = F.when(has_other_case, F.regexp_replace(rec, OTHER_CASE, f"<$1{MARK}")).otherwise(rec)
    parsed = F.from_xml(F.concat(F.lit(f"<{WRAPPER}>"), marked, F.lit(f"</{WRAPPER}>")), PAGE_SCHEMA, XML_OPTIONS)

    def unmarked(text: Column) -> Column:
        return F.when(has_other_case, F.regexp_replace(text, rf"<(/?){MARK}(?=(?i:{ELEMENTS})[\s/>])", "<$1")).otherwise(text)

    # Optimizers copy an expression into every use of its column, but not a generated one.
    df = records.withColumn("_record", F.explode(F.array(parsed))).withColumn("_page", F.get("_record.page", F.lit(0)))
    ok = (F.col("_record._corrupt_record").isNull() & (F.size("_record.page") == 1) & F.col("_record._VALUE").isNull()
          & F.col("_record.xs_any").isNull() & ~rec.contains(f"</{WRAPPER}"))
    df = df.withColumn("is_parsed", F.coalesce(ok, F.lit(False)))
    if fail_on_malformed:
        df = df.withColumn("is_parsed", F.when(
            ~F.col("is_parsed"), F.raise_error(F.concat(F.lit("malformed page record: "),
                                                        F.substring(rec, 1, 200)))
        ).otherwise(F.col("is_parsed")))
    revs = F.transform(F.coalesce(F.col("_page.revision"),
                                  F.array().cast("array<struct<id:string,timestamp:string,text:array<string>>>")),
                       lambda r: F.struct(
                           r["id"].try_cast("long").alias("revision_id"),
                           F.try_to_timestamp(r["timestamp"], F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("revision_ts"),
                           unmarked(_joined(r["text"])).alias("text")))

    def when_ok(c: Column) -> Column:
        return F.when(F.col("is_parsed"), c)

    return df.select(
        *[c for c in records.columns],
        "is_parsed",
        when_ok(unmarked(_joined(F.col("_page.title")))).alias("title"),
        when_ok(unmarked(_joined(F.col("_page.ns")))).alias("ns"),
        when_ok(F.col("_page.id").try_cast("long")).alias("page_id"),
        when_ok(revs).alias("revisions"),
        when_ok(F.array_join(F.transform(revs, lambda r: r["text"]), "")).alias("text"))


def parsed_pages(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Records that parse, with ``title``, ``ns``, ``page_id``, ``revisions``, ``text``."""
    return parse_page_records(records, record_col).where("is_parsed").drop("is_parsed")


def malformed_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Records that are not a well-formed XML ``page`` element (quarantine)."""
    return parse_page_records(records, record_col).where(~F.col("is_parsed")).select(
        *records.columns)


# ------------------------------------------------------------ classification

def with_page_flags(pages: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``is_stub``, ``is_redirect`` and ``is_disambiguation``."""
    t = F.col(text_col)
    return pages.select("*", stub_flag(t).alias("is_stub"),
                        redirect_flag(t).alias("is_redirect"),
                        disambiguation_flag(t).alias("is_disambiguation"))


def loose_articles(pages: DataFrame, text_col: str = "text") -> DataFrame:
    """Pages without stub, redirect or disambiguation markers (any namespace)."""
    t = F.col(text_col)
    return pages.where(~(stub_flag(t) | redirect_flag(t) | disambiguation_flag(t)))


def strict_articles(pages: DataFrame, text_col: str = "text", ns_col: str = "ns") -> DataFrame:
    """Loose articles that are also in namespace ``0`` and have non-empty text."""
    return pages.where(strict_article_flag(ns_col, text_col))
