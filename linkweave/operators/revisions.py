"""Current revisions per title and the article link graph they imply.

A page table keyed by title keeps one current revision: the latest
timestamp, ties broken by the larger revision id. Merging is a ``max_by``
aggregate, which combines partially on the map side, so a title repeated in
many records never gathers all of them in one task; merging the same input
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.functions.text import is_blank_title
from linkweave.functions.wikitext import link_targets, strict_article_flag
from linkweave.operators.links import restrict_targets
from linkweave.session import OwnedFolder, grows
from linkweave.sources.bucket_table import BucketTable

PAGE_COLUMNS = ["title", "page_id", "ns", "revision_id", "revision_ts", "text"]
PAGE_SCHEMA = "title string, page_id long, ns string, revision_id long, revision_ts timestamp, text string"


def revision_rows(parsed: DataFrame) -> DataFrame:
    """Explode parsed records into one row per revision, keyed by the record's title."""
    return parsed.select("title", "page_id", "ns", F.explode("revisions").alias("r")).select(
        "title", "page_id", "ns", F.col("r.revision_id").alias("revision_id"),
        F.col("r.revision_ts").alias("revision_ts"), F.col("r.text").alias("text"))


def latest_revisions(rows: DataFrame, *more_keys: str) -> DataFrame:
    """One row per title: its revision with the latest timestamp, then larger id, namespace and text.

    ``more_keys`` are columns that follow from the title and are kept.
    """
    payload = F.struct(*[F.col(c) for c in PAGE_COLUMNS[1:]])
    order = F.struct("revision_ts", "revision_id", "ns", "text")
    best = rows.groupBy(*more_keys, "title").agg(F.max_by(payload, order).alias("p"))
    return best.select(*more_keys, "title", *[F.col(f"p.{c}").alias(c) for c in PAGE_COLUMNS[1:]])


def article_links(current: DataFrame) -> DataFrame:
    """Distinct links of titles whose current revision is a strict article."""
    arts = current.where(strict_article_flag("ns", "text") & ~is_blank_title("title"))
    return (arts.select(F.col("title").alias("src"), F.explode(link_targets("text")).alias("dst"))
            .distinct())


def replace_links(old_links: DataFrame, changed: DataFrame) -> DataFrame:
    """Update a link table keyed by source title with changed current revisions.

    ``changed`` holds the new current rows of the titles a batch touched.
    Their old links are removed; titles that are still (or now) articles get
    their new links; titles that stopped being articles keep none.
    """
    kept = old_links.join(grows(changed.select(F.col("title").alias("src"))), "src", "left_anti")
    return kept.unionByName(article_links(changed))


def _at_each_time(revisions: DataFrame, value: Column, name: str) -> DataFrame:
    """``value`` of the one revision that counts for each ``title`` and timestamp ``since``."""
    return (revisions.where(F.col("revision_ts").isNotNull()).groupBy("title", F.col("revision_ts").alias("since"))
            .agg(F.max_by(value, F.struct("revision_id", "ns", "text")).alias(name)))


def article_spans(revisions: DataFrame) -> DataFrame:
    """From when until when each title was a strict article: ``title``, ``since``, ``until``, a row for each revision.

    Revisions count as in :func:`link_spans`, but blank titles stay.
    """
    held = _at_each_time(revisions, strict_article_flag("ns", "text"), "is_article")
    until = F.lead("since").over(Window.partitionBy("title").orderBy("since"))
    return held.withColumn("until", until).where("is_article").select("title", "since", "until")


def utc_year(timestamp: str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int")))


def at_year_ends(spans: DataFrame, last: int | None) -> DataFrame:
    """Spans with a row for each ``year`` at whose end they hold, up to the year ``last``."""
    until = F.coalesce(utc_year("until") - 1, F.lit(last).cast("int"))
    years = F.when(utc_year("since") <= until, F.sequence(utc_year("since"), until))
    return spans.withColumn("year", F.explode(years))


def link_spans(revisions: DataFrame) -> DataFrame:
    """From when until when each article linked to each title: ``src``, ``dst``, ``since``, ``until``.

    A revision holds until the title's next later one; of several with one
    timestamp that with the largest id, then namespace, then text counts. While
    it isn't a strict article it links to nothing. A link that the next revision
    keeps goes on; ``until`` is null while it stands. Revisions without a
    timestamp and titles blank after trimming are left out.
    """
    targets = F.when(strict_article_flag("ns", "text"), link_targets("text")).otherwise(F.array().cast("array<string>"))
    at_once = _at_each_time(revisions.where(~is_blank_title("title")), targets, "dsts").withColumnRenamed("title", "src")
    order = Window.partitionBy("src").orderBy("since")
    # Windows come before the targets are unfolded: Spark would run them after an explode of the same select.
    numbered = at_once.withColumns({"until": F.lead("since").over(order), "n": F.row_number().over(order)})
    held = numbered.select("src", "since", "until", "n", F.explode("dsts").alias("dst"))
    # Revisions in a row that hold a link have the same difference of their numbers in both orders.
    in_row = F.col("n") - F.row_number().over(Window.partitionBy("src", "dst").orderBy("since"))
    return (held.withColumn("span", in_row).groupBy("src", "dst", "span")
            .agg(F.min("since").alias("since"), F.max_by("until", "n").alias("until")).drop("span"))


def page_table(spark, path: str) -> BucketTable:
    """Stored current revisions, in buckets by title."""
    return BucketTable(spark, path, "title", PAGE_SCHEMA)


def link_table(spark, path: str) -> BucketTable:
    """Stored links of the current revisions, in buckets by source title."""
    return BucketTable(spark, path, "src", "src string, dst string")


def upsert_page_table(spark, table_path: str, parsed_records: DataFrame) -> DataFrame:
    """Merge parsed page records into the page table at ``table_path``.

    Only buckets that hold titles of the records are read and rewritten.
    Returns the new current table. Replaying records already merged leaves
    every row as it was.
    """
    table, work = page_table(spark, table_path), OwnedFolder(spark, "incoming-revisions")
    incoming = work.store(latest_revisions(revision_rows(parsed_records)))
    touched = table.buckets_of(incoming)
    # A title has at most two rows here, so all of a bucket can be merged where it is written.
    rows = table.dealt(table.read(buckets=touched).unionByName(incoming))
    table.replace(touched, latest_revisions(rows, "bucket"))
    work.release()
    return table.read()


def _changed_pages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` whose title is new or has another current revision than ``before``."""
    marks = ["revision_id", "revision_ts", "ns", F.sha2("text", 256).alias("text_hash")]
    old = before.select("title", F.struct(*marks).alias("_old"))
    return after.join(grows(old), "title", "left").where(~F.struct(*marks).eqNullSafe(F.col("_old"))).select(*PAGE_COLUMNS)


def upsert_link_table(spark, links_path: str, page_table_before: DataFrame | None,
                      page_table_after: DataFrame) -> DataFrame:
    """Bring the link table at ``links_path`` in line with a merged page table.

    Only buckets that hold titles whose current revision changed are rewritten.
    """
    table, work = link_table(spark, links_path), OwnedFolder(spark, "changed-pages")
    after = page_table_after.select(*PAGE_COLUMNS)
    changed = work.store(after if page_table_before is None else _changed_pages(page_table_before, after))
    touched = table.buckets_of(changed.select(F.col("title").alias("src")))
    table.replace(touched, table.dealt(replace_links(table.read(buckets=touched), changed)))
    work.release()
    return table.read()


def catch_up_links(spark, table_path: str, links_path: str) -> DataFrame:
    """Bring the link table up to the page table's latest version.

    Version n of the links belongs to version n of the pages, so links that a
    stopped run didn't write are made up for, one page version at a time. Of
    the pages only buckets that a version wrote are compared.
    """
    pages, links = page_table(spark, table_path), link_table(spark, links_path)
    for v in range(links.latest_version() + 1, pages.latest_version() + 1):
        written = pages.rewritten(v)
        upsert_link_table(spark, links_path, pages.read(v - 1, written), pages.read(v, written))
    return links.read()


def current_article_edges(spark, table_path: str, links_path: str) -> DataFrame:
    """Stored links whose target is, exactly, the title of a current strict article."""
    current = page_table(spark, table_path).read()
    return restrict_targets(link_table(spark, links_path).read(), current.where(strict_article_flag("ns", "text")))
