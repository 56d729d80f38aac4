"""Page records cut from dump files while these are read.

Spark's text source cuts a file at every ``<page>`` and reads large files in
parts. Nearly all pieces hold one page: the rest of the ``<page>`` line, the
page, one ``</page>`` line, and whatever stands before the next page. Their
records are made where they are read, so no page text is shuffled.

Only pieces that can need a neighbour go another way: pages never closed or
opened twice, lone ``</page>`` lines, tags with other text on their line, and
the beginning of each file. They are put in order, cut into lines and handed to
:func:`linkweave.operators.pages.split_dump_records`, so all records are those
of reading the file line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.functions.text import trim_control
from linkweave.operators.pages import CLOSE_TAG, OPEN_TAG, split_dump_records
from linkweave.plans.common import stored

# U+0000..U+0020 within a line.
BLANK = r"[\x00-\x09\x0B-\x20]*"
CLOSE_LINE = rf"\n{BLANK}{CLOSE_TAG}{BLANK}"


def _pieces_with_neighbours(pieces: DataFrame) -> DataFrame:
    """``row_id`` of the pieces that can't be read by themselves, and of those next to them.

    One small row per part of a file tells where it begins and ends; a piece's
    neighbour is the next row of its part, or the first of the next part.
    """
    begins_line = F.col("value").rlike(rf"\A{BLANK}\n")
    whole = begins_line & F.col("value").rlike(rf"\n{BLANK}\z") & (
        F.regexp_count("value", F.lit(rf"{CLOSE_LINE}(?=\n)")) == 1)
    odd = F.when(~whole, F.struct("row_id", (~begins_line).alias("follows")))
    parts = stored(pieces.groupBy("file", "part").agg(
        F.min("row_id").alias("first"), F.max("row_id").alias("last"), F.collect_list(odd).alias("odd")), "dump-parts")
    order = Window.partitionBy("file").orderBy("part")
    parts = parts.select("first", "last", "odd", F.lead("first").over(order).alias("next"), F.lag("last").over(order).alias("previous"))
    ids = parts.select("*", F.explode("odd").alias("piece")).select(F.explode(F.array(
        F.col("piece.row_id"),
        F.when(F.col("piece.row_id") == F.col("last"), F.col("next")).otherwise(F.col("piece.row_id") + 1),
        F.when(F.col("piece.follows"), F.when(F.col("piece.row_id") == F.col("first"), F.col("previous"))
               .otherwise(F.col("piece.row_id") - 1)))).alias("row_id"))
    beginnings = parts.where("previous IS NULL").select(F.col("first").alias("row_id"))
    return stored(ids.union(beginnings).where("row_id IS NOT NULL").distinct(), "dump-pieces")


def _lines_of_pieces(pieces: DataFrame) -> DataFrame:
    """``file``, ``line_no``, ``line`` of pieces whose neighbours are there too, numbered among themselves."""
    order = Window.partitionBy("file").orderBy("part", "row_id")
    last_line = F.substring_index("value", "\n", -1)
    joined = pieces.select(
        "file", "part", "row_id", F.lead("row_id").over(order).isNull().alias("is_last"),
        F.coalesce(F.concat(F.lag(last_line).over(order), F.lit(OPEN_TAG)), F.lit("")).alias("before"), "value")
    lines = F.split(F.concat("before", "value"), "\n")
    lines = joined.select("file", "part", "row_id", F.when(F.col("is_last"), lines).otherwise(
        F.slice(lines, F.lit(1), F.size(lines) - 1)).alias("lines"))
    n_before = F.sum(F.size("lines")).over(order) - F.size("lines")
    return (lines.select("file", n_before.alias("n_before"), "lines").select("file", "n_before", F.posexplode("lines").alias("i", "line"))
            .select("file", (F.col("n_before") + F.col("i") + 1).alias("line_no"), "line"))


def read_dump_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Page records of dump files: ``file`` (full path), ``record_id`` and ``record``.

    Records are those of :func:`linkweave.operators.pages.split_dump_records`.
    ``record_id`` tells the records of a file apart and has no other meaning.
    Plain and bzip2 files are read in parts, gzip files whole.
    """
    pieces = spark.read.option("lineSep", OPEN_TAG).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row_id"), "value")
    apart = _pieces_with_neighbours(pieces)
    page = F.split("value", rf"{CLOSE_LINE}\n", 2)[0]
    flat = F.regexp_replace(trim_control(page), r"(?<![\x00-\x20])[\x00-\x20]*\n[\x00-\x20]*", "")
    whole = pieces.join(apart, "row_id", "left_anti").select(
        "file", F.col("row_id").alias("record_id"), F.concat(F.lit(OPEN_TAG), flat, F.lit(CLOSE_TAG)).alias("record"))
    others = split_dump_records(_lines_of_pieces(pieces.join(apart, "row_id", "left_semi")))
    return whole.union(others.select("file", -F.col("end_line"), "record"))
