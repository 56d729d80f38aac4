"""Parsers of the text layouts that link, category and seed files use.

Each parser takes a DataFrame with a string column of lines (``line``) and
returns a distinct relation. Lines that a layout cannot read are skipped;
the ``*_rejects`` functions return them so jobs can count or report them,
and ``fail_on_reject=True`` makes the parse fail on the first such line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions.text import strip_one_bracket_pair

TAB = "\t"
TITLE_SEP = ":::"
LIST_SEP = "---"


def _checked(line: Column, bad: Column, message: str) -> Column:
    """``line``, raising ``message`` instead on rows where ``bad`` holds."""
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(line)


# ---------------------------------------------------------------- tab layout

def _tab_split(line: Column) -> tuple[Column, Column]:
    src = F.substring_index(line, TAB, 1)
    rest = F.substr(line, F.instr(line, TAB) + 1)
    return src, rest


def tab_link_rejects(lines: DataFrame) -> DataFrame:
    """Lines of the tab layout that hold no tab (no links to read)."""
    return lines.where(F.instr("line", TAB) == 0)


def parse_tab_links(lines: DataFrame, *, fail_on_reject: bool = False) -> DataFrame:
    """Tab layout ``Source<TAB>[[T1]]<TAB>[[T2]]...`` to distinct ``src``, ``dst``.

    The source is everything before the first tab, untrimmed. The rest
    splits at every tab; empty fields are dropped and each field loses one
    leading ``[[`` and one trailing ``]]``. Lines without a tab are skipped.
    """
    if fail_on_reject:
        lines = lines.withColumn("line", _checked(
            F.col("line"), F.instr("line", TAB) == 0, "tab link line without a tab"))
    line = F.col("line")
    src, rest = _tab_split(line)
    fields = F.filter(F.split(rest, TAB, -1), lambda f: f != F.lit(""))
    return (lines.where(F.instr(line, TAB) > 0)
            .select(src.alias("src"), F.explode(fields).alias("field"))
            .select("src", strip_one_bracket_pair("field").alias("dst"))
            .distinct())


# ---------------------------------------------------------- delimited layout

def split_delimited(line: Column) -> tuple[Column, Column]:
    """The key of a delimited line and its items."""
    pos = F.instr(line, TITLE_SEP)
    head = F.substring(line, F.lit(1), pos - 1)
    tail = F.substr(line, pos + len(TITLE_SEP))
    items = F.filter(F.split(tail, LIST_SEP, -1), lambda x: x != F.lit(""))
    return head, items


def delimited_rejects(lines: DataFrame) -> DataFrame:
    """Lines of the delimited layout that hold no ``:::``."""
    return lines.where(F.instr("line", TITLE_SEP) == 0)


def parse_delimited(lines: DataFrame, key: str, value: str, *,
                    fail_on_reject: bool = False) -> DataFrame:
    """Delimited layout ``Key:::V1---V2...`` to distinct ``key``, ``value``.

    The line splits at its first ``:::``; the rest splits at each
    non-overlapping ``---`` from the left, and empty pieces are dropped.
    Lines without ``:::`` are skipped.
    """
    if fail_on_reject:
        lines = lines.withColumn("line", _checked(
            F.col("line"), F.instr("line", TITLE_SEP) == 0, "delimited line without :::"))
    line = F.col("line")
    has_sep = F.instr(line, TITLE_SEP) > 0
    head, items = split_delimited(line)
    return (lines.where(has_sep)
            .select(head.alias(key), F.explode(items).alias(value))
            .distinct())


def parse_delimited_links(lines: DataFrame, *, fail_on_reject: bool = False) -> DataFrame:
    """Delimited link lines ``Source:::T1---T2`` to distinct ``src``, ``dst``."""
    return parse_delimited(lines, "src", "dst", fail_on_reject=fail_on_reject)


def parse_category_lines(lines: DataFrame, *, fail_on_reject: bool = False) -> DataFrame:
    """Delimited category lines ``Title:::C1---C2`` to distinct ``title``, ``category``.

    A category keeps its spaces and any tab inside it.
    """
    return parse_delimited(lines, "title", "category", fail_on_reject=fail_on_reject)


# ----------------------------------------------------------------- seed lists

def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Seed list lines (``topic``, ``line``) to distinct ``topic``, ``page``.

    Each line loses one trailing CR and is otherwise unchanged, so a blank
    line is the title ``""`` and ``X `` differs from ``X``.
    """
    line = F.col("line")
    page = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)
                  ).otherwise(line)
    return lines.select("topic", page.alias("page")).distinct()


# -------------------------------------------------------------- rank settings

def parse_topic_settings(settings: DataFrame) -> DataFrame:
    """Split each setting's comma-separated topic list into ordered topics.

    Pieces are not trimmed, so a space after a comma stays at the start of
    the next topic; empty pieces are dropped. Returns ``setting_id``,
    ``position`` (from 1), ``topic``, ``rounds``, ``reset_weight``.
    """
    pieces = F.filter(F.split("topics", ",", -1), lambda x: x != F.lit(""))
    return settings.select(
        "setting_id", F.posexplode(pieces).alias("pos", "topic"), "rounds", "reset_weight"
    ).select("setting_id", (F.col("pos") + 1).cast("int").alias("position"), "topic",
             F.col("rounds").cast("int").alias("rounds"),
             F.col("reset_weight").cast("double").alias("reset_weight"))


# ---------------------------------------------------------------- rank files

def parse_rank_lines(lines: DataFrame, layout: str = "delimited", keep: tuple[str, ...] = ()) -> DataFrame:
    """Saved rank lines to the columns of ``keep``, ``page`` and ``rank``.

    ``delimited``: ``title:::rank``, split at the last ``:::``. ``tab``:
    ``[[title]]<TAB>rank``, split at the last tab, losing one bracket pair.
    Lines that do not hold a number after the separator are skipped.
    """
    line = F.col("line")
    sep = TITLE_SEP if layout == "delimited" else TAB
    if layout not in ("delimited", "tab"):
        raise ValueError(f"unknown rank layout {layout!r}")
    value = F.substring_index(line, sep, -1)
    head = F.substring(line, F.lit(1), F.length(line) - F.length(value) - len(sep))
    page = head if layout == "delimited" else strip_one_bracket_pair(head)
    return (lines.where(F.instr(line, sep) > 0)
            .select(*keep, page.alias("page"), value.try_cast("double").alias("rank"))
            .where(F.col("rank").isNotNull()))


def read_rank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of saved runs: ``run``, ``layout``, ``line`` (see ``sinks.save_rank_runs``)."""
    return (spark.read.schema("value string, layout string, run string").option("lineSep", "\n").text(path)
            .select("run", "layout", F.col("value").alias("line")))


def read_rank_runs(spark: SparkSession, path: str) -> DataFrame:
    """Saved global and topic ranks: ``run``, ``page``, ``rank``; lines without a rank are skipped."""
    lines = read_rank_lines(spark, path)
    parts = [parse_rank_lines(lines.where(F.col("layout") == x), x, ("run",)) for x in ("delimited", "tab")]
    return parts[0].unionByName(parts[1])
