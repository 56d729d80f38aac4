"""Column expressions over whole texts that Spark runs without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def new_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_names_free(rows: DataFrame, names: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(rows)`` while columns of ``rows`` that have one of ``names`` bear others; they get theirs back."""
    renamed = {c: new_name(rows, f"{c}_of_input") for c in rows.columns if c.lower() in names}
    return work(rows.withColumnsRenamed(renamed)).withColumnsRenamed({new: old for old, new in renamed.items()})
