"""Plain string expressions used by readers and writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a dump line loses at both ends, the set
# that a JVM string trim removes.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(col: Column | str) -> Column:
    """Trim U+0000..U+0020 at both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(_col(col), F.lit(CONTROL_CHARS))


def is_blank_title(col: Column | str) -> Column:
    """True when a title is empty after trimming U+0000..U+0020."""
    return trim_control(col) == F.lit("")


def strip_one_bracket_pair(col: Column | str) -> Column:
    """Remove one leading ``[[`` and one trailing ``]]`` when present.

    Exactly one pair goes: ``[[[[T]]`` becomes ``[[T``.
    """
    c = _col(col)
    head_off = F.when(c.startswith("[["), F.lit(2)).otherwise(F.lit(0))
    tail_off = F.when(F.length(c) - head_off >= 2,
                      F.when(c.endswith("]]"), F.lit(2)).otherwise(F.lit(0))).otherwise(F.lit(0))
    return F.substring(c, head_off + 1, F.length(c) - head_off - tail_off)


def flatten_lines(col: Column | str) -> Column:
    """Trim every line of a multi-line string of U+0000..U+0020 and join the
    lines with no separator (``foo⏎  bar`` becomes ``foobar``)."""
    c = _col(col)
    joined = F.regexp_replace(c, r"[\x00-\x20]*[\r\n][\x00-\x20]*", "")
    return trim_control(joined)
