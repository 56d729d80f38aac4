"""Wikitext expressions: page flags, link targets and category names.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link span runs from ``[[`` to the next ``]]`` with no nesting. The
# ``|.*`` branch swallows the rest of the text after an unclosed opener: it
# ends the scan and keeps the match linear instead of quadratic in the
# number of unclosed openers.
LINK_SPAN = r"(?s)\[\[(?:(.*?)\]\]|.*)"
# Category spans open with the case-sensitive ``[[Category:``.
CATEGORY_SPAN = r"(?s)\[\[Category:(?:(.*?)\]\]|.*)"

# Page-flag patterns on lower-cased text, literal and unanchored.
STUB_MARKERS = ("stub}}", "wikipedia:stub")
REDIRECT_MARKER = "#redirect"
DISAMBIGUATION_PATTERN = r"\{\{disambig[A-Za-z0-9_]*\}\}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stub_flag(text: Column | str) -> Column:
    """Lower-cased text holds ``stub}}`` or ``wikipedia:stub``."""
    low = F.lower(_col(text))
    return low.contains(STUB_MARKERS[0]) | low.contains(STUB_MARKERS[1])


def redirect_flag(text: Column | str) -> Column:
    """Lower-cased text holds ``#redirect`` anywhere."""
    return F.lower(_col(text)).contains(REDIRECT_MARKER)


def disambiguation_flag(text: Column | str) -> Column:
    """Lower-cased text holds ``{{disambig`` + word characters + ``}}``."""
    return F.lower(_col(text)).rlike(DISAMBIGUATION_PATTERN)


def loose_article_flag(text: Column | str) -> Column:
    """No stub, redirect or disambiguation marker (namespace not tested)."""
    return ~(stub_flag(text) | redirect_flag(text) | disambiguation_flag(text))


def strict_article_flag(ns: Column | str, text: Column | str) -> Column:
    """Main namespace, non-empty text and no page-kind marker."""
    t = _col(text)
    return (_col(ns) == F.lit("0")) & (t != F.lit("")) & loose_article_flag(t)


def link_targets(text: Column | str) -> Column:
    """Distinct link targets of a wikitext, as ``array<string>``.

    Spans that are empty or hold ``:`` anywhere are dropped; the rest are cut
    at the first ``|``, then at the first ``#``, dropped when empty, and lose
    CR and LF. Self-links and red links stay.
    """
    spans = F.regexp_extract_all(_col(text), F.lit(LINK_SPAN), 1)
    kept = F.filter(spans, lambda s: (s != F.lit("")) & ~s.contains(":"))
    cut = F.transform(kept, lambda s: F.substring_index(F.substring_index(s, "|", 1), "#", 1))
    nonempty = F.filter(cut, lambda s: s != F.lit(""))
    return F.array_distinct(F.transform(nonempty, lambda s: F.translate(s, "\n\r", "")))


def first_link_target(text: Column | str) -> Column:
    """The first link target of a wikitext by :func:`link_targets` rules."""
    spans = F.regexp_extract_all(_col(text), F.lit(LINK_SPAN), 1)
    kept = F.filter(spans, lambda s: (s != F.lit("")) & ~s.contains(":"))
    cut = F.transform(kept, lambda s: F.substring_index(F.substring_index(s, "|", 1), "#", 1))
    nonempty = F.filter(cut, lambda s: s != F.lit(""))
    return F.translate(F.get(nonempty, 0), "\n\r", "")


def category_names(text: Column | str) -> Column:
    """Distinct category names of a wikitext, as ``array<string>``.

    Empty spans are dropped; a span is cut at its first ``|`` unless that is
    its first character; CR and LF are deleted; ``#``, ``:`` and spaces stay.
    """
    spans = F.regexp_extract_all(_col(text), F.lit(CATEGORY_SPAN), 1)
    kept = F.filter(spans, lambda s: s != F.lit(""))
    cut = F.transform(
        kept,
        lambda s: F.translate(
            F.when(F.instr(s, "|") > 1, F.substring_index(s, "|", 1)).otherwise(s), "\n\r", ""))
    return F.array_distinct(cut)
