"""Column expressions shared by the operators."""

from linkweave.functions.text import (
    CONTROL_CHARS,
    flatten_lines,
    is_blank_title,
    strip_one_bracket_pair,
    trim_control,
)
from linkweave.functions.wikitext import (
    category_names,
    disambiguation_flag,
    link_targets,
    redirect_flag,
    stub_flag,
)

__all__ = [
    "CONTROL_CHARS",
    "category_names",
    "flatten_lines",
    "disambiguation_flag",
    "is_blank_title",
    "link_targets",
    "redirect_flag",
    "strip_one_bracket_pair",
    "stub_flag",
    "trim_control",
]
