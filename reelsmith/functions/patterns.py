"""Regular-expression helpers with the matching rules the cleaning rules assume.

Patterns are written for a backtracking engine with Unicode classes: ``\\s`` and
``\\d`` cover Unicode white space and digits and case folding is Unicode-aware
(the ``U`` flag), and ``.`` stops only at a line feed (the ``d`` flag).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flags(pattern: str, ignore_case: bool = False) -> str:
    """Prefix a pattern with the inline flags used throughout the library."""
    return ("(?iUd)" if ignore_case else "(?Ud)") + pattern


def first_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Leftmost match of ``pattern`` in ``text``; null when there is none."""
    return F.regexp_substr(text, F.lit(flags(pattern, ignore_case)))


def contains(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """True when ``pattern`` matches somewhere in ``text``."""
    return text.rlike(flags(pattern, ignore_case))


def full_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """True when ``pattern`` matches the whole of ``text``."""
    return text.rlike(flags("^(?:" + pattern + ")$", ignore_case))


def replace_all(text: Column, pattern: str, replacement: str, ignore_case: bool = False) -> Column:
    """Replace every match; ``$`` in ``replacement`` is taken literally."""
    return F.regexp_replace(text, F.lit(flags(pattern, ignore_case)), F.lit(replacement.replace("$", "\\$")))


def group(text: Column, pattern: str, index: int) -> Column:
    """Group ``index`` of the first match; empty text when absent or not matched."""
    return F.regexp_extract(text, flags(pattern), index)
