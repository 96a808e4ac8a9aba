"""Dollar amounts written as free text, such as ``$21.5 million`` or ``$ 12,345,678``.

Two shapes are recognised, matched ignoring case, leftmost match first and the
worded shape first at one position. Whatever precedes ``$`` is ignored, so
``HK$`` and ``US$`` amounts read as dollars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions import patterns

# A number followed by million/billion, also the misspellings millon/billon.
WORDED_AMOUNT = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# Digits grouped in threes by commas or dots, not followed by a million/billion word.
GROUPED_AMOUNT = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
# A range such as "$10–12 million": from the first $ to the last dash that is not
# followed by a lower-case letter (case-sensitive); replaced by a single $.
AMOUNT_RANGE = r"\$.*[-—–](?![a-z])"
# A bracketed citation mark such as "[3]" and the blanks after it.
CITATION_MARK = r"\[\d+\]\s*"


def collapse_ranges(text: Column) -> Column:
    """Rewrite a money range to its upper end: ``$10–12 million`` -> ``$12 million``."""
    return patterns.replace_all(text, AMOUNT_RANGE, "$")


def strip_citations(text: Column) -> Column:
    """Remove citation marks: ``$4 [1] million`` -> ``$4 million``."""
    return patterns.replace_all(text, CITATION_MARK, "")


def amount_match(text: Column) -> Column:
    """The leftmost worded or grouped amount in the text, null when there is none."""
    return patterns.first_match(text, f"(?:{WORDED_AMOUNT}|{GROUPED_AMOUNT})", ignore_case=True)


def has_worded_amount(text: Column) -> Column:
    return patterns.contains(text, WORDED_AMOUNT, ignore_case=True)


def has_grouped_amount(text: Column) -> Column:
    return patterns.contains(text, GROUPED_AMOUNT, ignore_case=True)


def dollars(text: Column) -> Column:
    """Parse the first amount in the text to a DOUBLE number of dollars (see ``dollars_from_match``)."""
    return dollars_from_match(amount_match(text))


def dollars_from_match(match: Column) -> Column:
    """Dollars from an amount already found by ``amount_match``.

    Worded amounts: drop ``$``, blanks and letters, then scale by 10^6 (million)
    or 10^9 (billion). Grouped amounts: drop ``$`` and commas only, so a dot stays
    a decimal point; ``$1.234.567`` is then not a number and gives null.
    """
    worded = patterns.full_match(match, WORDED_AMOUNT, ignore_case=True)
    billions = patterns.contains(match, r"billi?on$", ignore_case=True)
    worded_number = F.regexp_replace(match, patterns.flags(r"[$\s]|[a-zA-Z]"), "").try_cast("double")
    grouped_number = F.regexp_replace(match, patterns.flags(r"[$,\s]"), "").try_cast("double")
    scale = F.when(billions, F.lit(1e9)).otherwise(F.lit(1e6))
    return F.when(worded, worded_number * scale).otherwise(grouped_number)
