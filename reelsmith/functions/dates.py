"""Release dates written as free text.

Four shapes are tried, leftmost match first and the lower-numbered shape first
at one position:

1. ``July 11, 1990`` -- full month name, a two-digit day 10-39, a year
2. ``1990-07-11`` -- any single character between the parts
3. ``July 1990`` -- the first of that month
4. ``1990`` -- January 1 of that year

A day 1-9 fits neither full shape, so ``July 4, 1990`` falls through to the year.
Impossible dates (``February 30, 1990``, year 0) give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions import patterns

# The English month names, capitalised, as matched in shapes 1 and 3.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"

# The four date shapes, in priority order.
DATE_SHAPES = (
    _MONTH + r"\s[123]\d,\s\d{4}",
    r"\d{4}.[01]\d.[123]\d",
    _MONTH + r"\s\d{4}",
    r"\d{4}",
)


def date_match(text: Column, ignore_case: bool = False) -> Column:
    """The leftmost text matching any of the four shapes, null when none."""
    return patterns.first_match(text, "(?:" + "|".join(DATE_SHAPES) + ")", ignore_case)


def date_shape(match: Column, ignore_case: bool = False) -> Column:
    """Which shape (1-4) a matched text has; null for a null match."""
    result = F.lit(None).cast("int")
    for number in range(len(DATE_SHAPES), 0, -1):
        result = F.when(patterns.full_match(match, DATE_SHAPES[number - 1], ignore_case), F.lit(number)).otherwise(result)
    return result


def release_date(text: Column) -> Column:
    """Parse the first date-like text (case-sensitive) to a DATE."""
    return date_from_match(date_match(text))


def date_from_match(match: Column) -> Column:
    """The DATE a text found by ``date_match`` stands for; null when impossible."""
    shape = date_shape(match)
    spaced = F.regexp_replace(match, patterns.flags(r"\s"), " ")
    numeric = F.concat_ws("-", F.substring(match, 1, 4), F.substring(match, 6, 2), F.substring(match, 9, 2))
    parsed = (
        F.when(shape == 1, F.try_to_date(spaced, "MMMM d, yyyy"))
        .when(shape == 2, F.try_to_date(numeric, "yyyy-MM-dd"))
        .when(shape == 3, F.try_to_date(spaced, "MMMM yyyy"))
        .when(shape == 4, F.try_to_date(match, "yyyy"))
    )
    return F.when(F.year(parsed) >= 1, parsed)
