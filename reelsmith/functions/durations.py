"""Running times written as free text, turned into minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsmith.functions import patterns

# Hours with optional minutes ("1h 30m", "2 hours"), or plain minutes ("102 min").
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def minutes(text: Column) -> Column:
    """Minutes as DOUBLE: the minutes group when it is not 0, else hours x 60 + minutes.

    Missing groups count 0, so text without a match gives 0; null text gives null.
    """
    hours, extra, plain = (
        F.coalesce(patterns.group(text, DURATION, index).try_cast("double"), F.lit(0.0)) for index in (1, 2, 3)
    )
    return F.when(text.isNotNull(), F.when(plain != 0, plain).otherwise(hours * 60 + extra))


def is_minutes_only(text: Column) -> Column:
    """The whole text is a number of minutes, like ``102 minutes`` (ignoring case)."""
    return text.rlike(patterns.flags(r"^\d*\s*minutes$", ignore_case=True))


def starts_with_minutes(text: Column) -> Column:
    """The text starts with digits then ``m``, like ``102 min`` (ignoring case)."""
    return text.rlike(patterns.flags(r"^\d*\s*m", ignore_case=True))
