"""Numbers, flags and times read from text columns.

Lenient readers turn anything that is not a plain number into null. Validators
say whether a strict conversion would succeed, so bad values can be listed
before a job fails on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# The same with an optional exponent.
SCIENTIFIC = DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
WHOLE = r"[+-]?[0-9]+"
SIGNED_DIGITS = r"-?[0-9]+"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _is(text: Column, pattern: str) -> Column:
    return text.rlike(r"\A" + pattern + r"\z")


def lenient_double(text: Column) -> Column:
    """A decimal number (exponent allowed) as DOUBLE; other text, blanks and null give null."""
    return F.when(_is(text, SCIENTIFIC), text.try_cast("double"))


def lenient_whole(text: Column) -> Column:
    """A whole number as BIGINT; fractions and other text give null."""
    return F.when(_is(text, WHOLE), text.try_cast("bigint"))


def is_signed_digits(text: Column) -> Column:
    return F.coalesce(_is(text, SIGNED_DIGITS), F.lit(False))


def is_decimal(text: Column) -> Column:
    return F.coalesce(_is(text, DECIMAL), F.lit(False))


def is_scientific(text: Column) -> Column:
    return F.coalesce(_is(text, SCIENTIFIC), F.lit(False))


def is_iso_date(text: Column) -> Column:
    """A valid calendar date written YYYY-MM-DD."""
    return F.coalesce(_is(text, ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def decimal_to_whole(text: Column) -> Column:
    """Strictly convert decimal text to BIGINT, dropping any fraction."""
    return text.cast("decimal(38,10)").cast("bigint")


def flag(text: Column, true_text: str = "True") -> Column:
    """True exactly when the text equals ``true_text``; null gives false."""
    return text.eqNullSafe(true_text)


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a zone-less timestamp of the UTC wall-clock time.

    Adding seconds to a zone-less epoch keeps the result independent of the
    session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch)
