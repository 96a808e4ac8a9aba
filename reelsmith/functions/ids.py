"""Identifiers taken from links."""

from __future__ import annotations

from pyspark.sql import Column

from reelsmith.functions import patterns

# A film-database title id: lower-case "tt" and seven digits; further digits are ignored.
TITLE_ID = r"tt\d{7}"


def title_id(link: Column) -> Column:
    """The leftmost ``tt`` + seven digits in the link, null when absent."""
    return patterns.first_match(link, TITLE_ID)
