"""Location expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def country_candidate(location: Column) -> Column:
    """Last comma-separated field of a location, without padding.

    Trailing commas are removed first, so "India," gives "India"; a location
    with no comma is taken whole.  Only the space character is trimmed.
    """
    without_trailing = F.regexp_replace(location, r",+\z", "")
    return F.trim(F.substring_index(without_trailing, ",", -1))


def commas_only(location: Column) -> Column:
    """True for a location made only of one or more commas."""
    return F.coalesce(location.rlike(r"\A,+\z"), F.lit(False))
