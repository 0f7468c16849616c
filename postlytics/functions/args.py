"""URL-style arguments of the report queries.

Reports accept arguments as they appear in a request path, such as
``united_states`` or ``apr_03_2020``.  These helpers turn them into the
stored spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def country_argument(arg: str) -> str:
    """Underscores become spaces; case is resolved against the name list."""
    return arg.replace("_", " ")


def resolve_country_argument(countries: DataFrame, arg: str) -> DataFrame:
    """Listed names equal to the argument ignoring case (at most one distinct).

    Returns a one-column DataFrame ``country``; empty when nothing matches.
    """
    wanted = country_argument(arg).lower()
    return (
        countries.where(F.lower(F.col("country")) == F.lit(wanted))
        .select("country")
        .distinct()
    )


def day_argument(arg: str) -> str:
    """Day label from an argument such as ``apr_03_2020`` (``Apr 03, 2020``).

    Underscores become spaces, the first character is upper-cased and the rest
    lower-cased, and a comma goes after the sixth character, so a day written
    with one digit (``apr_3_2020``) gives a label that matches nothing.
    """
    spaced = arg.replace("_", " ")
    cased = spaced[:1].upper() + spaced[1:].lower()
    return cased[:6] + "," + cased[6:]
