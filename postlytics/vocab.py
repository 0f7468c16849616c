"""Fixed vocabularies and loaders for the lookup lists kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms the collector tracks; a post is kept when its text mentions one of them.
TRACKED_TERMS = ("corona", "covid-19", "virus", "SARS-CoV-2")

# Words counted as donation mentions by the keyword reports.
DONATION_WORDS = ("donated", "donate", "donation", "contribute")

# Topic the collector publishes to and the stream job reads.
TRACKED_TOPIC = "tracked_posts"

# Lookup lists (country names, stop words) are small by nature.  They are
# shipped to every task, so their size is checked before that happens.
MAX_LIST_ENTRIES = 100_000


def bounded_values(df: DataFrame, column: str, limit: int = MAX_LIST_ENTRIES) -> list[str]:
    """Distinct non-null values of one column of a small lookup table.

    Raises ``ValueError`` when the table holds more than ``limit`` distinct
    values, instead of pulling an unbounded list onto the Spark driver.
    """
    values = (
        df.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(values) > limit:
        raise ValueError(
            f"lookup list {column!r} has more than {limit} distinct entries; "
            "raise the limit only if every task can hold it"
        )
    return sorted(row[0] for row in values)


def load_stop_words(df: DataFrame, limit: int = MAX_LIST_ENTRIES) -> list[str] | DataFrame:
    """Stop words that can affect results.

    Only lower-case ASCII words of three or more letters can ever match a kept
    token, so the rest of the table is dropped first.  Up to ``limit``
    distinct words come back as a list that every task holds as a hash set;
    a longer list comes back as a one-column DataFrame ``word``, which the
    word extraction then applies with a join instead.
    """
    kept = df.where(F.col("word").rlike(r"\A[a-z]{3,}\z")).select("word").distinct()
    try:
        return bounded_values(kept, "word", limit)
    except ValueError:
        return kept
