"""Day expressions: creation times, epoch milliseconds and day labels.

Days are computed from the instant's epoch value, so they are UTC dates
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation time without its weekday, e.g. "Apr 03 08:01:03 +0000 2020".
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Largest epoch millisecond value accepted: 9999-12-31T23:59:59.999Z.
MAX_EPOCH_MS = 253402300799999

# Stored day label, e.g. "Apr 03, 2020".
DAY_LABEL_FORMAT = "MMM dd, yyyy"
DAY_LABEL_SHAPE = r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2}, [0-9]{4}\z"

_MS_PER_DAY = 86_400_000


def utc_day_of_epoch_ms(ms: Column) -> Column:
    """UTC date of an epoch millisecond count (a long)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(_MS_PER_DAY)).cast("int"))


def created_ms(created_at: Column) -> Column:
    """Epoch milliseconds of a creation time such as ``Fri Apr 03 08:01:03 +0000 2020``.

    The weekday is cut off unchecked; null when the rest does not parse.
    """
    instant = F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(CREATED_AT_FORMAT))
    shaped = created_at.rlike(r"\A[A-Za-z]{3} ")
    return F.when(shaped, F.unix_millis(instant))


def day_from_created_at(created_at: Column) -> Column:
    """UTC day of a creation time; null when it does not parse."""
    return utc_day_of_epoch_ms(created_ms(created_at))


def epoch_ms(timestamp_ms: Column) -> Column:
    """Epoch milliseconds from a plain decimal string in the accepted range."""
    digits = timestamp_ms.rlike(r"\A[0-9]+\z")
    value = F.when(digits, timestamp_ms.try_cast("decimal(38,0)"))
    in_range = value <= F.lit(MAX_EPOCH_MS)
    return F.when(in_range, value.cast("long"))


def day_from_epoch_ms(timestamp_ms: Column) -> Column:
    """UTC day of ``timestamp_ms``; null when it is not a usable integer."""
    return utc_day_of_epoch_ms(epoch_ms(timestamp_ms))


def day_label(day: Column) -> Column:
    """Stored label of a date, e.g. 2020-04-03 gives ``Apr 03, 2020``."""
    return F.date_format(day, DAY_LABEL_FORMAT)


def day_from_label(label: Column) -> Column:
    """Date named by a well-formed label such as ``Apr 03, 2020``, else null."""
    return F.when(label.rlike(DAY_LABEL_SHAPE), F.try_to_date(label, DAY_LABEL_FORMAT))


def created_instant(created_at: Column, timestamp_ms: Column) -> Column:
    """The instant that gives a post its day: its creation time, else its epoch milliseconds."""
    return F.timestamp_millis(F.coalesce(created_ms(created_at), epoch_ms(timestamp_ms)))
