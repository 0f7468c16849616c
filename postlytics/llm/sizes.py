"""Joins against tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` marked for broadcast if counted small; else left to a shuffle join.

    For narrow rows that are cheap to count, such as a written table.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows
