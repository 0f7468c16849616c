"""Lookup tables small enough to be shipped whole to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for broadcast in later joins if it has at most ``max_rows`` rows.

    A larger one is joined with a shuffle, and adaptive execution splits a
    skewed key.  Streams call this once, not in every micro-batch.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
