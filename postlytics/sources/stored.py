"""Exports of the four stored counter collections.

Each document carries ``_id`` (24 lower-case hex digits whose text order is
creation order), its key columns and a 32-bit ``count``.  Concurrent upserts
sometimes left two documents for one key, so readers fold documents by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTRY_TOTALS = "country_totals"
COUNTRY_DAY_TOTALS = "country_day_totals"
WORD_TOTALS = "word_totals"
COUNTRY_WORD_TOTALS = "country_word_totals"

SCHEMAS = {
    COUNTRY_TOTALS: "_id string, country string, count int",
    COUNTRY_DAY_TOTALS: "_id string, country string, date string, count int",
    WORD_TOTALS: "_id string, word string, count int",
    COUNTRY_WORD_TOTALS: "_id string, country string, word string, count int",
}


def read_stored(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """One stored collection's documents, with its fixed schema."""
    return spark.read.schema(SCHEMAS[collection]).parquet(path)
