"""The relay log: lines taken from the collector's queue before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.schemas import RELAY_MESSAGE


def read_relay_messages(spark: SparkSession, path: str) -> DataFrame:
    """Relay lines as a table."""
    return spark.read.schema(RELAY_MESSAGE).parquet(path)


def read_relay_stream(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Relay lines as a file stream; new files are picked up as they land."""
    return spark.readStream.schema(RELAY_MESSAGE).options(**(options or {})).parquet(path)
