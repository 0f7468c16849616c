"""The input tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators.lookup import broadcast_if_small
from postlytics.operators.posts import StopWords
from postlytics.sources import stored
from postlytics.sources.feed import read_post_feed
from postlytics.sources.relay import read_relay_messages
from postlytics.vocab import load_stop_words

POST_FEED = "post_feed"
RELAY_MESSAGES = "relay_messages"
COUNTRY_NAMES = "country_names"
STOP_WORDS = "stop_words"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained records of the tracked topic."""
    return read_post_feed(spark, table_path(data_dir, POST_FEED))


def relay(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_relay_messages(spark, table_path(data_dir, RELAY_MESSAGES))


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("country string").parquet(table_path(data_dir, COUNTRY_NAMES))


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country list, ready to be joined to posts."""
    return broadcast_if_small(countries(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    table = spark.read.schema("word string").parquet(table_path(data_dir, STOP_WORDS))
    return load_stop_words(table)


def stored_docs(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    return stored.read_stored(spark, table_path(data_dir, collection), collection)


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly one table, for file streams.

    A file stream source needs a folder or a glob; written as a glob, a table
    stored as one file streams just like a folder of files.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
