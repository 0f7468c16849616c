"""Upserts of new feed records into the stored counters.

A stream takes in the records and remembers where it stopped, so records
already counted are never counted again.  What its new micro-batches add is
merged into the stored documents, and the result is written as the counter's
next version under ``stored`` in the job's folder.  With the same ``root`` again, a
job adds only newer records to that version; by default each run starts from the
exported documents.  Jobs may share a ``root``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.operators import stored
from postlytics.plans import inputs
from postlytics.session import new_run_folder
from postlytics.sources.feed import read_post_stream
from postlytics.sources.sinks import newest_batch, read_batches, write_batch
from postlytics.sources.stored import COUNTRY_DAY_TOTALS, COUNTRY_TOTALS, COUNTRY_WORD_TOTALS, WORD_TOTALS
from postlytics.streaming import ingest, running

ALL_AVAILABLE = {"availableNow": True}

# Per counter: the stored collection and its keys.
COLLECTIONS = {
    "country": (COUNTRY_TOTALS, ["country"]),
    "country_day": (COUNTRY_DAY_TOTALS, ["country", "date"]),
    "word": (WORD_TOTALS, ["word"]),
    "country_word": (COUNTRY_WORD_TOTALS, ["country", "word"]),
}


def update_counter(spark: SparkSession, stored_docs: DataFrame, root: str, name: str) -> DataFrame:
    """Merge the micro-batches that a counter's stored version lacks; return the documents.

    A version is numbered by the last micro-batch it holds.  Columns: _id,
    kept_id (null for documents that the export does not have), the keys, count.
    """
    keys = COLLECTIONS[name][1]
    table = f"{root}/stored/{name}"
    schema = ", ".join(["_id string", "kept_id string", *(f"{key} string" for key in keys), "count long"])
    held, last = newest_batch(spark, table), ingest.last_batch(spark, root)
    if held is None or held < last:
        docs = stored_docs.withColumn("kept_id", F.col("_id"))
        if held is not None:
            docs = read_batches(spark, table, schema, held - 1, held)
        new = ingest.fold_new(spark, root, name, held, last)
        if name == "country_day":
            new = stored.labelled_days(new)
        write_batch(stored.upsert_docs(docs, new, keys), table, last)
    return read_batches(spark, table, schema, last - 1, last).drop("batch_id")


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str] | DataFrame]:
    feed = read_post_stream(spark, inputs.stream_path(data_dir, inputs.POST_FEED))
    return feed, inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)


def _merge(spark: SparkSession, data_dir: str, name: str, root: str | None) -> DataFrame:
    root = root or new_run_folder(spark, f"merge-{name}")
    feed, countries, stop_words = _sources(spark, data_dir)
    running.start_running_counts(feed, name, root, countries, stop_words, trigger=ALL_AVAILABLE).awaitTermination()
    collection, keys = COLLECTIONS[name]
    own = running.counter_root(root, name)
    return update_counter(spark, inputs.stored_docs(spark, data_dir, collection), own, name).select(*keys, "count")


def merge_country_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the feed's posts per country to the stored counter and write it back, one document per
    country.
    """
    return _merge(spark, data_dir, "country", root)


def merge_country_day_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the feed's daily counts, under stored-style day labels, to the stored daily counter."""
    return _merge(spark, data_dir, "country_day", root)


def merge_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the feed's per-word counts to the stored word counter."""
    return _merge(spark, data_dir, "word", root)


def merge_country_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the feed's per-country word counts to the stored country-word counter."""
    return _merge(spark, data_dir, "country_word", root)


def update_stored_counters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the feed to all four stored counters, keeping each document's id and storage order.

    ``place`` numbers a country's words in storage order; that window holds a
    country's distinct words, not its posts.  Columns: counter, country, date,
    word, count, kept_id, place.
    """
    root = root or new_run_folder(spark, "update-stored")
    feed, countries, stop_words = _sources(spark, data_dir)
    ingest.start_ingest(feed, root, countries, stop_words, trigger=ALL_AVAILABLE).awaitTermination()

    def updated(name: str) -> DataFrame:
        docs = update_counter(spark, inputs.stored_docs(spark, data_dir, COLLECTIONS[name][0]), root, name)
        place = F.row_number().over(Window.partitionBy("country").orderBy("_id")) if name == "country_word" else F.lit(None)
        keys = [(F.col(k) if k in docs.columns else F.lit(None)).cast("string").alias(k) for k in ("country", "date", "word")]
        return docs.select(F.lit(name).alias("counter"), *keys, "count", "kept_id", place.cast("int").alias("place"))

    return reduce(DataFrame.unionByName, map(updated, COLLECTIONS))
