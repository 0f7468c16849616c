"""Stored counter collections: folding, consolidation, audits and merges.

Stored documents may repeat a key (concurrent upserts), so every reader
folds documents by key and sums their 32-bit counts as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.dates import day_from_label, day_label
from postlytics.operators.counters import packed_first


def _total() -> F.Column:
    return F.sum(F.col("count").cast("long")).alias("count")


def fold_country_totals(docs: DataFrame) -> DataFrame:
    """Columns: country, count."""
    return docs.groupBy("country").agg(_total())


def fold_country_day_totals(docs: DataFrame) -> DataFrame:
    """Columns: country, date, day, count; ``day`` is null for a malformed label."""
    folded = docs.groupBy("country", "date").agg(_total())
    return folded.select("country", "date", day_from_label(F.col("date")).alias("day"), "count")


def fold_word_totals(docs: DataFrame) -> DataFrame:
    """Columns: word, count."""
    return docs.groupBy("word").agg(_total())


def fold_country_word_totals(docs: DataFrame) -> DataFrame:
    """Columns: country, word, count, first_id (the key's earliest document)."""
    return docs.groupBy("country", "word").agg(_total(), F.min("_id").alias("first_id"))


def consolidate_docs(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One document per key: the earliest ``_id`` and the summed count.

    Columns: _id, the keys, count.
    """
    folded = docs.groupBy(*keys).agg(F.min("_id").alias("_id"), _total())
    return folded.select("_id", *keys, "count")


def audit_country_totals(country_docs: DataFrame, country_day_docs: DataFrame) -> DataFrame:
    """Per-country totals of both stored counters and whether they agree.

    Columns: country, country_total, day_total, consistent.
    """
    totals = country_docs.groupBy("country").agg(F.sum(F.col("count").cast("long")).alias("country_total"))
    days = country_day_docs.groupBy("country").agg(F.sum(F.col("count").cast("long")).alias("day_total"))
    both = totals.join(days, "country", "full_outer")
    consistent = F.coalesce(F.col("country_total") == F.col("day_total"), F.lit(False))
    return both.select("country", "country_total", "day_total", consistent.alias("consistent"))


def audit_word_totals(word_docs: DataFrame, country_word_docs: DataFrame) -> DataFrame:
    """Per-word overall total against the sum of its per-country totals.

    Consistent when the overall total exists and the per-country sum is
    absent or not larger.  Columns: word, word_total, country_word_total,
    consistent.
    """
    totals = word_docs.groupBy("word").agg(F.sum(F.col("count").cast("long")).alias("word_total"))
    per_country = country_word_docs.groupBy("word").agg(
        F.sum(F.col("count").cast("long")).alias("country_word_total")
    )
    both = totals.join(per_country, "word", "full_outer")
    consistent = F.col("word_total").isNotNull() & (
        F.col("country_word_total").isNull() | (F.col("country_word_total") <= F.col("word_total"))
    )
    return both.select("word", "word_total", "country_word_total", consistent.alias("consistent"))


def upsert_docs(docs: DataFrame, new_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add new counts to stored documents by key, creating missing ones.

    ``docs`` has ``_id``, ``kept_id``, the keys and ``count``.  A key keeps its
    earliest id.  New documents get ids after all stored ones, in the order their
    words were first seen where the counts tell it, else by key; only these are
    sorted.  A union followed by one aggregation needs no join.  Columns: _id, kept_id, the keys, count.
    """
    shape = {"_id": "string", "kept_id": "string", "first_post_id": "long", "first_pos": "int"}

    def rows(df: DataFrame) -> DataFrame:
        rest = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in shape.items()]
        return df.select(*keys, F.col("count").cast("long").alias("count"), *rest)

    folded = rows(docs).unionByName(rows(new_counts)).groupBy(*keys).agg(
        _total(), F.min("_id").alias("_id"), F.min("kept_id").alias("kept_id"), packed_first("first_post_id", "first_pos")
    )
    # An id is 24 hex digits: creation time (8), then here the place among the sorted new documents.
    latest = docs.agg(F.max("_id")).first()[0]
    time = f"{int(latest[:8], 16) + 1:08x}" if latest else "0" * 8
    place = F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0")
    created = folded.where(F.col("_id").isNull()).orderBy("first", *reversed(keys)).withColumn("_id", F.concat(F.lit(time), place))
    return folded.where(F.col("_id").isNotNull()).unionByName(created).select("_id", "kept_id", *keys, "count")


def labelled_days(country_day: DataFrame) -> DataFrame:
    """Country-day counts keyed by the stored label instead of the date."""
    return country_day.select("country", day_label(F.col("day")).alias("date"), "count")
