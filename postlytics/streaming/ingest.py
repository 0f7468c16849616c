"""The stream job: clean each record once and keep the four counters.

Every micro-batch is cleaned once and written in three Spark jobs: the clean
posts and rejects under ``<root>/posts`` (partitioned by
outcome), the batch's words folded by (country, word), and the four
counters' deltas as one table ``<root>/counters`` partitioned by
counter name.  A replayed micro-batch writes a newer attempt of its own
folders, which readers prefer, and the stream checkpoint records which
batches are done, so a restart neither loses nor double counts records.  A
counter's totals are the sums over its batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators import counters, posts
from postlytics.operators.posts import StopWords
from postlytics.schemas import POSTS_SCHEMA
from postlytics.sources.feed import spread
from postlytics.sources.sinks import (
    latest_snapshot,
    newest_batch,
    read_batches,
    read_rolled_up,
    write_batch,
    write_snapshot,
)

EVERY_TWO_SECONDS = {"processingTime": "2 seconds"}

# The four counters' per-batch rows, stacked; ``counter`` names the counter.
COUNTERS_SCHEMA = (
    "counter string, country string, day date, word string, count long, first_post_id long, first_pos int"
)

COUNTER_SCHEMAS = {
    "country": "country string, count long",
    "country_day": "country string, day date, count long",
    "word": "word string, count long",
    "country_word": "country string, word string, count long, first_post_id long, first_pos int",
}


def ingest_batch(batch: DataFrame, batch_id: int, root: str, countries: DataFrame, stop_words: StopWords) -> None:
    """Clean one micro-batch and write its posts, rejects and counter deltas."""
    spark = batch.sparkSession
    classified = posts.classify_and_clean(spread(batch), countries, stop_words)
    posts_path = write_batch(classified, f"{root}/posts", batch_id, partition_by=["outcome"])
    clean = posts.accepted_part(spark.read.schema(POSTS_SCHEMA).parquet(posts_path))
    by_country_path = write_batch(counters.words_by_country(clean), f"{root}/words_by_country", batch_id)
    word, country_word = counters.split_words_by_country(spark.read.schema(COUNTER_SCHEMAS["country_word"]).parquet(by_country_path))
    country_day = counters.country_day_counts(clean)
    deltas = counters.stack_counters(
        country_day.groupBy("country").agg(F.sum("count").alias("count")),
        country_day,
        word,
        country_word,
        with_first_seen=True,
    )
    write_counter_rows(deltas, root, batch_id)


def write_counter_rows(stacked: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's stacked counter rows, partitioned by counter name."""
    write_batch(stacked, counters_table(root), batch_id, partition_by=["counter"])


def counters_table(root: str) -> str:
    return f"{root}/counters"


def last_batch(spark: SparkSession, root: str) -> int:
    """The last micro-batch in the counters table, -1 before the first."""
    newest = newest_batch(spark, counters_table(root))
    return -1 if newest is None else newest


def start_ingest(
    records: DataFrame,
    root: str,
    countries: DataFrame,
    stop_words: StopWords,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest job over a stream of broker records."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, root, countries, stop_words)

    return (
        records.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
        .trigger(**(trigger or EVERY_TWO_SECONDS))
        .start()
    )


def fold_counter(spark: SparkSession, root: str, name: str, upto_batch: int | None = None) -> DataFrame:
    """Totals of one counter over all its batches, or as they stood after ``upto_batch``."""
    return fold_rows(read_rolled_up(spark, counters_table(root), COUNTERS_SCHEMA, upto_batch), name)


def fold_new(spark: SparkSession, root: str, name: str, after: int | None, upto_batch: int) -> DataFrame:
    """What the batches after ``after``, up to ``upto_batch``, add to one counter."""
    return fold_rows(read_batches(spark, counters_table(root), COUNTERS_SCHEMA, after, upto_batch), name)


def fold_rows(rows: DataFrame, name: str) -> DataFrame:
    """Fold one counter's rows by key."""
    rows = rows.where(F.col("counter") == name)
    keys = counters.COUNTER_KEYS[name]
    total = F.sum("count").alias("count")
    if name == "country_word":
        folded = rows.groupBy(*keys).agg(total, counters.packed_first("first_post_id", "first_pos"))
        return folded.select(*keys, "count", *counters.unpack_first())
    return rows.groupBy(*keys).agg(total)


def read_counters(spark: SparkSession, root: str, upto_batch: int | None = None) -> DataFrame:
    """The four counters stacked: counter, country, day, word, count."""
    return counters.stack_counters(**{name: fold_counter(spark, root, name, upto_batch) for name in COUNTER_SCHEMAS})


def counters_then_and_now(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Every counter key's total after a micro-batch, 0 if it had none yet, beside its latest.

    Columns: counter, country, day, word, count, latest_count.
    """
    none = F.lit(0).cast("long")
    now = read_counters(spark, root).withColumn("latest_count", F.col("count")).withColumn("count", none)
    then = read_counters(spark, root, batch_id).withColumn("latest_count", none)
    keys = ("counter", "country", "day", "word")
    totals = [F.sum(c).alias(c) for c in ("count", "latest_count")]
    return now.unionByName(then).groupBy(*keys).agg(*totals)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records the job set aside, with their reason."""
    return posts.rejected_part(read_batches(spark, f"{root}/posts", POSTS_SCHEMA))


def roll_up_counters(spark: SparkSession, root: str, upto_batch: int) -> None:
    """Roll the counters' batches up to ``upto_batch`` into one snapshot.

    A long-running stream writes a few small files per counter every
    trigger; readers of a rolled-up table read one snapshot plus the newer
    batches instead.  Run it for a batch the stream has already committed.
    """
    table = counters_table(root)
    current = latest_snapshot(spark, table)
    if current is not None and current[0] >= upto_batch:
        return
    folded = {name: fold_counter(spark, root, name, upto_batch) for name in COUNTER_SCHEMAS}
    write_snapshot(counters.stack_counters(**folded, with_first_seen=True), table, upto_batch, ["counter"])
