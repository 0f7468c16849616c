"""The four counters with every post counted once.

The broker may deliver a record again, and a post may be published again much later.
The stream's state holds, for every post, the record it counts by: the one that
arrived first.  Only new posts change the counters.  Should an earlier record of a
known post turn up after all, what was counted is taken back and counted anew.

The state is a plain minimum per post, which Spark keeps without Python.  What each
micro-batch counted is written to ``<root>/counted``; only what has to be taken back is
looked up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators import counters, posts
from postlytics.sources.sinks import read_batches, write_batch
from postlytics.streaming.ingest import COUNTER_SCHEMAS, EVERY_TWO_SECONDS, write_counter_rows

COUNTED = "post string, known boolean, day date, country string, words string"


def first_records(clean: DataFrame) -> DataFrame:
    """The posts that a micro-batch of clean records adds or changes, by their first record.

    ``known`` tells that an earlier batch had the post.  A record without a post id is a
    post of its own, and its copies are the same post.
    """
    post = F.when(F.col("post_id").isNotNull(), F.concat(F.lit("post "), F.col("post_id")))
    record = F.concat_ws(" ", F.lit("record"), "partition", "offset")
    # Within a stream this is the start of the micro-batch, also when that is run again.
    now = F.current_timestamp()
    # Words are plain letters, so that a space can part them, which keeps the state small.
    first = F.struct("timestamp", "partition", "offset", "taken", "day", "country", F.array_join("words", " ").alias("words"))
    rows = clean.withColumn("taken", now).groupBy(F.coalesce(post, record).alias("post"))
    kept = rows.agg(F.min(first).alias("first"), F.min("taken").alias("since"), F.max("taken").alias("until"))
    changed = kept.where(F.col("first.taken") == now)
    return changed.select("post", (F.col("since") != F.col("until")).alias("known"), "first.day", "first.country", "first.words")


def count_changes(counted: DataFrame, table: str, batch_id: int) -> DataFrame:
    """``counted`` with ``sign`` 1, and with -1 what earlier batches in ``table`` counted for the same posts."""
    changes = counted.withColumn("sign", F.lit(1))
    known = counted.where("known").select("post")
    if known.isEmpty():
        return changes
    earlier = read_batches(counted.sparkSession, table, COUNTED, upto=batch_id - 1).join(known, "post")
    last = earlier.groupBy("post").agg(F.max(F.struct("batch_id", "known", "day", "country", "words")).alias("last"))
    return changes.unionByName(last.select("post", "last.known", "last.day", "last.country", "last.words", F.lit(-1).alias("sign")))


def write_changes(changes: DataFrame, root: str, batch_id: int) -> None:
    """Write the four counters' rows for one batch of ``count_changes``."""
    words = F.when(F.col("words") == "", F.array().cast("array<string>")).otherwise(F.split("words", " "))
    changes = changes.withColumn("words", words)
    total = F.sum("sign").alias("count")
    exploded = changes.select("country", "sign", F.explode("words").alias("word"))
    path = write_batch(exploded.groupBy("country", "word").agg(total), f"{root}/words_by_country", batch_id)
    word, country_word = counters.split_words_by_country(changes.sparkSession.read.schema(COUNTER_SCHEMAS["country_word"]).parquet(path))
    country_day = counters.located_posts(changes).groupBy("country", "day").agg(total)
    country = country_day.groupBy("country").agg(F.sum("count").alias("count"))
    write_counter_rows(counters.stack_counters(country, country_day, word, country_word, with_first_seen=True), root, batch_id)


def write_batches(firsts: DataFrame, root: str, checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the counters by a stream of ``first_records``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        path = write_batch(batch, f"{root}/counted", batch_id)
        counted = batch.sparkSession.read.schema(COUNTED).parquet(path)
        write_changes(count_changes(counted, f"{root}/counted", batch_id), root, batch_id)

    return (
        firsts.writeStream.outputMode("update").foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint").trigger(**(trigger or EVERY_TWO_SECONDS)).start()
    )


def start_counting_once(
    records: DataFrame, root: str, countries: DataFrame, stop_words: list[str], checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job over a stream of broker records; ``ingest.read_counters`` reads the totals."""
    clean = posts.clean_posts(records, countries, stop_words, keep=("timestamp",))
    return write_batches(first_records(clean), root, checkpoint, trigger)
