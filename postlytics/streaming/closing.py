"""Daily counts that are published once, when the day closes.

A day closes ``GRACE`` after its end, by the arrival times of the topic's records.  Each
micro-batch writes its counts, with records that arrived for a closed day kept
apart, and publishes the days that it closes.  A replayed micro-batch replaces what it
wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators import counters, posts
from postlytics.operators.posts import StopWords
from postlytics.sources.feed import spread
from postlytics.sources.sinks import read_batches, write_batch
from postlytics.streaming.ingest import EVERY_TWO_SECONDS

GRACE = "24 hours"
DAY_COUNTS = "country string, day date, late boolean, count long"
PUBLISHED = "country string, day date, count long"
CLOCK = "latest timestamp"


def _closes() -> F.Column:
    """When ``day`` closes, in UTC whatever the session's time zone."""
    end = F.timestamp_seconds((F.unix_date("day").cast("long") + 1) * 86_400)
    return end + F.expr(f"interval {GRACE}")


def _latest(spark: SparkSession, root: str, upto: int | None = None):
    """The newest arrival up to a micro-batch, or None."""
    return read_batches(spark, f"{root}/clock", CLOCK, upto=upto).agg(F.max("latest")).first()[0]


def close_days_batch(batch: DataFrame, batch_id: int, root: str, countries: DataFrame, stop_words: StopWords) -> None:
    """Count one micro-batch and publish the days that it closes."""
    spark = batch.sparkSession
    before = _latest(spark, root, batch_id - 1)
    closed_before = F.coalesce(_closes() <= F.lit(before).cast("timestamp"), F.lit(False))
    located = counters.located_posts(posts.clean_posts(spread(batch), countries, stop_words, keep=("timestamp",)))
    late = closed_before | F.coalesce(F.col("timestamp") >= _closes(), F.lit(False))
    write_batch(located.groupBy("country", "day", late.alias("late")).agg(F.count("*").alias("count")), f"{root}/day_counts", batch_id)
    write_batch(batch.agg(F.max("timestamp").alias("latest")), f"{root}/clock", batch_id)
    now = _latest(spark, root, batch_id)
    in_time = read_batches(spark, f"{root}/day_counts", DAY_COUNTS, upto=batch_id).where(~F.col("late"))
    closing = in_time.where(~closed_before & (_closes() <= F.lit(now).cast("timestamp")))
    write_batch(closing.groupBy("country", "day").agg(F.sum("count").alias("count")), f"{root}/published", batch_id)


def start_closing_days(
    records: DataFrame, root: str, countries: DataFrame, stop_words: StopWords, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job over a stream of broker records in order of arrival."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        close_days_batch(batch, batch_id, root, countries, stop_words)

    return (
        records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
        .trigger(**(trigger or EVERY_TWO_SECONDS)).start()
    )


def read_closed_days(spark: SparkSession, root: str) -> DataFrame:
    """Published counts of closed days, with the records that came too late.

    Columns: country, day, count, late_count.
    """
    none = F.lit(0).cast("long")
    published = read_batches(spark, f"{root}/published", PUBLISHED).select("country", "day", "count", none.alias("late_count"))
    late = read_batches(spark, f"{root}/day_counts", DAY_COUNTS).where("late").select("country", "day", none.alias("count"), F.col("count").alias("late_count"))
    closed = late.where(_closes() <= F.lit(_latest(spark, root)).cast("timestamp"))
    return published.unionByName(closed).groupBy("country", "day").agg(F.sum("count").alias("count"), F.sum("late_count").alias("late_count"))
