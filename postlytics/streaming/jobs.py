"""Streaming jobs over a data folder.

Each job takes ``(spark, data_dir)``: it streams the folder's retained
records through the production trigger, processes everything available,
stops, and returns its output tables read back.  Checkpoints and outputs go
to a fresh folder under the session's shared checkpoint folder.  Against a
live broker the same ``start_*`` functions run until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.collector import collect_tracked_posts as collect
from postlytics.operators.reports import counter_reports
from postlytics.plans import inputs
from postlytics.session import new_run_folder
from postlytics.sources.feed import raw_stream_view, read_post_stream as subscribe
from postlytics.sources.relay import read_relay_stream
from postlytics.sources.sinks import publish_stream
from postlytics.streaming import closing, ingest, once, running


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.id} failed: {query.exception()}")


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribe(spark, inputs.stream_path(data_dir, inputs.POST_FEED))


def read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the tracked topic's raw records with text payloads to a table."""
    folder = new_run_folder(spark, "post-stream")
    view = raw_stream_view(_feed_stream(spark, data_dir))
    query = (
        view.writeStream.format("parquet")
        .option("path", f"{folder}/records")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**ingest.EVERY_TWO_SECONDS)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.schema(view.schema).parquet(f"{folder}/records")


def ingest_post_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the stream job over the feed; return the four counters stacked.

    With the same ``root`` again, it goes on where it stopped and adds only
    new records; by default each run starts afresh.
    """
    root = root or new_run_folder(spark, "ingest")
    query = ingest.start_ingest(
        _feed_stream(spark, data_dir), root, inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    run_until_caught_up(query)
    return ingest.read_counters(spark, root)


def posts_counted_once(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ingest job's four counters with every post counted once, however often it arrives.  ``root`` as there."""
    root = root or new_run_folder(spark, "counted-once")
    query = once.start_counting_once(
        _feed_stream(spark, data_dir), root, inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    run_until_caught_up(query)
    return ingest.read_counters(spark, root).where(F.col("count") > 0)


def closed_day_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each country's daily count as published when the day closed, and the records that came later.  ``root`` as there."""
    root = root or new_run_folder(spark, "closed-days")
    query = closing.start_closing_days(
        _feed_stream(spark, data_dir), root, inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    run_until_caught_up(query)
    return closing.read_closed_days(spark, root)


def reports_from_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the stream job, then answer every report from the counters it keeps.  ``root`` as there."""
    root = root or new_run_folder(spark, "ingest")
    ingest_post_stream(spark, data_dir, root)
    return counter_reports(**{name: ingest.fold_counter(spark, root, name) for name in ingest.COUNTER_SCHEMAS})


SNAPSHOT_TIME = "2020-04-13T00:00:00Z"


def counter_table_snapshot(spark: SparkSession, data_dir: str, arrived_before: str = SNAPSHOT_TIME) -> DataFrame:
    """The counters as they stood at an instant, beside their latest totals.

    The retained feed is streamed in order of arrival: first what had arrived by
    then, which is rolled up, then the rest.
    """
    root = new_run_folder(spark, "snapshot")
    records = inputs.feed(spark, data_dir)
    lists = inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)
    early = F.col("timestamp") < F.lit(arrived_before).cast("timestamp")

    def take_in(arrivals: DataFrame) -> int:
        arrivals.write.mode("append").parquet(f"{root}/arrivals")
        run_until_caught_up(ingest.start_ingest(subscribe(spark, f"{root}/arrivals"), root, *lists))
        return ingest.last_batch(spark, root)

    then = take_in(records.where(early))
    ingest.roll_up_counters(spark, root, then)
    take_in(records.where(~early))
    return ingest.counters_then_and_now(spark, root, then)


def _running(spark: SparkSession, data_dir: str, name: str, root: str | None) -> DataFrame:
    root = root or new_run_folder(spark, f"running-{name}")
    query = running.start_running_counts(
        _feed_stream(spark, data_dir), name, root, inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    run_until_caught_up(query)
    return ingest.fold_counter(spark, running.counter_root(root, name), name)


def running_country_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live posts per country; returns the totals once caught up.  ``root`` as in the ingest job."""
    return _running(spark, data_dir, "country", root)


def running_country_day_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live posts per country and day with no watermark, so late posts update their own day."""
    return _running(spark, data_dir, "country_day", root)


def running_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live per-word totals, country or not."""
    return _running(spark, data_dir, "word", root)


def running_country_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live per-country word totals with first-seen marks."""
    return _running(spark, data_dir, "country_word", root)


def collect_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector over the relay log, publishing kept lines to a folder."""
    folder = new_run_folder(spark, "collector")
    relay = read_relay_stream(spark, inputs.stream_path(data_dir, inputs.RELAY_MESSAGES))
    query = publish_stream(collect(relay), f"{folder}/_checkpoint", fmt="parquet", path=f"{folder}/tracked_posts")
    run_until_caught_up(query)
    return spark.read.schema("seq long, value string").parquet(f"{folder}/tracked_posts")
