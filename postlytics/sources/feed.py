"""The broker feed of post payloads, as a table or as a stream.

A broker topic carries one JSON payload per record.  In production the stream
comes from Kafka (``format="kafka"``); a folder of retained records with the
same column layout can be read as a table or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import decode_utf8
from postlytics.schemas import BROKER_RECORD
from postlytics.vocab import TRACKED_TOPIC


# Upper bounds on one micro-batch, so that catching up on a large backlog
# runs as many bounded batches instead of one batch holding all of it.
MAX_RECORDS_PER_BATCH = 50_000_000
MAX_FILES_PER_BATCH = 1_000


def read_post_feed(spark: SparkSession, path: str, topic: str = TRACKED_TOPIC) -> DataFrame:
    """Retained broker records of one topic, read as a table.

    The topic filter reaches the Parquet scan, so other topics are skipped by
    row-group statistics where possible.
    """
    records = spark.read.schema(BROKER_RECORD).parquet(path).where(F.col("topic") == topic)
    return spread(records)


def read_post_feed_all_topics(spark: SparkSession, path: str) -> DataFrame:
    """Retained broker records of every topic, read as a table."""
    return spark.read.schema(BROKER_RECORD).parquet(path)


def spread(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread records over at least ``partitions`` tasks (default: the cluster's
    parallelism) when the scan yields fewer.

    Parsing payloads costs far more than moving them, so a feed stored in a
    few unsplittable files is shuffled round-robin once; a feed already read
    by enough tasks is left as it is and no shuffle is added.
    """
    try:
        target = partitions or records.sparkSession.sparkContext.defaultParallelism
        current = records.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return records
    if current >= target:
        return records
    return records.repartition(target)


def read_post_stream(
    spark: SparkSession,
    path: str | None = None,
    topic: str = TRACKED_TOPIC,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream of raw broker records.

    With ``fmt="kafka"`` the topic is subscribed to directly and ``options``
    carries ``kafka.bootstrap.servers`` and the like; offsets start at the
    earliest retained record unless ``startingOffsets`` says otherwise.  Any
    other format reads new files of broker records under ``path`` and keeps
    the records of ``topic``.  Micro-batches are capped (records or files per
    trigger) unless ``options`` sets its own cap.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("maxOffsetsPerTrigger", str(MAX_RECORDS_PER_BATCH))
        return spark.readStream.format("kafka").options(**opts).load()
    opts.setdefault("maxFilesPerTrigger", str(MAX_FILES_PER_BATCH))
    reader = spark.readStream.schema(BROKER_RECORD).options(**opts).format(fmt)
    return reader.load(path).where(F.col("topic") == topic)


def decode_payloads(records: DataFrame) -> DataFrame:
    """Payloads as text with only the record position kept.

    Columns: partition, offset, payload.
    """
    return records.select("partition", "offset", decode_utf8(F.col("value")).alias("payload"))


def raw_stream_view(records: DataFrame) -> DataFrame:
    """Raw records with decoded payloads and broker positions.

    Columns: partition, offset, timestamp, payload.
    """
    return records.select(
        "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("payload")
    )
