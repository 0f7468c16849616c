"""Writers: counter tables, clean and reject tables, JSON exports, the topic.

Per-batch tables hold one folder per applied batch and write attempt,
``span=S/batch_id=N/attempt=A``, where attempt names are unique and ordered by
time.  Readers take only the newest finished attempt of each batch, so applying
the same batch again (a replayed micro-batch, a retried job) replaces its rows
instead of adding them twice, and nothing is ever deleted.  A table's totals
are the sums over its batches.  Spans of a thousand batches let a reader that
starts from a snapshot skip older batches without listing them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCHES_PER_SPAN = 1000


def new_attempt() -> str:
    """A unique name for one write attempt; later attempts sort higher."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Iterable[str] = ()) -> str:
    """Write one batch's rows as a new attempt; returns the folder written."""
    path = f"{table}/span={batch_id // BATCHES_PER_SPAN}/batch_id={batch_id}/attempt={new_attempt()}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, on whatever file system it names."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _finished(spark: SparkSession, pattern: str, number: str) -> dict[int, str]:
    """The newest finished attempt under each folder ``<number>=N``, by N.

    Spark marks a write as finished with a ``_SUCCESS`` file; an attempt that is
    still being written, or that died half-way, has none.
    """
    newest = {}
    for marker in sorted(_matching(spark, f"{pattern}/attempt=*/_SUCCESS")):
        folder = marker.rsplit("/", 1)[0]
        newest[int(folder.rsplit(f"/{number}=", 1)[1].split("/")[0])] = folder
    return newest


def _spans(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(path.rsplit("=", 1)[1]) for path in _matching(spark, f"{table}/span=*"))


def newest_batch(spark: SparkSession, table: str) -> int | None:
    """The last batch written to a table, or None."""
    for span in reversed(_spans(spark, table)):
        batches = _finished(spark, f"{table}/span={span}/batch_id=*", "batch_id")
        if batches:
            return max(batches)
    return None


def batch_folders(
    spark: SparkSession, table: str, after: int | None = None, upto: int | None = None
) -> list[str]:
    """Folders of the newest finished attempts of the batches in ``(after, upto]``."""
    folders = []
    for span in _spans(spark, table):
        if after is not None and span < (after + 1) // BATCHES_PER_SPAN:
            continue
        if upto is not None and span > upto // BATCHES_PER_SPAN:
            continue
        for batch, folder in _finished(spark, f"{table}/span={span}/batch_id=*", "batch_id").items():
            if (after is None or batch > after) and (upto is None or batch <= upto):
                folders.append(folder)
    return folders


def read_batches(
    spark: SparkSession, table: str, schema: str, after: int | None = None, upto: int | None = None
) -> DataFrame:
    """Rows of the batches in ``(after, upto]``, by default of all, with their ``batch_id``."""
    schema = f"{schema}, batch_id int"
    folders = batch_folders(spark, table, after, upto)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).drop("span", "attempt")


def latest_snapshot(spark: SparkSession, table: str, upto: int | None = None) -> tuple[int, str] | None:
    """The last batch and the folder of the newest snapshot that ends by ``upto``.

    Snapshots live under ``<table>/_snapshots/upto=N/attempt=A``.
    """
    found = _finished(spark, f"{table}/_snapshots/upto=*", "upto")
    return max(((last, folder) for last, folder in found.items() if upto is None or last <= upto), default=None)


def read_rolled_up(spark: SparkSession, table: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows of a per-batch table up to a batch: the newest snapshot that ends by
    then, plus every later batch.

    Folding them gives the same totals as folding every batch.
    """
    snapshot = latest_snapshot(spark, table, upto)
    if snapshot is None:
        return read_batches(spark, table, schema, upto=upto).drop("batch_id")
    last, folder = snapshot
    newer = read_batches(spark, table, schema, after=last, upto=upto).drop("batch_id")
    return newer.unionByName(spark.read.schema(schema).parquet(folder))


def write_snapshot(rolled_up: DataFrame, table: str, upto_batch: int, partition_by: Iterable[str] = ()) -> None:
    """Write a table's folded rows for batches up to ``upto_batch``.

    Writing the same snapshot again adds a newer attempt that readers prefer;
    batch folders are left in place and readers skip the batches a snapshot
    covers.
    """
    path = f"{table}/_snapshots/upto={upto_batch}/attempt={new_attempt()}"
    rolled_up.write.partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result to a new folder ``path`` and return it read back.

    Reading the written files back cuts the lineage, so a lost executor
    re-reads files instead of recomputing the whole plan.  An existing
    folder is never replaced: the write fails instead.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines to ``path``; returns the lines as ``json``."""
    lines = df.select(F.to_json(F.struct(*df.columns)).alias("json"))
    lines.write.text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "json")


def publish_stream(
    posts: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    path: str | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
):
    """Start publishing kept relay lines unchanged and unkeyed.

    ``fmt="kafka"`` writes each line as the record value with no key to
    ``topic``; the producer settings (``kafka.acks=all``, idempotence,
    compression) go in ``options``.  Other formats write ``seq`` and ``value``
    to files under ``path``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        out = posts.select(F.col("value").cast("string").alias("value"))
        writer = out.writeStream.format("kafka").option("topic", topic)
    else:
        writer = posts.select("seq", "value").writeStream.format(fmt).option("path", path)
    writer = writer.options(**opts).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()
