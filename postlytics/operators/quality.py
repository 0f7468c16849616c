"""Feed quality monitors: late arrivals and duplicated broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.dates import utc_day_of_epoch_ms


def late_arrivals_per_day(clean: DataFrame) -> DataFrame:
    """Per post day: accepted records, how many arrived on a later UTC day,
    and the largest lag in days.

    ``clean`` needs the broker ``timestamp`` kept beside the clean columns.
    Late records still count for their own day in every counter; this shows
    how far back a day keeps changing.  Columns: day, records, late_records,
    max_days_late.
    """
    arrival = utc_day_of_epoch_ms(F.unix_millis(F.col("timestamp")))
    lag = F.datediff(arrival, F.col("day"))
    return (
        clean.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(lag > 0, True)).alias("late_records"),
            F.max(lag).alias("max_days_late"),
        )
        .orderBy("day")
    )


def feed_copies(records: DataFrame) -> DataFrame:
    """Per topic partition: rows read, distinct record positions, and copies
    (rows beyond the first at one position, as left by redelivery).

    Columns: topic, partition, rows, positions, copies.
    """
    per_position = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    totals = per_position.groupBy("topic", "partition").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("positions")
    )
    return totals.withColumn("copies", F.col("rows") - F.col("positions")).orderBy("topic", "partition")
