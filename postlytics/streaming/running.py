"""Running counters over a stream of broker records, one counter per stream.

Each micro-batch is cleaned once and its own counts are written to
a counters table, as the ingest job does for all four
counters at once.  Totals are the sums over batches.  Nothing is kept in the
stream's state, so no key ever expires, a late post still counts on its own
day, and a replayed batch replaces its earlier counts.

Counters may share a root folder: each keeps its checkpoint and its batches in
a folder of its own below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators import counters, posts
from postlytics.operators.posts import StopWords
from postlytics.sources.feed import spread
from postlytics.streaming.ingest import COUNTERS_SCHEMA, EVERY_TWO_SECONDS, write_counter_rows

COUNTS = {
    "country": counters.country_counts,
    "country_day": counters.country_day_counts,
    "word": counters.word_counts,
    "country_word": counters.country_word_counts,
}


def counter_root(root: str, name: str) -> str:
    """The folder below ``root`` that holds one running counter."""
    return f"{root}/running/{name}"


def start_running_counts(
    records: DataFrame,
    name: str,
    root: str,
    countries: DataFrame,
    stop_words: StopWords,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start writing one counter's per-batch counts.

    ``ingest.fold_counter`` reads the totals from ``counter_root(root, name)``.
    """
    own = counter_root(root, name)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        clean = posts.clean_posts(spread(batch), None if name == "word" else countries, stop_words)
        write_counter_rows(_as_counter_rows(COUNTS[name](clean).withColumn("counter", F.lit(name))), own, batch_id)

    return (
        records.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint or f"{own}/_checkpoint")
        .trigger(**(trigger or EVERY_TWO_SECONDS))
        .start()
    )


def _as_counter_rows(delta: DataFrame) -> DataFrame:
    """Shape one counter's rows like the stacked counters table."""
    fields = [f.strip().split(" ") for f in COUNTERS_SCHEMA.split(",")]
    return delta.select(*[(F.col(n) if n in delta.columns else F.lit(None)).cast(t).alias(n) for n, t in fields])
