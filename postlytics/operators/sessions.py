"""Bursts of activity: an account's posts that follow each other closely.

An account may have written a large share of all posts, so its posts are grouped
day by day first.  Only the bursts of a day, with their first and last instant, are
then put in order for the whole account, to connect those across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60


def _numbered(started: str, ended: str, *keys: str) -> F.Column:
    """The number of a row's burst among those of the same ``keys``."""
    line = Window.partitionBy(*keys).orderBy(started, ended)
    last_end = F.max(ended).over(line.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros(started) - F.unix_micros(last_end) > PAUSE_SECONDS * 1_000_000
    return F.sum(F.coalesce(pause, F.lit(True)).cast("int")).over(line)


def account_sessions(posts: DataFrame) -> DataFrame:
    """``(account, started, ended, posts)`` from a written table of ``(account, post_id, instant)``.

    A pause of more than ``PAUSE_SECONDS`` ends a session.  Repeated rows change nothing.
    """
    once = posts.distinct().withColumn("day", F.floor(F.unix_seconds("instant") / 86_400))
    dealt = once.withColumn("burst", _numbered("instant", "instant", "account", "day"))
    bursts = dealt.groupBy("account", "day", "burst").agg(F.min("instant").alias("started"), F.max("instant").alias("ended"))
    joined = bursts.withColumn("session", _numbered("started", "ended", "account"))
    whole = Window.partitionBy("account", "session")
    named = joined.select("account", "day", "burst", F.min("started").over(whole).alias("started"), F.max("ended").over(whole).alias("ended"))
    members = dealt.join(named, ["account", "day", "burst"])
    return members.groupBy("account", "started", "ended").agg(F.count_distinct("post_id").alias("posts"))
