"""What stands behind the counters: accounts, rising and distinctive words, hashtags.

All functions take cleaned or classified posts and count repeated rows each
time, as the counters do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.text import hashtags

WEEK_DAYS = 7


def posts_by_account(located: DataFrame) -> DataFrame:
    """Rows per country, account and post, the small base of ``country_posters``."""
    return located.groupBy("country", "account", "post_id").agg(F.count(F.lit(1)).alias("records"))


def country_posters(by_account: DataFrame) -> DataFrame:
    """How many records, posts and accounts a country has, and its busiest account.

    Distinct values are folded before they are counted, so a country with most
    posts is spread over many tasks.  Columns: country, records, posts, accounts,
    busiest_account, busiest_posts.
    """
    totals = by_account.groupBy("country").agg(
        F.sum("records").alias("records"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("account").alias("accounts"),
    )
    per_account = by_account.where(F.col("account").isNotNull()).groupBy("country", "account").agg(F.count("post_id").alias("posts"))
    # Among equals the smallest account wins: inverting the bits reverses the order without overflow.
    busiest = per_account.groupBy("country").agg(F.max(F.struct("posts", F.bitwise_not("account").alias("inverted"))).alias("busiest"))
    return totals.join(busiest, "country", "left").select(
        "country",
        "records",
        "posts",
        "accounts",
        F.bitwise_not(F.col("busiest.inverted")).alias("busiest_account"),
        F.coalesce("busiest.posts", F.lit(0)).cast("long").alias("busiest_posts"),
    )


def country_word_trend(located: DataFrame) -> DataFrame:
    """Daily counts of a country's words beside the total of the week ending that day.

    Columns: country, word, day, count, week_count.
    """
    words = located.select("country", "day", F.posexplode_outer("words").alias("pos", "word")).where(F.col("word").isNotNull())
    daily = words.groupBy("country", "word", "day").agg(F.count(F.lit(1)).alias("count"))
    week = Window.partitionBy("country", "word").orderBy(F.unix_date("day")).rangeBetween(1 - WEEK_DAYS, 0)
    return daily.select("country", "word", "day", "count", F.sum("count").over(week).alias("week_count"))


def words_and_posts(located: DataFrame) -> DataFrame:
    """Posts per country and word, and under a null word all posts of the country."""
    entries = F.concat(F.array(F.lit(None).cast("string")), F.col("words"))
    return located.select("country", F.explode(entries).alias("word")).groupBy("country", "word").agg(F.count(F.lit(1)).alias("count"))


def distinctive_words(counted: DataFrame) -> DataFrame:
    """How much more a country uses a word than all countries together, from ``words_and_posts``.

    ``expected`` is the count if every country used the word alike; ``ratio`` is
    the count over that.  Columns: country, word, count, expected, ratio.
    """
    posts = counted.where(F.col("word").isNull()).select("country", F.col("count").cast("double").alias("_posts"))
    all_posts = posts.agg(F.sum("_posts")).first()[0]
    everywhere = F.sum("count").over(Window.partitionBy("word"))  # at most one row per country
    words = counted.where(F.col("word").isNotNull()).withColumn("_everywhere", everywhere)
    expected = F.col("_posts") * F.col("_everywhere") / F.lit(all_posts).cast("double")
    return words.join(posts, "country").select(
        "country", "word", "count", expected.alias("expected"), (F.col("count") / expected).alias("ratio")
    )


def hashtag_day_counts(accepted: DataFrame) -> DataFrame:
    """Posts per hashtag and day, once per post.  Columns: hashtag, day, count."""
    tags = accepted.select("day", F.posexplode_outer(hashtags(F.col("text"))).alias("pos", "hashtag"))
    return tags.where(F.col("hashtag").isNotNull()).groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("count"))
