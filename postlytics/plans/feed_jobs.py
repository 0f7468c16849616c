"""Batch jobs over the retained broker feed of a data folder.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``.  Jobs that keep their output write it under
the session's shared checkpoint folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.dates import created_instant
from postlytics.operators import counters, posts, quality, reports, search, sessions, trends
from postlytics.plans import inputs
from postlytics.schemas import POSTS_SCHEMA
from postlytics.session import new_run_folder
from postlytics.sources import feed
from postlytics.sources.sinks import write_table
from postlytics.vocab import DONATION_WORDS


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.clean_posts(
        inputs.feed(spark, data_dir), inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def _clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts for jobs that need no country."""
    return posts.clean_posts(inputs.feed(spark, data_dir), None, inputs.stop_words(spark, data_dir))


def write_classified(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Parse the feed once and write clean posts and rejects side by side.

    The table is partitioned by outcome, so readers of either part prune the
    other.  Returns the written table read back.
    """
    classified = posts.classify_and_clean(
        inputs.feed(spark, data_dir), inputs.country_lookup(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    path = f"{folder}/posts"
    classified.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(POSTS_SCHEMA).parquet(path)  # an empty feed leaves no file to tell the schema


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload text of every tracked-topic record, with its position; the first step of every feed
    job, exposed for inspection.
    """
    return feed.decode_payloads(inputs.feed(spark, data_dir))


def parse_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post members every later step uses, and which payloads are unusable JSON."""
    parsed = posts.parse_post_json(inputs.feed(spark, data_dir))
    return parsed.drop("payload", "account")


def filter_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose text mentions a tracked term: the collector's rule, applied to the retained
    feed.
    """
    return posts.filter_tracked_posts(inputs.feed(spark, data_dir))


def post_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC day of each usable record and whether it came from the creation time or the epoch
    milliseconds.
    """
    return posts.post_days(inputs.feed(spark, data_dir))


def resolve_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each usable record's free-text location resolves to a listed country, with the candidate
    it was matched on.
    """
    return posts.resolve_country(inputs.feed(spark, data_dir), inputs.country_lookup(spark, data_dir))


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct kept words of each accepted record, in the order they first occur."""
    return posts.post_words(inputs.feed(spark, data_dir), inputs.stop_words(spark, data_dir))


def route_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which counters each accepted record feeds: words only, or country and words."""
    return posts.route_posts(_clean(spark, data_dir))


def explode_post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted record and kept word, with its position: the input of both word
    counters.
    """
    return posts.explode_post_words(_clean(spark, data_dir))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean post table and the quarantine; return the clean posts."""
    classified = write_classified(spark, data_dir, new_run_folder(spark, "clean-posts"))
    return posts.accepted_part(classified)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records to a quarantine table; return it."""
    folder = new_run_folder(spark, "quarantine")
    rejects = posts.quarantine_rejects(inputs.feed(spark, data_dir))
    return write_table(rejects, f"{folder}/rejects")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input-quality monitor: records accepted and records rejected per reason."""
    return posts.reject_reason_counts(inputs.feed(spark, data_dir))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per country, from the raw feed."""
    return counters.country_counts(_clean(spark, data_dir))


def country_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per country and post day (late records count on their own day), from the raw feed."""
    return counters.country_day_counts(_clean(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts containing each kept word, any country, from the raw feed."""
    return counters.word_counts(_clean_words(spark, data_dir))


def country_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per country containing each word, with where the word was first seen, from the raw
    feed.
    """
    return counters.country_word_counts(_clean(spark, data_dir))


def backfill_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four counter tables from the whole retained feed.

    Writes clean posts and rejects once, then the four counters from the
    written clean posts, and returns the counters stacked.
    """
    folder = new_run_folder(spark, "backfill")
    clean = posts.accepted_part(write_classified(spark, data_dir, folder))
    by_country = write_table(counters.words_by_country(clean), f"{folder}/words_by_country")
    word, country_word = counters.split_words_by_country(by_country)
    tables = {
        "country": counters.country_counts(clean),
        "country_day": counters.country_day_counts(clean),
        "word": word,
        "country_word": country_word,
    }
    written = {name: write_table(df, f"{folder}/counters/{name}") for name, df in tables.items()}
    return counters.stack_counters(**written)


def top_words_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred words found in the most posts, computed end to end from the raw feed."""
    return reports.top_k_words(counters.word_counts(_clean_words(spark, data_dir)))


def keyword_mentions_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the number of distinct donation words summed over its posts."""
    located = _clean(spark, data_dir).where(F.col("country").isNotNull())
    keywords = list(DONATION_WORDS)
    hits = F.size(F.filter("words", lambda w: w.isin(keywords)))
    summed = located.groupBy("country").agg(F.sum(hits.cast("long")).alias("count_per_country"))
    return summed.where(F.col("count_per_country") > 0).orderBy("country")


def words_per_country_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's first hundred words in first-seen order."""
    cw = counters.country_word_counts(_clean(spark, data_dir))
    return reports.first_k_per_country(cw, reports.first_seen()).orderBy("country")


def late_arrivals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accepted records of each day arrived on a later day."""
    clean = posts.clean_posts(
        inputs.feed(spark, data_dir),
        None,
        inputs.stop_words(spark, data_dir),
        keep=("timestamp",),
    )
    return quality.late_arrivals_per_day(clean)


def feed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct positions and copies per topic partition, all topics."""
    return quality.feed_copies(feed.read_post_feed_all_topics(spark, inputs.table_path(data_dir, inputs.POST_FEED)))


def top_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten most common words, a daily trend the stored counters lack."""
    return reports.top_words_per_day(_clean_words(spark, data_dir))


def _located(spark: SparkSession, data_dir: str, *members: str) -> DataFrame:
    """Clean posts that the country counters count."""
    records, countries = inputs.feed(spark, data_dir), inputs.country_lookup(spark, data_dir)
    clean = posts.clean_posts(records, countries, inputs.stop_words(spark, data_dir), members=members)
    return counters.located_posts(clean)


def country_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and accounts behind each country's count, and its busiest account, such as an
    automated one.
    """
    by_account = trends.posts_by_account(_located(spark, data_dir, "account"))
    return trends.country_posters(write_table(by_account, new_run_folder(spark, "posters")))


def country_word_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per country and word beside the trailing week's total, to spot rising words."""
    return trends.country_word_trend(_located(spark, data_dir))


def distinctive_country_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words a country uses more than the rest."""
    counted = trends.words_and_posts(_located(spark, data_dir))
    return trends.distinctive_words(write_table(counted, new_run_folder(spark, "distinctive-words")))


def hashtag_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hashtag and day; the word counters leave hashtags out."""
    accepted = posts.classify_records(inputs.feed(spark, data_dir)).where(F.col("reason").isNull())
    return trends.hashtag_day_counts(accepted)


SEARCHES = ("hospital beds shortage", "vaccine trial", "donate masks gloves")


def post_search(spark: SparkSession, data_dir: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Index all posts by word, then answer searches of several words from the index, best match first."""
    path = f"{new_run_folder(spark, 'post-search')}/posts_by_word"
    search.write_index(search.posts_by_word(_clean_words(spark, data_dir)), "word", path, "post_id")
    indexed = spark.read.schema("post_id long").parquet(path).select("post_id").distinct().count()
    return search.search_posts(spark, path, indexed, searches)


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's posts grouped into bursts of activity; automated accounts hardly pause."""
    accepted = posts.classify_records(inputs.feed(spark, data_dir)).where(F.col("reason").isNull())
    instant = created_instant(F.col("created_at"), F.col("timestamp_ms"))
    rows = accepted.where("post_id is not null and account is not null").select("account", "post_id", instant.alias("instant"))
    return sessions.account_sessions(write_table(rows, new_run_folder(spark, "sessions")))


# Reference SQL (DuckDB dialect) for ``feed_copies``, over ``post_feed``
# registered as a view; the tests compare it with the Spark job.
FEED_COPIES_SQL = """
SELECT topic, "partition", CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS positions,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS copies
FROM (SELECT topic, "partition", "offset", COUNT(*) AS n FROM post_feed GROUP BY topic, "partition", "offset")
GROUP BY topic, "partition"
ORDER BY topic, "partition"
"""
