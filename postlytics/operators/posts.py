"""From broker records to clean posts.

Input is any DataFrame of broker records (``partition``, ``offset``,
``value`` ...), batch or streaming.  A record is rejected for the first of
these reasons that applies:

* ``bad_json``      payload null, empty, not a JSON object, or a ``user``
                    member that is neither an object nor null
* ``bad_timestamp`` no day from ``created_at`` nor from ``timestamp_ms``
* ``bad_location``  ``user.location`` made only of commas
* ``missing_text``  ``text`` null or absent

Accepted records become clean posts: ``post_id``, ``day``, ``country`` (the
listed country the location ends with, or null) and ``words`` (distinct kept
words in first-occurrence order).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.json_text import integer_member, is_object, object_of, parse_object, string_member
from postlytics.functions.dates import day_from_created_at, day_from_epoch_ms
from postlytics.functions.location import commas_only, country_candidate
from postlytics.functions.text import decode_utf8, kept_words, mentions_any
from postlytics.schemas import POST_MEMBERS
from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table
from postlytics.vocab import TRACKED_TERMS

BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"
BAD_LOCATION = "bad_location"
MISSING_TEXT = "missing_text"
ACCEPTED = "accepted"
REJECT_REASONS = (BAD_JSON, BAD_TIMESTAMP, BAD_LOCATION, MISSING_TEXT)

# Stop words: a list shipped to every task, or a table applied with a join.
StopWords = list[str] | DataFrame


def parse_post_json(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parse each payload once and extract the post members the jobs use.

    Columns: partition, offset, the ``keep`` columns, payload, corrupt,
    post_id, created_at, timestamp_ms, text, location, account.  Every extracted
    field is null on a corrupt payload.
    """
    payload = decode_utf8(F.col("value"))
    doc = parse_object(payload, POST_MEMBERS)
    # The decoded payload and its parse come out of a one-element ``inline``.
    # Filters on them (such as "accepted") then stay above the parse instead
    # of being pushed below it with the parse inlined, which would parse every
    # payload twice.
    parsed = records.select(
        "partition",
        "offset",
        *keep,
        F.inline(F.array(F.struct(payload.alias("payload"), doc.alias("_doc")))),
    )
    doc = object_of(F.col("_doc"))
    corrupt = ~is_object(F.col("_doc"))
    fields = {
        "post_id": doc["id"].try_cast("long"),
        "created_at": string_member(doc["created_at"]),
        "timestamp_ms": string_member(doc["timestamp_ms"]),
        "text": string_member(doc["text"]),
        "location": doc["user"]["location"],
        "account": integer_member(doc["user"]["id"]),
    }
    return parsed.select(
        "partition",
        "offset",
        *keep,
        "payload",
        corrupt.alias("corrupt"),
        *[F.when(~corrupt, value).alias(name) for name, value in fields.items()],
    )


def with_day(parsed: DataFrame) -> DataFrame:
    """Add ``day`` (UTC) and ``day_source``: creation time first, then epoch ms."""
    from_created = day_from_created_at(F.col("created_at"))
    from_epoch = day_from_epoch_ms(F.col("timestamp_ms"))
    return (
        parsed.withColumn("_day_created", from_created)
        .withColumn("_day_epoch", from_epoch)
        .withColumn("day", F.coalesce("_day_created", "_day_epoch"))
        .withColumn(
            "day_source",
            F.when(F.col("_day_created").isNotNull(), F.lit("created_at")).when(
                F.col("_day_epoch").isNotNull(), F.lit("timestamp_ms")
            ),
        )
        .drop("_day_created", "_day_epoch")
    )


def reject_reason(corrupt: Column, day: Column, location: Column, text: Column) -> Column:
    """First reject reason that applies, or null for an accepted record."""
    return (
        F.when(corrupt, F.lit(BAD_JSON))
        .when(day.isNull(), F.lit(BAD_TIMESTAMP))
        .when(commas_only(location), F.lit(BAD_LOCATION))
        .when(text.isNull(), F.lit(MISSING_TEXT))
    )


def classify_records(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parsed records with ``day`` and ``reason`` (null when accepted)."""
    dated = with_day(parse_post_json(records, keep))
    reason = reject_reason(F.col("corrupt"), F.col("day"), F.col("location"), F.col("text"))
    return dated.withColumn("reason", reason)


def with_country(posts: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``candidate`` and ``country`` (the listed name, or null).

    The match is exact and case-sensitive; a name listed twice is still one
    match.
    """
    names = countries.select(F.col("country").alias("_listed")).where(F.col("_listed").isNotNull()).distinct()
    with_candidate = posts.withColumn("candidate", country_candidate(F.col("location")))
    joined = with_candidate.join(names, F.col("candidate") == F.col("_listed"), "left")
    return joined.withColumnRenamed("_listed", "country")


def with_words(posts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``words``: distinct kept words in order of first occurrence.

    A stop-word list is applied inside the expression; a stop-word table
    too large to ship to every task is applied with a join.
    """
    if isinstance(stop_words, DataFrame):
        return _with_words_by_join(posts, stop_words)
    return posts.withColumn("words", kept_words(F.col("text"), stop_words))


def _with_words_by_join(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``with_words`` for a stop-word table of any size.

    Candidate tokens are exploded with their positions, stop words are
    removed with an anti join, and the survivors are gathered back per record
    position (partition, offset).  Rows sharing a position are copies of one
    record with identical tokens; they are collapsed before the shuffle, so
    even a record copied millions of times gathers one short list, which every
    copy then receives.  The posts are written and read back first, so that
    their payloads are parsed once for both uses; in a stream, call this on
    each micro-batch.
    """
    keys = ["partition", "offset"]
    candidates = posts.withColumn("_candidates", kept_words(F.col("text"), []))
    candidates = write_table(candidates, new_run_folder(posts.sparkSession, "stop-words"))
    tokens = candidates.select(*keys, F.posexplode("_candidates").alias("_pos", "_token")).distinct()
    stops = stop_words.select(F.col("word").alias("_token")).distinct()
    kept = tokens.join(stops, "_token", "left_anti")
    gathered = kept.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pos", "_token"))).alias("_kept"))
    joined = candidates.join(gathered, keys, "left")
    words = F.when(
        F.col("text").isNotNull(),
        F.coalesce(F.transform("_kept", lambda t: t["_token"]), F.array().cast("array<string>")),
    )
    return joined.withColumn("words", words).drop("_candidates", "_kept")


def clean_posts(
    records: DataFrame,
    countries: DataFrame | None,
    stop_words: StopWords,
    keep: Iterable[str] = (),
    members: Iterable[str] = (),
) -> DataFrame:
    """Accepted records as clean posts.

    Jobs that need no country pass None for ``countries``; all are null then.
    Columns: partition, offset, the ``keep`` columns of the record, post_id, day,
    country, words, the ``members`` of the parsed payload.
    """
    keep = tuple(keep)
    accepted = classify_records(records, keep).where(F.col("reason").isNull())
    if countries is None:
        located = accepted.withColumn("country", F.lit(None).cast("string"))
    else:
        located = with_country(accepted, countries)
    worded = with_words(located, stop_words)
    return worded.select("partition", "offset", *keep, "post_id", "day", "country", "words", *members)


def quarantine_rejects(records: DataFrame) -> DataFrame:
    """Rejected records with their reason and payload, for later inspection.

    Columns: partition, offset, reason, payload.
    """
    return (
        classify_records(records)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "payload")
    )


def reject_reason_counts(records: DataFrame) -> DataFrame:
    """Records per outcome: ``accepted`` or the reject reason.

    Columns: outcome, records.
    """
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("outcome")
    return classify_records(records).groupBy(outcome).agg(F.count(F.lit(1)).alias("records"))


def post_days(records: DataFrame) -> DataFrame:
    """Day of every non-corrupt record and where it came from.

    Columns: partition, offset, post_id, day, source.
    """
    dated = with_day(parse_post_json(records)).where(~F.col("corrupt"))
    return dated.select("partition", "offset", "post_id", "day", F.col("day_source").alias("source"))


def resolve_country(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Country of every non-corrupt record.

    Columns: partition, offset, post_id, location, candidate, country.
    """
    parsed = parse_post_json(records).where(~F.col("corrupt"))
    resolved = with_country(parsed, countries)
    return resolved.select("partition", "offset", "post_id", "location", "candidate", "country")


def post_words(records: DataFrame, stop_words: StopWords) -> DataFrame:
    """Kept words of every accepted record (no country lookup needed).

    Columns: partition, offset, post_id, words.
    """
    accepted = classify_records(records).where(F.col("reason").isNull())
    return with_words(accepted, stop_words).select("partition", "offset", "post_id", "words")


def filter_tracked_posts(records: DataFrame, terms: Iterable[str] = TRACKED_TERMS) -> DataFrame:
    """Records whose text mentions a tracked term standing alone.

    Columns: partition, offset, post_id, text.
    """
    parsed = parse_post_json(records)
    hit = F.coalesce(mentions_any(F.col("text"), terms), F.lit(False))
    return parsed.where(~F.col("corrupt") & hit).select("partition", "offset", "post_id", "text")


def route_posts(clean: DataFrame) -> DataFrame:
    """Which counters each clean post feeds.

    ``worded``: it has a word (word counter).  ``located``: it also has a
    country (country, country-day and country-word counters).
    Columns: partition, offset, post_id, worded, located.
    """
    worded = F.size("words") > 0
    return clean.select(
        "partition",
        "offset",
        "post_id",
        worded.alias("worded"),
        (worded & F.col("country").isNotNull()).alias("located"),
    )


def explode_post_words(clean: DataFrame) -> DataFrame:
    """One row per clean post and kept word, with its 1-based position.

    Columns: partition, offset, post_id, country, pos, word.
    """
    exploded = clean.select(
        "partition", "offset", "post_id", "country", F.posexplode_outer("words").alias("pos", "word")
    )
    return exploded.where(F.col("word").isNotNull()).withColumn("pos", (F.col("pos") + 1).cast("int"))


def classify_and_clean(records: DataFrame, countries: DataFrame, stop_words: StopWords) -> DataFrame:
    """Every record once, with its outcome, ready to be split into two tables.

    Accepted records carry their clean columns; rejected ones carry their
    reason and payload instead.  Writing this table partitioned by
    ``outcome`` yields the clean table and the quarantine from a single parse
    of the feed.  Columns: partition, offset, post_id, day, country, words,
    reason, payload, outcome.
    """
    classified = with_words(with_country(classify_records(records), countries), stop_words)
    accepted = F.col("reason").isNull()
    return classified.select(
        "partition",
        "offset",
        F.when(accepted, F.col("post_id")).alias("post_id"),
        F.when(accepted, F.col("day")).alias("day"),
        F.when(accepted, F.col("country")).alias("country"),
        F.when(accepted, F.col("words")).alias("words"),
        "reason",
        F.when(~accepted, F.col("payload")).alias("payload"),
        F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("outcome"),
    )


CLEAN_COLUMNS = ("partition", "offset", "post_id", "day", "country", "words")
REJECT_COLUMNS = ("partition", "offset", "reason", "payload")


def accepted_part(classified: DataFrame) -> DataFrame:
    """Clean posts from a table written by ``classify_and_clean``."""
    return classified.where(F.col("outcome") == ACCEPTED).select(*CLEAN_COLUMNS)


def rejected_part(classified: DataFrame) -> DataFrame:
    """Rejected records from a table written by ``classify_and_clean``."""
    return classified.where(F.col("outcome") != ACCEPTED).select(*REJECT_COLUMNS)
