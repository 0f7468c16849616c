"""Reports over the stored counters.

Each report takes the stored documents it reads (see ``sources.stored``) and
folds repeated keys itself.  Lookups take URL-style arguments such as
``united_states`` or ``apr_03_2020``; a lookup that matches nothing returns
no rows, never a zero.  Ranks are 1..n without gaps, ties broken by the
remaining keys in ascending code-point order.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.args import day_argument, resolve_country_argument
from postlytics.operators.stored import fold_country_day_totals, fold_country_totals, fold_word_totals
from postlytics.vocab import DONATION_WORDS

TOP_K = 100

FIRST_STORED = "first_stored"
BY_COUNT = "count"


def _ranked(df: DataFrame, *order: F.Column) -> DataFrame:
    """Add ``rank`` over the whole (small, bounded) result."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _for_country(folded: DataFrame, countries: DataFrame, country: str) -> DataFrame:
    """Rows of the one listed country the argument names (ignoring case).

    The name is looked up first, so that the scan can skip other countries.
    """
    names = [r.country for r in resolve_country_argument(countries, country).select("country").distinct().collect()]
    return folded.where(F.col("country").isin(names) if names else F.lit(False))


def posts_per_country(country_docs: DataFrame) -> DataFrame:
    """Posts per country, busiest first.  Columns: country, count, rank.

    Country keys are bounded by the country list, so one ranking task is
    enough.
    """
    folded = fold_country_totals(country_docs)
    return _ranked(folded, F.desc("count"), F.asc("country")).orderBy("rank")


def posts_for_country(country_docs: DataFrame, countries: DataFrame, country: str) -> DataFrame:
    """One country's total.  Columns: country, count."""
    return _for_country(fold_country_totals(country_docs), countries, country)


def posts_per_country_day(country_day_docs: DataFrame) -> DataFrame:
    """Every stored daily count, by country.  Columns: country, date, count."""
    folded = fold_country_day_totals(country_day_docs)
    return folded.select("country", "date", "count").orderBy("country", "date")


def days_for_country(country_day_docs: DataFrame, countries: DataFrame, country: str) -> DataFrame:
    """One country's days, busiest first.  Columns: country, date, count, rank."""
    folded = fold_country_day_totals(country_day_docs).select("country", "date", "count")
    mine = _for_country(folded, countries, country)
    order = Window.partitionBy("country").orderBy(F.desc("count"), F.asc("date"))
    return mine.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def countries_for_day(country_day_docs: DataFrame, day: str) -> DataFrame:
    """One day's countries, busiest first.  Columns: country, date, count, rank."""
    label = day_argument(day)
    matching = country_day_docs.where(F.col("date") == F.lit(label))
    folded = fold_country_day_totals(matching).select("country", "date", "count")
    order = Window.partitionBy("date").orderBy(F.desc("count"), F.asc("country"))
    return folded.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def posts_for_country_day(country_day_docs: DataFrame, countries: DataFrame, country: str, day: str) -> DataFrame:
    """One country on one day.  Columns: country, date, count."""
    label = day_argument(day)
    matching = country_day_docs.where(F.col("date") == F.lit(label))
    folded = fold_country_day_totals(matching).select("country", "date", "count")
    return _for_country(folded, countries, country)


def top_words(word_docs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k words found in the most posts.  Columns: word, count, rank."""
    return top_k_words(fold_word_totals(word_docs), k)


def top_k_words(word_totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k of (word, count) by count, then word; ranked 1..k.

    ``limit`` after ``orderBy`` plans as a per-task top-k followed by a merge
    of at most k rows per task, so no task ever sorts the whole table.
    """
    top = word_totals.orderBy(F.desc("count"), F.asc("word")).limit(k)
    return _ranked(top, F.desc("count"), F.asc("word")).orderBy("rank")


def keyword_mentions(country_word_docs: DataFrame, keywords: Iterable[str] = DONATION_WORDS) -> DataFrame:
    """Summed counts of the keywords per country.  Columns: country, count_per_country."""
    hits = country_word_docs.where(F.col("word").isin(list(keywords)))
    summed = hits.groupBy("country").agg(F.sum(F.col("count").cast("long")).alias("count_per_country"))
    return summed.orderBy("country")


def keyword_mentions_for_country(
    country_word_docs: DataFrame, countries: DataFrame, country: str, keywords: Iterable[str] = DONATION_WORDS
) -> DataFrame:
    """``keyword_mentions`` for one country.  Columns: country, count_per_country."""
    return _for_country(keyword_mentions(country_word_docs, keywords), countries, country)


def first_seen() -> list[F.Column]:
    """Order of the words of counters that note where a word was first seen."""
    return [F.asc("first_post_id"), F.asc("first_pos"), F.asc("word")]


def rank_per_country(words: DataFrame, order: list[F.Column], k: int = TOP_K) -> DataFrame:
    """Each country's first k rows under ``order``, with their ``rank``.

    ``row_number() <= k`` over a per-country window lets Spark cut each
    country to k rows inside every task before the shuffle, so a country
    with millions of words still moves only k rows per task.
    """
    window = Window.partitionBy("country").orderBy(*order)
    return words.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def first_k_per_country(words: DataFrame, order: list[F.Column], k: int = TOP_K) -> DataFrame:
    """Each country's first k words under ``order``, as an ordered array.  Columns: country, words."""
    first = rank_per_country(words, order, k)
    collected = first.groupBy("country").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("_w"))
    return collected.select("country", F.transform("_w", lambda x: x["word"]).alias("words"))


def _country_words(country_word_docs: DataFrame) -> DataFrame:
    return country_word_docs.groupBy("country", "word").agg(
        F.min("_id").alias("mark"), F.sum(F.col("count").cast("long")).alias("total")
    )


def _order(order: str) -> list[F.Column]:
    if order == FIRST_STORED:
        return [F.asc("mark"), F.asc("word")]
    if order == BY_COUNT:
        return [F.desc("total"), F.asc("word")]
    raise ValueError(f"unknown order {order!r}; use {FIRST_STORED!r} or {BY_COUNT!r}")


def words_per_country(country_word_docs: DataFrame, k: int = TOP_K, order: str = FIRST_STORED) -> DataFrame:
    """Each country's first k stored words.  Columns: country, words.

    ``order="first_stored"`` lists words in the order they were first stored
    (their earliest document id); ``order="count"`` ranks them by count.
    """
    result = first_k_per_country(_country_words(country_word_docs), _order(order), k)
    return result.orderBy("country")


def words_for_country(
    country_word_docs: DataFrame, countries: DataFrame, country: str, k: int = TOP_K, order: str = FIRST_STORED
) -> DataFrame:
    """``words_per_country`` for one country.  Columns: country, words."""
    mine = _for_country(_country_words(country_word_docs), countries, country)
    return first_k_per_country(mine, _order(order), k)


def top_words_per_day(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each day's k words found in the most clean posts, any country.

    Ranked by count, then word; the per-day cut happens inside every task
    before the shuffle, so a busy day moves at most k rows per task.
    Columns: day, word, count, rank.
    """
    words = clean.select("day", F.posexplode_outer("words").alias("pos", "word")).where(F.col("word").isNotNull())
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    window = Window.partitionBy("day").orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.orderBy("day", "rank")


REPORT_COLUMNS = {"country": "string", "day": "date", "word": "string", "rank": "int", "count": "long"}


def counter_reports(country: DataFrame, country_day: DataFrame, word: DataFrame, country_word: DataFrame) -> DataFrame:
    """All reports over the four counters that the stream job keeps, stacked.

    ``report`` is ``country`` (ranked posts), ``country_day``, ``top_words``,
    ``country_words`` (each country's first words) or ``donations``; columns that
    a report lacks are null.  Columns: report, country, day, word, rank, count.
    """
    reports = {
        "country": posts_per_country(country),
        "country_day": country_day,
        "top_words": top_k_words(word),
        "country_words": rank_per_country(country_word, first_seen()),
        "donations": keyword_mentions(country_word).withColumnRenamed("count_per_country", "count"),
    }

    def shaped(name: str, df: DataFrame) -> DataFrame:
        columns = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()]
        return df.select(F.lit(name).alias("report"), *columns)

    return reduce(DataFrame.unionByName, [shaped(name, df) for name, df in reports.items()])
