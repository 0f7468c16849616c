"""Jobs over the exported stored counter collections of a data folder.

Each job takes ``(spark, data_dir)``.  Lookup jobs use the default
arguments named below; the operators in ``operators.reports`` take any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import reports, search, stored
from postlytics.plans import inputs
from postlytics.session import new_run_folder
from postlytics.sources.sinks import export_json, write_table
from postlytics.sources.stored import COUNTRY_DAY_TOTALS, COUNTRY_TOTALS, COUNTRY_WORD_TOTALS, WORD_TOTALS

DEFAULT_COUNTRY = "india"
DEFAULT_DAY = "apr_03_2020"


def _docs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return inputs.stored_docs(spark, data_dir, name)


def read_stored_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts-per-country counter with duplicate documents folded into one total per country.
    """
    return stored.fold_country_totals(_docs(spark, data_dir, COUNTRY_TOTALS))


def read_stored_country_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily counter folded per (country, label), with the label read as a date where well
    formed.
    """
    return stored.fold_country_day_totals(_docs(spark, data_dir, COUNTRY_DAY_TOTALS))


def read_stored_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-word counter with duplicate documents folded into one total per word."""
    return stored.fold_word_totals(_docs(spark, data_dir, WORD_TOTALS))


def read_stored_country_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-country word counter folded per key, keeping the earliest document id as first-
    seen mark.
    """
    return stored.fold_country_word_totals(_docs(spark, data_dir, COUNTRY_WORD_TOTALS))


def export_country_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts per country as JSON lines without storage keys; return them."""
    folded = stored.fold_country_totals(_docs(spark, data_dir, COUNTRY_TOTALS))
    return export_json(folded.select("country", "count"), f"{new_run_folder(spark, 'country-report')}/json")


def audit_stored_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each country's stored total equals the sum of its stored daily counts."""
    totals = _docs(spark, data_dir, COUNTRY_TOTALS)
    return stored.audit_country_totals(totals, _docs(spark, data_dir, COUNTRY_DAY_TOTALS))


def audit_stored_word_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any word's per-country stored counts add up to more than its overall stored count."""
    return stored.audit_word_totals(_docs(spark, data_dir, WORD_TOTALS), _docs(spark, data_dir, COUNTRY_WORD_TOTALS))


def consolidate_word_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the word collection with one document per word; return it."""
    docs = stored.consolidate_docs(_docs(spark, data_dir, WORD_TOTALS), ["word"])
    return write_table(docs, f"{new_run_folder(spark, 'consolidate-words')}/{WORD_TOTALS}")


def consolidate_country_word_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the country-word collection with one document per key; return it."""
    docs = stored.consolidate_docs(_docs(spark, data_dir, COUNTRY_WORD_TOTALS), ["country", "word"])
    return write_table(docs, f"{new_run_folder(spark, 'consolidate-country-words')}/{COUNTRY_WORD_TOTALS}")


def posts_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per country from the stored counter, ranked busiest first."""
    return reports.posts_per_country(_docs(spark, data_dir, COUNTRY_TOTALS))


def posts_for_country(spark: SparkSession, data_dir: str, country: str = "trinidad_and_tobago") -> DataFrame:
    """One country's stored total from a URL-style name; an unknown country gives no rows."""
    return reports.posts_for_country(_docs(spark, data_dir, COUNTRY_TOTALS), inputs.countries(spark, data_dir), country)


def posts_per_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored daily count per country, under the stored day labels."""
    return reports.posts_per_country_day(_docs(spark, data_dir, COUNTRY_DAY_TOTALS))


def days_for_country(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's stored daily counts, busiest day first."""
    docs = _docs(spark, data_dir, COUNTRY_DAY_TOTALS)
    return reports.days_for_country(docs, inputs.countries(spark, data_dir), country)


def countries_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The countries posting on one day (URL-style, e.g. apr_03_2020), busiest first."""
    return reports.countries_for_day(_docs(spark, data_dir, COUNTRY_DAY_TOTALS), day)


def posts_for_country_day(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, day: str = DEFAULT_DAY
) -> DataFrame:
    """One country's stored count on one day, from URL-style arguments."""
    docs = _docs(spark, data_dir, COUNTRY_DAY_TOTALS)
    return reports.posts_for_country_day(docs, inputs.countries(spark, data_dir), country, day)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred words found in the most posts, from the stored word counter."""
    return reports.top_words(_docs(spark, data_dir, WORD_TOTALS))


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donation-word mentions per country, summed from the stored country-word counter."""
    return reports.keyword_mentions(_docs(spark, data_dir, COUNTRY_WORD_TOTALS))


def keyword_mentions_for_country(spark: SparkSession, data_dir: str, country: str = "united_states") -> DataFrame:
    """Donation-word mentions of one country, from a URL-style name."""
    docs = _docs(spark, data_dir, COUNTRY_WORD_TOTALS)
    return reports.keyword_mentions_for_country(docs, inputs.countries(spark, data_dir), country)


def words_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's first hundred stored words, in the order they were first stored."""
    return reports.words_per_country(_docs(spark, data_dir, COUNTRY_WORD_TOTALS), order=reports.FIRST_STORED)


def words_per_country_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's hundred most counted stored words."""
    return reports.words_per_country(_docs(spark, data_dir, COUNTRY_WORD_TOTALS), order=reports.BY_COUNT)


def words_for_country(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's first hundred stored words, in first-stored order."""
    docs = _docs(spark, data_dir, COUNTRY_WORD_TOTALS)
    return reports.words_for_country(docs, inputs.countries(spark, data_dir), country, order=reports.FIRST_STORED)


def words_for_country_by_count(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's hundred most counted stored words."""
    docs = _docs(spark, data_dir, COUNTRY_WORD_TOTALS)
    return reports.words_for_country(docs, inputs.countries(spark, data_dir), country, order=reports.BY_COUNT)


def word_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used stored words for every beginning of a word, written so that one beginning
    can be read alone (``operators.search.look_up``).
    """
    path = f"{new_run_folder(spark, 'completions')}/prefixes"
    suggestions = search.completions(stored.fold_word_totals(_docs(spark, data_dir, WORD_TOTALS)))
    search.write_index(suggestions, "prefix", path, "rank")
    return spark.read.schema(search.COMPLETIONS).parquet(path).drop("folder")


# Reference SQL (DuckDB dialect) stating what each job above returns, over
# the stored collections and the country list registered as views by name.
# The tests run it beside the Spark jobs and compare the rows.

_LABEL_SHAPE = "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2}, [0-9]{4}"

READ_STORED_COUNTRY_COUNTS_SQL = """
SELECT country, CAST(SUM(count) AS BIGINT) AS count FROM country_totals GROUP BY country
"""

READ_STORED_COUNTRY_DAY_COUNTS_SQL = f"""
SELECT country, date,
       CASE WHEN regexp_full_match(date, '{_LABEL_SHAPE}')
            THEN CAST(try_strptime(date, '%b %d, %Y') AS DATE) END AS day,
       CAST(SUM(count) AS BIGINT) AS count
FROM country_day_totals GROUP BY country, date
"""

READ_STORED_WORD_COUNTS_SQL = """
SELECT word, CAST(SUM(count) AS BIGINT) AS count FROM word_totals GROUP BY word
"""

READ_STORED_COUNTRY_WORD_COUNTS_SQL = """
SELECT country, word, CAST(SUM(count) AS BIGINT) AS count, MIN(_id) AS first_id
FROM country_word_totals GROUP BY country, word
"""

EXPORT_COUNTRY_REPORT_JSON_SQL = """
SELECT CAST(json_object('country', country, 'count', CAST(SUM(count) AS BIGINT)) AS VARCHAR) AS json
FROM country_totals GROUP BY country
"""

AUDIT_STORED_COUNTERS_SQL = """
WITH t AS (SELECT country, CAST(SUM(count) AS BIGINT) AS country_total FROM country_totals GROUP BY country),
     d AS (SELECT country, CAST(SUM(count) AS BIGINT) AS day_total FROM country_day_totals GROUP BY country)
SELECT COALESCE(t.country, d.country) AS country, country_total, day_total,
       COALESCE(country_total = day_total, false) AS consistent
FROM t FULL OUTER JOIN d ON t.country = d.country
"""

AUDIT_STORED_WORD_COUNTERS_SQL = """
WITH w AS (SELECT word, CAST(SUM(count) AS BIGINT) AS word_total FROM word_totals GROUP BY word),
     c AS (SELECT word, CAST(SUM(count) AS BIGINT) AS country_word_total FROM country_word_totals GROUP BY word)
SELECT COALESCE(w.word, c.word) AS word, word_total, country_word_total,
       (word_total IS NOT NULL AND (country_word_total IS NULL OR country_word_total <= word_total)) AS consistent
FROM w FULL OUTER JOIN c ON w.word = c.word
"""

CONSOLIDATE_WORD_DOCS_SQL = """
SELECT MIN(_id) AS _id, word, CAST(SUM(count) AS BIGINT) AS count FROM word_totals GROUP BY word
"""

CONSOLIDATE_COUNTRY_WORD_DOCS_SQL = """
SELECT MIN(_id) AS _id, country, word, CAST(SUM(count) AS BIGINT) AS count
FROM country_word_totals GROUP BY country, word
"""

POSTS_PER_COUNTRY_SQL = """
SELECT country, count, CAST(row_number() OVER (ORDER BY count DESC, country) AS INTEGER) AS rank
FROM (SELECT country, CAST(SUM(count) AS BIGINT) AS count FROM country_totals GROUP BY country)
ORDER BY rank
"""

POSTS_FOR_COUNTRY_SQL = """
SELECT country, CAST(SUM(count) AS BIGINT) AS count FROM country_totals
WHERE country IN (SELECT country FROM country_names WHERE lower(country) = 'trinidad and tobago')
GROUP BY country
"""

POSTS_PER_COUNTRY_DAY_SQL = """
SELECT country, date, CAST(SUM(count) AS BIGINT) AS count FROM country_day_totals
GROUP BY country, date ORDER BY country, date
"""

DAYS_FOR_COUNTRY_SQL = """
SELECT country, date, count, CAST(row_number() OVER (ORDER BY count DESC, date) AS INTEGER) AS rank
FROM (SELECT country, date, CAST(SUM(count) AS BIGINT) AS count FROM country_day_totals
      WHERE country IN (SELECT country FROM country_names WHERE lower(country) = 'india')
      GROUP BY country, date)
ORDER BY rank
"""

COUNTRIES_FOR_DAY_SQL = """
SELECT country, date, count, CAST(row_number() OVER (ORDER BY count DESC, country) AS INTEGER) AS rank
FROM (SELECT country, date, CAST(SUM(count) AS BIGINT) AS count FROM country_day_totals
      WHERE date = 'Apr 03, 2020' GROUP BY country, date)
ORDER BY rank
"""

POSTS_FOR_COUNTRY_DAY_SQL = """
SELECT country, date, CAST(SUM(count) AS BIGINT) AS count FROM country_day_totals
WHERE date = 'Apr 03, 2020'
  AND country IN (SELECT country FROM country_names WHERE lower(country) = 'india')
GROUP BY country, date
"""

TOP_WORDS_SQL = """
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM (SELECT word, CAST(SUM(count) AS BIGINT) AS count FROM word_totals GROUP BY word)
ORDER BY rank LIMIT 100
"""

WORD_COMPLETIONS_SQL = """
SELECT prefix, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT prefix, word, count, row_number() OVER (PARTITION BY prefix ORDER BY count DESC, word) AS rank
  FROM (SELECT word, count, unnest(list_transform(range(1, length(word) + 1), lambda n: substring(word, 1, n))) AS prefix
        FROM (SELECT word, CAST(SUM(count) AS BIGINT) AS count FROM word_totals GROUP BY word))
) WHERE rank <= 10
"""

KEYWORD_MENTIONS_SQL = """
SELECT country, CAST(SUM(count) AS BIGINT) AS count_per_country FROM country_word_totals
WHERE word IN ('donated', 'donate', 'donation', 'contribute')
GROUP BY country ORDER BY country
"""

KEYWORD_MENTIONS_FOR_COUNTRY_SQL = """
SELECT country, CAST(SUM(count) AS BIGINT) AS count_per_country FROM country_word_totals
WHERE word IN ('donated', 'donate', 'donation', 'contribute')
  AND country IN (SELECT country FROM country_names WHERE lower(country) = 'united states')
GROUP BY country
"""


def _words_sql(order: str, country_filter: str = "") -> str:
    return f"""
SELECT country, list(word ORDER BY rn) AS words
FROM (SELECT country, word,
             row_number() OVER (PARTITION BY country ORDER BY {order}) AS rn
      FROM (SELECT country, word, MIN(_id) AS mark, SUM(count) AS total
            FROM country_word_totals {country_filter} GROUP BY country, word))
WHERE rn <= 100
GROUP BY country ORDER BY country
"""


_INDIA = "WHERE country IN (SELECT country FROM country_names WHERE lower(country) = 'india')"

WORDS_PER_COUNTRY_SQL = _words_sql("mark, word")
WORDS_PER_COUNTRY_BY_COUNT_SQL = _words_sql("total DESC, word")
WORDS_FOR_COUNTRY_SQL = _words_sql("mark, word", _INDIA)
WORDS_FOR_COUNTRY_BY_COUNT_SQL = _words_sql("total DESC, word", _INDIA)
