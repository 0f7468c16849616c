"""Stored-counter jobs against their reference SQL, run in DuckDB."""

import json
from collections import Counter

import duckdb
import pytest

from postlytics.plans import stored_jobs

TABLES = ("country_totals", "country_day_totals", "word_totals", "country_word_totals", "country_names")

CASES = {
    "read_stored_country_counts": stored_jobs.READ_STORED_COUNTRY_COUNTS_SQL,
    "read_stored_country_day_counts": stored_jobs.READ_STORED_COUNTRY_DAY_COUNTS_SQL,
    "read_stored_word_counts": stored_jobs.READ_STORED_WORD_COUNTS_SQL,
    "read_stored_country_word_counts": stored_jobs.READ_STORED_COUNTRY_WORD_COUNTS_SQL,
    "audit_stored_counters": stored_jobs.AUDIT_STORED_COUNTERS_SQL,
    "audit_stored_word_counters": stored_jobs.AUDIT_STORED_WORD_COUNTERS_SQL,
    "consolidate_word_docs": stored_jobs.CONSOLIDATE_WORD_DOCS_SQL,
    "consolidate_country_word_docs": stored_jobs.CONSOLIDATE_COUNTRY_WORD_DOCS_SQL,
    "posts_per_country": stored_jobs.POSTS_PER_COUNTRY_SQL,
    "posts_for_country": stored_jobs.POSTS_FOR_COUNTRY_SQL,
    "posts_per_country_day": stored_jobs.POSTS_PER_COUNTRY_DAY_SQL,
    "days_for_country": stored_jobs.DAYS_FOR_COUNTRY_SQL,
    "countries_for_day": stored_jobs.COUNTRIES_FOR_DAY_SQL,
    "posts_for_country_day": stored_jobs.POSTS_FOR_COUNTRY_DAY_SQL,
    "top_words": stored_jobs.TOP_WORDS_SQL,
    "word_completions": stored_jobs.WORD_COMPLETIONS_SQL,
    "keyword_mentions": stored_jobs.KEYWORD_MENTIONS_SQL,
    "keyword_mentions_for_country": stored_jobs.KEYWORD_MENTIONS_FOR_COUNTRY_SQL,
    "words_per_country": stored_jobs.WORDS_PER_COUNTRY_SQL,
    "words_per_country_by_count": stored_jobs.WORDS_PER_COUNTRY_BY_COUNT_SQL,
    "words_for_country": stored_jobs.WORDS_FOR_COUNTRY_SQL,
    "words_for_country_by_count": stored_jobs.WORDS_FOR_COUNTRY_BY_COUNT_SQL,
}


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in cur.fetchall()]


def spark_rows(df):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, any_dir, name):
    df = getattr(stored_jobs, name)(spark, any_dir)
    cols, want = duck_rows(any_dir, CASES[name])
    assert df.columns == cols
    assert Counter(spark_rows(df)) == Counter(want)


def test_export_json_documents(spark, any_dir):
    got = [json.loads(r.json) for r in stored_jobs.export_country_report_json(spark, any_dir).collect()]
    _, want = duck_rows(any_dir, stored_jobs.EXPORT_COUNTRY_REPORT_JSON_SQL)
    def key(doc):
        return doc["country"], doc["count"]

    assert sorted(map(key, got)) == sorted(key(json.loads(w[0])) for w in want)
    assert all(set(d) == {"country", "count"} for d in got)


def test_ordered_reports_keep_their_order(spark, small_dir):
    for name in ("posts_per_country", "top_words", "days_for_country", "countries_for_day"):
        ranks = [r["rank"] for r in getattr(stored_jobs, name)(spark, small_dir).collect()]
        assert ranks == list(range(1, len(ranks) + 1))
