"""Cleaning rules on small hand-made rows, odd ones included.

All posts, payloads and locations here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postlytics.functions.args import day_argument
from postlytics.functions.text import kept_words, mentions_any
from postlytics.operators.collector import collect_tracked_posts
from postlytics.operators import counters, posts, reports, stored

STOPS = ["the", "and", "for"]
COUNTRIES = ["India", "United States", "Georgia", "Korea", "Korea", "Virgin Islands,British", "Peru ", "Trinidad and Tobago"]


def records(spark, payloads):
    data = [(None if p is None else p.encode("utf-8") if isinstance(p, str) else p, "tracked_posts", 0, i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, "value binary, topic string, partition int, offset long")


def countries_df(spark):
    return spark.createDataFrame([(c,) for c in COUNTRIES], "country string")


def post(text="masks", location="India", created="Fri Apr 03 09:15:42 +0000 2020", ms="1585905342000", pid=1):
    doc = {"id": pid, "created_at": created, "timestamp_ms": ms, "text": text, "user": {"location": location}}
    return json.dumps({k: v for k, v in doc.items() if v is not None})


@pytest.mark.parametrize(
    "text,words",
    [
        ("Virus virus VIRUS!", ["virus"]),
        ("#corona @who covid-19 masks", ["masks"]),
        ("don't don’t e-mail", ["dont", "email"]),
        ("one,two (three)", ["onetwo", "three"]),
        ("más mundo https://example.org/a", ["mundo"]),
        ("stay\nhome safe", ["safe"]),
        ("stay home\n", ["stay"]),
        ('say "hello" world', ["say", "world"]),
        ("good☀ bad\U0001f637 day", ["good", "day"]),
        ("RT it is the 19", []),
        ("The and for ok", []),
        ("", []),
    ],
)
def test_words(spark, text, words):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(kept_words(F.col("text"), STOPS).alias("w")).first().w == words


@pytest.mark.parametrize(
    "text,hit",
    [("#Corona now", True), ("virus!", True), ("(corona)", True), ("SARS-CoV-2 spreads", True),
     ("coronavirus", False), ("covid19", False), ("antivirus", False), ("virus_x", False)],
)
def test_tracked_terms(spark, text, hit):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(mentions_any(F.col("text"), ["corona", "covid-19", "virus", "SARS-CoV-2"]).alias("m")).first().m is hit


@pytest.mark.parametrize(
    "location,country",
    [
        ("Austin, TX,  United States ", "United States"),
        ("India,", "India"),
        ("India, ", None),
        ("India, Earth", None),
        ("india", None),
        ("USA", None),
        ("Atlanta, Georgia", "Georgia"),
        ("Seoul, Korea", "Korea"),
        ("Virgin Islands,British", None),
        ("Peru ", None),
        ("", None),
        (None, None),
    ],
)
def test_locations(spark, location, country):
    got = posts.resolve_country(records(spark, [post(location=location)]), countries_df(spark)).collect()
    assert len(got) == 1
    assert got[0].country == country


def test_rejects_and_day_fallback(spark):
    payloads = [
        "{bad",
        '{"text":"masks","user":5}',
        '{"timestamp_ms":"x","text":"masks"}',
        '{"timestamp_ms":"9223372036854775807","text":"masks"}',
        '{"timestamp_ms":"1585905342000","text":"masks","user":{"location":","}}',
        '{"timestamp_ms":"1585905342000","text":null}',
        '{"created_at":"junk","timestamp_ms":"1585905342000","text":"masks"}',
        None,
        "",
        "[1, 2]",
        b'{"timestamp_ms":"1585905342000","text":"ok \xff masks"}',
    ]
    got = {r.offset: r.reason for r in posts.classify_records(records(spark, payloads)).collect()}
    assert got == {
        0: "bad_json", 1: "bad_json", 2: "bad_timestamp", 3: "bad_timestamp", 4: "bad_location",
        5: "missing_text", 6: None, 7: "bad_json", 8: "bad_json", 9: "bad_json", 10: None,
    }
    assert {r for r in got.values() if r} <= set(posts.REJECT_REASONS)
    days = {r.offset: (r.day, r.source) for r in posts.post_days(records(spark, payloads)).collect()}
    assert days[6] == (dt.date(2020, 4, 3), "timestamp_ms")


# Damaged or unusual payloads, made up for the test, that a lenient parser would accept.
NOT_ONE_OBJECT = [
    '{0} trailing', '{0}{0}', '{0}}}', '{0}]}}', '{0},{0}', '[{0}]', '{0},', 'null', ' ',
    '{0}],"x":[{{}}', '{0}],"objects":[{{}}', '{0}],"objects":[{{}},{{}}', '{0}],"objects":[{{"hash of payload":1}},{0}', '{0}}}],"objects":[{{"a":{0}',
]


def test_only_one_whole_json_object_is_accepted(spark):
    good = post(text="masks virus")
    bad = [x.format(good) for x in NOT_ONE_OBJECT] + [good.replace('"', "'")]
    parsed = posts.parse_post_json(records(spark, [good, f" {good} \r\n", *bad])).collect()
    assert {r.offset for r in parsed if not r.corrupt} == {0, 1}
    lines = [good, f"{good}\r\n", *bad, '{"text":{"a":"masks virus"}}', '{"text":["virus"]}']
    relay = spark.createDataFrame(list(enumerate(lines)), "seq long, message string")
    assert {r.seq for r in collect_tracked_posts(relay).collect()} == {0, 1}


def test_members_of_another_type_are_null(spark):
    row = posts.parse_post_json(records(spark, ['{"id":7,"text":{"a":1},"timestamp_ms":1585905342000,"created_at":5}'])).first()
    assert (row.corrupt, row.post_id, row.text, row.timestamp_ms, row.created_at) == (False, 7, None, None, None)


def test_created_at_offsets_and_weekday(spark):
    rows = [post(created="Xyz Apr 03 23:30:00 -0500 2020"), post(created="Fri Apr 3 09:15:42 +0000 2020", ms=None)]
    days = {r.offset: r.day for r in posts.post_days(records(spark, rows)).collect()}
    assert days == {0: dt.date(2020, 4, 4), 1: None}


def hand_corpus(spark):
    """Nine made-up posts whose counters were worked out by hand."""
    spanish = "Ayer horneamos pan blanco y queso en mi jardín https://t.example/x"
    rows = [
        (1, "Fri Apr 03 08:00:00 +0000 2020", "India", "I love my garden"),
        (2, "Fri Apr 03 08:00:00 +0000 2020", "Guadalajara", spanish),
        (3, "Sat Apr 04 08:00:00 +0000 2020", "Pune, India", "Donate, donate! Donation helps"),
        (4, "Sat Apr 04 08:00:00 +0000 2020", "Austin, TX, United States", "We donated masks #corona"),
        (5, "Sat Apr 04 08:00:00 +0000 2020", "India", "RT it is the 19"),
        (6, "Fri Apr 03 08:00:00 +0000 2020", "india", "love masks"),
        (7, "Fri Apr 03 08:00:00 +0000 2020", ",", "lost words"),
        (8, "Sat Apr 04 08:00:00 +0000 2020", "India,", "masks helps"),
        (9, "Fri Apr 03 08:00:00 +0000 2020", None, "contribute masks"),
    ]
    payloads = [post(text=t, location=loc, created=c, ms=None, pid=i) for i, c, loc, t in rows]
    stops = ["i", "my", "we", "it", "is", "the", "de", "un", "por", "el", "en", "rt"]
    return posts.clean_posts(records(spark, payloads), countries_df(spark), stops)


def test_hand_corpus_counters(spark):
    clean = hand_corpus(spark)
    assert {r.country: r["count"] for r in counters.country_counts(clean).collect()} == {"India": 3, "United States": 1}
    days = {(r.country, r.day.isoformat()): r["count"] for r in counters.country_day_counts(clean).collect()}
    assert days == {("India", "2020-04-03"): 1, ("India", "2020-04-04"): 2, ("United States", "2020-04-04"): 1}
    words = counters.word_counts(clean)
    top = [(r.word, r["count"]) for r in reports.top_k_words(words, 4).collect()]
    assert top == [("masks", 4), ("helps", 2), ("love", 2), ("ayer", 1)]
    assert words.count() == 13
    cw = counters.country_word_counts(clean)
    first = reports.first_k_per_country(cw, [F.asc("first_post_id"), F.asc("first_pos"), F.asc("word")])
    assert {r.country: list(r.words) for r in first.collect()} == {
        "India": ["love", "garden", "donate", "donation", "helps", "masks"],
        "United States": ["donated", "masks"],
    }


def test_upserts_keep_ids_and_storage_order(spark):
    docs = spark.createDataFrame(
        [("5e0000000000000000000002", "India", "mask", 5), ("5e0000000000000000000001", "India", "mask", 2),
         ("5e0000000000000000000003", "Peru", "mask", 1)],
        "_id string, country string, word string, count int",
    ).withColumn("kept_id", F.col("_id"))
    new = spark.createDataFrame(
        [("India", "mask", 3, 1, 1), ("India", "zeal", 1, 7, 2), ("India", "aid", 4, 8, 1), ("India", "home", 1, 7, 3)],
        "country string, word string, count long, first_post_id long, first_pos int",
    )
    merged = stored.upsert_docs(docs, new, ["country", "word"]).orderBy("_id").collect()
    assert [(r.country, r.word, r["count"]) for r in merged] == [
        ("India", "mask", 10), ("Peru", "mask", 1), ("India", "zeal", 1), ("India", "home", 1), ("India", "aid", 4),
    ]
    assert [r.kept_id for r in merged] == ["5e0000000000000000000001", "5e0000000000000000000003", None, None, None]
    assert all(len(r._id) == 24 for r in merged)


def test_audits_and_consolidation_by_hand(spark):
    countries = spark.createDataFrame([("1", "India", 3), ("2", "India", 2), ("3", "Peru", 1)], "_id string, country string, count int")
    days = spark.createDataFrame([("India", 5), ("Chile", 1)], "country string, count int")
    assert {tuple(r) for r in stored.audit_country_totals(countries, days).collect()} == {
        ("India", 5, 5, True), ("Peru", 1, None, False), ("Chile", None, 1, False),
    }
    words = spark.createDataFrame([("b", "mask", 4), ("a", "mask", 1), ("c", "aid", 1), ("d", "home", 2)], "_id string, word string, count int")
    per_country = spark.createDataFrame(
        [("2", "India", "mask", 3), ("1", "India", "mask", 1), ("3", "Peru", "aid", 2), ("4", "Peru", "donate", 1), ("5", "Peru", "donated", 2)],
        "_id string, country string, word string, count int",
    )
    assert {tuple(r) for r in stored.audit_word_totals(words, per_country).collect()} == {
        ("mask", 5, 4, True), ("aid", 1, 2, False), ("home", 2, None, True), ("donate", None, 1, False), ("donated", None, 2, False),
    }
    assert {tuple(r) for r in stored.consolidate_docs(words, ["word"]).collect()} == {("a", "mask", 5), ("c", "aid", 1), ("d", "home", 2)}
    assert ("1", "India", "mask", 4) in {tuple(r) for r in stored.consolidate_docs(per_country, ["country", "word"]).collect()}
    assert [tuple(r) for r in reports.keyword_mentions(per_country).collect()] == [("Peru", 3)]
    assert [tuple(r) for r in reports.words_per_country(per_country, k=2).collect()] == [("India", ["mask"]), ("Peru", ["aid", "donate"])]
    by_count = reports.words_per_country(per_country, k=2, order=reports.BY_COUNT).collect()
    assert [tuple(r) for r in by_count] == [("India", ["mask"]), ("Peru", ["aid", "donated"])]


def test_day_and_country_arguments(spark):
    assert day_argument("apr_03_2020") == "Apr 03, 2020"
    assert day_argument("apr_3_2020") == "Apr 3 ,2020"
    docs = spark.createDataFrame(
        [("1", "Trinidad and Tobago", 4), ("2", "Trinidad and Tobago", 1), ("3", "India", 9)],
        "_id string, country string, count int",
    )
    for arg in ("trinidad_and_tobago", "TRINIDAD_AND_TOBAGO", "Trinidad and Tobago"):
        got = reports.posts_for_country(docs, countries_df(spark), arg).collect()
        assert [(r.country, r["count"]) for r in got] == [("Trinidad and Tobago", 5)]
    assert reports.posts_for_country(docs, countries_df(spark), "france").count() == 0


def test_stored_day_labels(spark):
    docs = spark.createDataFrame(
        [("1", "India", "Apr 03, 2020", 1), ("2", "India", "Apr 03,2020", 2), ("3", "India", "Feb 30, 2020", 1),
         ("4", "India", "apr 03, 2020", 1), ("5", "India", "Apr 03, 2020", 2)],
        "_id string, country string, date string, count int",
    )
    got = {r.date: (r.day, r["count"]) for r in stored.fold_country_day_totals(docs).collect()}
    assert got == {
        "Apr 03, 2020": (dt.date(2020, 4, 3), 3), "Apr 03,2020": (None, 2),
        "Feb 30, 2020": (None, 1), "apr 03, 2020": (None, 1),
    }


def test_first_seen_packing_round_trips(spark):
    rows = [
        ("x", 9_000_000_000_000_000_007, 3),
        ("x", 9_000_000_000_000_000_007, 2),
        ("x", 9_000_000_000_000_000_008, 1),
        ("y", 5, 2_000_000_000),
        ("y", 6, 1),
    ]
    df = spark.createDataFrame(rows, "word string, post_id long, pos int")
    got = df.groupBy("word").agg(counters.packed_first()).select("word", *counters.unpack_first()).collect()
    assert {r.word: (r.first_post_id, r.first_pos) for r in got} == {
        "x": (9_000_000_000_000_000_007, 2),
        "y": (5, 2_000_000_000),
    }


def test_days_do_not_depend_on_the_session_time_zone(spark):
    rows = [post(created="Fri Apr 03 23:30:00 +0000 2020"), post(created="junk", ms="1585956600000")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        days = {r.offset: r.day for r in posts.post_days(records(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {0: dt.date(2020, 4, 3), 1: dt.date(2020, 4, 3)}


def test_lookups_that_match_nothing_return_no_rows(spark):
    day_docs = spark.createDataFrame(
        [("1", "India", "Apr 03, 2020", 2), ("2", "India", "Apr 3, 2020", 1)],
        "_id string, country string, date string, count int",
    )
    word_docs = spark.createDataFrame(
        [("1", "India", "donate", 2), ("2", "India", "masks", 1)],
        "_id string, country string, word string, count int",
    )
    names = countries_df(spark)
    assert reports.countries_for_day(day_docs, "apr_3_2020").count() == 0
    assert reports.days_for_country(day_docs, names, "atlantis").count() == 0
    assert reports.posts_for_country_day(day_docs, names, "india", "apr_04_2020").count() == 0
    assert reports.keyword_mentions_for_country(word_docs, names, "united_states").count() == 0
    assert reports.words_for_country(word_docs, names, "georgia").count() == 0
    hit = reports.countries_for_day(day_docs, "APR_03_2020").collect()
    assert [(r.country, r.date, r["count"], r["rank"]) for r in hit] == [("India", "Apr 03, 2020", 2, 1)]
    words = reports.words_for_country(word_docs, names, "INDIA", order=reports.BY_COUNT).collect()
    assert [list(r.words) for r in words] == [["donate", "masks"]]
