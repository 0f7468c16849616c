"""Posters, word trends, distinctive words and hashtags against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
import regex

from brute import Feed
from postlytics.functions.text import hashtags
from postlytics.operators import trends
from postlytics.plans import feed_jobs


@pytest.fixture(scope="module")
def feeds():
    return {}


@pytest.fixture
def feed(feeds, any_dir):
    if any_dir not in feeds:
        feeds[any_dir] = Feed(any_dir)
    return feeds[any_dir]


def test_country_posters(spark, any_dir, feed):
    rows, by_account = Counter(), defaultdict(set)
    posts = defaultdict(set)
    for r in feed.located():
        account = (json.loads(r["payload"])["user"] or {}).get("id")
        account = account if type(account) is int else None
        rows[r["country"]] += 1
        posts[r["country"]].add(r["f"]["post_id"])
        if account is not None:
            by_account[r["country"], account].add(r["f"]["post_id"])
    want = {}
    for country, n in rows.items():
        ranked = sorted((-len(p - {None}), a) for (c, a), p in by_account.items() if c == country)
        most, busiest = ranked[0] if ranked else (0, None)
        want[country] = (n, len(posts[country] - {None}), len(ranked), busiest, -most)
    assert {r[0]: tuple(r)[1:] for r in feed_jobs.country_posters(spark, any_dir).collect()} == want


def test_ties_and_missing_accounts(spark):
    rows = [("A", 9, 1), ("A", 3, 2), ("A", 3, 2), ("A", None, 4), ("B", None, 5), ("A", 9, None), ("C", -(2**63), 1)]
    located = spark.createDataFrame(rows, "country string, account long, post_id long")
    got = {r[0]: tuple(r)[1:] for r in trends.country_posters(trends.posts_by_account(located)).collect()}
    assert got == {"A": (5, 3, 2, 3, 1), "B": (1, 1, 0, None, 0), "C": (1, 1, 1, -(2**63), 1)}


def test_country_word_trend(spark, any_dir, feed):
    daily = Counter((r["country"], w, r["day"]) for r in feed.located() for w in r["words"])
    want = {
        (c, w, d): (n, sum(daily.get((c, w, d - dt.timedelta(days=back)), 0) for back in range(7)))
        for (c, w, d), n in daily.items()
    }
    assert {tuple(r)[:3]: tuple(r)[3:] for r in feed_jobs.country_word_trend(spark, any_dir).collect()} == want


def test_distinctive_country_words(spark, any_dir, feed):
    posts, words = feed.country_counts(), Counter()
    used = {key: n for key, (n, *_) in feed.country_word_counts().items()}
    for (_, word), n in used.items():
        words[word] += n
    got = {(r.country, r.word): r for r in feed_jobs.distinctive_country_words(spark, any_dir).collect()}
    assert {k: r["count"] for k, r in got.items()} == used
    for (country, word), r in got.items():
        expected = posts[country] * words[word] / sum(posts.values())
        assert r.expected == pytest.approx(expected) and r.ratio == pytest.approx(used[country, word] / expected)


TAG = regex.compile(r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)")


def test_hashtag_day_counts(spark, any_dir, feed):
    want = Counter()
    for r in feed.accepted():
        tags = {t.lower() for t in TAG.findall(r["f"]["text"]) if regex.search(r"\p{L}", t)}
        want.update((t, r["day"]) for t in tags)
    assert {(r.hashtag, r.day): r["count"] for r in feed_jobs.hashtag_day_counts(spark, any_dir).collect()} == want


@pytest.mark.parametrize(
    "text,tags",
    [("#Covid-19 and #COVID", ["covid"]), ("#2020 a#b _#c", []), ("##Masks,#más_1", ["masks", "más_1"]), ("# #", []), (None, None)],
)
def test_hashtags(spark, text, tags):
    row = spark.createDataFrame([(text,)], "text string").select(hashtags("text").alias("tags")).first()
    assert row.tags == tags
