"""Counting once, closing days, sessions and search against plain restatements."""

import datetime as dt
import math
import re
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brute import CREATED, Feed
from postlytics.operators import search
from postlytics.plans import feed_jobs, inputs, stored_jobs
from postlytics.sources.feed import read_post_stream
from postlytics.streaming import closing, ingest, once
from test_streaming import ALL_AT_ONCE, one_file_per_batch, stacked

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def feed_in_order(any_dir):
    """The feed in order of arrival, in three files; the last also repeats the first."""
    folder = tempfile.mkdtemp(prefix="feed-in-order-")
    table = pq.read_table(f"{any_dir}/post_feed.parquet").sort_by([("timestamp", "ascending")])
    step = -(-table.num_rows // 3)
    for i in range(3):
        part = table.slice(i * step, step)
        pq.write_table(pa.concat_tables([part, table.slice(0, step)]) if i == 2 else part, f"{folder}/part-{i}.parquet")
    return folder


def first_records(feed):
    first = {}
    for r in feed.accepted():
        key = r["f"]["post_id"] if r["f"]["post_id"] is not None else (r["partition"], r["offset"])
        mark = (r["timestamp"], r["partition"], r["offset"])
        if key not in first or mark < first[key][0]:
            first[key] = mark, r
    return [r for _, r in first.values()]


def test_posts_count_once_across_batches_and_restarts(spark, any_dir, feed_in_order):
    want = Counter()
    for r in first_records(Feed(any_dir)):
        want.update(("word", None, None, w) for w in r["words"])
        if r["words"] and r["country"]:
            want.update([("country", r["country"], None, None), ("country_day", r["country"], r["day"], None)])
            want.update(("country_word", r["country"], None, w) for w in r["words"])
    root = tempfile.mkdtemp(prefix="once-")
    for _ in range(2):
        stream = one_file_per_batch(spark, feed_in_order)
        once.start_counting_once(stream, root, inputs.countries(spark, any_dir), inputs.stop_words(spark, any_dir), trigger=ALL_AT_ONCE).awaitTermination()
        assert +stacked(ingest.read_counters(spark, root)) == want


def test_an_earlier_record_that_comes_late_replaces_what_was_counted(spark):
    """Posts made up for the test; each row is a clean record."""
    root, folder = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="clean-")
    schema = "timestamp timestamp, partition int, offset long, post_id long, day date, country string, words array<string>"
    at, day = dt.datetime(2020, 4, 1, 12), dt.date(2020, 4, 1)
    batches = [
        [(at, 0, 5, 1, day, "Peru", ["mask", "home"]), (at, 0, 6, 2, day, None, [])],
        [(at, 0, 5, 1, day, "Peru", ["mask", "home"]), (at, 0, 4, 1, day, "Chile", ["mask"]), (at, 0, 7, None, day, "Peru", ["home"])],
        [(at, 0, 3, 1, day, "Peru", ["stay"]), (at, 0, 7, None, day, "Peru", ["home"]), (at, 0, 9, 1, day, "Chile", ["late"])],
    ]
    totals = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = once.first_records(spark.readStream.schema(schema).parquet(folder))
        once.write_batches(stream, root, trigger=ALL_AT_ONCE).awaitTermination()
        counted = ingest.read_counters(spark, root).where("counter in ('country', 'word') and count <> 0")
        totals.append({r.country or r.word: r["count"] for r in counted.collect()})
    assert totals == [{"Peru": 1, "mask": 1, "home": 1}, {"Chile": 1, "Peru": 1, "mask": 1, "home": 1}, {"Peru": 2, "stay": 1, "home": 1}]
    plan = once.first_records(spark.read.schema(schema).parquet(folder))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan  # no Python call for each post


def test_days_are_published_when_they_close(spark, any_dir):
    feed = Feed(any_dir)
    now = max(r["timestamp"] for r in feed.records)

    def closes(day):
        moment = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=2)
        return moment.replace(tzinfo=now.tzinfo)

    want = defaultdict(lambda: [0, 0])
    for r in feed.located():
        if closes(r["day"]) <= now:
            want[r["country"], r["day"]][r["timestamp"] >= closes(r["day"])] += 1
    table = pq.read_table(f"{any_dir}/post_feed.parquet").sort_by([("timestamp", "ascending")])
    for parts in (1, 4):
        source, root = tempfile.mkdtemp(prefix="closing-feed-"), tempfile.mkdtemp(prefix="closing-")
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), f"{source}/part-{i}.parquet")
            stream = read_post_stream(spark, source)
            closing.start_closing_days(stream, root, inputs.countries(spark, any_dir), inputs.stop_words(spark, any_dir), trigger=ALL_AT_ONCE).awaitTermination()
        got = closing.read_closed_days(spark, root).collect()
        assert {(r.country, r.day): [r["count"], r.late_count] for r in got} == want and len(got) == len(want)


def test_sessions_match_a_plain_grouping(spark, any_dir):
    posts = defaultdict(set)
    for r in Feed(any_dir).accepted():
        f = r["f"]
        if f["post_id"] is None or f["account"] is None:
            continue
        created = CREATED.fullmatch(f["created_at"] or "") if r["source"] == "created_at" else None
        if created:
            at = dt.datetime.strptime(created.group(1), "%b %d %H:%M:%S %z %Y").astimezone(UTC)
        else:
            at = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=int(f["timestamp_ms"]))
        posts[f["account"]].add((at, f["post_id"]))
    want = Counter()
    for account, rows in posts.items():
        rows, start = sorted(rows), 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][0] - rows[i - 1][0] > dt.timedelta(minutes=30):
                want[account, rows[start][0].timestamp(), rows[i - 1][0].timestamp(), len({p for _, p in rows[start:i]})] += 1
                start = i
    got = feed_jobs.account_sessions(spark, any_dir).selectExpr("account", "unix_micros(started) / 1e6 s", "unix_micros(ended) / 1e6 e", "posts")
    assert Counter(map(tuple, got.collect())) == want


def test_searches_rank_like_a_scan_of_all_posts(spark, any_dir):
    words = defaultdict(set)
    for r in Feed(any_dir).accepted():
        if r["f"]["post_id"] is not None and r["words"]:
            words[r["f"]["post_id"]].update(r["words"])
    have = Counter(w for found in words.values() for w in found)
    searches = ("hospital MASKS hospital", "people home", "unheardof", "")
    want = []
    for text in searches:
        asked = set(text.lower().split())
        scored = [(-round(sum(math.log(len(words) / have[w]) for w in sorted(asked & found)), 6), -post) for post, found in words.items() if asked & found]
        want += [(text, rank, -post, -score) for rank, (score, post) in enumerate(sorted(scored)[:100], 1)]
    got = feed_jobs.post_search(spark, any_dir, searches).collect()
    assert [tuple(r)[:3] for r in sorted(got)] == [w[:3] for w in sorted(want)]
    assert [r.score for r in sorted(got)] == pytest.approx([w[3] for w in sorted(want)], abs=2e-6)


def test_one_prefix_is_read_alone(spark, small_dir):
    path = f"{tempfile.mkdtemp(prefix='index-')}/prefixes"
    every = stored_jobs.word_completions(spark, small_dir)
    search.write_index(every, "prefix", path, "rank")
    one = search.look_up(spark, path, "prefix", ["ma"], search.COMPLETIONS)
    assert sorted(one.collect()) == sorted(every.where("prefix = 'ma'").select(*one.columns).collect()) != []
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*folder", plan) and "EqualTo(prefix,ma)" in plan
