"""Feed jobs against the plain-Python restatement of the rules."""

from collections import Counter

import pytest

from brute import Feed, decode, mentions, rows
from postlytics.plans import feed_jobs

_cache = {}


def brute(data_dir):
    if data_dir not in _cache:
        _cache[data_dir] = Feed(data_dir)
    return _cache[data_dir]


def bag(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_decode_payloads(spark, any_dir):
    got = bag(feed_jobs.decode_payloads(spark, any_dir), "partition", "offset", "payload")
    want = Counter(
        (r["partition"], r["offset"], decode(r["value"]))
        for r in rows(any_dir, "post_feed")
        if r["topic"] == "tracked_posts"
    )
    assert got == want


def test_parse_post_json(spark, any_dir):
    got = bag(feed_jobs.parse_post_json(spark, any_dir), "partition", "offset", "corrupt", "post_id", "text", "location")
    want = Counter()
    for r in brute(any_dir).records:
        f = r["f"] or {}
        want[(r["partition"], r["offset"], r["corrupt"], f.get("post_id"), f.get("text"), f.get("location"))] += 1
    assert got == want


def test_post_days(spark, any_dir):
    got = bag(feed_jobs.post_days(spark, any_dir), "partition", "offset", "day", "source")
    want = Counter((r["partition"], r["offset"], r["day"], r["source"]) for r in brute(any_dir).records if not r["corrupt"])
    assert got == want


def test_resolve_country(spark, any_dir):
    got = bag(feed_jobs.resolve_country(spark, any_dir), "partition", "offset", "candidate", "country")
    want = Counter(
        (r["partition"], r["offset"], r["candidate"], r["country"]) for r in brute(any_dir).records if not r["corrupt"]
    )
    assert got == want


def test_filter_tracked_posts(spark, any_dir):
    got = bag(feed_jobs.filter_tracked_posts(spark, any_dir), "partition", "offset", "text")
    want = Counter(
        (r["partition"], r["offset"], r["f"]["text"])
        for r in brute(any_dir).records
        if not r["corrupt"] and isinstance(r["f"]["text"], str) and mentions(r["f"]["text"])
    )
    assert got == want


def test_clean_posts_and_rejects(spark, any_dir):
    b = brute(any_dir)
    clean = feed_jobs.clean_posts(spark, any_dir)
    got = Counter((r.partition, r.offset, r.day, r.country, tuple(r.words)) for r in clean.collect())
    want = Counter((r["partition"], r["offset"], r["day"], r["country"], tuple(r["words"])) for r in b.accepted())
    assert got == want
    rejects = bag(feed_jobs.quarantine_rejects(spark, any_dir), "partition", "offset", "reason", "payload")
    want_rejects = Counter((r["partition"], r["offset"], r["reason"], r["payload"]) for r in b.records if r["reason"])
    assert rejects == want_rejects
    assert sum(got.values()) + sum(rejects.values()) == len(b.records)


def test_reject_reason_counts(spark, any_dir):
    got = {r.outcome: r.records for r in feed_jobs.reject_reason_counts(spark, any_dir).collect()}
    want = Counter(r["reason"] or "accepted" for r in brute(any_dir).records)
    assert got == dict(want)


def test_route_and_explode(spark, any_dir):
    b = brute(any_dir)
    routes = bag(feed_jobs.route_posts(spark, any_dir), "partition", "offset", "worded", "located")
    want = Counter(
        (r["partition"], r["offset"], bool(r["words"]), bool(r["words"]) and r["country"] is not None)
        for r in b.accepted()
    )
    assert routes == want
    exploded = bag(feed_jobs.explode_post_words(spark, any_dir), "partition", "offset", "country", "pos", "word")
    want_words = Counter(
        (r["partition"], r["offset"], r["country"], pos, w) for r in b.accepted() for pos, w in enumerate(r["words"], 1)
    )
    assert exploded == want_words


def test_counters(spark, any_dir):
    b = brute(any_dir)
    got = {r.country: r["count"] for r in feed_jobs.country_counts(spark, any_dir).collect()}
    assert got == dict(b.country_counts())
    got = {(r.country, r.day): r["count"] for r in feed_jobs.country_day_counts(spark, any_dir).collect()}
    assert got == dict(b.country_day_counts())
    got = {r.word: r["count"] for r in feed_jobs.word_counts(spark, any_dir).collect()}
    assert got == dict(b.word_counts())
    got = {
        (r.country, r.word): (r["count"], r.first_post_id, r.first_pos)
        for r in feed_jobs.country_word_counts(spark, any_dir).collect()
    }
    assert got == b.country_word_counts()


def test_backfill_equals_counters(spark, any_dir):
    b = brute(any_dir)
    got = Counter()
    for r in feed_jobs.backfill_counters(spark, any_dir).collect():
        got[(r.counter, r.country, r.day, r.word)] += r["count"]
    want = Counter()
    for k, v in b.country_counts().items():
        want[("country", k, None, None)] = v
    for (c, d), v in b.country_day_counts().items():
        want[("country_day", c, d, None)] = v
    for w, v in b.word_counts().items():
        want[("word", None, None, w)] = v
    for (c, w), v in b.country_word_counts().items():
        want[("country_word", c, None, w)] = v[0]
    assert got == want


def test_end_to_end_reports(spark, any_dir):
    b = brute(any_dir)
    top = [(r.word, r["count"], r["rank"]) for r in feed_jobs.top_words_from_feed(spark, any_dir).collect()]
    ranked = sorted(b.word_counts().items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert top == [(w, c, i) for i, (w, c) in enumerate(ranked, 1)]
    got = {r.country: r.count_per_country for r in feed_jobs.keyword_mentions_from_feed(spark, any_dir).collect()}
    assert got == b.keyword_mentions()
    got = {r.country: list(r.words) for r in feed_jobs.words_per_country_from_feed(spark, any_dir).collect()}
    assert got == b.words_per_country()


@pytest.mark.parametrize("job", ["post_words"])
def test_post_words(spark, any_dir, job):
    got = Counter((r.partition, r.offset, tuple(r.words)) for r in getattr(feed_jobs, job)(spark, any_dir).collect())
    want = Counter((r["partition"], r["offset"], tuple(r["words"])) for r in brute(any_dir).accepted())
    assert got == want


def test_late_arrivals_per_day(spark, any_dir):
    import datetime as dt

    arrivals = {}
    for r in rows(any_dir, "post_feed"):
        if r["topic"] == "tracked_posts":
            arrivals.setdefault((r["partition"], r["offset"]), r["timestamp"].astimezone(dt.timezone.utc).date())
    want = {}
    for r in brute(any_dir).accepted():
        lag = (arrivals[(r["partition"], r["offset"])] - r["day"]).days
        n, late, top = want.get(r["day"], (0, 0, None))
        want[r["day"]] = (n + 1, late + (lag > 0), lag if top is None else max(top, lag))
    got = {r.day: (r.records, r.late_records, r.max_days_late) for r in feed_jobs.late_arrivals_per_day(spark, any_dir).collect()}
    assert got == want


def test_feed_copies(spark, any_dir):
    per = Counter((r["topic"], r["partition"], r["offset"]) for r in rows(any_dir, "post_feed"))
    want = {}
    for (topic, part, _), n in per.items():
        total, positions = want.get((topic, part), (0, 0))
        want[(topic, part)] = (total + n, positions + 1)
    got = {(r.topic, r.partition): (r.rows, r.positions) for r in feed_jobs.feed_copies(spark, any_dir).collect()}
    assert got == want
    assert all(r.copies == r.rows - r.positions for r in feed_jobs.feed_copies(spark, any_dir).collect())


def test_large_stop_lists_use_a_join(spark, any_dir):
    from postlytics.operators import posts
    from postlytics.plans import inputs
    from postlytics.vocab import load_stop_words

    table = spark.read.parquet(f"{any_dir}/stop_words.parquet")
    as_table = load_stop_words(table, limit=2)
    assert not isinstance(as_table, list)
    feed, countries = inputs.feed(spark, any_dir), inputs.countries(spark, any_dir)
    by_join = posts.clean_posts(feed, countries, as_table)
    got = Counter((r.partition, r.offset, r.country, tuple(r.words)) for r in by_join.collect())
    want = Counter((r["partition"], r["offset"], r["country"], tuple(r["words"])) for r in brute(any_dir).accepted())
    assert got == want
    rejects = posts.rejected_part(posts.classify_and_clean(feed, countries, as_table))
    assert rejects.count() == sum(1 for r in brute(any_dir).records if r["reason"])


def test_top_words_per_day(spark, any_dir):
    per_day = {}
    for r in brute(any_dir).accepted():
        day = per_day.setdefault(r["day"], Counter())
        day.update(r["words"])
    want = []
    for day, counts in per_day.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(day, w, c, i) for i, (w, c) in enumerate(ranked, 1)]
    got = [(r.day, r.word, r["count"], r["rank"]) for r in feed_jobs.top_words_per_day(spark, any_dir).collect()]
    assert got == sorted(want, key=lambda t: (t[0], t[3]))


def test_feed_copies_matches_reference_sql(spark, any_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW post_feed AS SELECT * FROM read_parquet('{any_dir}/post_feed.parquet')")
    want = con.execute(feed_jobs.FEED_COPIES_SQL).fetchall()
    got = [tuple(r) for r in feed_jobs.feed_copies(spark, any_dir).collect()]
    assert got == want


def test_merges_add_feed_counts_to_stored_totals(spark, any_dir):
    from brute import fold

    from postlytics.plans import merge_jobs

    b = brute(any_dir)

    def merged(stored, new):
        out = dict(stored)
        for k, v in new.items():
            out[k] = out.get(k, 0) + v
        return out

    stored = fold(rows(any_dir, "country_totals"), ["country"])
    want = merged(stored, {(k,): v for k, v in b.country_counts().items()})
    got = {(r.country,): r["count"] for r in merge_jobs.merge_country_counts(spark, any_dir).collect()}
    assert got == want

    stored = fold(rows(any_dir, "country_day_totals"), ["country", "date"])
    new = {(c, d.strftime("%b %d, %Y")): v for (c, d), v in b.country_day_counts().items()}
    got = {(r.country, r.date): r["count"] for r in merge_jobs.merge_country_day_counts(spark, any_dir).collect()}
    assert got == merged(stored, new)

    stored = fold(rows(any_dir, "word_totals"), ["word"])
    got = {(r.word,): r["count"] for r in merge_jobs.merge_word_counts(spark, any_dir).collect()}
    assert got == merged(stored, {(k,): v for k, v in b.word_counts().items()})

    stored = fold(rows(any_dir, "country_word_totals"), ["country", "word"])
    new = {k: v[0] for k, v in b.country_word_counts().items()}
    got = {(r.country, r.word): r["count"] for r in merge_jobs.merge_country_word_counts(spark, any_dir).collect()}
    assert got == merged(stored, new)
