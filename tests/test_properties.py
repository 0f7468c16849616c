"""Property checks: Spark expressions against the plain-Python rules on
generated text, and invariants between the counters."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import candidate, mentions, words_of
from postlytics.functions.location import country_candidate
from postlytics.functions.text import kept_words, mentions_any
from postlytics.plans import feed_jobs

STOPS = ["the", "and", "virus", "RT", "The", ""]

# Generated text mixes plain words, punctuation that is deleted, characters
# that drop a token, and separators other than the space character.
ALPHABET = st.sampled_from(
    list("abcxyzABCXYZ  ,.!?-+()|:;=%&^\"'’#@/0123456789\n\t_")
    + ["é", "—", "’", "　", "©", "\U0001f637", "İ"]
)
TEXTS = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=25)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(TEXTS)
def test_words_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.w for r in df.select(kept_words(F.col("text"), STOPS).alias("w")).collect()]
    assert got == [words_of(t, set(STOPS)) for t in texts]


@SETTINGS
@given(TEXTS)
def test_candidates_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "loc string")
    got = [r.c for r in df.select(country_candidate(F.col("loc")).alias("c")).collect()]
    assert got == [candidate(t) for t in texts]


@SETTINGS
@given(st.lists(st.text(st.sampled_from(list("corna-vius19SARCOV #!_x")), max_size=30), min_size=1, max_size=25))
def test_term_matches_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    terms = ["corona", "covid-19", "virus", "SARS-CoV-2"]
    got = [r.m for r in df.select(mentions_any(F.col("text"), terms).alias("m")).collect()]
    assert got == [mentions(t) for t in texts]


def test_counter_invariants(spark, any_dir):
    country = {r.country: r["count"] for r in feed_jobs.country_counts(spark, any_dir).collect()}
    per_day = defaultdict(int)
    for r in feed_jobs.country_day_counts(spark, any_dir).collect():
        per_day[r.country] += r["count"]
    assert dict(per_day) == country
    words = {r.word: r["count"] for r in feed_jobs.word_counts(spark, any_dir).collect()}
    per_word = defaultdict(int)
    for r in feed_jobs.country_word_counts(spark, any_dir).collect():
        assert r["count"] <= country[r.country]
        assert r["count"] <= words[r.word]
        per_word[r.word] += r["count"]
    assert all(total <= words[w] for w, total in per_word.items())


# Generated payloads: made-up posts with mixed, often malformed members.
CREATED = st.one_of(
    st.none(),
    st.sampled_from(["junk", "", "Apr 3", "2020-04-03T08:01:03Z", "Fri Apr 3 08:01:03 +0000 2020"]),
    st.builds(
        lambda wd, mon, d, h, off, y: f"{wd} {mon} {d:02d} {h:02d}:30:00 {off} {y}",
        st.sampled_from(["Fri", "Xyz", "sat"]),
        st.sampled_from(["Jan", "Feb", "Apr", "apr", "Dec", "Foo"]),
        st.integers(0, 32),
        st.integers(0, 24),
        st.sampled_from(["+0000", "-0500", "+0530", "+9999"]),
        st.integers(1999, 2021),
    ),
)
EPOCH = st.one_of(
    st.none(),
    st.sampled_from(["x", "", "-1e99", "9223372036854775807", "253402300799999", "253402300800000", "0"]),
    st.integers(0, 2_000_000_000_000).map(str),
)
LOCATION = st.one_of(st.none(), st.sampled_from(["India", "India,", ",", ",,", " ", "Pune, India", "USA", "India, "]))
USER = st.one_of(st.none(), st.just("absent"), st.sampled_from([5, "x", [1]]), LOCATION.map(lambda loc: {"location": loc}))
TEXT = st.one_of(st.none(), st.just("absent"), st.text(ALPHABET, max_size=30))


def _payload(created, epoch, user, text, pid):
    import json

    doc = {"id": pid}
    if created is not None:
        doc["created_at"] = created
    if epoch is not None:
        doc["timestamp_ms"] = epoch
    if user != "absent":
        doc["user"] = user
    if text != "absent":
        doc["text"] = text
    return json.dumps(doc)


PAYLOADS = st.lists(
    st.one_of(
        st.builds(_payload, CREATED, EPOCH, USER, TEXT, st.integers(1, 10**18)),
        st.sampled_from(['{"cut', "", "[1]", "null", '{"delete":{"status":{"id":1}}}']),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(PAYLOADS)
def test_classification_matches_rules(spark, payloads):
    from brute import day_of, parse

    from postlytics.operators import posts

    rows = [(p.encode("utf-8"), "tracked_posts", 0, i) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    got = {r.offset: (r.reason, r.day) for r in posts.classify_records(df).collect()}
    for i, p in enumerate(payloads):
        corrupt, f = parse(p)
        if corrupt:
            want = ("bad_json", None)
        else:
            day, _ = day_of(f)
            loc = f["location"]
            if day is None:
                reason = "bad_timestamp"
            elif isinstance(loc, str) and loc and set(loc) == {","}:
                reason = "bad_location"
            elif f["text"] is None:
                reason = "missing_text"
            else:
                reason = None
            want = (reason, day)
        assert got[i] == want, p
