"""Stream jobs: totals equal the batch rules across micro-batches, restarts
and replayed batches."""

import json
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brute import Feed, decode, mentions, rows
from postlytics.operators.collector import collect_tracked_posts
from postlytics.plans import inputs
from postlytics.sources.feed import read_post_stream
from postlytics.sources.relay import read_relay_stream
from postlytics.sources.sinks import publish_stream
from postlytics.operators import counters, posts
from postlytics.operators.counters import COUNTER_KEYS
from postlytics.vocab import load_stop_words
from postlytics.streaming import ingest, running
from postlytics.streaming.jobs import run_until_caught_up

ALL_AT_ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def split_feed(small_dir):
    """The small feed split into five files, to stream as five micro-batches."""
    folder = tempfile.mkdtemp(prefix="feed-split-")
    table = pq.read_table(f"{small_dir}/post_feed.parquet")
    step = -(-table.num_rows // 5)
    for i in range(5):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    return folder


@pytest.fixture(scope="module")
def brute_feed(small_dir):
    return Feed(small_dir)


def expected_counters(b):
    want = Counter()
    for k, v in b.country_counts().items():
        want[("country", k, None, None)] = v
    for (c, d), v in b.country_day_counts().items():
        want[("country_day", c, d, None)] = v
    for w, v in b.word_counts().items():
        want[("word", None, None, w)] = v
    for (c, w), v in b.country_word_counts().items():
        want[("country_word", c, None, w)] = v[0]
    return want


def stacked(df):
    out = Counter()
    for r in df.collect():
        out[(r.counter, r.country, r.day, r.word)] += r["count"]
    return out


def files_of_batch(root, batch_id):
    """Files the stream's checkpoint records for one micro-batch."""
    with open(f"{root}/_checkpoint/sources/0/{batch_id}") as log:
        entries = [json.loads(line) for line in log.read().splitlines()[1:] if line.strip()]
    return [e["path"] for e in entries]


def one_file_per_batch(spark, folder):
    return read_post_stream(spark, folder, options={"maxFilesPerTrigger": "1"})


def test_ingest_across_batches_and_restart(spark, small_dir, split_feed, brute_feed):
    staged = tempfile.mkdtemp(prefix="feed-staged-")
    root = tempfile.mkdtemp(prefix="ingest-")
    countries = inputs.countries(spark, small_dir)
    stops = inputs.stop_words(spark, small_dir)
    parts = sorted(os.listdir(split_feed))
    for p in parts[:2]:
        shutil.copy(f"{split_feed}/{p}", staged)
    q = ingest.start_ingest(one_file_per_batch(spark, staged), root, countries, stops, trigger=ALL_AT_ONCE)
    q.awaitTermination()
    for p in parts[2:]:
        shutil.copy(f"{split_feed}/{p}", staged)
    q = ingest.start_ingest(one_file_per_batch(spark, staged), root, countries, stops, trigger=ALL_AT_ONCE)
    q.awaitTermination()
    assert stacked(ingest.read_counters(spark, root)) == expected_counters(brute_feed)
    batches = {r.batch_id for r in spark.read.parquet(f"{root}/counters").select("batch_id").distinct().collect()}
    assert batches >= {0, 1, 2, 3, 4}

    # Replaying a micro-batch rewrites its own rows and adds nothing.
    replay = spark.read.schema(one_file_per_batch(spark, staged).schema).parquet(*files_of_batch(root, 0))
    replay = replay.where("topic = 'tracked_posts'")
    ingest.ingest_batch(replay, 0, root, countries, stops)
    assert stacked(ingest.read_counters(spark, root)) == expected_counters(brute_feed)

    # Rolling batches up into snapshots leaves every total unchanged.
    ingest.roll_up_counters(spark, root, 2)
    assert stacked(ingest.read_counters(spark, root)) == expected_counters(brute_feed)
    ingest.roll_up_counters(spark, root, 4)
    ingest.roll_up_counters(spark, root, 4)
    ingest.roll_up_counters(spark, root, 3)
    assert stacked(ingest.read_counters(spark, root)) == expected_counters(brute_feed)

    # Totals as of a batch do not depend on whether the newest snapshot is older.
    then = ingest.counters_then_and_now(spark, root, 1).collect()
    early = spark.read.parquet(*files_of_batch(root, 0), *files_of_batch(root, 1)).where("topic = 'tracked_posts'")
    clean = posts.clean_posts(early, countries, stops)
    assert sum(r["count"] for r in then if r.counter == "country") == counters.located_posts(clean).count()
    assert {(r.counter, r.country, r.day, r.word): r.latest_count for r in then} == expected_counters(brute_feed)

    rejects = Counter(r.reason for r in ingest.read_rejects(spark, root).collect())
    assert rejects == Counter(r["reason"] for r in brute_feed.records if r["reason"])


COUNTERS = ["country", "country_day", "word", "country_word"]


def expected_counts(feed, name):
    counts = getattr(feed, f"{name}_counts")()
    return {k if isinstance(k, tuple) else (k,): v[0] if isinstance(v, tuple) else v for k, v in counts.items()}


def running_totals(spark, root, name):
    keys = COUNTER_KEYS[name]
    totals = ingest.fold_counter(spark, running.counter_root(root, name), name)
    return {tuple(r[k] for k in keys): r["count"] for r in totals.collect()}


@pytest.fixture(scope="module")
def shared_root():
    """One folder for all four running counters."""
    return tempfile.mkdtemp(prefix="running-")


@pytest.mark.parametrize("name", COUNTERS)
def test_running_counts_share_a_root_and_survive_restart(spark, small_dir, split_feed, brute_feed, shared_root, name):
    root = shared_root
    lists = inputs.countries(spark, small_dir), inputs.stop_words(spark, small_dir)
    for _ in range(2):  # the second run finds nothing new
        running.start_running_counts(one_file_per_batch(spark, split_feed), name, root, *lists, trigger=ALL_AT_ONCE).awaitTermination()
        assert running_totals(spark, root, name) == expected_counts(brute_feed, name)


@pytest.mark.parametrize("name", COUNTERS)
def test_long_stop_word_table_gives_the_same_running_counts(spark, small_dir, split_feed, brute_feed, name):
    root = tempfile.mkdtemp(prefix=f"long-list-{name}-")
    table = load_stop_words(spark.read.parquet(f"{small_dir}/stop_words.parquet"), limit=2)
    q = running.start_running_counts(one_file_per_batch(spark, split_feed), name, root, inputs.countries(spark, small_dir), table, trigger=ALL_AT_ONCE)
    q.awaitTermination()
    assert running_totals(spark, root, name) == expected_counts(brute_feed, name)


def test_micro_batch_without_tracked_records(spark, small_dir):
    """A batch that holds only other topics neither fails nor counts."""
    root, source = tempfile.mkdtemp(prefix="quiet-"), tempfile.mkdtemp(prefix="quiet-feed-")
    feed = spark.read.parquet(f"{small_dir}/post_feed.parquet")
    lists = inputs.countries(spark, small_dir), inputs.stop_words(spark, small_dir)
    for rows, some in ((feed.where("topic <> 'tracked_posts'"), False), (feed.limit(200), True)):
        rows.coalesce(1).write.mode("append").parquet(source)
        ingest.start_ingest(one_file_per_batch(spark, source), root, *lists, trigger=ALL_AT_ONCE).awaitTermination()
        assert (ingest.read_counters(spark, root).count() > 0) is some


def test_collector_publishes_lines_unchanged(spark, small_dir):
    root = tempfile.mkdtemp(prefix="collector-")
    relay = read_relay_stream(spark, inputs.stream_path(small_dir, inputs.RELAY_MESSAGES))
    q = publish_stream(collect_tracked_posts(relay), f"{root}/cp", path=f"{root}/out", trigger=ALL_AT_ONCE)
    q.awaitTermination()
    got = Counter((r.seq, r.value) for r in spark.read.parquet(f"{root}/out").collect())
    want = Counter()
    for r in rows(small_dir, "relay_messages"):
        msg = r["message"]
        if msg is None:
            continue
        try:
            doc = json.loads(msg)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("text"), str) and mentions(doc["text"]):
            want[(r["seq"], msg)] += 1
    assert got == want


def test_stream_job_delivers_the_topic_as_text(spark, small_dir):
    from postlytics.streaming import jobs

    got = Counter((r.partition, r.offset, r.payload) for r in jobs.read_post_stream(spark, small_dir).collect())
    tracked = (r for r in rows(small_dir, "post_feed") if r["topic"] == "tracked_posts")
    assert got == Counter((r["partition"], r["offset"], decode(r["value"])) for r in tracked)
    assert run_until_caught_up is jobs.run_until_caught_up


def test_ingest_recovers_from_a_failed_batch(spark, small_dir, split_feed, brute_feed):
    """A micro-batch that fails midway is redone on restart, never counted twice."""
    root = tempfile.mkdtemp(prefix="ingest-failure-")
    countries = inputs.countries(spark, small_dir)
    stops = inputs.stop_words(spark, small_dir)

    def failing(batch, batch_id):
        ingest.ingest_batch(batch, batch_id, root, countries, stops)
        if batch_id == 2:
            raise RuntimeError("simulated task loss after the batch's writes")

    q = (
        one_file_per_batch(spark, split_feed).writeStream.foreachBatch(failing)
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    with pytest.raises(Exception):
        q.awaitTermination()
    q = ingest.start_ingest(one_file_per_batch(spark, split_feed), root, countries, stops, trigger=ALL_AT_ONCE)
    q.awaitTermination()
    assert stacked(ingest.read_counters(spark, root)) == expected_counters(brute_feed)


def test_ingest_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("odd tables not present")
    folder = tempfile.mkdtemp(prefix="feed-odd-")
    table = pq.read_table(f"{odd}/post_feed.parquet")
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    root = tempfile.mkdtemp(prefix="ingest-odd-")
    q = ingest.start_ingest(
        one_file_per_batch(spark, folder), root, inputs.countries(spark, odd), inputs.stop_words(spark, odd),
        trigger=ALL_AT_ONCE,
    )
    q.awaitTermination()
    assert stacked(ingest.read_counters(spark, root)) == expected_counters(Feed(odd))


def test_stream_job_equals_backfill(spark, small_dir):
    from postlytics.plans import feed_jobs
    from postlytics.streaming import jobs

    assert stacked(jobs.ingest_post_stream(spark, small_dir)) == stacked(feed_jobs.backfill_counters(spark, small_dir))
    running_words = {r.word: r["count"] for r in jobs.running_word_counts(spark, small_dir).collect()}
    assert running_words == {r.word: r["count"] for r in feed_jobs.word_counts(spark, small_dir).collect()}


def test_counters_at_an_instant_beside_the_latest(spark, small_dir, brute_feed):
    from postlytics.plans import feed_jobs
    from postlytics.streaming import jobs

    early = {(r["partition"], r["offset"]) for r in rows(small_dir, "post_feed") if r["timestamp"].strftime("%Y-%m-%d") < "2020-04-13"}
    then = Counter()
    for r in feed_jobs.explode_post_words(spark, small_dir).collect():
        then[r.word] += (r.partition, r.offset) in early
    got = jobs.counter_table_snapshot(spark, small_dir).collect()
    assert {(r.counter, r.country, r.day, r.word): r.latest_count for r in got} == expected_counters(brute_feed)
    assert {r.word: r["count"] for r in got if r.counter == "word"} == then


def test_reports_from_the_kept_counters(spark, small_dir, brute_feed):
    from postlytics.streaming import jobs

    root = tempfile.mkdtemp(prefix="reports-")
    first = jobs.reports_from_ingest(spark, small_dir, root).collect()
    assert Counter(jobs.reports_from_ingest(spark, small_dir, root).collect()) == Counter(first)
    by = {name: [r for r in first if r.report == name] for name in {r.report for r in first}}
    assert {r.country: r["count"] for r in by["country"]} == brute_feed.country_counts()
    assert {(r.country, r.day): r["count"] for r in by["country_day"]} == brute_feed.country_day_counts()
    top = sorted(brute_feed.word_counts().items(), key=lambda x: (-x[1], x[0]))[:100]
    assert [(r.word, r["count"]) for r in sorted(by["top_words"], key=lambda r: r["rank"])] == top
    lists = {}
    for r in sorted(by["country_words"], key=lambda r: r["rank"]):
        lists.setdefault(r.country, []).append(r.word)
    assert lists == brute_feed.words_per_country()
    assert {r.country: r["count"] for r in by["donations"]} == brute_feed.keyword_mentions()


def test_stored_counters_take_in_new_records_once(spark, small_dir, split_feed):
    """A second run adds only newer records, and a repeated one nothing."""
    from postlytics.plans import merge_jobs

    root, data = tempfile.mkdtemp(prefix="update-"), tempfile.mkdtemp(prefix="update-data-")
    for name in os.listdir(small_dir):
        if name != "post_feed.parquet":
            os.symlink(f"{small_dir}/{name}", f"{data}/{name}")
    os.mkdir(f"{data}/post_feed.parquet")
    parts = sorted(os.listdir(split_feed))
    results = []
    for new in (parts[:2], [], parts[2:]):
        for part in new:
            shutil.copy(f"{split_feed}/{part}", f"{data}/post_feed.parquet")
        results.append({tuple(r)[:4]: tuple(r)[4:] for r in merge_jobs.update_stored_counters(spark, data, root).collect()})
    assert results[0] == results[1] != results[2]
    whole = {tuple(r)[:4]: tuple(r)[4:] for r in merge_jobs.update_stored_counters(spark, small_dir).collect()}
    assert {k: v[:2] for k, v in results[2].items()} == {k: v[:2] for k, v in whole.items()}
    merged = {(r.country, r.word): r["count"] for r in merge_jobs.merge_country_word_counts(spark, small_dir).collect()}
    assert merged == {(k[1], k[3]): v[0] for k, v in whole.items() if k[0] == "country_word"}
    stored = {}
    for doc in rows(small_dir, "country_word_totals"):
        key = doc["country"], doc["word"]
        stored[key] = min(stored.get(key, doc["_id"]), doc["_id"])
    assert stored == {(k[1], k[3]): v[1] for k, v in whole.items() if k[0] == "country_word" and v[1]}


def test_merges_may_share_a_root(spark, small_dir):
    from postlytics.plans import merge_jobs

    root = tempfile.mkdtemp(prefix="merges-")
    for merge in (merge_jobs.merge_country_counts, merge_jobs.merge_country_day_counts, merge_jobs.merge_word_counts, merge_jobs.merge_country_word_counts):
        alone, shared, again = (Counter(map(tuple, merge(spark, small_dir, r).collect())) for r in (None, root, root))
        assert alone == shared == again
