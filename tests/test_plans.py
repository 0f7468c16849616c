"""Physical-plan checks: the properties the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

from postlytics.operators import stored
from postlytics.plans import feed_jobs, stored_jobs
from postlytics.sources.feed import spread


def plan_of(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feed_scan_is_pruned_and_filtered(spark, small_dir):
    plan = plan_of(feed_jobs.country_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,tracked_posts)]" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    feed_schema = [s for s in schemas if "value" in s]
    assert feed_schema == ["value:binary,topic:string"]


def test_each_payload_is_parsed_once(spark, small_dir):
    for job in (feed_jobs.country_counts, feed_jobs.word_counts, feed_jobs.reject_reason_counts):
        assert plan_of(job(spark, small_dir)).count("from_json(") == 1


def test_counters_aggregate_before_the_shuffle(spark, small_dir):
    plan = plan_of(feed_jobs.country_word_counts(spark, small_dir))
    assert "SortAggregate" not in plan
    assert "partial_count(1)" in plan and "partial_min(" in plan


def test_country_list_is_broadcast(spark, small_dir):
    plan = plan_of(feed_jobs.country_counts(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_per_country_lists_are_cut_before_the_shuffle(spark, small_dir):
    for df in (
        feed_jobs.words_per_country_from_feed(spark, small_dir),
        stored_jobs.words_per_country(spark, small_dir),
        feed_jobs.top_words_per_day(spark, small_dir),
    ):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_never_sorts_everything_in_one_task(spark, small_dir):
    plan = plan_of(stored_jobs.top_words(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_spread_adds_no_shuffle_to_a_wide_scan(spark):
    wide = spark.range(0, 1000, 1, 64)
    assert spread(wide, 8) is wide
    narrow = spark.range(0, 1000, 1, 1)
    assert "RoundRobinPartitioning" in plan_of(spread(narrow, 8))


def test_upserts_sort_new_documents_only(spark):
    docs = spark.createDataFrame([("0" * 24, "0" * 24, "mask", 3)], "_id string, kept_id string, word string, count long")
    new = spark.createDataFrame([("mask", 2), ("virus", 1)], "word string, count long")
    merged = stored.upsert_docs(docs, new, ["word"])
    assert {(r.word, r["count"], r.kept_id) for r in merged.collect()} == {("mask", 5, "0" * 24), ("virus", 1, None)}
    lines = merged._jdf.queryExecution().optimizedPlan().toString().splitlines()
    sorts = [i for i, line in enumerate(lines) if re.search(r"Sort \[.*\], true", line)]
    assert len(sorts) == 1 and any("isnull(_id" in line for line in lines[sorts[0] : sorts[0] + 4])
