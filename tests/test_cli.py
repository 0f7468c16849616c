from postlytics.__main__ import find_job
from postlytics.plans import feed_jobs, stored_jobs
from postlytics.streaming import jobs as stream_jobs


def test_jobs_are_found_by_name():
    assert find_job("backfill_counters") is feed_jobs.backfill_counters
    assert find_job("posts_for_country") is stored_jobs.posts_for_country
    assert find_job("ingest_post_stream") is stream_jobs.ingest_post_stream


def test_helpers_are_not_jobs():
    for name in ("write_classified", "run_until_caught_up", "_clean", "nope"):
        assert find_job(name) is None


def test_runs_a_job_from_the_shell(small_dir):
    import os
    import subprocess
    import sys
    from pathlib import Path

    env = dict(os.environ, PYTHONPATH=str(Path(__file__).resolve().parent.parent))
    done = subprocess.run(
        [sys.executable, "-m", "postlytics", "posts_per_country", small_dir, "--show", "3"],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "| 1  |" in done.stdout or "|1   |" in done.stdout
