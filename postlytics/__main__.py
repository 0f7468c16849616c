"""Run one job over a data folder from the command line.

    python -m postlytics JOB DATA_DIR [--show N] [--out PATH]

JOB is any job of ``plans.feed_jobs``, ``plans.stored_jobs``,
``plans.merge_jobs`` or ``streaming.jobs`` (for example ``backfill_counters``,
``posts_per_country`` or ``ingest_post_stream``).  The result is shown, or
written as Parquet to a new folder PATH.  Jobs that keep output write it
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postlytics.plans import feed_jobs, merge_jobs, stored_jobs
from postlytics.session import build_session
from postlytics.streaming import jobs as stream_jobs

MODULES = (feed_jobs, stored_jobs, merge_jobs, stream_jobs)


def _takes_spark_and_folder(job) -> bool:
    params = list(inspect.signature(job).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2


def find_job(name: str):
    """The job called ``name``: a function of (spark, data_dir), or None."""
    if name.startswith("_"):
        return None
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", None) == module.__name__ and _takes_spark_and_folder(job):
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postlytics", description="Run one post-analytics job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
