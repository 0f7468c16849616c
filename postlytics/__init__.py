"""Post analytics on Spark.

Turns a feed of short public posts (JSON payloads on a broker topic) into
clean posts and four running counters, and answers reporting questions over
those counters.  Every transform is a ``DataFrame -> DataFrame`` function of
built-in Spark expressions, so batch jobs and Structured Streaming jobs share
the same code.

Package layout:

* ``functions``  column expressions (text, dates, locations, arguments)
* ``sources``    readers and writers (broker feed, relay log, stored counters)
* ``operators``  DataFrame transforms (parsing, cleaning, counters, reports)
* ``plans``      jobs that wire a data folder to operators and sinks
* ``streaming``  Structured Streaming jobs (ingest, running counters, collector)
"""

__version__ = "0.1.0"
