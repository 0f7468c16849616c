"""Per-batch tables: newest finished attempt wins, snapshots spare older batches."""

import os
import tempfile

import pytest

from postlytics.sources import sinks
from postlytics.sources.sinks import batch_folders, newest_batch, read_batches, read_rolled_up, write_batch, write_snapshot

SCHEMA = "word string, count long"


@pytest.fixture
def table():
    return f"{tempfile.mkdtemp(prefix='sinks-')}/word"


def counts(spark, number):
    return spark.createDataFrame([("mask", number)], SCHEMA)


def test_newest_finished_attempt_of_a_batch_wins(spark, table):
    assert newest_batch(spark, table) is None and read_batches(spark, table, SCHEMA).count() == 0
    first = write_batch(counts(spark, 1), table, 0)
    write_batch(counts(spark, 2), table, 1)
    write_batch(counts(spark, 5), table, 0)
    unfinished = write_batch(counts(spark, 9), table, 1)
    os.remove(f"{unfinished}/_SUCCESS")
    rows = sorted((r.batch_id, r["count"]) for r in read_batches(spark, table, SCHEMA).collect())
    assert rows == [(0, 5), (1, 2)]
    assert os.path.isdir(first) and newest_batch(spark, table) == 1


def test_snapshots_spare_readers_older_batches(spark, table, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SPAN", 2)
    for batch in range(5):
        write_batch(counts(spark, 10**batch), table, batch)
    write_snapshot(counts(spark, 111), table, 2)

    def total(upto=None):
        return sum(r["count"] for r in read_rolled_up(spark, table, SCHEMA, upto).collect())

    assert [total(b) for b in (0, 1, 2, 3, 4)] == [1, 11, 111, 1111, 11111] and total() == 11111
    assert len(batch_folders(spark, table, after=2)) == 2
    assert len(read_rolled_up(spark, table, SCHEMA).inputFiles()) < len(read_batches(spark, table, SCHEMA).inputFiles())
