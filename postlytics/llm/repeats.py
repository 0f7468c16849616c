"""Periodic runs: places where a text repeats the same few words over and over.

The dictionary of basic factors names every stretch of one, two, four, eight...
words.  Where neighbouring stretches all occur again at the same distance, their
occurrences form an arithmetic progression and the distance is a period of the text
there.  A period is read off the smallest stretch that is at least as long, so
that each run is proposed once, and reaches as far as neighbours agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.words import portions, repeated_factors, word_codes

MIN_REPEATS = 4
MIN_WORDS = 6


def periodic_runs(codes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Rows of ``(start, length, period)`` in order of start, then period.

    ``codes`` are the words of several texts and ``text_of`` the text each one is
    from; no run reaches into the next text.
    """
    longest = np.bincount(text_of).max(initial=0)
    found = [np.zeros((0, 3), np.int64)]
    for size, at, gap in repeated_factors(codes, text_of):
        if MIN_REPEATS * (size // 2 + 1) > longest:
            break
        near = (gap > size // 2) & (gap <= size)
        at, gap = at[near], gap[near]
        first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(gap) != 0))[: len(at)])
        last = np.append(first[1:], len(at))[: len(first)] - 1
        found.append(np.stack([at[first], at[last] - at[first] + gap[first] + size, gap[first]], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _reduced(texts: list[bytes]) -> Iterator[tuple[int, list[dict[str, int]], bytes]]:
    """Each text's number of words, runs and words that are left."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split])
    begins = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(split)), sizes)
    runs = periodic_runs(word_codes([w for words in split for w in words])[0], text_of)
    # Of each run only the first period stays: +1 where a dropped stretch begins, -1 behind it.
    edges = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    owner = text_of[runs[:, 0]]
    cuts = np.searchsorted(owner, np.arange(len(split) + 1))
    for i, words in enumerate(split):
        own = runs[cuts[i] : cuts[i + 1]] - [begins[i], 0, 0]
        if len(own):
            words = [words[j] for j in np.flatnonzero(kept[begins[i] : begins[i] + len(words)])]
        yield int(sizes[i]), [dict(zip(("start", "length", "period"), r)) for r in own.tolist()], b" ".join(words)


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists ``(start, length, period)`` in words, numbered from 0: longest
    stretches of at least ``MIN_WORDS`` words in which the same words come back at
    least ``MIN_REPEATS`` times.  ``collapsed`` is the text with only the first
    round of each run, joined by single spaces.  Null and wordless texts have no
    runs and collapse to "".  Repeated rows come back as often as they are given.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, texts in portions(batch["text"]):
                n, runs, collapsed = zip(*_reduced(texts))
                ids = batch["id"].iloc[rows].to_numpy()
                yield pd.DataFrame({"id": ids, "n_words": n, "runs": runs, "collapsed": [t.decode() for t in collapsed]})

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    schema = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInPandas(scan, schema).withColumnRenamed("id", id_col)


def run_report(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``collapse_repeats``: how many runs, the one repeated most often, and digests.

    Among runs repeated equally often the first wins, then the one with the
    smallest period; without runs its columns are null.
    """
    most = F.reduce(
        "runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapsed.withColumn("most", most)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"),
        F.col("most.start").alias("start"), F.col("most.length").alias("length"), F.col("most.period").alias("period"),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
