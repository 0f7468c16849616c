"""Finding benchmark items quoted in documents, also with some words changed.

A quoted item of n words with at most ``share`` of them edited keeps a short
run of words intact, so windows are laid only where a document holds such a
run: each as long as the item, starting where the item would start.  A random
walk over a window's words (the CGK embedding) turns edits into changed
places: after an insertion or deletion, two walks over near-equal windows soon
fall into step again.  A few sampled places of the walk make a key, enough
keys are drawn to reach the target recall, and windows and items that share a
key are verified by their exact edit distance in words.

Benchmark items go to the tasks in blocks of bounded size; documents are
scanned where they lie.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDIT_SHARE = 0.1
RUN_WORDS = 3
SAMPLED = 3
SAME_PLACES = 0.35  # share of places where walks agree at the edit limit
TARGET_RECALL = 0.95
WALKS = 16
ITEM_ROWS = 2000
WINDOW_ROWS = 4096
SEED = 11


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def walk(windows: np.ndarray, number: int) -> np.ndarray:
    """The CGK embedding: at each step note the current word, then stay or move on.

    Whether to move depends only on the step and the word.  The walk takes
    twice as many steps as there are words, so it sees about all of them.
    """
    n = windows.shape[1]
    draw = np.random.default_rng([SEED, number])
    factors = draw.integers(1, 1 << 62, (2 * n, 2), dtype=np.uint64)
    padded = np.concatenate([windows, np.zeros((len(windows), 1), windows.dtype)], axis=1).astype(np.uint64)
    at, rows = np.zeros(len(windows), np.int64), np.arange(len(windows))
    out = np.empty((len(windows), 2 * n), np.uint64)
    for step in range(2 * n):
        word = padded[rows, at]
        out[:, step] = word
        moves = ((word + np.uint64(1)) * (factors[step, 0] | np.uint64(1)) + factors[step, 1]) >> np.uint64(63)
        at = np.minimum(at + moves.astype(np.int64), n)
    return out


def keys(windows: np.ndarray) -> np.ndarray:
    """Sampled keys of each window, one column per draw.

    Every other walk runs backwards: one of the two stays in step from its end
    up to the first edit it meets.
    """
    draws = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - SAME_PLACES**SAMPLED))
    sample = np.random.default_rng([SEED, 1 << 20, windows.shape[1]])
    columns = []
    for number in range(WALKS):
        places = walk(windows[:, ::-1] if number % 2 else windows, number)
        for _ in range(math.ceil(draws / WALKS)):
            chosen = places[:, sample.integers(0, places.shape[1], SAMPLED)]
            columns.append(reduce(lambda key, x: (key ^ x) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), chosen.T, np.zeros(len(windows), np.uint64)))
    return np.stack(columns, axis=1)


def edits_within(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each pair of rows, the fewest edits that turn the item into any part of the text."""
    places = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), len(places)), np.int64)
    for i in range(items.shape[1]):
        step = row + 1
        step[:, 1:] = np.minimum(step[:, 1:], row[:, :-1] + (texts != items[:, i : i + 1]))
        row = np.minimum.accumulate(step - places, axis=1) + places
    return row.min(axis=1)


class ItemIndex:
    """Benchmark items by intact word runs and by sampled walk keys."""

    def __init__(self, items: list[tuple[int, str | None]], share: float = EDIT_SHARE):
        self.vocabulary: dict[str, int] = {}
        self.items: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if words:
                self.items[len(words)].append((item, np.array(words, np.int64)))
        self.edits = {n: int(share * n) for n in self.items}
        self.base = len(self.vocabulary) + 1
        starts: dict[int, set] = defaultdict(set)
        for n, same in self.items.items():
            run = max(1, min(RUN_WORDS, (n - self.edits[n]) // (self.edits[n] + 1)))
            for _, words in same:
                starts[run].update((int(c), i, n) for i, c in enumerate(self.runs(words, run)))
        # Sorted runs, and for each the (place in item, item length) it may stand for.
        self.starts = {run: np.array(sorted(found), np.int64) for run, found in starts.items()}
        self.keys = {}
        for n, same in self.items.items():
            table = keys(np.stack([w for _, w in same]))
            buckets: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(table.shape[1])]
            for i, row in enumerate(table.tolist()):
                for bucket, key in zip(buckets, row):
                    bucket[key].append(i)
            self.keys[n] = buckets

    def runs(self, words: np.ndarray, run: int) -> np.ndarray:
        size = max(0, len(words) - run + 1)
        return reduce(lambda code, i: code * self.base + words[i : i + size], range(run), np.zeros(size, np.int64))

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(item length, starts)`` of the windows worth a look in one text."""
        found = defaultdict(list)
        for run, table in self.starts.items():
            known = np.flatnonzero(np.convolve(words > 0, np.ones(run, int), "valid") == run) if len(words) >= run else []
            if not len(known):
                continue
            codes = self.runs(words, run)[known]
            low, high = np.searchsorted(table[:, 0], codes, "left"), np.searchsorted(table[:, 0], codes, "right")
            counts = high - low
            rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = np.repeat(known, counts) - table[rows, 1]
            for n in np.unique(table[rows, 2]):
                found[int(n)].append(at[table[rows, 2] == n])
        for n, starts in found.items():
            yield n, np.unique(np.concatenate(starts))

    def search(self, texts: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """``(text, item, edits)`` for every item found in the numbered texts."""
        laid = defaultdict(list)
        for number, words in texts.items():
            for n, starts in self.windows(words):
                laid[n].append(np.stack([np.full(len(starts), number), starts], axis=1))
        for n, parts in laid.items():
            spots = np.concatenate(parts)
            for i in range(0, len(spots), WINDOW_ROWS):
                yield from self._verified(n, spots[i : i + WINDOW_ROWS], texts)

    def _verified(self, n: int, spots: np.ndarray, texts: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int]]:
        slack = self.edits[n]
        wide = np.zeros((len(spots), n + 2 * slack), np.int64)
        for row, (number, start) in zip(wide, spots.tolist()):
            words, low = texts[number], start - slack
            part = words[max(0, low) : max(0, low + len(row))]
            row[max(0, -low) : max(0, -low) + len(part)] = part
        sampled = keys(wide[:, slack : slack + n]).tolist()
        pairs = {(i, j) for i, row in enumerate(sampled) for bucket, key in zip(self.keys[n], row) for j in bucket.get(key, ())}
        if pairs:
            left, right = np.array(sorted(pairs)).T
            same = self.items[n]
            for at in range(0, len(left), WINDOW_ROWS):
                i, j = left[at : at + WINDOW_ROWS], right[at : at + WINDOW_ROWS]
                distance = edits_within(np.stack([same[x][1] for x in j]), wide[i])
                for hit in np.flatnonzero(distance <= slack):
                    yield int(spots[i[hit], 0]), same[j[hit]][0], int(distance[hit])


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", share: float = EDIT_SHARE,
) -> DataFrame:
    """``(id_col, item_id, edits)``: each benchmark item found in each document.

    ``edits`` is the fewest word edits between the item and a passage of the
    document, at most ``share`` of the item's words.  Case and white space do
    not matter.  Documents without an item are absent, as are items without
    words; null texts hold nothing.  Repeated rows of a document give repeated
    rows.
    """
    items = benchmark.select(benchmark[item_col].cast("long").alias("item"), benchmark[item_text_col].alias("text"))
    blocks = max(1, math.ceil(items.count() / ITEM_ROWS))
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    found = []
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = ItemIndex([tuple(r) for r in some.collect()], share)

        def scan(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            known = index.vocabulary
            for batch in batches:
                coded = {}
                for row, text in enumerate(batch["text"]):
                    words = np.array([known.get(w, 0) for w in words_of(text)], np.int64)
                    if words.any():
                        coded[row] = words
                best: dict[tuple[int, int], int] = {}
                for row, item, edits in index.search(coded):
                    best[row, item] = min(edits, best.get((row, item), edits))
                ids = batch["id"].to_numpy()
                yield pd.DataFrame(
                    {"id": [ids[r] for r, _ in best], "item_id": [i for _, i in best], "edits": list(best.values())}
                ).astype({"id": "int64", "item_id": "int64", "edits": "int32"})

        found.append(texts.mapInPandas(scan, "id long, item_id long, edits int"))
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, unchanged."""
    return docs.join(benchmark_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct(), id_col, "left_anti")
