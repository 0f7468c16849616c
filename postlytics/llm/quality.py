"""Document quality by co-training on two views.

One classifier sees what the text is made of, the other the document's
metadata and layout.  Over several rounds each labels the unlabelled documents
it is surest about, and the other learns from them.  A last model, fitted on
predictions for documents the two had not seen, turns both into one
calibrated probability.

Fitting uses bounded samples; all documents are scored where they lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.labelled import sample_documents
from postlytics.llm.linear import Logistic, out_of_fold
from postlytics.session import new_run_folder

SAMPLE_ROWS = 6000
POOL_ROWS = 6000
ROUNDS = 4
TAKEN = 300  # pseudo-labels per class, view and round, at most
SURE = 0.95
REJECT_BELOW = 0.5
BUCKETS = 32
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"#$%&*+/<=>@\\^_`{|}~"
STOPS = b"!?"
VIEW = "array<double>"


def content_view(text: str | None) -> list[float]:
    """What a text is made of: character classes, vocabulary and repetition."""
    data = (text or "").encode()
    words = data.split()
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / (len(data) + 1)
    repeats = sum(map(eq, words, words[1:])) / (len(words) + 1)
    distinct = len(set(words))
    return [
        share(UPPER), share(DIGITS), share(MARKS), share(STOPS), min(0.05, share(MARKS)), min(0.05, share(STOPS)),
        repeats, min(0.05, repeats), math.log1p(len(words)), math.log1p(distinct), distinct / (len(words) + 1),
        min(30.0, len(data) / (len(words) + 1)),
    ]


def metadata_view(source: str | None, lang: str | None, text: str | None) -> list[float]:
    """Where a document comes from and how it is laid out."""
    lines = (text or "").split("\n")
    longest, total = max(map(len, lines)), len(text or "")
    out = [math.log1p(total), math.log1p(len(lines)), math.log1p(total / len(lines)), math.log1p(longest), longest / (total + 1)]
    origin = [0.0] * (2 * BUCKETS)
    origin[crc32(repr(source).encode()) % BUCKETS] = 1.0
    origin[BUCKETS + crc32(repr(lang).encode()) % BUCKETS] = 1.0
    return out + origin


def _views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    content = np.array([content_view(t) for t in batch["text"]])
    return content, np.array([metadata_view(*x) for x in zip(batch["source"], batch["lang"], batch["text"])])


class CoTrained:
    """Two view models and the model that combines them."""

    def fit(self, views: list[np.ndarray], y: np.ndarray, pools: list[np.ndarray]) -> CoTrained:
        n = len(y)
        x, labels = [v.copy() for v in views], [y.copy(), y.copy()]
        free = np.ones(len(pools[0]), bool)
        for _ in range(ROUNDS):
            chances = [Logistic().fit(v, t).chance(p) for v, t, p in zip(x, labels, pools)]
            taken = np.zeros(len(free), bool)
            for teacher, pupil in ((0, 1), (1, 0)):
                for label, sure in ((1.0, chances[teacher]), (0.0, 1 - chances[teacher])):
                    best = np.flatnonzero(free & (sure >= SURE))
                    best = best[np.argsort(-sure[best], kind="stable")][:TAKEN]
                    x[pupil] = np.concatenate([x[pupil], pools[pupil][best]])
                    labels[pupil] = np.concatenate([labels[pupil], np.full(len(best), label)])
                    taken[best] = True
            free &= ~taken
            if not taken.any():
                break
        self.models = [Logistic().fit(v, t) for v, t in zip(x, labels)]
        held_out = [out_of_fold(v, t)[:n] for v, t in zip(x, labels)]
        self.both = Logistic().fit(np.stack(held_out, axis=1), y)
        return self

    def chances(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return self.both.chance(np.stack([m.logit(v) for m, v in zip(self.models, views)], axis=1))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, pool_rows: int = POOL_ROWS) -> CoTrained:
    """Fit on at most ``sample_rows`` labelled and ``pool_rows`` other documents."""
    folder = new_run_folder(docs.sparkSession, "quality")
    sample = sample_documents(docs.select("doc_id", "text", "source", "lang"), labels, ["quality"], sample_rows, f"{folder}/sample", pool_rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content, metadata = _views(batch)
            yield pd.DataFrame({"quality": batch["quality"], "labelled": batch["labelled"], "content": list(content), "metadata": list(metadata)})

    rows = sample.select("text", "source", "lang", F.col("quality").cast("double"), "labelled").dropDuplicates(["text"])
    table = rows.mapInPandas(measure, f"quality double, labelled boolean, content {VIEW}, metadata {VIEW}").toPandas()
    widths = {"content": len(content_view("")), "metadata": len(metadata_view(None, None, ""))}
    views = [np.array(table[c].tolist(), float).reshape(len(table), w) for c, w in widths.items()]
    known = table["labelled"].to_numpy(bool)
    return CoTrained().fit([v[known] for v in views], table["quality"].to_numpy(float)[known], [v[~known] for v in views])


def score_quality(docs: DataFrame, labels: DataFrame, reject_below: float = REJECT_BELOW, **sizes: int) -> DataFrame:
    """``(doc_id, keep, quality_score)`` for every row of ``docs(doc_id, text, source, lang)``.

    ``keep`` is false where the chance of good quality is below
    ``reject_below``.  Null metadata is a value like any other and a null text
    an empty one.  Without labels all documents get even odds and are kept.
    """
    model = fit_quality(docs, labels, **sizes)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = model.chances(_views(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "keep": chances >= reject_below, "quality_score": chances})

    rows = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    return rows.mapInPandas(score, "doc_id long, keep boolean, quality_score double")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, unchanged."""
    rejected = score_quality(docs, labels).where("not keep").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
