"""Toxicity by a chain of classifiers.

Categories are predicted one after the other, and each linear model also sees
the probabilities of the categories before it.  While fitting, those come from
models that did not see the document in question, as they will for new ones.

The features are words, and word beginnings for inflected forms, chosen by how
much more often they occur in documents of a category.  Models are fitted on a
bounded sample of labelled documents and applied to all documents where they
lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.labelled import sample_documents
from postlytics.llm.linear import Logistic, out_of_fold, to_chance
from postlytics.session import new_run_folder

# Categories without labels of their own: toxic documents with one of these words.
INSULTS = ("clown", "dumb", "fool", "idiot", "loser", "moron", "stupid")
CONTEMPT = ("disgusting", "filth", "garbage", "pathetic", "scum", "trash", "worthless")

SAMPLE_ROWS = 8000
FEATURES = 400
BEGINNINGS = (4, 5, 6)
MIN_DOCS = 5
THRESHOLD = 0.4
PENALTY = 50.0  # strong, as most of the features are rare
WORD = re.compile(r"[^\W\d_]+")


def word_features(text: str | None) -> set[str]:
    """The distinct words of a text and their first letters, as ``word`` and ``wor-``."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(f"{w[:n]}-" for w in words for n in BEGINNINGS if len(w) >= n)


def with_word_categories(labels: DataFrame, docs: DataFrame, label: str = "toxic") -> DataFrame:
    """``labels`` with ``insult`` and ``contempt``: 1 if toxic and one of the words occurs."""
    text = F.lower(F.coalesce(docs["text"], F.lit("")))
    found = docs.select("doc_id", *[text.rlike(rf"\b({'|'.join(words)})\b").alias(name) for name, words in (("insult", INSULTS), ("contempt", CONTEMPT))])
    found = found.groupBy("doc_id").agg(F.max("insult").alias("insult"), F.max("contempt").alias("contempt"))
    joined = labels.drop("insult", "contempt").join(found, "doc_id")
    return joined.withColumns({c: (F.col(c) & (F.col(label) == 1)).cast("int") for c in ("insult", "contempt")})


class Chain:
    """Linear models over chosen features, one per category, in order."""

    def __init__(self, features: list[str], categories: list[str]):
        self.places = {f: i for i, f in enumerate(features)}
        self.categories, self.models, self.fitted = categories, [], False

    def matrix(self, texts: list) -> np.ndarray:
        out = np.zeros((len(texts), len(self.places)))
        for row, text in zip(out, texts):
            row[[self.places[f] for f in word_features(text) if f in self.places]] = 1
        return out

    def fit(self, x: np.ndarray, y: np.ndarray) -> Chain:
        self.fitted = len(y) > 0
        for k in range(len(self.categories)):
            self.models.append(Logistic(PENALTY).fit(x, y[:, k]))
            x = np.concatenate([x, to_chance(out_of_fold(x, y[:, k], PENALTY))[:, None]], axis=1)
        return self

    def chances(self, texts: list) -> np.ndarray:
        x = self.matrix(texts)
        for model in self.models:
            x = np.concatenate([x, model.chance(x)[:, None]], axis=1)
        return x[:, len(self.places) :]


def fit_chain(sample: DataFrame, categories: list[str], features: int = FEATURES) -> Chain:
    """Fit on ``sample(text, categories...)``, a bounded table; equal texts count once."""
    once = sample.select("text", *categories).dropDuplicates(["text"])

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, *marks in batch.itertuples(index=False):
                found = list(word_features(text))
                yield pd.DataFrame({"feature": found} | dict(zip(categories, marks)))

    kinds = ", ".join(f"{c} int" for c in categories)
    rows = once.select("text", *[F.col(c).cast("int").alias(c) for c in categories])
    seen = rows.mapInPandas(explode, f"feature string, {kinds}").groupBy("feature").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
    sizes = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    # How far a feature's count in a category exceeds what its frequency predicts.
    excess = [F.col(c) - F.col("n") * ((sizes[c] or 0) / max(1, sizes["n"])) for c in categories]
    score = reduce(lambda a, b: F.greatest(a, b), [e / F.sqrt(F.col("n")) for e in excess]) if len(excess) > 1 else excess[0] / F.sqrt(F.col("n"))
    chosen = seen.where(F.col("n") >= MIN_DOCS).orderBy(F.desc(score), "feature").limit(features)
    chain = Chain(sorted(r.feature for r in chosen.select("feature").collect()), categories)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [np.flatnonzero(r).tolist() for r in chain.matrix(batch["text"].tolist())]
            yield batch.drop(columns="text").assign(hits=hits)

    table = rows.mapInPandas(mark, f"{kinds}, hits array<int>").toPandas()
    x = np.zeros((len(table), len(chain.places)))
    for row, hits in zip(x, table["hits"]):
        row[np.asarray(hits, int)] = 1
    return chain.fit(x, table[categories].to_numpy(float).reshape(len(table), len(categories)))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("insult", "contempt", "toxic"),
    sample_rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD,
) -> DataFrame:
    """``(doc_id, toxic, <category>_score...)`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and a 0/1 column for the last category; earlier
    ones missing there come from ``with_word_categories``.  ``toxic`` is
    whether the last score reaches ``threshold``.  Null and empty texts have no
    words and score low.  Without labels no document can be told from another: all
    get even odds and count as clean.
    """
    names, last = list(categories), categories[-1]
    folder = new_run_folder(docs.sparkSession, "toxicity")
    known = [c for c in names if c in labels.columns]
    sample = sample_documents(docs.select("doc_id", "text"), labels, known, sample_rows, f"{folder}/sample")
    if len(known) < len(names):
        sample = with_word_categories(sample, sample, last)
    chain = fit_chain(sample, names)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = chain.chances(batch["text"].tolist())
            scores = {f"{c}_score": chances[:, i] for i, c in enumerate(names)}
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": chain.fitted & (chances[:, -1] >= threshold)} | scores)

    columns = ", ".join(f"{c}_score double" for c in names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, f"doc_id long, toxic boolean, {columns}")
