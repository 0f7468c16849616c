"""Quality rules: fixed limits first, then robust multivariate outliers.

Every text is measured once.  Documents that pass the fixed limits are compared
with others of their language and source: the minimum-covariance-determinant
estimate finds the centre and spread of the most concentrated three quarters of
each group, and documents far from it, by Mahalanobis distance, are rejected.

The estimate takes in all documents and never gathers a group.  Starting from the
quartiles, each concentration step is one aggregation: documents are counted and
their moments summed by ranges of distance, and the nearest ranges that make up
three quarters of the group give the next centre and spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.sizes import broadcast_if_small
from postlytics.llm.words import portions, repeated_factors, word_codes
from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\v\f"

# What is compared, and the least spread that counts: below it, differences are
# of no account even where a group's documents are all alike.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("ln(1 + 100 * n_symbols / n_words)", 0.3),
    "repeated_lines": ("ln(1 + 100 * n_dup_lines / n_words)", 0.5),
    "repeated_words": ("ln(1 + 100 * n_repeat_words / n_words)", 1.0),
}
CORE = 0.75
STEPS = 6
RANGES = 8  # distance ranges for each doubling
MIN_GROUP = 200
REJECTED = 1e-6  # chance that a document of a normal group lies beyond the limit


def chi_square(chance: float, columns: int = len(STATISTICS)) -> float:
    """The squared distance that a normal vector stays below with this chance (Wilson and Hilferty)."""
    spread = 2 / (9 * columns)
    return columns * (1 - spread + NormalDist().inv_cdf(chance) * spread**0.5) ** 3


def _measured(texts: list[bytes]) -> dict[str, np.ndarray]:
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split])
    text_of = np.repeat(np.arange(len(split)), sizes)
    repeated = np.zeros(len(text_of) + WINDOW, np.int64)
    for size, at, _ in repeated_factors(word_codes([w for words in split for w in words])[0], text_of):
        if size == WINDOW:
            repeated[at] += 1
            repeated[at + WINDOW] -= 1
            break
    in_window = np.cumsum(repeated)[: len(text_of)] > 0
    lines = [[x for x in t.split(b"\n") if x.strip(SPACES)] for t in texts]
    return {
        "n_words": sizes,
        "word_chars": np.array([len(t.decode()) - len(t) + len(t.translate(None, SPACES)) for t in texts]),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": np.bincount(text_of[in_window], minlength=len(texts)),
    }


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for every row.

    Characters in words, characters of ``SYMBOLS``, lines equal to an earlier one, and
    words in windows of ``WINDOW`` words that occur twice.  A null text has no words.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, texts in portions(batch["text"]):
                yield batch.iloc[rows].drop(columns="text").assign(**_measured(texts))

    rows = docs.select(docs[id_col].cast("long").alias("id"), *[docs[c].cast("string").alias(c) for c in ("lang", "source")], docs[text_col].alias("text"))
    schema = "id long, lang string, source string, " + ", ".join(f"{c} long" for c in counts)
    return rows.mapInPandas(measure, schema).withColumnRenamed("id", id_col)


def _distance() -> str:
    """SQL: the squared Mahalanobis distance of a row's statistics from ``center``."""
    terms = [f"({a} - center[{i}]) * ({b} - center[{j}]) * inverse[{i * len(STATISTICS) + j}]" for i, a in enumerate(STATISTICS) for j, b in enumerate(STATISTICS)]
    return " + ".join(terms)


def _estimate(center: np.ndarray, spread: np.ndarray, core: float) -> dict:
    """A group's next centre and inverse covariance.

    ``core`` is the squared distance, by this estimate, within which the core
    lies: if known, the spread is scaled to what a normal core would have.
    """
    floor = np.diag([least**2 for _, least in STATISTICS.values()])
    return {"center": center.tolist(), "inverse": np.linalg.inv(spread * max(1.0, core) + floor).ravel().tolist()}


def _concentrated(ranges: pd.DataFrame) -> pd.DataFrame:
    """One concentration step of a group from its distance ranges."""
    ranges = ranges.sort_values("range")
    n = ranges["n"].to_numpy(float)
    wanted = CORE * n.sum()
    # Of the range in which the core ends, the missing share is taken.
    share = np.clip((wanted - (np.cumsum(n) - n)) / n, 0, 1)
    moments = share @ np.array(ranges["moments"].tolist())
    k = len(STATISTICS)
    center = moments[:k] / wanted
    spread = moments[k:].reshape(k, k) / wanted - np.outer(center, center)
    # The core of a normal group is less spread than the group.
    shrunk = CORE / NORMAL_CORE
    group = {"lang": ranges["lang"].iloc[0], "peers": ranges["peers"].iloc[0]}
    return pd.DataFrame([group | _estimate(center, spread, shrunk)])


def _core_share(columns: int) -> float:
    """The chance that a normal vector of two more columns lies in the core of this one."""
    limit, z = chi_square(CORE, columns), 2 / (9 * (columns + 2))
    return NormalDist().cdf(((limit / (columns + 2)) ** (1 / 3) - 1 + z) / z**0.5)


NORMAL_CORE = _core_share(len(STATISTICS))
ESTIMATE = "lang string, peers string, center array<double>, inverse array<double>"


def robust_estimates(vectors: DataFrame, folder: str) -> DataFrame:
    """``(lang, peers, center, inverse)`` for each group of ``vectors``, which has the columns ``STATISTICS``."""
    names = list(STATISTICS)
    quartiles = vectors.groupBy("lang", "peers").agg(*[F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in names])

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                q = np.array(row[2:], float)
                spread = np.diag(((q[:, 2] - q[:, 0]) / 1.349) ** 2)
                yield pd.DataFrame([{"lang": row[0], "peers": row[1]} | _estimate(q[:, 1], spread, 1.0)])

    current = write_table(quartiles.select("lang", "peers", *[F.col(c).cast("array<double>") for c in names]).mapInPandas(start, ESTIMATE), f"{folder}/0")
    sums = [F.sum(c) for c in names] + [F.sum(F.col(a) * F.col(b)) for a in names for b in names]
    for step in range(1, STEPS + 1):
        ranged = vectors.join(broadcast_if_small(current), ["lang", "peers"])
        ranged = ranged.withColumn("range", F.floor(RANGES * F.log2(F.greatest(F.expr(_distance()), F.lit(1e-6)))))
        ranges = ranged.groupBy("lang", "peers", "range").agg(F.count("*").alias("n"), F.array(*sums).alias("moments"))
        current = write_table(ranges.groupBy("lang", "peers").applyInPandas(_concentrated, ESTIMATE), f"{folder}/{step}")
    return current


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``distance`` for every row of ``docs``.

    ``base_failed`` is whether a text has under ``MIN_WORDS`` words, or over
    ``MAX_REPEATED_PERCENT`` of them in repeated windows.  Of the others, ``kept``
    are those near enough to their group; ``distance`` is the squared distance.
    A null language or source is one of its own.  Sources with fewer than
    ``MIN_GROUP`` documents in a language are taken together, and if even these are
    fewer, none of them is rejected for its distance.  Repeated rows count each time.
    """
    folder = new_run_folder(docs.sparkSession, "quality-rules")
    measured = write_table(measure_texts(docs, id_col, text_col), f"{folder}/measured")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    named = [F.coalesce(c, F.lit("")).alias(f"_{c}") for c in ("lang", "source")]
    judged = measured.withColumn("base_failed", failed)
    passed = judged.where(~F.col("base_failed")).select(*named)
    sizes = passed.groupBy("_lang", "_source").agg(F.count("*").alias("_n"))
    # A name that no source can have stands for all small ones of a language.
    peers = F.when(F.col("_n") >= MIN_GROUP, F.concat(F.lit("="), "_source")).otherwise(F.lit("other"))
    groups = write_table(sizes.select("_lang", "_source", "_n", peers.alias("peers")), f"{folder}/groups")
    large = groups.groupBy("_lang", "peers").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= MIN_GROUP).drop("_n")
    groups = groups.drop("_n").join(large, ["_lang", "peers"])
    keyed = judged.select("*", *named).join(broadcast_if_small(groups), ["_lang", "_source"], "left").drop("lang", "source")
    keyed = keyed.withColumnRenamed("_lang", "lang").drop("_source")
    vectors = keyed.where("not base_failed and peers is not null").select("lang", "peers", *[F.expr(e).alias(c) for c, (e, _) in STATISTICS.items()])
    estimates = robust_estimates(write_table(vectors, f"{folder}/vectors"), f"{folder}/estimates")
    scored = keyed.join(broadcast_if_small(estimates), ["lang", "peers"], "left")
    scored = scored.withColumns({c: F.when(~F.col("base_failed"), F.expr(e)) for c, (e, _) in STATISTICS.items()}).withColumn("distance", F.expr(_distance()))
    near = F.coalesce(F.col("distance") <= chi_square(1 - REJECTED), F.lit(True))
    return scored.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & near).alias("kept"), "distance"
    )
