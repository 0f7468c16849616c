"""Exact top-k search by inner product, with a three-phase uniform threshold.

A vector is cut into ``LISTS`` segments; each task holds, for its rows, one
list of partial scores per segment and query.

1. Every task names the best rows of each of its lists and scores them in
   full.  The k-th best of these real scores, per query, is a safe cutoff: the
   true k-th best is no lower.
2. The cutoff goes to all tasks.  A row that reaches it in total reaches the
   cutoff divided by the number of lists in at least one list, so only
   such entries are collected.
3. Those entries alone are scored in full, and what reaches the cutoff
   competes for the final k.

Queries are taken in blocks of bounded size, so nothing sent to the tasks
grows with the data.  Scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import new_run_folder

K = 10
SCALE = 1024
LISTS = 4
QUERY_ROWS = 4096
SCORE_ROWS = 2048
SCORE_QUERIES = 512
FLOAT_EXACT = 1 << 53


def scaled_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with each component x as ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    wide = F.transform(rows[vector_col], lambda x: x.cast("double"))
    broken = F.exists("wide", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    picked = rows.select(rows[id_col].cast("long").alias("vec_id"), wide.alias("wide")).where(F.col("wide").isNotNull() & ~broken)
    return picked.select("vec_id", F.transform("wide", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Rows as one integer matrix; a missing component counts as zero."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : min(width, len(v))] = v[:width]
    return out


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k highest scores, ties to the smaller id; an id counts once, with its best score."""
    falling = found.sort_values(["score", "vec_id"], ascending=[False, True])
    return falling.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


class _Lists:
    """One task's view of a block of queries: partial scores by segment."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.parts = np.array_split(np.arange(queries.shape[1]), min(LISTS, max(1, queries.shape[1])))

    def partial(self, rows: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
        """By list, the exact score of each query and row; as floats only where their sums are exact too."""
        largest = int(np.abs(rows).max(initial=0)) * int(np.abs(queries).max(initial=0)) * rows.shape[1]
        kind = np.float64 if largest < FLOAT_EXACT else np.int64
        return [queries[:, p].astype(kind) @ rows[:, p].astype(kind).T for p in self.parts]

    def chunks(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, len(batch), SCORE_ROWS):
                some = batch.iloc[at : at + SCORE_ROWS]
                yield some["vec_id"].to_numpy(np.int64), _matrix(some["vector"].tolist(), self.queries.shape[1])

    def leaders(self, lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Phase 1: queries and the rows that lead any of their lists."""
        queries, rows = lists[0].shape
        top = min(self.k + 1, rows)
        heads = np.concatenate([np.argpartition(x, rows - top, axis=1)[:, rows - top :] for x in lists], axis=1)
        return np.repeat(np.arange(queries), heads.shape[1]), heads.ravel()

    def sufficient(self, lists: list[np.ndarray], cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phase 2: queries and the rows that reach the uniform threshold in any of their lists."""
        threshold = np.floor(cutoff / len(lists))[:, None]
        return np.nonzero(reduce(np.logical_or, [x >= threshold for x in lists]))

    def run(self, batches: Iterator[pd.DataFrame], cutoff: np.ndarray | None) -> Iterator[pd.DataFrame]:
        """The best of the rows that phase 1, or with a ``cutoff`` phase 2, names; they alone are scored in full."""
        starts = range(0, len(self.ids), SCORE_QUERIES)
        best = dict.fromkeys(starts, pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64))
        for ids, rows in self.chunks(batches):
            for at in starts:
                some = slice(at, at + SCORE_QUERIES)
                lists = self.partial(rows, self.queries[some])
                query, row = self.leaders(lists) if cutoff is None else self.sufficient(lists, cutoff[some])
                scores = sum(x[query, row] for x in lists)
                kept = self.ids[some][query] != ids[row]
                if cutoff is not None:
                    kept &= scores >= cutoff[some][query]
                found = pd.DataFrame({"query_id": self.ids[some][query[kept]], "vec_id": ids[row[kept]], "score": scores[kept].astype(np.int64)})
                best[at] = _best(pd.concat([best[at], found]), self.k)
        yield from best.values()


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best per query; an id that several tasks found counts once, with its best score."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k highest inner products.

    Both inputs come from ``scaled_vectors``.  A query's own id is no
    candidate; ties go to the smaller id; fewer than k candidates give all of
    them.  A shorter vector counts as padded with zeros.  Repeated rows of an
    id count once.  No queries or no vectors give no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "top-k")
    blocks = max(1, math.ceil(queries.count() / query_rows))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    schema = "query_id long, vec_id long, score long"
    for block in range(blocks):
        some = asked.where(F.col("block") == block).select("vec_id", "vector").toPandas().drop_duplicates("vec_id")
        width = max(map(len, some["vector"]), default=0)
        lists = _Lists(some["vec_id"].to_numpy(np.int64), _matrix(some["vector"].tolist(), width), k)
        seen = _ranked(vectors.mapInPandas(lambda b, x=lists: x.run(b, None), schema), k)
        at_k = seen.where(F.col("rank") == k).select("query_id", "score").toPandas().set_index("query_id")["score"]
        cutoff = at_k.reindex(some["vec_id"]).fillna(-np.inf).to_numpy(np.float64)
        found = vectors.mapInPandas(lambda b, x=lists, c=cutoff: x.run(b, c), schema)
        _ranked(found, k).select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/block={block}")
    return spark.read.parquet(*[f"{folder}/block={b}" for b in range(blocks)]).select("query_id", "rank", "vec_id", "score")
