"""Near-duplicate texts by 64-bit SimHash fingerprints.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles.  Two fingerprints are linked when few bits differ; a class is
everything reachable over links.

Equal fingerprints are folded first.  The distinct ones are dealt into tiles
of a few thousand, such that any two within the radius share a tile: cut into
``radius + 2`` blocks of bits, they agree in at least two of them, and there
is a tile for each pair of blocks and values.  Within a tile every pair is
compared exactly (exclusive or, then a bit count), in blocks ordered by
population count; blocks whose population counts lie further apart than the
radius cannot hold a link and are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.components import connected_components
from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
TILE_ROWS = 2048
CELL_ROWS = 8192  # a tile beyond this is cut, and its pieces meet in pairs
COMPARE_ROWS = 256
HASH_ROWS = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one whole text; 0 for a text without words.

    A-Z is lower-cased and words are split on ASCII white space.  A text of
    fewer words than a shingle is one shingle.  Repeated shingles count each
    time; a bit is set when more than half of the hashes have it.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = np.zeros(len(tokens), np.int64)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    np.cumsum(lengths[:-1] + 1, out=starts[1:])
    n = max(1, len(tokens) - words + 1)
    ends = (starts + lengths)[-n:]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, n, HASH_ROWS):
        spans = zip(starts[at : min(n, at + HASH_ROWS)].tolist(), ends[at : at + HASH_ROWS].tolist())
        hashes = np.array([digest(view[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * counts > n))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, bits)``: each text's fingerprint as a signed long."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "bits": [_signed(fingerprint(t, words)) for t in batch["text"]]})

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(score, "id long, bits long").withColumnRenamed("id", id_col)


def block_masks(radius: int) -> list[int]:
    """Masks of every pair of blocks, of ``radius + 2`` blocks over 64 bits."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def tile_links(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever pairs within ``radius`` connect in one tile.

    Every pair is compared, but a pair already connected adds no link, so
    there are fewer links than fingerprints.
    """
    bits = np.unique(np.asarray(bits).astype(np.int64)).view(np.uint64)
    ones = np.bitwise_count(bits)
    order = np.argsort(ones, kind="stable")
    bits, ones = bits[order], ones[order].astype(np.int64)
    label = np.arange(len(bits))
    left, right = [], []
    for a in range(0, len(bits), COMPARE_ROWS):
        rows = bits[a : a + COMPARE_ROWS, None]
        for b in range(a, len(bits), COMPARE_ROWS):
            if ones[b] - ones[min(a + COMPARE_ROWS, len(bits)) - 1] > radius:
                break
            near = np.bitwise_count(rows ^ bits[None, b : b + COMPARE_ROWS]) <= radius
            for i in np.flatnonzero(near.sum(axis=1) > (1 if a == b else 0)):
                joined = b + np.flatnonzero(near[i])
                others = np.unique(label[joined])
                others = others[others != label[a + i]]
                if len(others):
                    left += [bits[a + i]] * len(others)
                    right += [bits[joined[np.argmax(label[joined] == o)]] for o in others]
                    label[np.isin(label, others)] = label[a + i]
    return np.array(left, np.uint64).view(np.int64), np.array(right, np.uint64).view(np.int64)


def fingerprint_links(distinct: DataFrame, radius: int = MAX_BITS, rows: int | None = None) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints in column ``bits``."""
    masks = block_masks(radius)
    n = distinct.count() if rows is None else rows
    tiles = max(1, math.ceil(n * len(masks) / TILE_ROWS))
    keys = F.array(*[F.pmod(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(_signed(m)))), F.lit(tiles)) for i, m in enumerate(masks)])
    dealt = distinct.select("bits", F.explode(F.array_distinct(keys)).alias("tile"))
    crowded = dealt.groupBy("tile").count().where(F.col("count") > CELL_ROWS)
    crowded = crowded.select("tile", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    cells = (
        dealt.join(crowded, "tile", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bits", "tile", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        a, b = tile_links(cell["bits"].to_numpy(), radius)
        return pd.DataFrame({"a": a, "b": b})

    return cells.groupBy("tile", "x", "y").applyInPandas(compare, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    radius: int = MAX_BITS,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` the smallest
    id of the row's class, its own if nothing is near.  Null and wordless
    texts have fingerprint zero and are linked like any other.  Repeated rows
    come back as often as they are given; other columns are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "simhash")
    prints = write_table(with_fingerprints(docs, id_col, text_col, words), f"{folder}/prints")
    distinct = write_table(prints.groupBy("bits").agg(F.min(id_col).alias("first_id")), f"{folder}/distinct")
    roots = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(classes, "root").select("bits", "component_id")
    return prints.join(named, "bits", "left").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their class, unchanged."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    others = classes.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(others, id_col, "left_anti")
