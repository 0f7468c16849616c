"""Phrase collocations: words that stand together more often than their parts tell.

Occurrences are kept as a relation of words in order of piece and position, where a
piece is the text between two punctuation marks or line ends.  Phrases grow by a
word at a time: occurrences of two frequent phrases at neighbouring positions of a
piece are joined to one that is a word longer, and these are counted; only frequent
ones are extended.  The relation is written once and lies in order, so the join needs
no shuffle, and only counts leave a task.

Which phrases are frequent is told to the tasks by a bit map of a fixed size.  It may
take a rare phrase for a frequent one but never the reverse; what it lets through
is counted exactly, so results do not depend on its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.words import portions
from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
INSIDE_PERCENT = 80
FILTER_BITS = 1 << 26
PIECE_BITS = 1 << 15  # Spark builds bit maps in pieces of this size
SPAN = np.uint64(1 << 22)
BREAK = b"."
CODEC = "zstd"
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number whose multiples spread over all bits

_PLAIN = bytes.maketrans(b",;:!?\n\v\f\r\t" + bytes(range(65, 91)), BREAK * 9 + b" " + bytes(range(97, 123)))


def coded_words(texts: list[bytes]) -> pa.DictionaryArray:
    """The words of some texts in order, with ``BREAK``, which has code 0, between pieces.

    They stay in Arrow arrays: as Python objects they take many times the texts' memory.
    """
    joined = BREAK + b" " + BREAK.join(texts).translate(_PLAIN).replace(BREAK, b" . ")
    tokens = pc.split_pattern(pa.array([joined], pa.string()), " ").values
    return tokens.filter(pc.not_equal(tokens, "")).dictionary_encode()


def occurrences(docs: DataFrame) -> DataFrame:
    """``(lang, words, codes, length)`` from ``(lang, text)``: the words of some texts of a language in order.

    ``words`` are the distinct words in one string, since every pass over the relation
    would pay for an array's elements one by one.  ``codes`` are ``length`` places in
    them; 0 stands between pieces.  They are compressed, since Spark hands a task all its
    rows at once and holds them several times.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                same = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                for _, texts in portions(same.to_pylist()):
                    coded = coded_words(texts)
                    words = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary), " ")
                    codes = pa.compress(coded.indices.to_numpy(), CODEC, asbytes=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()], pa.string()), "words": words, "codes": [codes], "length": pa.array([len(coded)], pa.int32())})

    return docs.mapInArrow(split, "lang string, words string, codes binary, length int")


def _hashes(lang: str, words: Iterable[str]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64)


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` neighbouring words, from the words' own."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * MIX + hashes[i : i + n]
    return out ^ (out >> np.uint64(32))


def _bit_map(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit for every row of ``hashes(hash)``, by the hash modulo ``bits``."""
    at = hashes.select((F.pmod("hash", F.lit(bits)) + 1).alias("at"))
    parts = at.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():  # at most ``bits`` bits in all
        begin = (row.part - 1) * len(row.bits)
        out[begin : begin + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def frequent_filter(phrases: DataFrame, size: int, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit map of ``(lang, phrase)`` rows of ``size`` words each."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, same in batch.groupby("lang")["phrase"]:
                hashes = _joined(_hashes(lang, " ".join(same).split(" ")), size)[::size]
                yield pd.DataFrame({"hash": hashes.astype(np.int64)})

    return _bit_map(phrases.select("lang", "phrase").mapInPandas(place, "hash long"), bits)


def _frequent(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(len(marks) * 8)
    return (marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str], np.ndarray]]:
    """The rows of a relation of occurrences, one in memory at a time."""
    for batch in batches:
        for lang, words, codes, length in zip(*(batch.column(c) for c in ("lang", "words", "codes", "length"))):
            codes = pa.decompress(codes.as_buffer(), 4 * length.as_py(), CODEC)
            yield lang.as_py(), words.as_py().split(" "), np.frombuffer(codes, np.int32).astype(np.int64)


def _counts(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(n)), "phrase": phrases, "n": n.astype(np.int64)})


def _neighbours(hashes: np.ndarray, codes: np.ndarray, size: int, marks: np.ndarray) -> np.ndarray:
    """Where two phrases known to ``marks`` join to one of ``size`` words inside a piece."""
    if len(codes) < size:
        return np.zeros(0, np.int64)
    whole = np.convolve(codes == 0, np.ones(size, int), "valid") == 0
    known = _frequent(_joined(hashes, size - 1), marks)
    return np.flatnonzero(whole & known[:-1] & known[1:])


def likely_filter(relation: DataFrame, size: int, shorter: np.ndarray, words: int, min_count: int = MIN_COUNT, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit map of the phrases of ``size`` words that can be frequent.

    ``shorter`` is a bit map of those a word shorter.  Most phrases that it lets through
    are rare, so they are first counted by a hash alone.  It has many more values than
    there are ``words``, and the map has no more bits than that takes.  Hashes leave a
    task packed by ranges of ``SPAN`` values, not as a row each.
    """
    values = np.uint64(max(PIECE_BITS, 16 << words.bit_length()))
    marks = relation.sparkSession.sparkContext.broadcast(shorter)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _blocks(batches):
            hashes = _hashes(lang, words)[codes]
            found, n = np.unique(_joined(hashes, size)[_neighbours(hashes, codes, size, marks.value)] % values, return_counts=True)
            parts, begin = np.unique(found // SPAN, return_index=True)
            ends = np.append(begin, len(found)) * 4
            packed = [_binaries(x.astype(np.uint32), ends) for x in (found % SPAN, n)]
            yield pa.RecordBatch.from_arrays([pa.array(parts.view(np.int64)), *packed], ["part", "hashes", "n"])

    def add(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
        hashes, n = (np.frombuffer(b"".join(packed[c].to_pylist()), np.uint32) for c in ("hashes", "n"))
        order = np.argsort(hashes)
        hashes, begin = np.unique(hashes[order], return_index=True)
        often = np.add.reduceat(n[order].astype(np.int64), begin) >= min_count
        return pa.table({"hash": key[0].as_py() * int(SPAN) + hashes[often].astype(np.int64)})

    packed = relation.mapInArrow(join, "part long, hashes binary, n binary")
    return _bit_map(packed.groupBy("part").applyInArrow(add, "hash long"), min(bits, int(values)))


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut into binaries at the byte offsets ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def count_phrases(relation: DataFrame, size: int, shorter: np.ndarray, same: np.ndarray | None = None, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, n)`` of the frequent phrases of ``size`` words.

    ``shorter`` is a bit map of those a word shorter, ``same`` one of those of this size
    that can be frequent.
    """
    marks = relation.sparkSession.sparkContext.broadcast((shorter, same))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter, same = marks.value
        for lang, words, codes in _blocks(batches):
            hashes = _hashes(lang, words)[codes]
            at = _neighbours(hashes, codes, size, shorter)
            if same is not None:
                at = at[_frequent(_joined(hashes, size)[at], same)]
            name = codes[at]
            for i in range(1, size):
                name = pd.factorize(name * len(words) + codes[at + i])[0]
            n = np.bincount(name)
            place = np.zeros(len(n), np.int64)
            place[name] = at  # any one of a phrase's places
            texts = pa.array(words, pa.string())
            phrases = pc.binary_join_element_wise(*(texts.take(pa.array(codes[place + i])) for i in range(size)), " ")
            yield _counts(lang, phrases, n)

    counted = relation.mapInArrow(join, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def count_words(relation: DataFrame) -> DataFrame:
    """``(lang, phrase, n)`` of every single word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _blocks(batches):
            n = np.bincount(codes, minlength=len(words))[1:]
            yield _counts(lang, pa.array(words[1:], pa.string()), n)

    counted = relation.mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _part(begin: int | str, words: int | str) -> str:
    return f"array_join(slice(split(phrase, ' '), {begin}, {words}), ' ')"


def weakest_cuts(longer: DataFrame, counted: DataFrame) -> DataFrame:
    """``longer`` with ``l``, ``r`` and ``score`` of the cut that holds a phrase together least.

    ``counted`` has every frequent phrase, so also all parts.
    """
    cuts = longer.withColumn("k", F.expr("explode(sequence(1, size(split(phrase, ' ')) - 1))"))
    cuts = cuts.withColumn("left_part", F.expr(_part(1, "k"))).withColumn("right_part", F.expr(_part("k + 1", LONGEST)))
    for side in ("left", "right"):
        part = counted.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side[0]))
        cuts = cuts.join(part, ["lang", f"{side}_part"])
    # In decimals, as the product may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(n as decimal(20,0)) div (l + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "n", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, percent: int = INSIDE_PERCENT) -> DataFrame:
    """``phrases`` without those that mostly occur inside one longer phrase."""
    longer = phrases.select("lang", "phrase", F.col("n").alias("outer_n"), F.expr("size(split(phrase, ' '))").alias("size")).where("size > 2")
    places = longer.withColumn("length", F.expr("explode(sequence(2, size - 1))")).withColumn("at", F.expr("explode(sequence(1, size - length + 1))"))
    inside = places.select("lang", F.expr(_part("at", "length")).alias("phrase"), "outer_n").groupBy("lang", "phrase").agg(F.max("outer_n").alias("outer_n"))
    kept = phrases.join(inside, ["lang", "phrase"], "left")
    return kept.where(F.col("outer_n").isNull() | (100 * F.col("outer_n") < percent * F.col("n"))).drop("outer_n")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's strongest phrases of 2 to 4 words.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest
    ``score``, two million times a / (l + r), and ``n`` all words of the language.
    Null texts are empty and a null language is ``und``.  Repeated rows count each time.
    """
    folder = new_run_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    relation = write_table(occurrences(texts), f"{folder}/occurrences")
    words = write_table(count_words(relation), f"{folder}/words")
    levels = [words.where(F.col("n") >= min_count)]
    total = levels[0].agg(F.sum("n")).first()[0] or 0
    for size in range(2, LONGEST + 1):
        shorter = frequent_filter(levels[-1], size - 1, filter_bits)
        # Among the longest, few with frequent parts are rare, so a first count would not pay.
        same = likely_filter(relation, size, shorter, total, min_count, filter_bits) if size < LONGEST else None
        counted = count_phrases(relation, size, shorter, same, min_count)
        levels.append(write_table(counted, f"{folder}/{size}"))
    longer = reduce(DataFrame.unionByName, levels[1:])
    scored = weakest_cuts(without_fragments(longer), longer.unionByName(levels[0]))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
