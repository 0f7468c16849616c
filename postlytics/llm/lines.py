"""Removing lines that repeat across a corpus, exactly or within a few edits.

Equal lines are folded first, by a hash of 128 bits.  What counts as near-equal
follows a fixed schedule: lines of up to seven words may differ by one character, longer
ones by one word and from forty words on by two.  An edit adds, leaves out or
exchanges one of these units.

Each line is split into one segment more than the edits allowed, so that one of
them is whole in any near-equal line.  Lines are entered in an index under their length
and segments, and look up lines that are as long or a little shorter at the few
places where a segment can stand.  Lines that meet are verified by a banded bit-parallel
edit distance.

A segment may be shared by very many lines.  Each of them is first compared with the
earliest one; most near-equal ones are found by that.  The others are dealt over many
tasks to meet the rest, and only pairs whose words nearly balance leave the join.

A line goes if an equal one, or a near-equal one, occurs earlier, by document
id and place in the document.  Everything is built-in Spark expressions, and
only lines that may have a partner are fetched with their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.sizes import broadcast_if_small
from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

MIN_CHARS = 20
MIN_WORDS = 8
LONG_WORDS = 40
MAX_EDITS = 2  # from LONG_WORDS words on; one below
CROWD = 50  # lines that share a segment beyond which most are compared with the earliest only
TASKS = 16  # over which such lines are dealt

# The parity of how many units have each of 64 hashes; an edit changes at most two bits.
BALANCE = "aggregate(units, 0L, (held, unit) -> held ^ shiftleft(1L, cast(xxhash64(unit) & 63 as int)))"


# The hash of a segment: ``at`` gives the edits allowed, how many units shorter the line
# sought is, the segment's number in it and by how many units it may have moved.  A line is
# cut as evenly as possible, shorter segments first.
_LENGTH, _PARTS = "(n - at.less)", "(at.edits + 1)"
_LONGER_ONES = f"greatest(0, at.part - ({_PARTS} - {_LENGTH} % {_PARTS}))"
_SIZE = f"int({_LENGTH} div {_PARTS} + if(at.part >= {_PARTS} - {_LENGTH} % {_PARTS}, 1, 0))"
SEGMENT = f"xxhash64(by_words, at.edits, {_LENGTH}, at.part, slice(units, int(1 + at.part * ({_LENGTH} div {_PARTS}) + {_LONGER_ONES} + at.moved), {_SIZE}))"


def _segments(edits: int) -> tuple[list[str], list[str]]:
    """Places of a line's own segments, and where else it looks for those of others."""
    own, probes = [], []
    for less in range(edits + 1):
        for part in range(edits + 1):
            low, high = max(-part, less - (edits - part)), min(part, less + (edits - part))
            for moved in range(low, high + 1):
                place = f"named_struct('edits', {edits}, 'less', {less}, 'part', {part}, 'moved', {moved})"
                (own if less == moved == 0 else probes).append(place)
    return own, probes


def _keys() -> tuple[str, str]:
    """SQL: a line's entries in the index, and the keys it looks up besides.

    One small expression for all segments: written out, they are more than the JVM compiles.
    """
    (one, more_one), (two, more_two) = _segments(1), _segments(MAX_EDITS)
    array = "array({})".format
    long = f"by_words and n >= {LONG_WORDS}"
    # Lines just below the bound may have a partner above it.
    both = f"by_words and n >= {LONG_WORDS - MAX_EDITS}"
    own = f"case when {long} then {array(', '.join(two))} when {both} then {array(', '.join(one + two))} else {array(', '.join(one))} end"
    more = f"if({long}, {array(', '.join(more_two))}, {array(', '.join(more_one))})"
    return f"transform({own}, at -> {SEGMENT})", f"transform({more}, at -> {SEGMENT})"


def _limit(a: str, b: str) -> str:
    """SQL: the edits allowed between lines of ``a`` and ``b`` units."""
    return f"if(by_words and greatest({a}, {b}) >= {LONG_WORDS}, {MAX_EDITS}, 1)"


def within_edits(a: str, b: str, limit: str) -> str:
    """SQL: whether at most ``limit`` edits, up to ``MAX_EDITS``, turn array ``a`` into ``b``.

    Each bit of ``e0, e1...`` stands for how far ``b`` is ahead of ``a``, and is set where
    that many edits make what was read of both equal.
    """
    k = MAX_EDITS
    band = (1 << (2 * k + 1)) - 1
    same = " | ".join(f"if(unit <=> get({b}, i + {d}), {1 << (d + k)}, 0)" for d in range(-k, k + 1))
    steps = ["state.e0 & same"]
    for e in range(1, k + 1):
        less = f"state.e{e - 1}"
        steps.append(f"(state.e{e} & same | {less} | shiftright({less}, 1) | shiftleft({steps[-1]}, 1)) & {band}")
    start = ", ".join(f"'e{e}', {sum(1 << (k + d) for d in range(e + 1))}" for e in range(k + 1))
    step = ", ".join(f"'e{e}', {x}" for e, x in enumerate(steps))
    ends = f"aggregate(transform({a}, (unit, i) -> {same}), named_struct({start}), (state, same) -> named_struct({step}), s -> array({', '.join(f's.e{e}' for e in range(k + 1))}))"
    return f"abs(size({a}) - size({b})) <= {limit} and shiftright(get({ends}, {limit}), size({b}) - size({a}) + {k}) & 1 = 1"


def placed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, pos, line, h, g)`` for every line that is not blank; ``h`` and ``g`` are its hash."""
    lines = docs.select(docs[id_col].alias("doc"), F.posexplode(F.split(docs[text_col], "\n")).alias("pos", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumns({"h": F.xxhash64("line"), "g": F.xxhash64(F.lit(1), "line")})


def _with_units(placed: DataFrame) -> DataFrame:
    """``placed`` with ``by_words``, ``units`` and their number ``n``."""
    worded = placed.withColumn("words", F.split("line", " ")).withColumn("by_words", F.size("words") >= MIN_WORDS)
    return worded.withColumn("units", F.when(F.col("by_words"), F.col("words")).otherwise(F.split("line", ""))).withColumn("n", F.size("units"))


def _distinct_lines(placed: DataFrame) -> DataFrame:
    """``(h, g, first, copies, own, probes)``: each line once, without its text.

    Lines shorter than ``MIN_CHARS`` have no keys.
    """
    own, probes = _keys()
    keys = {"own": f"if(long_enough, {own}, null)", "probes": f"if(long_enough, {probes}, null)"}
    lines = _with_units(placed.withColumn("long_enough", F.length("line") >= MIN_CHARS))
    lines = lines.select("doc", "pos", "h", "g", *[F.expr(e).alias(c) for c, e in keys.items()])
    same = [F.any_value(c).alias(c) for c in keys]
    return lines.groupBy("h", "g").agg(F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("copies"), *same)


def near_lines(keyed: DataFrame, texts_of: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Ids of lines that have an earlier near-equal one.

    ``keyed`` has ``id, own, probes``; ``texts_of`` gives
    ``(id, first, by_words, units)`` for a table of ids.
    """
    index = keyed.select("id", F.explode("own").alias("key"))
    crowds = index.groupBy("key").agg(F.count("*").alias("lines")).where(F.col("lines") > CROWD)
    crowds = broadcast_if_small(write_table(crowds.select("key"), f"{folder}/crowds"))
    sought = keyed.select(F.col("id").alias("other"), F.explode(F.concat("own", "probes")).alias("key"))
    pair = [F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")]

    met = index.join(crowds, "key", "left_anti").join(sought.join(crowds, "key", "left_anti"), "key")
    pairs = write_table(met.where("id <> other").select(*pair).distinct(), f"{folder}/pairs")
    crowded, seeking = (write_table(x.join(crowds, "key"), f"{folder}/{name}") for x, name in ((index, "crowded"), (sought, "seeking")))

    ids = pairs.select("id").unionByName(pairs.select(F.col("other").alias("id")))
    ids = ids.unionByName(crowded.select("id")).unionByName(seeking.select(F.col("other").alias("id")))
    texts = write_table(texts_of(ids.distinct()).withColumn("balance", F.expr(BALANCE)), f"{folder}/texts")

    def later_ones(pairs: DataFrame) -> DataFrame:
        a = texts.select("id", "by_words", "balance", F.col("first").alias("first_a"), F.col("units").alias("a"))
        b = texts.select(F.col("id").alias("other"), F.col("balance").alias("other_balance"), F.col("first").alias("first_b"), F.col("units").alias("b"))
        limit = _limit("size(a)", "size(b)")
        plausible = f"bit_count(balance ^ other_balance) <= 2 * {limit}"
        near = pairs.join(a, "id").join(b, "other").where(f"if({plausible}, {within_edits('a', 'b', limit)}, false)")
        return near.select(F.when(F.col("first_a") < F.col("first_b"), F.col("other")).otherwise(F.col("id")).alias("id")).distinct()

    firsts = crowded.join(texts.select("id", "first"), "id").groupBy("key").agg(F.min(F.struct("first", "id"))["id"].alias("id"))
    known = write_table(later_ones(seeking.join(broadcast_if_small(firsts), "key").where("id <> other").select(*pair).distinct()), f"{folder}/known")
    # Lines known to have an earlier partner still count as one, but need no other.
    open_ones = seeking.join(broadcast_if_small(known), seeking["other"] == known["id"], "left_anti")
    balance = texts.select("id", "by_words", F.size("units").alias("n"), "balance")
    other = balance.select(F.col("id").alias("other"), F.col("n").alias("m"), F.col("balance").alias("other_balance"))
    tasks = F.explode(F.sequence(F.lit(0), F.lit(TASKS - 1)))
    left = crowded.join(balance, "id").withColumn("task", tasks)
    right = open_ones.join(other, "other").withColumn("task", F.pmod("other", F.lit(TASKS)).cast("int"))
    met = left.join(right, ["key", "task"]).where(f"id <> other and bit_count(balance ^ other_balance) <= 2 * {_limit('n', 'm')}")
    rest = write_table(met.select(*pair).distinct(), f"{folder}/rest")
    return known.unionByName(later_ones(pairs.unionByName(rest))).distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, dropped)``: places (from 0) of each document's repeated lines.

    Documents without any are absent.  Blank lines never count as repeated,
    and lines shorter than ``MIN_CHARS`` only if they are equal.  Rows that share an id are taken for one document.
    """
    folder = new_run_folder(docs.sparkSession, "lines")
    placed = placed_lines(docs, id_col, text_col)
    distinct = write_table(_distinct_lines(placed).withColumn("id", F.monotonically_increasing_id()), f"{folder}/distinct")

    def texts_of(ids: DataFrame) -> DataFrame:
        wanted = distinct.join(broadcast_if_small(ids), "id", "left_semi").select("id", "h", "g", "first")
        found = placed.join(broadcast_if_small(write_table(wanted, f"{folder}/wanted")), ["h", "g"])
        found = found.where(F.struct("doc", "pos") == F.col("first")).dropDuplicates(["id"])
        return _with_units(found).select("id", "first", "by_words", "units")

    near = near_lines(distinct, texts_of, folder)
    near = write_table(near.withColumn("near", F.lit(True)), f"{folder}/near")
    marked = distinct.join(broadcast_if_small(near), "id", "left").where("near or copies > 1")
    marked = write_table(marked.select("h", "g", F.when(F.col("near"), None).otherwise(F.col("first")).alias("kept")), f"{folder}/marked")
    hits = placed.select("doc", "pos", "h", "g").join(broadcast_if_small(marked), ["h", "g"])
    gone = hits.where(F.col("kept").isNull() | (F.struct("doc", "pos") != F.col("kept")))
    return gone.groupBy("doc").agg(F.array_sort(F.collect_set("pos")).alias("dropped")).withColumnRenamed("doc", id_col)


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_lines, n_dropped, dropped)`` for every row; null texts have no lines."""
    sizes = docs.select(id_col, F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)).alias("n_lines"))
    sizes = sizes.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    joined = sizes.join(repeated_lines(docs, id_col, text_col), id_col, "left").withColumn("dropped", dropped)
    return joined.select(id_col, "n_lines", F.size("dropped").alias("n_dropped"), "dropped")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from the text.

    A document of which only blank lines are left goes; one that was blank or null
    before stays.  Other columns are unchanged.
    """
    gone = repeated_lines(docs, id_col, text_col).select(F.col(id_col).alias("_cut_id"), F.col("dropped").alias("_cut"))
    kept = F.filter(F.split(text_col, "\n"), lambda x, i: ~F.array_contains("_cut", i))
    text = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    cut = docs.join(gone, docs[id_col] == gone["_cut_id"], "left").withColumn(text_col, text)
    return cut.where(F.col("_cut").isNull() | F.col(text_col).rlike(r"\S")).drop("_cut", "_cut_id")
