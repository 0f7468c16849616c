"""Mixing sources to target weights by temperature.

Each source's share of all words is raised to an exponent and the results are
normalised: exponent 1 keeps the natural mix, 0 gives every source the same
weight.  The exponent is found by bisection, as the smallest one whose
weights stay within an entropy target and a limit on repetition.

The weights become word budgets.  A source's documents are dealt into blocks
and the blocks into a random order; whole passes over the source are repeated
while the budget allows, and the last pass stops where the budget is used up.
A source of n documents has about the square root of n blocks, and running
sums are taken over its block totals and within blocks, so no task ever orders
a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

MAX_REPEATS = 4.0
EXPONENT_CHOICES = 16
BISECTIONS = 5
SEED = 17


def word_count(text) -> F.Column:
    """Words in a text, split on white space; 0 for null or blank."""
    return F.coalesce(F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")), F.lit(0)).cast("long")


def source_shares(sized: DataFrame) -> DataFrame:
    """``(source, words, docs, share)`` from rows of ``(source, words)``."""
    totals = sized.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("docs")).where("words > 0")
    whole = totals.agg(F.sum("words")).first()[0]
    return totals.withColumn("share", F.col("words") / F.lit(whole))


def temperature_weights(shares: DataFrame, exponent: float) -> DataFrame:
    """``shares`` with ``weight``: the share to the power ``exponent``, normalised."""
    powers = shares.withColumn("power", F.pow("share", F.lit(exponent)))
    total = powers.agg(F.sum("power")).first()[0]
    return powers.withColumn("weight", F.col("power") / F.lit(total)).drop("power")


def find_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> float:
    """The smallest exponent in [0, 1] that meets both limits.

    ``target_entropy`` (a fraction of the largest possible entropy) is the
    most even mix wanted; ``max_repeats`` the most times any source's words
    may be used when the output is as large as the input.  Both are monotone
    in the exponent, so each pass over the source table tries evenly spaced
    exponents and keeps the interval in which the limits begin to hold.
    """
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        step = (high - low) / EXPONENT_CHOICES
        tried = F.explode(F.array(*[F.lit(low + i * step) for i in range(EXPONENT_CHOICES + 1)]))
        powers = shares.select("share", tried.alias("exponent")).withColumn("power", F.pow("share", "exponent"))
        # With p = power / sum(power): entropy = ln(sum) - sum(power ln(power)) / sum.
        total = F.sum("power")
        held = powers.groupBy("exponent").agg(
            (F.log(total) - F.sum(F.col("power") * F.log("power")) / total).alias("entropy"),
            (F.max(F.col("power") / F.col("share")) / total).alias("repeats"),
            F.log(F.count("*")).alias("most"),
        )
        wanted = F.col("repeats") <= max_repeats
        if target_entropy is not None:
            wanted &= F.col("entropy") <= F.greatest(F.lit(target_entropy) * F.col("most"), F.lit(1e-12))
        first = held.where(wanted).agg(F.min("exponent")).first()[0]
        if first is None:
            return 1.0
        low, high = max(low, first - step), first
        if first == 0.0:
            break
    return high


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
    budget_words: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """``(doc_id, source, words, epoch, block_order, weight)``: documents in the mix.

    A document appears once per pass that uses it, with ``epoch`` from 0.
    ``budget_words`` is the size of the mix, by default that of the input.  A
    source's last document may exceed its budget by part of its length.  A
    null source is a source of its own; texts without words add nothing to a
    budget and come along in the first pass.  No documents give no rows.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mixing")
    sized = write_table(
        docs.select(docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"), word_count(docs[text_col]).alias("words")),
        f"{folder}/sized",
    )
    shares = write_table(source_shares(sized), f"{folder}/shares")
    weights = temperature_weights(shares, find_exponent(shares, target_entropy, max_repeats))
    size = F.col("words") / F.col("share") if budget_words is None else F.lit(budget_words)
    plan = weights.select(
        F.col("source").alias("of"), "weight", (F.col("weight") * size).alias("budget"),
        F.col("words").alias("source_words"), F.ceil(F.sqrt("docs")).alias("blocks"),
    )
    same = sized["source"].eqNullSafe(plan["of"])
    spot = F.xxhash64("doc_id", F.lit(seed))
    placed = write_table(
        sized.join(plan, same, "left").select(
            "doc_id", "source", "words", "weight", "budget", "source_words", spot.alias("spot"),
            F.pmod(spot, F.coalesce("blocks", F.lit(1))).alias("block"),
        ),
        f"{folder}/placed",
    )
    totals = placed.groupBy("source", "block").agg(F.sum("words").alias("block_words"))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    before = totals.select(
        F.col("source").alias("of"), F.col("block").alias("at"), F.row_number().over(shuffled).alias("block_order"),
        (F.sum("block_words").over(shuffled) - F.col("block_words")).alias("before_block"),
    )
    inside = Window.partitionBy("source", "block").orderBy("spot", "doc_id")
    start = F.col("before_block") + F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    ordered = placed.join(before, placed["source"].eqNullSafe(before["of"]) & (placed["block"] == before["at"])).withColumn("start", start)
    # A pass e uses a document when e * source_words + start lies within the budget.
    passes = F.ceil((F.col("budget") - F.col("start")) / F.col("source_words"))
    uses = F.when(F.col("words") == 0, 1).otherwise(F.coalesce(passes, F.lit(0))).cast("int")
    return (
        ordered.withColumn("uses", uses).where("uses > 0")
        .select("doc_id", "source", "words", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch"), F.col("block_order").cast("int"), "weight")
    )
