"""Connected components of a link table, by alternating star contractions.

Each pass replaces links by links to the smallest known neighbour, using only
grouped minima and joins, and the links of one node are spread over many tasks.  Every pass is written to the shared folder and read back: plans
stay short and a lost executor re-reads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

PARTS = 256


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with ``least``, the smallest ``low`` that their ``high`` has.

    The links of a node are dealt over many tasks, each of which learns the one minimum.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64("low"), F.lit(PARTS)))
    parts = dealt.groupBy("high", "part").agg(F.min("low").alias("least"))
    whole = parts.groupBy("high").agg(F.min("least").alias("least"))
    return dealt.join(parts.drop("least").join(whole, "high"), ["high", "part"]).drop("part")


def _star_pass(links: DataFrame) -> DataFrame:
    """One large-star and one small-star contraction of links ``high > low``."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    large = _with_least(both).where("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
    small = _with_least(large)
    ends = small.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return ends.unionByName(small.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node.

    Links may repeat, point either way or join a node to itself; such loops
    and null ends say nothing and are ignored.  No links give no rows.
    """
    folder = new_run_folder(links.sparkSession, "components")
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    current = write_table(ends.distinct(), f"{folder}/0")
    seen, step = None, 0
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen, step = mark, step + 1
        current = write_table(_star_pass(current), f"{folder}/{step}")
    roots = current.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
