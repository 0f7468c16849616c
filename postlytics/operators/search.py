"""Indexes that are read by key: posts by word, and suggestions by first letters.

An index is a table dealt into folders by a hash of its key and ordered by key
within them, so that a lookup reads the folders of its keys only, and there the
row groups that may hold them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FOLDERS = 64
BEST_POSTS = 100
SUGGESTIONS = 10
COMPLETIONS = "prefix string, rank int, word string, count long"


def _folder(key: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(FOLDERS)).cast("int")


def write_index(rows: DataFrame, key: str, path: str, *order: str) -> None:
    """Write ``rows`` as an index on ``key``; a key with very many rows is spread over several files."""
    dealt = rows.withColumn("folder", _folder(F.col(key)))
    dealt.repartitionByRange("folder", key, *order).sortWithinPartitions("folder", key, *order).write.partitionBy("folder").parquet(path)


def look_up(spark: SparkSession, path: str, key: str, wanted: Iterable[str], schema: str) -> DataFrame:
    """The index's rows for the ``wanted`` keys."""
    wanted = sorted(set(wanted))
    folders = [r.folder for r in spark.createDataFrame([(w,) for w in wanted], "key string").select(_folder(F.col("key")).alias("folder")).distinct().collect()]
    rows = spark.read.schema(f"{schema}, folder int").parquet(path)
    return rows.where(F.col("folder").isin(folders) & F.col(key).isin(wanted)).drop("folder")


def posts_by_word(clean: DataFrame) -> DataFrame:
    """``(word, post_id)``, once for each word of a post in any of its records."""
    rows = clean.where(F.col("post_id").isNotNull()).select("post_id", F.posexplode_outer("words").alias("pos", "word"))
    return rows.where(F.col("word").isNotNull()).select("word", "post_id").distinct()


def search_posts(spark: SparkSession, path: str, posts: int, searches: Iterable[str], best: int = BEST_POSTS) -> DataFrame:
    """The best posts for each search: those with the most and rarest of its words.

    ``path`` is an index of ``posts_by_word`` over ``posts`` posts.  A word that n posts
    have adds ln(posts / n).  Among equals the newest post wins.  Columns: search, rank,
    post_id, score.
    """
    asked = sorted({(search, word) for search in searches for word in search.lower().split()})
    found = look_up(spark, path, "word", [word for _, word in asked], "word string, post_id long")
    weight = F.log(F.lit(float(posts)) / F.count("*")).alias("weight")
    weights = F.broadcast(spark.createDataFrame(asked, "search string, word string").join(found.groupBy("word").agg(weight), "word"))
    matches = found.join(weights, "word").groupBy("search", "post_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.desc("post_id"))
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("search", "rank", "post_id", "score")


def completions(word_counts: DataFrame, best: int = SUGGESTIONS) -> DataFrame:
    """The most used words for every beginning of a word, the word itself included.

    ``word_counts`` has each word once.  Columns: prefix, rank, word, count.
    """
    prefixes = F.transform(F.sequence(F.lit(1), F.length("word")), lambda n: F.substring(F.col("word"), F.lit(1), n))
    rows = word_counts.where(F.length("word") > 0).select(F.explode(prefixes).alias("prefix"), "word", "count")
    order = Window.partitionBy("prefix").orderBy(F.desc("count"), "word")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("prefix", "rank", "word", "count")
