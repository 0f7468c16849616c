"""The four post counters, computed from clean posts.

* country       posts per country
* country_day   posts per country and day (the post's own day)
* word          posts containing each word, country or not
* country_word  posts per country containing each word, with the first
                (post_id, position) where the word was seen

Only posts with at least one word count; the country counters also need a
country.  A word counts once per post.  Every input row counts, copies
included.  All aggregations combine partially before the shuffle, so a
country holding a large share of the posts costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.posts import explode_post_words

COUNTER_KEYS = {
    "country": ("country",),
    "country_day": ("country", "day"),
    "word": ("word",),
    "country_word": ("country", "word"),
}


def located_posts(clean: DataFrame) -> DataFrame:
    """Clean posts that feed the country counters."""
    return clean.where((F.size("words") > 0) & F.col("country").isNotNull())


def country_counts(clean: DataFrame) -> DataFrame:
    """Columns: country, count."""
    return located_posts(clean).groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def country_day_counts(clean: DataFrame) -> DataFrame:
    """Columns: country, day, count."""
    return located_posts(clean).groupBy("country", "day").agg(F.count(F.lit(1)).alias("count"))


def word_counts(clean: DataFrame) -> DataFrame:
    """Columns: word, count."""
    words = explode_post_words(clean)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# (post_id, pos) is packed into one decimal, post_id * 10^10 + pos, whose
# order is the pair's order because 0 < pos < 10^10.  The minimum of a
# fixed-width number keeps the aggregation a hash aggregation; the minimum of
# a struct would force a sort of every exploded word row.
_POS_SPAN = 10**10
_PACKED = "decimal(38,0)"


def packed_first(post_id: str = "post_id", pos: str = "pos") -> F.Column:
    """Minimum of the (post_id, pos) pairs, packed; see ``unpack_first``."""
    packed = F.col(post_id).cast(_PACKED) * F.lit(_POS_SPAN).cast(_PACKED) + F.col(pos).cast(_PACKED)
    return F.min(packed.cast(_PACKED)).alias("first")


def unpack_first(first: str = "first") -> list[F.Column]:
    """``first_post_id`` and ``first_pos`` from a packed minimum."""
    post_id = F.floor(F.col(first) / F.lit(_POS_SPAN))
    pos = F.col(first) - post_id * F.lit(_POS_SPAN)
    return [post_id.cast("long").alias("first_post_id"), pos.cast("int").alias("first_pos")]


def country_word_counts(clean: DataFrame) -> DataFrame:
    """Columns: country, word, count, first_post_id, first_pos."""
    words = explode_post_words(clean.where(F.col("country").isNotNull()))
    folded = words.groupBy("country", "word").agg(F.count(F.lit(1)).alias("count"), packed_first())
    return folded.select("country", "word", "count", *unpack_first())


def words_by_country(clean: DataFrame) -> DataFrame:
    """Every kept word folded by (country, word), unknown countries included.

    This one pass over the exploded words feeds both word counters; write it
    once and derive them with ``split_words_by_country``.
    Columns: country, word, count, first_post_id, first_pos.
    """
    words = explode_post_words(clean)
    folded = words.groupBy("country", "word").agg(F.count(F.lit(1)).alias("count"), packed_first())
    return folded.select("country", "word", "count", *unpack_first())


def split_words_by_country(by_country: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The word counter (a small second fold) and the country-word counter."""
    word = by_country.groupBy("word").agg(F.sum("count").alias("count"))
    country_word = by_country.where(F.col("country").isNotNull())
    return word, country_word


def stack_counters(
    country: DataFrame,
    country_day: DataFrame,
    word: DataFrame,
    country_word: DataFrame,
    with_first_seen: bool = False,
) -> DataFrame:
    """The four counters as one table keyed by (counter, country, day, word).

    Columns outside a counter's key are null.  ``with_first_seen`` also
    keeps ``first_post_id`` and ``first_pos`` (null except for country_word).
    """
    extra = ("first_post_id", "first_pos") if with_first_seen else ()
    types = {"country": "string", "day": "date", "word": "string", "first_post_id": "long", "first_pos": "int"}

    def shaped(df: DataFrame, name: str) -> DataFrame:
        cols = [
            (F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c)
            for c in ("country", "day", "word", *extra)
        ]
        return df.select(F.lit(name).alias("counter"), *cols[:3], F.col("count").cast("long").alias("count"), *cols[3:])

    return (
        shaped(country, "country")
        .unionByName(shaped(country_day, "country_day"))
        .unionByName(shaped(word, "word"))
        .unionByName(shaped(country_word, "country_word"))
    )
