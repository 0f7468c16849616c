"""Text expressions: payload decoding, term matching and word extraction."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a post's text before it is split into words:
# - + . ^ ! ? : = ; % , & ( ) |, the copyright and registered signs, and every
# character from U+2000 to U+3300.  Nothing replaces them, so "one,two" gives
# "onetwo".  Double quotes are not deleted, so a quoted token is dropped later.
STRIP_PATTERN = r"[\-+.^!?:=;%,&()|\x{A9}\x{AE}\x{2000}-\x{3300}]"

# A kept word: three or more ASCII lower-case letters and nothing else.
KEPT_WORD_PATTERN = r"\A[a-z]{3,}\z"


# A hashtag: the run of letters, marks, digits and underscores after a "#" that
# does not itself follow such a character.
_TAG_CHARACTER = r"[\p{L}\p{M}\p{Nd}_]"
HASHTAG_PATTERN = f"(?<!{_TAG_CHARACTER})#({_TAG_CHARACTER}+)"


def decode_utf8(value: Column) -> Column:
    """Binary payload as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def term_pattern(terms: Iterable[str]) -> str:
    """Case-insensitive pattern for any term standing alone.

    A match may not have a letter, digit or underscore directly before or
    after it, so "#Corona" and "virus!" match while "coronavirus" does not.
    """
    alternatives = "|".join(re.escape(t) for t in terms)
    return rf"(?i)(?<![\p{{L}}\p{{N}}_])(?:{alternatives})(?![\p{{L}}\p{{N}}_])"


def mentions_any(text: Column, terms: Iterable[str]) -> Column:
    """True when ``text`` mentions one of ``terms``; null text gives null."""
    return text.rlike(term_pattern(terms))


def kept_words(text: Column, stop_words: list[str]) -> Column:
    """Distinct kept words of a text, in order of first occurrence.

    Deletes the strip characters, lower-cases, splits on the space character
    only, keeps tokens of three or more ASCII letters that are not stop words,
    and keeps each token's first occurrence.  A null text gives null.
    """
    tokens = F.split(F.lower(F.regexp_replace(text, STRIP_PATTERN, "")), " ", -1)
    stops = list(stop_words)

    def keep(token: Column) -> Column:
        plain = token.rlike(KEPT_WORD_PATTERN)
        return plain & ~token.isin(stops) if stops else plain

    return F.array_distinct(F.filter(tokens, keep))


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags that hold a letter, without their "#"."""
    runs = F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), F.lit(1))
    return F.array_distinct(F.transform(F.filter(runs, lambda run: run.rlike(r"\p{L}")), F.lower))
