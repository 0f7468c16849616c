"""Texts as arrays of word codes, and what repeats in them.

Words are runs of characters other than ASCII white space.  All of this runs
inside tasks, on a few megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

PORTION_BYTES = 1 << 22


def portions(texts: pd.Series) -> Iterator[tuple[slice, list[bytes]]]:
    """Neighbouring texts as UTF-8, some megabytes at a time; one text is never split.

    A null text is empty.
    """
    held, size, start = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.encode() if text else b"")
        size += len(held[-1])
        if size >= PORTION_BYTES or i == len(texts) - 1:
            yield slice(start, i + 1), held
            held, size, start = [], 0, i + 1


def word_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, and the distinct words by number."""
    column = np.empty(len(words), object)
    column[:] = words
    return pd.factorize(column)


def repeated_factors(codes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each power of two, the stretches of that many words that repeat in their text.

    Yields ``(size, at, gap)``: every place in order where such a stretch begins, and
    how far on it occurs next, 0 for its last occurrence.  A stretch is named by the
    names of its halves, so each size takes one sort of the places that are left.
    """
    at, key, size = np.arange(len(codes)), codes.astype(np.int64), 1
    while len(at):
        order = np.argsort(key, kind="stable")
        place, key = at[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        same = ~new[1:] & (text_of[place[1:]] == text_of[place[:-1]])
        repeated = np.append(same, False) | np.append(False, same)
        gap, name = np.zeros(len(codes), np.int64), np.full(len(codes), -1)
        gap[place[:-1][same]] = (place[1:] - place[:-1])[same]
        name[place[repeated]] = np.cumsum(new)[repeated]
        at = np.sort(place[repeated])
        yield size, at, gap[at]
        at = at[at + 2 * size <= len(codes)]
        at = at[(name[at + size] >= 0) & (text_of[at + 2 * size - 1] == text_of[at])]
        key, size = name[at] * (len(codes) + 1) + name[at + size], 2 * size
