"""Words, word counts and shingle sets of whole texts.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_PLACES = np.array(
    [0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3],
    dtype=np.uint64,
)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word of ``text`` in order, letters A-Z taken as a-z."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    blank = (b == 32) | ((b >= 9) & (b <= 13))
    b = np.where((b >= 65) & (b <= 90), b + np.uint8(32), b)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True])).view(np.int8)))
    lengths = edge[1::2] - edge[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    return _mixed(np.add.reduceat((b[~blank].astype(np.uint64) + np.uint64(1)) * powers[inside], first))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of ``text``.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words, or null, has none.
    """
    h = word_hashes(text or "")
    if not len(h):
        return h
    n = min(len(h), SHINGLE_WORDS)
    total = np.full(len(h) - n + 1, np.uint64(n))
    for k in range(n):
        total += h[k : len(h) - n + 1 + k] * _PLACES[k]
    return np.unique(_mixed(total))


def slices(rows, column: str, characters: int = 4_000_000):
    """Parts of a pandas frame whose texts in ``column`` have about so many characters together.

    Keeps what a task derives from an Arrow batch small when texts are long;
    a text longer than that is a part of its own.
    """
    lengths = rows[column].str.len().fillna(0).to_numpy()
    part = (np.cumsum(lengths) // characters).astype(np.int64)
    for at in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1):
        if len(at):
            yield rows.iloc[at]
