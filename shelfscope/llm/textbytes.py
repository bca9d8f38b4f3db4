"""Whole columns of text as byte arrays: slicing, words and rolling hashes without a Python loop per row.

An Arrow string column already holds all its texts in one buffer. The
functions here work on that buffer with numpy, so a task hashes tens of
millions of bytes per second, and memory follows the slice, not the column.
"""

from __future__ import annotations

import ctypes
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20
# Any odd base has an inverse modulo 2**64, which turns prefix sums into substring hashes.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def returning_memory(run: Callable) -> Callable:
    """``run`` (a function for ``mapInArrow``), followed by giving the memory it freed back to the system.

    Spark keeps idle Python workers for later tasks. Without this, each of them holds on to the most that any task
    before has needed.
    """
    def then_trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)
    return then_trim


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start (one more entry than rows); NULL counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(data: np.ndarray, starts: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: ``(first row, end row, bytes, starts)``."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield row, end, data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out)[:n]


class Hasher:
    """Hashes of any substrings of a byte array, from one pass of prefix sums."""

    def __init__(self) -> None:
        self.up = powers(BASE, SLICE_BYTES)
        self.down = powers(INVERSE, SLICE_BYTES + 1)

    def load(self, data: np.ndarray) -> None:
        """Prepare ``data``; texts longer than any before make the power tables grow."""
        n = len(data)
        if n > len(self.up):
            self.up, self.down = powers(BASE, n), powers(INVERSE, n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each ``data[start:end]``, whatever its place."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


# Scripts written without spaces between words.
UNSPACED = ("Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tai_Le", "New_Tai_Lue", "Tai_Tham",
            "Tai_Viet", "Javanese", "Balinese")
# Beyond ASCII: a character of these scripts with its marks (group 1), or one that is no part of a word.
WORD_END = (r"(?=[^\x00-\x7F])(?:([\x{E00}-\x{10FFFF}&&[" + "".join(rf"\p{{Is{s}}}" for s in UNSPACED) + r"]&&[\p{L}\p{M}\p{N}]]\p{M}*)"
            r"|[\p{Z}\p{P}\p{S}\p{Cc}\x{200B}\x{FEFF}])")


def with_word_ends(text: Column) -> Column:
    """``text`` with spaces wherever :func:`word_bounds` would miss the end of a word.

    Non-ASCII punctuation, symbols and white space become spaces. In scripts without spaces every character is a word.
    """
    return F.regexp_replace(text, WORD_END, " $1 ")


# Letters and digits of ASCII, the underscore, and every byte of a longer character.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), 95, *range(128, 256)]] = True


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (one more entry than texts).

    A word is a longest run of ASCII letters, digits, underscores and
    non-ASCII characters; no word crosses from one text to the next.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(starts), np.int64)
    inside = WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[(starts > 0) & (starts < len(data))]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, starts)


def ngrams(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` word hashes inside one text, and each text's first run.

    A text of fewer than ``n`` words but at least one counts as a single run of them all.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(out_first[-1]) - out_first[text] + firsts[text]
    left = firsts[text + 1] - at
    h = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    short = bool((left < n).any())
    for k in range(n):
        term = padded[at + k]
        h = h * np.uint64(BASE) + (np.where(left > k, term, np.uint64(0)) if short else term)
    return mix(h), out_first
