"""Quality rules: counted signs of bad text, then a log-likelihood ratio of hashed n-grams.

Two multinomial distributions over hashed tokens and token pairs are counted:
one from trusted documents, one from the whole corpus. A document's score is
the mean, over its n-grams, of the logarithm of how much likelier the trusted
distribution makes them. Documents below a threshold go; no document is drawn by
chance. The threshold follows from the scores of all trusted documents, each
against the counts without its own n-grams: it lies as far below the score that
all but a few of them reach as that one lies below their median.

Both distributions have a fixed number of buckets, so the model that goes to
every task has a fixed size, however large the corpus.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.textbytes import BASE, Hasher, mix, returning_memory, slices, text_buffer

BUCKET_BITS = 16
# Up to so many ids of trusted documents go to every task; for more, the texts are shuffled instead. The result is the same.
SENT_IDS = 2_000_000
# Share of trusted documents below the score that the threshold is measured from.
LOW = 0.002
# Added to every count, so that no bucket is impossible.
PRIOR = 1.0
WINDOW = 5
FEWEST_WORDS = 10
# Percent of words in repeated windows.
MOST_REPEATED = 20

SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
# What a character belongs to, by its first byte: nothing (white space and control characters), a word, a run of
# marks, or a token of its own (from U+0800 on: scripts without spaces, typographic marks, symbols).
TOKEN = np.full(256, 2, np.int8)
TOKEN[:33] = 0
TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), 95, *range(128, 224)]] = 1
TOKEN[224:] = 3


def grams(data: np.ndarray, starts: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every token and of every pair of neighbouring tokens, and the text each is from."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lead = (data & 0xC0) != 0x80
    kind = TOKEN[data[np.maximum.accumulate(np.where(lead, np.arange(len(data)), 0))]]
    cut = lead & (kind == 3)
    cut[1:] |= kind[1:] != kind[:-1]
    cut[starts[starts < len(data)]] = True
    first = np.flatnonzero(cut)
    end = np.append(first[1:], len(data))
    real = kind[first] > 0
    first, end = first[real], end[real]
    text = np.searchsorted(starts, first, "right") - 1
    one = hasher.of(first, end)
    both = text[1:] == text[:-1]
    two = mix(one[:-1] * np.uint64(BASE) + one[1:])[both]
    return ((np.concatenate([one, two]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([text, text[1:][both]]))


def _repeated(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of them are not the first."""
    key = mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    many, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    many[order[1:][same]] = many[order[:-1][same]] = True
    return many, later


def signs(data: np.ndarray, starts: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Per text: words, characters in words, symbols, repeated lines and words in repeated windows."""
    rows = len(starts) - 1
    out = np.zeros((rows, 5), np.int64)
    if not len(data):
        return out

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    out[:, 0], out[:, 2] = per_text(begins), per_text(SYMBOL[data])
    out[:, 1] = per_text(inside & ((data & 0xC0) != 0x80))

    first = np.union1d(starts[:-1][np.diff(starts) > 0], np.flatnonzero(data == 10) + 1)
    first = first[first < len(data)]
    end = np.append(first[1:], len(data))
    end -= (data[end - 1] == 10)
    filled = np.concatenate([[0], np.cumsum(inside)])
    real = filled[end] > filled[first]
    first, end = first[real], end[real]
    text = np.searchsorted(starts, first, "right") - 1
    out[:, 3] = np.bincount(text[_repeated(hasher.of(first, end), text)[1]], minlength=rows)

    first, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(starts, first, "right") - 1
    n = len(first) - WINDOW + 1
    if n > 0:
        word, run = hasher.of(first, end), np.zeros(n, np.uint64)
        for k in range(WINDOW):
            run = mix(run * np.uint64(BASE) + word[k:k + n])
        whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
        again = whole[_repeated(run[whole], text[whole])[0]]
        cover = np.zeros(len(first) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + WINDOW, -1)
        out[:, 4] = np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=rows)
    return out


def mean_ratio(ratio: np.ndarray, data: np.ndarray, starts: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Per text: the mean of ``ratio`` over its n-grams; 0 if it has none."""
    bucket, text = grams(data, starts, hasher)
    rows = len(starts) - 1
    return np.bincount(text, ratio[bucket], rows) / np.maximum(np.bincount(text, minlength=rows), 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text`` and whether it is ``trusted``, to counts of both kinds per bucket."""
    hasher, counts = Hasher(), np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        trusted = batch.column(1).to_numpy(zero_copy_only=False)
        data, starts = text_buffer(batch.column(0))
        for row, end, part, at in slices(data, starts):
            hasher.load(part)
            bucket, text = grams(part, at, hasher)
            counts[0] += np.bincount(bucket, minlength=counts.shape[1])
            counts[1] += np.bincount(bucket[trusted[row:end][text]], minlength=counts.shape[1])
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "trusted"])


def learn_ratio(docs: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, float]:
    """Log-likelihood ratio per bucket, and the threshold of the mean ratio.

    Counts all of ``docs``, and all of them that ``trusted`` (``doc_id``) names. Without any of these, all ratios are 0
    and every document reaches the threshold.
    """
    ids = trusted.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id")).distinct().withColumn("trusted", F.lit(True))
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("text", F.col("doc_id").cast("long").alias("id"))
    counted = texts.join(ids, "id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted")).mapInArrow(
        returning_memory(_count), "bucket long, raw long, trusted long")
    sums = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toArrow()
    counts = np.full((2, 1 << BUCKET_BITS), PRIOR)
    for k, name in enumerate(("raw", "trusted")):
        counts[k, sums.column("bucket").to_numpy()] += sums.column(name).to_numpy()
    if not sums.num_rows or not sum(sums.column("trusted").to_pylist()):
        return np.zeros(1 << BUCKET_BITS), 0.0
    raw, target = np.log(counts / counts.sum(axis=1, keepdims=True))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, starts = text_buffer(batch.column(0))
            for _, _, part, at in slices(data, starts):
                hasher.load(part)
                yield pa.RecordBatch.from_arrays([pa.array(_ratio_without(counts[1], raw, part, at, hasher))], ["score"])
    low, middle = texts.where("text <> ''").join(ids, "id", "left_semi").select("text").mapInArrow(
        returning_memory(score), "score double").agg(
        F.percentile_approx("score", F.array(F.lit(LOW), F.lit(0.5)), 10_000)).first()[0] or (0.0, 0.0)
    return target - raw, 2 * low - middle


def _ratio_without(trusted: np.ndarray, raw: np.ndarray, data: np.ndarray, starts: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Per trusted text: its mean ratio, had its own n-grams not been counted as trusted. ``raw`` is a logarithm."""
    bucket, text = grams(data, starts, hasher)
    size = np.bincount(text, minlength=len(starts) - 1)
    _, place, own = np.unique((text << BUCKET_BITS) | bucket, return_inverse=True, return_counts=True)
    ratio = np.log((trusted[bucket] - own[place]) / (trusted.sum() - size[text])) - raw[bucket]
    return np.bincount(text, ratio, len(size)) / np.maximum(size, 1)


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its counted signs, ``score``, ``base_failed`` and ``kept``.

    Reads ``doc_id`` and ``text``. Words lie between ASCII white space. ``word_chars`` counts characters in words,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside a window of five that occurs more than once in the text. A document fails the base
    rules with fewer than ten words, or if more than a fifth of them repeat. It is kept if it passes them and its
    score reaches the threshold. A NULL text is empty. Repeated rows are judged alike. Lines and windows are compared
    by 64-bit hashes.
    """
    ratio, threshold = learn_ratio(docs, trusted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            for row, end, part, at in slices(data, starts):
                hasher.load(part)
                found, score = signs(part, at, hasher), mean_ratio(ratio, part, at, hasher)
                failed = (found[:, 0] < FEWEST_WORDS) | (100 * found[:, 4] > MOST_REPEATED * found[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), *(pa.array(x) for x in found.T), pa.array(score), pa.array(failed),
                     pa.array(~failed & (score >= threshold))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        returning_memory(run), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                               "n_repeat_words long, score double, base_failed boolean, kept boolean")
