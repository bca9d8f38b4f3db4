"""Language of every word in mixed-language text, by a linear-chain conditional random field.

Each word is described by its first and last letters, its letter pairs and
triples, and whether it is a frequent word (the lexicon). Learned weights turn
that into a score per language, and learned transitions say how likely the
language changes from one word to the next. Forward-backward then gives every
word its language probabilities in the light of the whole text. A document's
language is the one with the largest share.

Texts are not cut: a long one is handled in blocks of words whose transfer
matrices are multiplied, which gives the same result as one long pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.textbytes import Hasher, slices, text_buffer, word_bounds

# Documents per language that the model is fitted on.
SAMPLE = 400
# Training sequences of mixed language, and the words taken from one document for each part of them.
SEQUENCES = 1_500
PART_WORDS = (5, 30)
STEPS = 40
FEATURES = 1 << 15
# A word is in the lexicon if it occurs this often in the sample.
FREQUENT = 20
BLOCK = 64
UNKNOWN = "und"


@dataclass
class Field:
    languages: list[str]
    weights: np.ndarray  # (FEATURES + 1, languages)
    lexicon: np.ndarray  # sorted hashes of frequent words
    transitions: np.ndarray  # log, (from, to)


def word_features(hasher: Hasher, begin: np.ndarray, end: np.ndarray, words: np.ndarray,
                  lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, and the word that each belongs to (in order)."""
    n = len(begin)
    size = end - begin
    numbers, owners = [], []

    def add(start: np.ndarray, stop: np.ndarray, owner: np.ndarray, kind: int) -> None:
        h = hasher.of(start, stop) + np.uint64(kind * 0x1F123BB5)
        numbers.append(((h ^ (h >> np.uint64(29))) % np.uint64(FEATURES)).astype(np.int64))
        owners.append(owner)

    every = np.arange(n)
    for k in (1, 2, 3):
        add(begin, np.minimum(begin + k, end), every, k)
        add(np.maximum(end - k, begin), end, every, 3 + k)
    for k in (2, 3):
        runs = np.maximum(size - k + 1, 0)
        owner = np.repeat(every, runs)
        at = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        add(at, at + k, owner, 7)
    if len(lexicon):
        spot = np.minimum(np.searchsorted(lexicon, words), len(lexicon) - 1)
        known = np.flatnonzero(lexicon[spot] == words)
        add(begin[known], end[known], known, 8)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(numbers)[order], owner[order]


def marginals(scores: np.ndarray, firsts: np.ndarray, transitions: np.ndarray, changes: np.ndarray | None = None) -> np.ndarray:
    """Probability of each language for each word, texts being ``scores[firsts[i]:firsts[i + 1]]``.

    Every text is cut into blocks; all blocks advance together, word by word.
    The expected number of each step from language to language is added to
    ``changes``, if given.
    """
    words, k = scores.shape
    if not words:
        return scores
    step = np.exp(transitions)
    counts = -(-np.diff(firsts) // BLOCK)
    total = int(counts.sum())
    first_block = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(total) - first_block[text]
    start = firsts[text] + number * BLOCK
    size = np.minimum(firsts[text + 1] - start, BLOCK)
    at = start[:, None] + np.arange(BLOCK)
    real = np.arange(BLOCK) < size[:, None]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))[np.minimum(at, words - 1)]

    # What a block does to the probabilities that enter it.
    through = np.broadcast_to(np.eye(k), (total, k, k)).copy()
    for t in range(BLOCK):
        go = real[:, t]
        moved = (through[go].reshape(-1, k) @ step).reshape(-1, k, k) * emit[go, t][:, None, :]
        through[go] = moved / moved.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.full((total, k), 1 / k), np.full((total, k), 1 / k)
    for i in range(1, int(counts.max())):
        here = first_block[:-1][counts > i] + i
        ahead = np.einsum("bi,bij->bj", enter[here - 1], through[here - 1])
        enter[here] = ahead / ahead.sum(axis=1, keepdims=True)
        last = first_block[1:][counts > i] - 1 - i
        back = np.einsum("bij,bj->bi", through[last + 1], leave[last + 1])
        leave[last] = back / back.sum(axis=1, keepdims=True)

    forward = np.empty((total, BLOCK, k))
    now = enter
    for t in range(BLOCK):
        now = (now @ step) * emit[:, t]
        now /= now.sum(axis=1, keepdims=True)
        forward[:, t] = now
    now = leave
    for t in range(BLOCK - 1, -1, -1):
        go = real[:, t]
        if changes is not None:
            inner = go & ((number > 0) | (t > 0))
            pair = (forward[inner, t - 1] if t else enter[inner])[:, :, None] * step * (emit[inner, t] * now[inner])[:, None, :]
            changes += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        forward[:, t] *= now
        new = (now * emit[:, t]) @ step.T
        now = np.where(go[:, None], new / new.sum(axis=1, keepdims=True), now)
    out = forward[real]
    return out / out.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str]) -> Field:
    """Learn from documents of one language each, joined at random into sequences that change language."""
    rng = np.random.default_rng(11)
    data, starts = text_buffer(texts)
    hasher = Hasher()
    hasher.load(data)
    begin, end, firsts = word_bounds(data, starts)
    words = hasher.of(begin, end)
    seen, times = np.unique(words, return_counts=True)
    lexicon = seen[times >= FREQUENT]
    usable = np.flatnonzero(np.diff(firsts) > 0)
    picked, gold, lengths = [], [], []
    for _ in range(SEQUENCES):
        length = 0
        for doc in rng.choice(usable, rng.integers(1, 4)):
            n = min(int(rng.integers(*PART_WORDS)), int(firsts[doc + 1] - firsts[doc]))
            at = int(rng.integers(firsts[doc], firsts[doc + 1] - n + 1))
            picked.append(np.arange(at, at + n))
            gold.append(np.full(n, labels[doc]))
            length += n
        lengths.append(length)
    at, gold = np.concatenate(picked), np.concatenate(gold)
    seq = np.concatenate([[0], np.cumsum(lengths)])
    feature, owner = word_features(hasher, begin[at], end[at], words[at], lexicon)
    k = len(languages)
    opens = np.zeros(len(at), bool)
    opens[seq[:-1]] = True
    changes = np.zeros((k, k))
    np.add.at(changes, (gold[:-1][~opens[1:]], gold[1:][~opens[1:]]), 1)
    transitions = np.zeros((k, k))
    weights = np.zeros((FEATURES + 1, k))
    grown = np.full((FEATURES + 1, k), 1e-2)
    edges = np.searchsorted(owner, np.arange(len(at)))
    turned = np.full((k, k), 1e-2)
    for _ in range(STEPS):
        scores = np.add.reduceat(weights[feature], edges)
        expected = np.zeros((k, k))
        p = marginals(scores, seq, transitions, expected)
        error = -p
        error[np.arange(len(at)), gold] += 1
        slope = np.stack([np.bincount(feature, error[owner, j], FEATURES + 1) for j in range(k)], axis=1) / len(at) * 100
        slope -= 1e-3 * weights
        grown += slope ** 2
        weights += 0.5 * slope / np.sqrt(grown)
        pull = (changes - expected) / len(at) * 100
        turned += pull ** 2
        transitions = transitions + 0.5 * pull / np.sqrt(turned)
    return Field(languages, weights, lexicon, transitions)


def train(docs: DataFrame, sample: int = SAMPLE) -> Field | None:
    """Fit on at most ``sample`` documents of each language in ``lang``; None if no document has one."""
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
           .withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= sample).select("doc_id", "lang"))
    rows = (docs.select("doc_id", "lang", F.lower("text").alias("text")).join(ids, ["doc_id", "lang"], "left_semi")
            .orderBy("lang", "doc_id").toArrow())
    if not rows.num_rows:
        return None
    languages = sorted(set(rows.column("lang").to_pylist()))
    number = {v: i for i, v in enumerate(languages)}
    labels = np.array([number[v] for v in rows.column("lang").to_pylist()])
    return fit(pa.concat_arrays(rows.column("text").chunks), labels, languages)


def _predict(field: Field | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, starts = text_buffer(batch.column(2))
            for row, stop, part, at in slices(data, starts):
                n = stop - row
                best, share, mixed = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int64)
                lettered = batch.column(3).slice(row, n).to_numpy(zero_copy_only=False)
                if field is not None:
                    hasher.load(part)
                    begin, end, firsts = word_bounds(part, at)
                    words = hasher.of(begin, end)
                    _, once, place = np.unique(words, return_index=True, return_inverse=True)
                    if len(once):
                        feature, owner = word_features(hasher, begin[once], end[once], words[once], field.lexicon)
                        scores = np.add.reduceat(field.weights[feature], np.searchsorted(owner, np.arange(len(once))))
                        p = marginals(scores[place], firsts, field.transitions)
                        sums = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, axis=0)])
                        whole = (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)[:, None]
                        best, share = whole.argmax(axis=1), np.clip(whole.max(axis=1), 0, 1)
                        mixed = (whole > 0.1).sum(axis=1)
                    lettered &= np.diff(firsts) > 0
                names = np.array([*(field.languages if field else []), UNKNOWN], object)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, n) for c in (0, 1)),
                     pa.array(names[np.where(lettered & (field is not None), best, len(names) - 1)], pa.string()),
                     pa.array(np.where(lettered, share, 0.0)), pa.array(np.where(lettered, mixed, 0), pa.int32())],
                    ["doc_id", "held_out", "lang_pred", "score", "n_languages"])
    return run


def document_languages(docs: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``n_languages``.

    Reads ``doc_id``, ``text`` and, for learning only, ``lang``. Documents whose ``crc32(doc_id) % folds`` is
    ``held_out`` are never learned from, nor are those without an id. ``score`` is the share of the predicted
    language among the text's words, and ``n_languages`` counts those with more than a tenth. A text without letters
    gets ``und`` and 0, as does every text if no document has a language.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    field = train(docs.where(fold != held_out))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(fold == held_out, F.lit(False)).alias("held_out"),
                       F.lower("text").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(_predict(field), "doc_id long, held_out boolean, lang_pred string, score double, n_languages int")
