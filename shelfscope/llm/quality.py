"""Quality classifier trained by co-training.

Two classifiers see different sides of a page. One sees the text: hashed byte
trigrams, and how often a word repeats the one before. The other sees what
surrounds it: source, language, length, layout and how varied its bytes are.
Both start from labelled documents. In every round each one labels all the
unlabelled documents that it is sure of, and the other learns from them, unless
it leans to the opposite. At the end both are calibrated on labelled documents
kept apart, and their log odds are averaged.

The classifiers are fitted by least squares, which needs only sums over the
documents. So a round is one pass over the whole corpus: every task adds up what
it sees, and only the sums, of a fixed size, are combined and reach the driver.
The labelled documents are a bounded sample (``LABELLED``, drawn by hash).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.textbytes import Hasher, returning_memory, slices, text_buffer, word_bounds

LABELLED = 8_000
ROUNDS = 2
# Log odds, calibrated, from which a classifier is sure enough to teach the other (95 %).
SURE = 3.0
RIDGE = 1e-3
# Standard deviations at which a feature is cut off.
FAR_OUT = 6
TRIGRAMS = 512
NAMES = 128
# Documents are kept from this probability of good quality on.
KEEP_FROM = 0.5
COLUMNS = ["text", "source", "lang"]
# Byte classes of the layout view: lower case, upper case, digits, white space, line ends, other ASCII, the rest.
KIND = np.full(256, 5)
for _first, _end, _kind in ((97, 123, 0), (65, 91, 1), (48, 58, 2), (9, 14, 3), (32, 33, 3), (10, 11, 4), (128, 256, 6)):
    KIND[_first:_end] = _kind


def _counts(values: np.ndarray, row: np.ndarray, rows: int, width: int) -> np.ndarray:
    return np.bincount(row * width + values, minlength=rows * width).reshape(rows, width)


def _repeats(data: np.ndarray, starts: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Per text: the share of words that equal the word before."""
    rows = len(starts) - 1
    hasher.load(data)
    begin, end, first = word_bounds(data, starts)
    word, text = hasher.of(begin, end), np.repeat(np.arange(rows), np.diff(first))
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text, again, rows) / np.maximum(np.diff(first), 1)


def _names(column: pa.Array) -> np.ndarray:
    """Each name as two of ``NAMES`` columns, by hashes of the whole name; few names share both."""
    coded = pc.dictionary_encode(pc.fill_null(column.cast(pa.string()), ""))
    spots = np.zeros((len(coded.dictionary), NAMES), np.float32)
    for k, name in enumerate(coded.dictionary.to_pylist()):
        spots[k, [zlib.crc32(name.encode(), start) % NAMES for start in (1, 2)]] = 1
    return spots[coded.indices.to_numpy()]


def views(data: np.ndarray, starts: np.ndarray, source: pa.Array, lang: pa.Array, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Per document: its text, and what surrounds it.

    The first holds its byte trigrams, hashed, damped by a logarithm and scaled to length one, and repeated words. The
    second holds source, language, log length, log lines, the share of each kind of byte and the variety of trigrams.
    """
    rows, size = len(starts) - 1, np.diff(starts)
    row = np.repeat(np.arange(rows), size)
    counts = np.zeros((rows, TRIGRAMS))
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        gram = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(0x9E3779B1)
        inside = row[:-2] == row[2:]
        counts = np.log1p(_counts((gram >> np.uint32(32 - 9)).astype(np.int64)[inside], row[:-2][inside], rows, TRIGRAMS))
    variety = np.log1p((counts > 0).sum(axis=1)) - np.log1p(np.minimum(size, TRIGRAMS))
    text = np.column_stack([counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9), 2 * _repeats(data, starts, hasher)])
    kinds = _counts(KIND[data], row, rows, 7)
    page = np.column_stack([_names(source), _names(lang), np.log1p(size), np.log1p(kinds[:, 4]),
                            5 * kinds / np.maximum(size, 1)[:, None], variety])
    return text.astype(np.float32), page.astype(np.float32)


@dataclass
class Linear:
    """Least squares on standardised features, then calibrated to log odds by a slope and an intercept."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """An intercept and the standardised features; no single one may decide alone, however far out it lies."""
        return np.column_stack([np.ones(len(x), np.float32), np.clip((x - self.mean) * self.scale, -FAR_OUT, FAR_OUT)])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (self.inputs(x) @ self.weights) + self.shift

    def sums(self, x: np.ndarray, good: np.ndarray) -> np.ndarray:
        """What fitting needs of rows ``x`` that are ``good`` (1) or not (0): one column more than rows."""
        z = self.inputs(x)
        return np.column_stack([z.T @ z, z.T @ (2 * good - 1).astype(np.float32)]).astype(np.float64)

    def fit(self, sums: np.ndarray, x: np.ndarray, good: np.ndarray) -> None:
        """Weights from ``sums``; the calibration from rows kept apart."""
        square = sums[:, :-1]
        self.weights = np.linalg.solve(square + RIDGE * np.trace(square) / len(square) * np.eye(len(square)), sums[:, -1])
        value = self.inputs(x) @ self.weights
        spread = max(float(value.std()), 1e-6)
        self.slope, self.shift = _logistic(value / spread, good)
        self.slope /= spread


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one variable, held back a little."""
    slope = shift = 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        w, off = p * (1 - p), p - y
        h = np.array([[np.mean(w * x * x) + 1e-3, np.mean(w * x)], [np.mean(w * x), np.mean(w) + 1e-3]])
        step = np.linalg.solve(h, [np.mean(off * x) + 1e-3 * slope, np.mean(off) + 1e-3 * shift])
        slope, shift = slope - step[0], shift - step[1]
    return float(slope), float(shift)


class CoTraining:
    """Two classifiers of two views of the labelled documents, and what they still learn from each other."""

    def __init__(self, labelled: tuple[np.ndarray, np.ndarray], good: np.ndarray) -> None:
        apart = np.arange(len(good)) % 5 == 0
        self.apart, self.good, self.learnt = [v[apart] for v in labelled], good[apart], int((~apart).sum())
        self.models, self.own = [], []
        for view in labelled:
            x = view[~apart]
            # A name that few rows have must not weigh more for it.
            model = Linear(x.mean(axis=0), 1 / np.maximum(x.std(axis=0), 0.1 * max(float(x.std()), 1e-6)), np.empty(0))
            self.own.append(model.sums(x, good[~apart]))
            self.models.append(model)
        self.refit([0 * s for s in self.own])

    def refit(self, taught: list[np.ndarray]) -> None:
        """Fit both to the labelled rows and to what they were taught, which never outweighs the labelled rows."""
        for model, own, more, apart in zip(self.models, self.own, taught, self.apart):
            model.fit(own + more * min(1.0, self.learnt / max(more[0, 0], 1.0)), apart, self.good)


def lessons(models: list[Linear], both: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Sums, per classifier, over the rows that the other is sure of and it does not lean against."""
    odds = [m.log_odds(v) for m, v in zip(models, both)]
    out = []
    for learner, teacher in ((0, 1), (1, 0)):
        use = (np.abs(odds[teacher]) >= SURE) & (odds[learner] * odds[teacher] > 0)
        out.append(models[learner].sums(both[learner][use], odds[teacher][use] > 0))
    return out


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both views of each row as bytes, after its label."""
    hasher = Hasher()
    for batch in batches:
        data, starts = text_buffer(batch.column(0))
        for row, end, part, at in slices(data, starts):
            x = np.column_stack(views(part, at, *(batch.column(c).slice(row, end - row) for c in (1, 2)), hasher))
            yield pa.RecordBatch.from_arrays([batch.column(3).slice(row, end - row), pa.array([r.tobytes() for r in x], pa.binary())],
                                             ["label", "features"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``line`` and ``sums`` (numbers as bytes), added up by line."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for line, sums in zip(*(c.to_pylist() for c in batch.columns)):
            total[line] = total.get(line, 0) + np.frombuffer(sums)
    yield _lines(total)


def _lines(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
                                      ["line", "sums"])


def teach(models: list[Linear], unlabelled: DataFrame) -> list[np.ndarray]:
    """:func:`lessons` summed over all rows of ``unlabelled``."""
    sizes = [len(m.weights) for m in models]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(), [np.zeros((n, n + 1)) for n in sizes]
        for batch in batches:
            data, starts = text_buffer(batch.column(0))
            for row, end, part, at in slices(data, starts):
                both = views(part, at, *(batch.column(c).slice(row, end - row) for c in (1, 2)), hasher)
                filled = np.diff(at) > 0
                for k, sums in enumerate(lessons(models, tuple(v[filled] for v in both))):
                    total[k] += sums
        yield _lines(dict(enumerate(line for sums in total for line in sums)))
    n = int(unlabelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "line int, sums binary"
    summed = unlabelled.select(*COLUMNS).mapInArrow(returning_memory(run), kind).repartition(n, "line").mapInArrow(_added, kind).toArrow()
    lines = dict(zip(summed.column("line").to_pylist(), summed.column("sums").to_pylist()))
    out, first = [], 0
    for size in sizes:
        out.append(np.array([np.frombuffer(lines[first + k]) if lines else np.zeros(size + 1) for k in range(size)]))
        first += size
    return out


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> list[Linear] | None:
    """Learn from at most ``labelled`` rows of ``labels`` (``doc_id``, ``quality``) and from all other documents.

    None if either class is missing among the labelled documents. An id that is labelled twice counts as bad if one of
    its labels says so.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    ids = docs.where("doc_id is not null").select("doc_id").distinct().join(marked, "doc_id")
    sample = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    rows = docs.select("doc_id", *COLUMNS).join(sample, "doc_id").select(*COLUMNS, F.col("label").cast("int").alias("label"))
    found = rows.mapInArrow(returning_memory(_views), "label int, features binary").toArrow()
    if not found.num_rows:
        return None
    y = found.column("label").to_numpy()
    x = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32).reshape(len(y), -1)
    order = np.lexsort([*x[:, :3].T, y])  # the same rows give the same model, whatever order they come in
    x, y = x[order], y[order]
    if any(len(set(part)) < 2 for part in (y[::5], np.delete(y, np.s_[::5]))):
        return None
    pair = CoTraining((x[:, :TRIGRAMS + 1], x[:, TRIGRAMS + 1:]), y)
    for _ in range(rounds):
        pair.refit(teach(pair.models, docs.select("doc_id", *COLUMNS).join(sample, "doc_id", "left_anti")))
    return pair.models


def _scores(models: list[Linear] | None, batch: pa.RecordBatch, columns: list[int], hasher: Hasher) -> np.ndarray:
    """Probability of good quality per row; 1 if nothing could be learned, and for a text that is NULL or empty, 0."""
    text, source, lang = (batch.column(c) for c in columns)
    data, starts = text_buffer(text)
    out = []
    for row, end, part, at in slices(data, starts):
        if models is None:
            p = np.ones(end - row)
        else:
            both = views(part, at, source.slice(row, end - row), lang.slice(row, end - row), hasher)
            odds = sum(m.log_odds(v) for m, v in zip(models, both)) / 2
            p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        out.append(np.where(np.diff(at) > 0, p, 0.0))
    return np.concatenate(out).astype(np.float64) if out else np.empty(0)


def quality_scores(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (probability of good quality) and ``keep``.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``. A text that is NULL or empty scores 0. NULL is a source and
    a language like any other. Repeated rows score alike. If the labels lack one of the two classes, every other text scores 1.
    """
    models = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            score = _scores(models, batch, [1, 2, 3], hasher)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(score >= keep_from)],
                                             ["doc_id", "score", "keep"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *COLUMNS).mapInArrow(
        returning_memory(run), "doc_id long, score double, keep boolean")


def good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without the rows that :func:`quality_scores` rejects, all columns as they were."""
    models = train(docs, labels)
    columns = [docs.columns.index(c) for c in COLUMNS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            yield batch.filter(pa.array(_scores(models, batch, columns, hasher) >= keep_from))
    return docs.mapInArrow(returning_memory(run), docs.schema)
