"""Benchmark decontamination by spaced seeds.

A seed is the hash of a few words picked by a fixed mask; the mask ignores
the words between them, so a changed word there does not hide a match. Test
items and training documents meet in a join on their seeds. Around each
meeting point the words are compared one by one: a document overlaps an item
where ``WINDOW`` aligned words differ in at most ``CHANGES`` of them. The two
masks below together find every such window, wherever its changes lie.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.textbytes import BASE, Hasher, mix, returning_memory, slices, text_buffer, with_word_ends, word_bounds

WINDOW = 13
CHANGES = 2
MASKS = ("111111", "11001010011")
# Items shorter than a window match whole. From ONE_CHANGE words on, one of them may be changed: then four in a row are not.
SHORT_MASK = "1111"
ONE_CHANGE = 8
# Seeds of documents are first looked up in a bit table of this many bits (2 MB), whatever the benchmark's size.
FILTER_BITS = 1 << 24
AROUND = WINDOW - 1


def seeds_at(words: np.ndarray, firsts: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every place where ``mask`` fits inside one text."""
    last = np.repeat(firsts[1:], np.diff(firsts))
    at = np.flatnonzero(np.arange(len(words)) + len(mask) <= last)
    h = np.full(len(at), len(mask), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            h = h * np.uint64(BASE) + words[at + k]
    return mix(h), at


def surroundings(words: np.ndarray, text_first: np.ndarray, text_last: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """The words from ``AROUND`` before to ``AROUND`` after each place, one row each; ``outside`` beyond the text's ends."""
    places = at[:, None] + np.arange(-AROUND, AROUND + 1)
    inside = (places >= text_first[:, None]) & (places < text_last[:, None])
    return np.where(inside, words[np.clip(places, 0, max(len(words) - 1, 0))], np.uint64(outside))


def _seeds(outside: int, wanted: np.ndarray | None):
    """Seeds of each text with the words around them; only those in the bit table ``wanted``, if one is given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            for row, _, part, text_starts in slices(data, starts):
                hasher.load(part)
                begin, stop, firsts = word_bounds(part, text_starts)
                words = hasher.of(begin, stop)
                for mask in (*MASKS, SHORT_MASK):
                    seed, at = seeds_at(words, firsts, mask)
                    if wanted is None and mask == SHORT_MASK:
                        size = np.diff(firsts)[np.searchsorted(firsts, at, "right") - 1]
                        brief = (size >= ONE_CHANGE) & (size < WINDOW)
                        seed, at = seed[brief], at[brief]
                    elif wanted is not None:
                        bit = seed % np.uint64(FILTER_BITS)
                        hit = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        seed, at = seed[hit], at[hit]
                    if not len(at):
                        continue
                    text = np.searchsorted(firsts, at, "right") - 1
                    near = surroundings(words, firsts[text], firsts[text + 1], at, outside)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seed.view(np.int64)), batch.column(0).take(pa.array(text + row)),
                         pa.array(at - firsts[text]), pa.array(firsts[text + 1] - firsts[text]),
                         pa.array([x.tobytes() for x in near], pa.binary())], ["seed", "id", "word", "length", "near"])
    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each meeting of a document and an item: the aligned words that belong to a matching window, if any do."""
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, 2 * AROUND + 1)
                       for c in ("near", "item_near"))
        same = left == right
        running = np.concatenate([np.zeros((len(same), 1), np.int64), np.cumsum(same, axis=1)], axis=1)
        window = running[:, WINDOW:] - running[:, :-WINDOW] >= WINDOW - CHANGES
        length = batch.column("item_length").to_numpy()
        word, item_word = batch.column("word").to_numpy(), batch.column("item_word").to_numpy()
        short = (length < WINDOW) & (running[:, -1] >= length - (length >= ONE_CHANGE))
        found = np.flatnonzero(window.any(axis=1) | short)
        first = np.where(short, AROUND - item_word, window.argmax(axis=1))
        end = np.where(short, AROUND - item_word + length, window.shape[1] - window[:, ::-1].argmax(axis=1) - 1 + WINDOW)
        # The outermost words of a window may be changed ones, or lie beyond an end of the text.
        place = np.arange(same.shape[1])
        agreed = same & (place >= first[:, None]) & (place < end[:, None])
        first, end = agreed.argmax(axis=1), same.shape[1] - agreed[:, ::-1].argmax(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(found)), batch.column("item_id").take(pa.array(found)),
             *[pa.array(x[found]) for x in (word - item_word, word - AROUND + first, word - AROUND + end)]],
            ["doc_id", "item_id", "shift", "first", "end"])


def overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each place where a document repeats a passage of a test item.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``. Returns ``doc_id``,
    ``item_id``, ``first_word`` and ``last_word`` (numbered from 0 in the document) and ``item_word``, the item's
    word that the first one matches. Words are compared in lower case; in scripts without spaces each character is one. Of items with equal texts the smallest id is
    named. Items of fewer than 13 words match only whole, those of 8 words or more with one changed word, those of 6 or 7
    unchanged; shorter ones are too common to be searched. Texts that are NULL or empty match nothing, documents and items without an id are not searched, and repeated rows give
    one result.
    """
    items = (benchmark.where("item_id is not null").groupBy(F.lower("text").alias("text"))
             .agg(F.min(F.col("item_id").cast("long")).alias("id")).select("id", with_word_ends(F.col("text")).alias("text")))
    schema = "seed long, id long, word long, length long, near binary"
    tests = items.mapInArrow(returning_memory(_seeds(1, None)), schema).select(
        "seed", F.col("id").alias("item_id"), F.col("word").alias("item_word"), F.col("length").alias("item_length"),
        F.col("near").alias("item_near"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    # Spark sets the bits, in pieces of a fixed size; numbers from 1 on fill piece 1, 2 and so on.
    bit = F.expr(f"(seed & {FILTER_BITS - 1}) + 1")
    for piece, bits in tests.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect():
        table[(piece - 1) * len(bits):piece * len(bits)] = np.frombuffer(bits, np.uint8)
    training = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"),
                                                       with_word_ends(F.lower("text")).alias("text"))
    met = training.mapInArrow(returning_memory(_seeds(2, table)), schema).withColumnRenamed("id", "doc_id").join(tests, "seed")
    found = met.select("doc_id", "item_id", "word", "item_word", "item_length", "near", "item_near").mapInArrow(
        returning_memory(_verify), "doc_id long, item_id long, shift long, first long, end long")
    return found.groupBy("doc_id", "item_id", "shift").agg(F.min("first").alias("first"), F.max("end").alias("end")).select(
        "doc_id", "item_id", F.col("first").alias("first_word"), (F.col("end") - 1).alias("last_word"),
        (F.col("first") - F.col("shift")).alias("item_word"))


def without_overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a passage of ``benchmark``; those without an id stay."""
    return docs.join(overlaps(spark, docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
