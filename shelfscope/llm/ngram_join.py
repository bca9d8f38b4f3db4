"""Near-duplicate join: documents whose sets of word n-grams have a Jaccard similarity at or above a threshold.

MinHash banding finds the candidates. Every text gets ``bands * rows``
minimum hashes; two texts meet when all rows of one band agree. Rows per band
are fixed, and the number of bands follows from the recall wanted at the
threshold. Texts that meet are then compared on their full n-gram sets, so
the result holds no false link.

Work stays linear outside the comparison itself:

* texts with the same words are one node with a weight, so copies never pair;
* buckets with the same members as an earlier one are skipped, and a pair is
  compared only in the first bucket that it shares;
* a bucket of many different texts is cut into blocks, and each pair of
  blocks is compared on its own by matrix products;
* a comparison returns sums and a spanning forest, not its pairs.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.llm.grouping import sorted_runs
from shelfscope.llm.textbytes import Hasher, mix, ngrams, returning_memory, slices, text_buffer, with_word_ends, word_bounds
from shelfscope.operators.components import connected

WORDS_PER_GRAM = 5
THRESHOLD = 0.8
RECALL = 0.9999
ROWS = 4
# Different texts compared with each other in one go.
BLOCK = 512
# Columns of the n-gram matrix multiplied at once.
COLUMNS = 4096


def bands_for(threshold: float = THRESHOLD, rows: int = ROWS, recall: float = RECALL) -> int:
    """The fewest bands that let a pair at exactly ``threshold`` meet with probability ``recall``."""
    return int(np.ceil(np.log1p(-recall) / np.log1p(-threshold ** rows)))


def text_keys(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One 64-bit key per text from its words in order."""
    place = np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + mix(place.astype(np.uint64) + np.uint64(1))), out=sums[1:])
    return mix(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64)).view(np.int64)


def _signatures(bands: int, rows: int, n: int):
    """Per text: its key and the hash of each band; both NULL for a text without words."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 1 << 31, bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    flip = rng.integers(0, 1 << 32, bands * rows).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            for row, end, part, at in slices(data, starts):
                hasher.load(part)
                begin, stop, firsts = word_bounds(part, at)
                words = hasher.of(begin, stop)
                grams, gram_firsts = ngrams(words, firsts, n)
                some = np.diff(firsts) > 0
                low = (grams >> np.uint64(32)).astype(np.uint32)
                sketch = np.empty((int(some.sum()), bands, rows), np.uint64)
                if len(sketch):
                    for k in range(bands * rows):
                        sketch[:, k // rows, k % rows] = np.minimum.reduceat((low ^ flip[k]) * factor[k],
                                                                             gram_firsts[:-1][some])
                band = np.zeros(sketch.shape[:2], np.uint64)
                for k in range(rows):
                    band = mix(band + sketch[:, :, k] + np.uint64(1))
                sizes = np.where(some, bands, 0)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                 pa.array(band.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(text_keys(words, firsts), mask=~some), lists],
                    ["doc_id", "text_key", "bands"])
    return run


def _gram_sets(n: int):
    """Per text with words: its key and the sorted set of its n-gram hashes, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, starts = text_buffer(batch.column(0))
            for _, _, part, at in slices(data, starts):
                hasher.load(part)
                begin, stop, firsts = word_bounds(part, at)
                words = hasher.of(begin, stop)
                grams, gram_firsts = ngrams(words, firsts, n)
                rows = [i for i in range(len(at) - 1) if firsts[i + 1] > firsts[i]]
                sets = [np.unique(grams[gram_firsts[i]:gram_firsts[i + 1]]).tobytes() for i in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text_keys(words, firsts)[rows]), pa.array(sets, pa.binary())], ["text_key", "grams"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets, by products of 0/1 matrices a few thousand columns wide."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1  # an n-gram of one text alone adds nothing
    keep = times[column] > 1
    owner, column = owner[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        held[owner[lo:hi], column[lo:hi] - first] = 1
        shared += held @ held.T
    return shared


def _compare(threshold: float):
    """Per text of a comparison that has links in it: how many texts and documents, and one member of its part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_runs(batches, ["band", "bucket", "lo", "hi"]):
            out: list[list[np.ndarray]] = [[], [], [], []]
            key, block, copies = (table.column(c).to_numpy() for c in ("text_key", "block", "copies"))
            band, lo, hi = (table.column(c).to_numpy() for c in ("band", "lo", "hi"))
            for a, b in zip(starts[:-1], starts[1:]):
                _, rows = np.unique(key[a:b], return_index=True)  # a repeated document brings its text twice
                if len(rows) < 2:
                    continue
                rows += a
                sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("grams").take(pa.array(rows))]
                seen = np.array(table.column("bands").take(pa.array(rows)).to_pylist(), np.int64)
                size = np.array([len(s) for s in sets], np.float32)
                shared = shared_counts(sets)
                link = shared >= threshold * (size[:, None] + size - shared) - 1e-3
                np.fill_diagonal(link, False)
                if lo[a] != hi[a]:
                    link &= block[rows][:, None] != block[rows]
                counted = link.copy()
                for earlier in range(int(band[a])):
                    counted &= seen[:, earlier][:, None] != seen[:, earlier]
                root = np.arange(len(rows))
                while True:
                    lower = np.minimum(root, np.where(link, root, len(rows)).min(axis=1))
                    if (lower == root).all():
                        break
                    root = lower
                some = link.any(axis=1)
                for column, values in zip(out, (key[rows], counted.sum(axis=1), counted @ copies[rows], key[rows][root])):
                    column.append(values[some])
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in out],
                                                 ["text_key", "texts", "documents", "member"])
    return run


def ngram_join(spark: SparkSession, docs: DataFrame, work_dir: str, threshold: float = THRESHOLD,
               n: int = WORDS_PER_GRAM, recall: float = RECALL, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its class and how many others it links to.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` connected to it by links), ``links`` (other
    documents at ``threshold`` or above, copies included) and ``linked_texts`` (different texts among them).
    Words are compared in lower case; in scripts without spaces each character is one. A text of fewer than ``n`` words is one n-gram of them all. A document
    without words (NULL, empty, only punctuation) is a class of its own; one without an id has NULL as its class
    and no links, and is not counted. An id given to several texts has a row for each. Other columns are not read.
    """
    bands = bands_for(threshold, rows, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), with_word_ends(F.lower("text")).alias("text"))
    signed = workspace.materialize(
        spark, texts.mapInArrow(returning_memory(_signatures(bands, rows, n)),
                                "doc_id long, text_key long, bands array<long>"),
        workspace.sub(work_dir, "signed"))
    usable = signed.where("doc_id is not null and text_key is not null")
    nodes = workspace.materialize(
        spark, usable.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                              F.min("bands").alias("bands")),
        workspace.sub(work_dir, "nodes"))

    spread = nodes.select("text_key", F.posexplode("bands").alias("band", "bucket"))
    buckets = spread.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("text_key")).alias("members"), F.min("text_key").alias("least"))
    first = buckets.where("size > 1").groupBy("size", "members", "least").agg(F.min(F.struct("band", "bucket")).alias("b"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    meets = (spread.join(first.select("b.band", "b.bucket", blocks.alias("blocks")), ["band", "bucket"])
             .withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    meets = workspace.materialize(
        spark, meets.select("text_key", "band", "bucket", "block", F.least("block", "other").alias("lo"),
                            F.greatest("block", "other").alias("hi")), workspace.sub(work_dir, "meets"))

    wanted = nodes.join(meets.select("text_key").distinct(), "text_key", "left_semi")
    sets = texts.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("text").mapInArrow(
        returning_memory(_gram_sets(n)), "text_key long, grams binary")
    members = wanted.select("text_key", "copies", "bands").join(sets, "text_key")
    order = ["band", "bucket", "lo", "hi"]
    found = (meets.join(members, "text_key").repartition(*order).sortWithinPartitions(*order)
             .mapInArrow(returning_memory(_compare(threshold)), "text_key long, texts long, documents long, member long"))
    found = workspace.materialize(spark, found, workspace.sub(work_dir, "found"))

    roots = connected(spark, found.select(F.col("text_key").alias("a"), F.col("member").alias("b")),
                      workspace.sub(work_dir, "classes"))
    links = found.groupBy(F.col("text_key").alias("node")).agg(F.sum("texts").alias("texts"),
                                                               F.sum("documents").alias("documents"))
    linked = (nodes.select(F.col("text_key").alias("node"), "doc_id", "copies").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    labels = linked.join(least, "root").join(links, "node", "left").select(
        F.col("node").alias("text_key"), "class_id",
        (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("links"),
        F.coalesce("texts", F.lit(0)).alias("linked_texts"))
    return signed.select("doc_id", "text_key").join(labels, "text_key", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        *[F.when(F.col("doc_id").isNotNull(), F.coalesce(c, F.lit(0))).otherwise(0).alias(c)
          for c in ("links", "linked_texts")])


def first_of_each_class(spark: SparkSession, docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the smallest id stays.

    Documents without an id stay. Of rows that repeat an id all stay or all go.
    """
    classes = ngram_join(spark, docs, work_dir)
    dropped = classes.where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
