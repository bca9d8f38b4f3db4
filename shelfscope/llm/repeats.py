"""Removal of long strings that repeat anywhere in the corpus, by a column-wise suffix order of many documents.

A suffix order of the whole corpus would need one round per byte of its
longest document, each over everything read so far. Here the order is built
only where a repeat is possible, and only as deep as it must be:

1. Every string of ``LENGTH`` bytes has an anchor, its ``GRAM``-byte piece with
   the smallest hash. Equal strings have equal anchors at equal places, so a
   string whose anchor occurs once in the corpus occurs once itself.
2. The strings that share an anchor form a block of fewer than
   ``2 * LENGTH`` bytes. Blocks with equal anchors are one collection, lined
   up at the anchor.
3. Each collection is ordered column by column from the right. A round adds
   one byte to the front of every block's suffix: a stable sort by that byte
   alone updates the order, and the common prefixes of neighbours grow by one
   where their bytes agree. Neighbours that share ``LENGTH`` bytes repeat.

Equal blocks enter once, with their number, so thousands of copies of a
document cost as much as one.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.llm.grouping import sorted_runs
from shelfscope.llm.textbytes import SLICE_BYTES, Hasher, mix, slices, text_buffer

LENGTH = 200
GRAM = 24
# Anchors tie on the upper bits of their hash and then go by place, so the lower bits hold the place.
PLACE_BITS = 24


def blocks(hasher: Hasher, data: np.ndarray, starts: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor: ``text``, ``first`` (in ``data``), ``width``, ``lead``, ``anchor``, ``block``.

    ``width`` counts the strings, ``lead`` is the way from the first one's start to the anchor.
    """
    n = len(data) - length + 1
    if n <= 0:
        return {k: np.empty(0, np.int64) for k in ("text", "first", "width", "lead", "anchor", "block")}
    hasher.load(data)
    at = np.arange(len(data) - gram + 1)
    grams = hasher.of(at, at + gram)
    low = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | (np.uint64((1 << PLACE_BITS) - 1) - at.astype(np.uint64))
    window, reach = length - gram + 1, 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if window > reach:
        low = np.minimum(low[:len(low) - (window - reach)], low[window - reach:])
    anchor = (1 << PLACE_BITS) - 1 - (low[:n] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    whole = np.zeros(n, bool)  # strings inside one text
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole[:] = text[:n] == text[length - 1:]
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    closes = whole.copy()
    closes[:-1] &= ~whole[1:] | (anchor[1:] != anchor[:-1])
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    lead = anchor[first] - first
    return {"text": text[first], "first": first, "width": last - first + 1, "lead": lead,
            "anchor": grams[anchor[first]].view(np.int64),
            "block": mix(hasher.of(first, last + length) + lead.astype(np.uint64)).view(np.int64)}


def segments(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of whole texts, and overlapping pieces of a text too long for one: ``(first row, offset, bytes, starts)``."""
    for row, _, part, at in slices(data, starts):
        for offset in range(0, max(len(part), 1), 2 * SLICE_BYTES) if len(at) == 2 else [0]:
            piece = part[offset:offset + 2 * SLICE_BYTES + length - 1] if len(at) == 2 else part
            yield row, offset, piece, np.array([0, len(piece)]) if len(at) == 2 else at


def repeated_windows(rows: list[np.ndarray], lead: np.ndarray, collection: np.ndarray, length: int) -> np.ndarray:
    """For each block and each way to the anchor, whether that string also starts in another block of its collection.

    ``rows`` are the blocks' bytes, sorted by ``collection``. Column ``w`` of the result is the string that starts
    ``w`` bytes before the anchor.
    """
    before, after = int(lead.max()), max(len(r) - int(a) for r, a in zip(rows, lead))
    grid = np.full((before + after, len(rows)), -1, np.int16)
    for i, (r, a) in enumerate(zip(rows, lead)):
        grid[before - a:before - a + len(r), i] = r
    order = np.arange(len(rows))
    shared = np.zeros(len(rows), np.int32)  # of each block with the one before it, 0 between collections
    found = np.zeros((len(rows), before + 1), bool)
    for column in range(before + after - 1, -1, -1):
        byte = grid[column, order]
        key = collection[order] * 512 + byte
        if (key[1:] < key[:-1]).any():
            turn = np.argsort(key, kind="stable")
            span = np.empty(2 * len(turn), np.int64)
            span[0::2], span[1::2] = np.concatenate([[0], turn[:-1] + 1]), turn + 1
            # The least common prefix on the way from one block's old place to the next one's.
            padded = np.append(shared, np.int32(0))
            grown = np.minimum.reduceat(padded, span)[0::2] + 1
            order, key, byte = order[turn], key[turn], byte[turn]
        else:
            grown = shared + 1
        same = np.zeros(len(order), bool)
        same[1:] = (key[1:] == key[:-1]) & (byte[1:] >= 0)
        shared = np.where(same, grown, 0).astype(np.int32)
        if column <= before:
            hit = np.flatnonzero(shared >= length)
            found[order[hit], before - column] = True
            found[order[hit - 1], before - column] = True
    return found


def _anchors(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            for row, offset, part, at in segments(data, starts, length):
                b = blocks(hasher, part, at, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + b["text"])), pa.array(b["first"] - at[b["text"]] + offset),
                     pa.array(b["width"], pa.int32()), pa.array(b["lead"], pa.int32()), pa.array(b["anchor"]), pa.array(b["block"])],
                    ["row", "first", "width", "lead", "anchor", "block"])
    return run


def _cut(length: int):
    """The bytes of the blocks asked for in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            wanted = batch.column(2)
            inside = wanted.flatten()
            owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            begin = starts[owner] + inside.field("first").to_numpy()
            end = begin + inside.field("width").to_numpy() + length - 1
            yield pa.RecordBatch.from_arrays(
                [inside.field("anchor"), inside.field("copies"), batch.column(0).take(pa.array(owner)), inside.field("first"),
                 inside.field("width"), inside.field("lead"),
                 pa.array([data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                ["anchor", "copies", "row", "first", "width", "lead", "bytes"])
    return run


def _order(length: int):
    """Of each collection, the strings of single blocks that also occur in another block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_runs(batches, ["anchor"]):
            collection = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            lead, width, first, copies, row = (table.column(c).to_numpy() for c in ("lead", "width", "first", "copies", "row"))
            rows = [np.frombuffer(b, np.uint8) for b in table.column("bytes").to_pylist()]
            found = repeated_windows(rows, lead, collection, length)[:, ::-1]  # now from left to right
            at = np.arange(found.shape[1]) - (found.shape[1] - 1 - lead[:, None])
            found &= (at >= 0) & (at < width[:, None]) & (copies == 1)[:, None]
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (block, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            shift = first[block] + lead[block] - (found.shape[1] - 1)
            yield pa.RecordBatch.from_arrays([pa.array(row[block]), pa.array(shift + begin), pa.array(end - begin, pa.int32())],
                                             ["row", "first", "width"])
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            out: list[list] = [[], [], [], []]
            for i, spans in enumerate(batch.column(2)):
                text = data[starts[i]:starts[i + 1]]
                gone = np.zeros(len(text), bool)
                if spans.is_valid:
                    inside = spans.values
                    first = inside.field("first").to_numpy()
                    turns = np.bincount(first, minlength=len(text) + 1) - np.bincount(
                        first + inside.field("width").to_numpy() + length - 1, minlength=len(text) + 1)
                    gone = np.cumsum(turns)[:-1] > 0
                runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                for column, value in zip(out, (len(text), int(gone.sum()), runs, text[~gone].tobytes())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, work_dir: str, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    Every byte goes that lies in a string of ``length`` bytes which also starts somewhere else, in the same text or
    in another. Reads ``doc_id`` and ``text``. Texts are compared as UTF-8 bytes, so ``kept`` may begin or end
    inside a character. A NULL text counts as empty, and a text shorter than ``length`` stays as it is. Repeated rows
    are texts of their own, so they remove each other.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.col("doc_id").cast("long").alias("doc_id"))
    anchors = workspace.materialize(spark, texts.select("row", "text").mapInArrow(
        _anchors(length, gram), "row long, first long, width int, lead int, anchor long, block long"),
        workspace.sub(work_dir, "anchors"))
    # Written first, so that the join's shuffle stands alone and Spark can split an anchor that is very common.
    often = workspace.materialize(spark, anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                                  workspace.sub(work_dir, "often"))
    anchors = workspace.materialize(spark, anchors.join(often, "anchor"), workspace.sub(work_dir, "repeated"))
    different = workspace.materialize(
        spark, anchors.groupBy("anchor", "block").agg(
            F.count("*").alias("copies"), F.min(F.struct("row", "first", "width", "lead")).alias("at")),
        workspace.sub(work_dir, "blocks"))
    copied = anchors.join(different.where("copies > 1").select("anchor", "block"), ["anchor", "block"]).select("row", "first", "width")

    mixed = different.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    wanted = (different.join(mixed.select("anchor"), "anchor")
              .groupBy("at.row").agg(F.collect_list(F.struct("anchor", "copies", "at.first", "at.width", "at.lead")).alias("wanted")))
    pieces = texts.select("row", "text").join(wanted, "row").mapInArrow(
        _cut(length), "anchor long, copies long, row long, first long, width int, lead int, bytes binary")
    partial = (pieces.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_order(length), "row long, first long, width int"))
    spans = copied.unionByName(partial).groupBy("row").agg(F.collect_list(F.struct("first", "width")).alias("spans"))
    spans = workspace.materialize(spark, spans, workspace.sub(work_dir, "spans"))
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def digests(removed: DataFrame) -> DataFrame:
    """The result of :func:`remove_repeats` with the SHA-256 of what was kept instead of the bytes."""
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
