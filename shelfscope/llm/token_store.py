"""Token ids of a corpus in compressed shards that can be read document by document.

Shards are compressed by Re-Pair: the most frequent pairs of neighbouring ids
become new symbols, again and again, and each new symbol is stored as the
pair it stands for. All pairs replaced in one round are chosen so that no
symbol ends one and begins another; their places then never overlap, and a
round is a few passes over an array. No pair crosses the end of a document,
so a document is a slice of its shard, and the stored expansion lengths tell
where each id of it lies without expanding the rest.

One Parquet row holds one shard: ``part`` and ``shard`` (its order), ``before``
(ids of earlier shards of the part), ``rules`` (pairs of symbols), ``lengths``
(ids per rule), ``symbols``, and per document its id, symbols and ids.
"""

from __future__ import annotations

import os
import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.llm.textbytes import returning_memory, slices, text_buffer

END = 0
# Ids in a shard before it is closed; a longer document makes a longer shard.
SHARD_IDS = 1 << 21
ROUNDS = 6
# A pair gets a symbol if it is at least this frequent.
LEAST = 8
SYMBOLS = 1 << 16
PAIR_BITS = 20
# Bytes of text encoded at once; a longer text is encoded alone.
CHUNK_BYTES = 1 << 24
# White space that a cut before single spaces could part wrongly.
SPACES = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
LAST_MARK = r"([\p{L}\p{N}])[.,;:!?]$"

SCHEMA = ("part int, shard int, before long, rules binary, lengths binary, symbols binary, doc_ids array<long>, "
          "doc_symbols array<long>, doc_tokens array<long>")


# ---------------------------------------------------------------- ids

def joined(table: np.ndarray, sizes: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given entries of ``table`` one after another, and the size of each; ``sizes`` has those of the table's entries."""
    at, size = (np.cumsum(sizes) - sizes)[entry], sizes[entry]
    places = np.repeat((at - np.cumsum(size) + size).astype(np.int32), size)
    places += np.arange(len(places), dtype=np.int32)
    return table[places], size


class WordEncoder:
    """Encodes texts by their words; each different word of a call goes through the tokenizer once.

    A byte-level tokenizer never joins a space to what stands before it, so a
    text may be cut before every single space. Texts with other runs of white
    space or with a special string are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        if size > SYMBOLS:
            raise ValueError("ids of this tokenizer need more than 16 bits")
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # In small batches: the library's results take far more memory than their ids.
        return [np.array(e.ids, np.uint16) for i in range(0, len(texts), 32)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + 32], add_special_tokens=False)]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words as they stand after a space, and how many each has.

        A punctuation mark after a letter or digit is always encoded on its own, so words that differ only in it are
        encoded once.
        """
        if not len(words):
            return np.empty(0, np.uint16), np.empty(0, np.int64)
        stems = pc.replace_substring_regex(words, LAST_MARK, r"\1")
        marks = pc.if_else(pc.equal(stems, words), "", pc.utf8_slice_codeunits(words, -1)).dictionary_encode()
        stems = stems.dictionary_encode()
        different = stems.dictionary.to_pylist()
        ids = np.concatenate(self._ids([" " + " ".join(different[i:i + 500]) for i in range(0, len(different), 500)]))
        firsts = np.flatnonzero(self.opens[ids])
        assert len(firsts) == len(different), "a word did not begin with a space of its own"
        ends = self._ids(marks.dictionary.to_pylist())
        entry = np.stack([stems.indices.to_numpy(), len(different) + marks.indices.to_numpy()], axis=1).ravel()
        ids, sizes = joined(np.concatenate([ids, *ends]),
                            np.concatenate([np.diff(firsts, append=len(ids)), [len(e) for e in ends]]), entry)
        return ids, sizes.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``END``, and each text's number of ids. NULL counts as empty."""
        n = len(texts)
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, SPACES)
        for mark in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, mark))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = np.asarray(words.offsets).astype(np.int64)
        inner = np.ones(first[-1], bool)
        inner[first[:-1]] = False
        heads = pc.if_else(whole, texts, words.values.take(pa.array(first[:-1])))
        rest = words.values.filter(pa.array(inner)).dictionary_encode()

        # One table of ids: every different word, then what each text begins with, then the end.
        ids, sizes = self._words(rest.dictionary)
        begins = self._ids(heads.to_pylist())
        sizes = np.concatenate([sizes, [len(b) for b in begins], [1]]).astype(np.int64)
        entry = np.empty(first[-1] + n, np.int64)
        start, end = first[:-1] + np.arange(n), first[1:] + np.arange(n)
        middle = np.ones(len(entry), bool)
        middle[start] = middle[end] = False
        entry[middle] = rest.indices.to_numpy()
        entry[start] = len(rest.dictionary) + np.arange(n)
        entry[end] = len(sizes) - 1
        ids, sizes = joined(np.concatenate([ids, *begins, np.array([END], np.uint16)]), sizes, entry)
        return ids, np.add.reduceat(sizes, start)


# ---------------------------------------------------------------- compression

def compress(ids: np.ndarray, first_free: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, rules)``: rule ``k`` gives the two symbols that ``first_free + k`` stands for."""
    rules: list[np.ndarray] = []
    free = first_free
    for _ in range(rounds):
        if len(ids) < 2 or free >= SYMBOLS:
            break
        pair = ids[:-1].astype(np.uint32) << np.uint32(16) | ids[1:]
        bucket = ((pair * np.uint32(0x9E3779B1)) >> np.uint32(32 - PAIR_BITS)).astype(np.intp)
        count = np.bincount(bucket, minlength=1 << PAIR_BITS)
        held = np.zeros(1 << PAIR_BITS, np.uint32)
        held[bucket] = pair  # of pairs that share a bucket, one
        common = np.flatnonzero(count >= LEAST)
        common = common[np.argsort(-count[common], kind="stable")]
        chosen: list[int] = []
        lefts: set[int] = set()
        rights = {END}
        for b, p in zip(common.tolist(), held[common].tolist()):
            left, right = p >> 16, p & 0xFFFF
            if left == right or left in rights or right in lefts:
                continue
            lefts.add(left)
            rights.add(right)
            chosen.append(b)
            if free + len(chosen) == SYMBOLS:
                break
        if not chosen:
            break
        name = np.zeros(1 << PAIR_BITS, np.uint16)
        name[chosen] = np.arange(free, free + len(chosen), dtype=np.uint32).astype(np.uint16)
        hit = np.flatnonzero((name > 0)[bucket])
        hit = hit[held[bucket[hit]] == pair[hit]]
        ids = ids.copy()
        ids[hit] = name[bucket[hit]]
        keep = np.ones(len(ids), bool)
        keep[hit + 1] = False
        ids = ids[keep]
        rules.append(held[chosen])
        free += len(chosen)
    packed = np.concatenate(rules) if rules else np.empty(0, np.uint32)
    return ids, np.stack([packed >> np.uint32(16), packed & np.uint32(0xFFFF)], axis=1).astype(np.uint16)


def rule_lengths(rules: np.ndarray, first_free: int) -> np.ndarray:
    """Number of ids that each rule expands to."""
    lengths = np.ones(first_free + len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist(), first_free):
        lengths[k] = lengths[left] + lengths[right]
    return lengths[first_free:]


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_free: int) -> np.ndarray:
    """The ids that any run of symbols stands for; the rules' lengths tell where each id goes."""
    size = np.concatenate([np.ones(first_free, np.int64), lengths])
    width = size[symbols]
    at = np.cumsum(width) - width
    out = np.empty(int(width.sum()), symbols.dtype)
    while len(symbols):
        rule = symbols >= first_free
        out[at[~rule]] = symbols[~rule]
        left, right = rules[symbols[rule].astype(np.int64) - first_free].T
        at = at[rule]
        symbols, at = np.concatenate([left, right]), np.concatenate([at, at + size[left]])
    return out


# ---------------------------------------------------------------- files

def _write(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        first_free = encoder.tokenizer.get_vocab_size()
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        docs: list[int | None] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal shard, before, docs, ids, counts
            whole, tokens = np.concatenate(ids), np.concatenate(counts)
            symbols, rules = compress(whole, first_free)
            lengths = rule_lengths(rules, first_free)
            size = np.concatenate([np.ones(first_free, np.int64), lengths])
            ends = np.searchsorted(np.cumsum(size[symbols]), np.cumsum(tokens)) + 1
            row = pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([before]),
                 pa.array([rules.tobytes()], pa.binary()), pa.array([lengths.astype(np.uint32).tobytes()], pa.binary()),
                 pa.array([symbols.tobytes()], pa.binary()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([np.diff(ends, prepend=0)]), pa.array([tokens])],
                ["part", "shard", "before", "rules", "lengths", "symbols", "doc_ids", "doc_symbols", "doc_tokens"])
            shard, before, docs, ids, counts = shard + 1, before + len(whole), [], [], []
            return row

        for batch in batches:
            for start, end, _, _ in slices(*text_buffer(batch.column(1)), CHUNK_BYTES):
                found, sizes = encoder.encode(batch.column(1).slice(start, end - start))
                docs += batch.column(0).slice(start, end - start).to_pylist()
                ids.append(found)
                counts.append(sizes)
                if sum(map(len, ids)) >= SHARD_IDS:
                    yield close()
        if docs:
            yield close()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs`` and write the shards to ``path``, in ascending order of ``doc_id``.

    Rows without an id come first, rows with equal ids are ordered by text. A NULL text counts as empty. Every
    document ends with the id ``END``.
    """
    source = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(returning_memory(_write(source)), SCHEMA).write.mode("errorifexists").parquet(path))


def _documents(first_free: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint16).reshape(-1, 2)
                lengths = np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
                symbols = np.frombuffer(row["symbols"], np.uint16)
                ids = expand(symbols, rules, lengths, first_free).astype("<u4")
                tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                view = memoryview(ids.tobytes())
                sums = [zlib.crc32(view[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), tokens.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - tokens + row["start"]), pa.array(tokens),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_documents(spark: SparkSession, path: str, vocabulary: int = 50257) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``vocabulary`` is the size of the tokenizer that wrote the shards.
    """
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    placed = shards.join(F.broadcast(offsets), "part").select(
        "rules", "lengths", "symbols", "doc_ids", "doc_tokens", (F.col("before") + F.col("offset")).alias("start"))
    return placed.mapInArrow(returning_memory(_documents(vocabulary)), "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_ids(shard: dict, document: int, vocabulary: int = 50257) -> np.ndarray:
    """The ids of one document of a shard (a row as a dictionary), expanding only its own symbols."""
    first = sum(shard["doc_symbols"][:document])
    symbols = np.frombuffer(shard["symbols"], np.uint16)[first:first + shard["doc_symbols"][document]]
    return expand(symbols, np.frombuffer(shard["rules"], np.uint16).reshape(-1, 2),
                  np.frombuffer(shard["lengths"], np.uint32).astype(np.int64), vocabulary)


def token_store(spark: SparkSession, docs: DataFrame, work_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the shards of ``docs`` to ``<work_dir>/tokens`` and return what :func:`read_documents` finds there."""
    path = workspace.sub(work_dir, "tokens")
    write_tokens(docs, path, tokenizer_path)
    return read_documents(spark, path)
