"""Token counts of whole texts, without encoding most of them.

No entry of the vocabulary has a space after another character, so merging
never crosses the start of a word, and a text's count is the sum over its
words. Vocabulary words that the tokenizer keeps as one token are found once,
beforehand: they count 1 without being merged. Every other word is encoded
once per task and then looked up.
"""

from __future__ import annotations

import os
import re
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
LIMIT = 4096
# Words remembered by a task; beyond, it starts again from the whole tokens.
REMEMBERED = 300_000
ROWS = 256
WITH_SPACES = re.compile(" *[^ ]+| +$")


def whole_tokens(model_path: str) -> set[str]:
    """The words that the model encodes as one token each, every one proved by encoding it; empty for a last space.

    Raises ValueError if a vocabulary entry has a space after another character: words could then merge.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("this vocabulary has tokens that reach across words")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:] and len(p) > 1]
    return {"", *(w for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1)}


def words_of(text: str) -> list[str]:
    """``text`` cut before every run of spaces; each word without the one space that the model puts before it."""
    words = text.replace(SPACE, " ").split(" ")
    return words if "" not in words else [w[1:] for w in WITH_SPACES.findall(" " + text.replace(SPACE, " "))] if text else []


def _count(model_path: str, whole: set[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        known = dict.fromkeys(whole, 1)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                texts = [words_of(t or "") for t in part.column(1).to_pylist()]
                if len(known) > REMEMBERED:
                    known = dict.fromkeys(whole, 1)
                new = list(set().union(*texts) - known.keys())
                known.update(zip(new, map(len, model.encode(new, num_threads=1))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, model_path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``model_path`` names a sentencepiece model that every executor can open (default: ``piece_bpe_32k.model`` in the
    folder ``TOKENIZER_DIR``). Counts equal the library's own for the whole text, without begin or end tokens. A NULL
    or empty text has none. Other columns are not read.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(_count(path, whole_tokens(path)), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
