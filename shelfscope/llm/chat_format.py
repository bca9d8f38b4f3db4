"""Chat formatting with Spark expressions only.

A conversation's turns are sorted, neighbours of the same role are merged
into one block, and the blocks are written out between marks:

    <|im_start|>role
    text<|im_sep|>next text of the same role<|im_end|>

Texts may hold such marks themselves. There, ``<|`` gets a backslash between
its two characters, and one more if some are there already, so no text can
end a turn and every text reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
# Stands for a line end inside a role, which would otherwise end the role.
LINE = "<|im_line|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; :func:`unescape` gives the original back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def blocks(turns: Column) -> Column:
    """Sorted turns as an array of ``(role, texts)``, one for each run of turns with the same role."""
    n = F.size(turns)
    firsts = F.filter(F.sequence(F.lit(0), n - 1),
                      lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    # Paired up beforehand: what stands inside the function is evaluated again for every block.
    nexts = F.concat(F.slice(firsts, 2, F.size(firsts)), F.array(n))
    return F.zip_with(firsts, nexts, lambda first, after: F.struct(
        F.get(turns, first)["role"].alias("role"),
        F.transform(F.slice(turns, first + 1, after - first), lambda t: t["text"]).alias("texts")))


def format_conversations(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by number (NULL first), equal ones by role
    and text; repeated rows stay. A NULL role or text counts as empty, and rows with a NULL ``conv_id`` form one
    conversation. ``loss_spans`` holds the start (from 0) and length, in characters of ``formatted``, of every text
    of the role ``learn``: what a model is trained to write.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    merged = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", blocks(F.col("turns")).alias("blocks"))
    head = F.lit("")

    def pieces(block: Column) -> Column:
        """A block as ``(text, learned)`` pieces, in order."""
        opening = F.concat(F.lit(START), F.replace(escape(block["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        last = F.size(block["texts"]) - 1
        texts = F.transform(block["texts"], lambda t, i: F.array(
            F.struct(F.when(i == 0, opening).otherwise(F.lit(NEXT)).alias("text"), F.lit(False).alias("learned")),
            F.struct(escape(t).alias("text"), (block["role"] == learn).alias("learned")),
            F.struct(F.when(i == last, F.lit(END)).otherwise(head).alias("text"), F.lit(False).alias("learned"))))
        return F.flatten(texts)

    written = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.array_append(acc["spans"], F.struct(
                acc["at"].alias("start"), F.length(p["text"]).alias("length")))).otherwise(acc["spans"]).alias("spans")))
    return written.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                          spans["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``, merged ones apart again."""
    def turns(block: Column) -> Column:
        cut = F.locate("\n", block)
        role = unescape(F.replace(F.substring(block, F.lit(1), cut - 1), F.lit(LINE), F.lit("\n")))
        body = F.substring(block, cut + 1, F.length(block) - cut - len(END))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    found = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(found, F.lit(2), F.size(found) - 1), turns))


def _span_groups(size: int = 100) -> Column:
    """``loss_spans`` in groups of ``size``, each with the part of the text it covers.

    A character is found by counting from the start of a text, so spans are better looked up in short parts.
    """
    numbers = F.sequence(F.lit(0), F.floor(F.size("loss_spans") / size).cast("int"))
    groups = F.filter(F.transform(numbers, lambda i: F.slice("loss_spans", i * size + 1, F.lit(size))), lambda g: F.size(g) > 0)

    def with_text(group: Column) -> Column:
        start, last = F.get(group, 0)["start"], F.get(group, F.size(group) - 1)
        text = F.substring(F.col("formatted"), start + 1, last["start"] + last["length"] - start)
        return F.struct(start.alias("start"), text.alias("text"), group.alias("spans"))
    return F.transform(groups, with_text)


def digests(formatted: DataFrame) -> DataFrame:
    """What :func:`format_conversations` wrote, read back from the text and its spans and reduced to hashes.

    ``turns_sha256`` covers role, line end, text, line end of every turn; ``loss_sha256`` the texts under the loss
    spans, without anything between them.
    """
    learned = F.array_join(F.flatten(F.transform(_span_groups(), lambda group: F.transform(
        group["spans"], lambda s: unescape(F.substring(group["text"], s["start"] - group["start"] + 1, s["length"]))))), "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
