"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn. Its grammar, in Chomsky normal form, has one
non-terminal ``(p, q)`` for each two states of such a conversation: whatever
leads from ``p`` to ``q``. Each span of rows has a chart of them, and a cell
holds the cheapest edits, as their cost and their letters.

* ``(p, q) -> row``: the row is kept (K), given another role (R) or deleted (D).
* Insertion closure: turns may be inserted (I) before and after any row.
* ``(p, q) -> (p, r) (r, q)``: two neighbouring spans make a longer one.

Whatever edits are best for a span pass through some state ``r`` at any point
of it, so one way to split a span finds them, and spans double in length from
round to round. The charts of up to ``2**SPAN_BITS`` rows are combined inside a
task, those of longer spans by further groupings; no group grows with the length
of a conversation.

Of equally cheap edits the letters that come first in ASCII order win. That can
be decided cell by cell: two results for the same rows at the same cost are
never prefixes of each other, since every further letter costs something.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.llm.textbytes import returning_memory
from shelfscope.operators import ordering

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Rows, and later spans, that one group combines.
SPAN_BITS, JOIN_BITS = 12, 6
# States: nothing yet, after the system turn, after a user turn, after an assistant turn (the end, like the first).
STATES = range(4)
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# A row as one letter: its role's initial, or o for any other; capital if truncated; a digit if it must be deleted.
KINDS = {"s": "sS0", "u": "uU1", "a": "aA2", "o": "oO3"}
LEGAL = {"su", "ua", "au"}
Chart = dict[tuple[int, int], tuple[int, str]]


def combine(left: Chart, right: Chart) -> Chart:
    """The chart of two neighbouring spans together."""
    out: Chart = {}
    for (p, r), (cost, edits) in left.items():
        for q in STATES:
            more = right.get((r, q))
            if more is not None:
                old = out.get((p, q))
                total = cost + more[0]
                if old is None or total < old[0] or total == old[0] and edits + more[1] < old[1]:
                    out[p, q] = (total, edits + more[1])
    return out


def _inserted() -> Chart:
    """The chart of no rows at all: turns are only inserted."""
    out: Chart = {(p, p): (0, "") for p in STATES}
    one = out | {(p, q): (INSERT, "I") for role in "ua" for p, q in NEXT[role].items()}
    return combine(one, one)


@lru_cache(maxsize=None)
def row_chart(kind: str) -> Chart:
    """The chart of a single row of a kind, with turns inserted around it."""
    role = next(r for r, kinds in KINDS.items() if kind in kinds)
    state = KINDS[role].index(kind)
    out: Chart = {(p, p): (DELETE, "D") for p in STATES}
    if state < 2:
        for to, cost, edit in (("u", RETAG, "R"), ("a", RETAG, "R"), (role, 0, "K")):
            for p, q in NEXT.get(to, {}).items():
                out[p, q] = min(out.get((p, q), (9, "")), (cost + state * TRUNCATED, edit))
    return combine(combine(_inserted(), out), _inserted())


def span_chart(charts: list[Chart]) -> Chart:
    """The chart of a run of spans, combined in pairs until one is left."""
    while len(charts) > 1:
        paired = [combine(*charts[i:i + 2]) for i in range(0, len(charts) - 1, 2)]
        charts = paired + charts[2 * len(paired):]
    return charts[0]


SPAN = "costs array<long>, edits array<string>"
CELLS = [(p, q) for p in STATES for q in STATES]


def _written(keys: list[pa.Array], charts: list[Chart], names: list[str]) -> pa.RecordBatch:
    cells = [[c.get(at, (None, None)) for at in CELLS] for c in charts]
    return pa.RecordBatch.from_arrays(
        [*keys, pa.array([[x[0] for x in c] for c in cells], pa.list_(pa.int64())),
         pa.array([[x[1] for x in c] for c in cells], pa.list_(pa.string()))], [*names, "costs", "edits"])


def _parse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv``, ``span`` and the letters of its rows, to the span's chart."""
    for batch in batches:
        charts = [span_chart([row_chart(k) for k in kinds]) for kinds in batch.column(2).to_pylist()]
        yield _written([batch.column(0), batch.column(1)], charts, ["conv", "span"])


def _parse_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv``, ``span`` and the sorted charts of the spans in it, to one chart."""
    for batch in batches:
        for k in range(len(batch)):
            parts = batch.column(2)[k].as_py()
            chart = span_chart([{at: (c, e) for at, c, e in zip(CELLS, part["costs"], part["edits"]) if c is not None} for part in parts])
            yield _written([batch.column(0).slice(k, 1), batch.column(1).slice(k, 1)], [chart], ["conv", "span"])


def numbered_rows(spark: SparkSession, conversations: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """All rows in order, numbered by ``n``, each with its first fault: ``blank``, ``duplicate``, ``truncated`` or NULL."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # What was said decides between rows of one turn; its first characters keep the order readable.
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("long").alias("turn"),
        role.alias("role"), text.alias("text"), said.alias("said"), F.substring(text, 1, 40).alias("start"),
        F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1).alias("last"))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("said")]
    rows = workspace.materialize(spark, ordering.number_rows(rows, order, "n", start=0).drop("start"), workspace.sub(work_dir, "rows"))
    first = rows.groupBy("conv", "said").agg(F.min("n").alias("first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("n") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    marked = rows.select("conv", "said", "n", "turn", "role", "last").join(first, ["conv", "said"])
    marked = marked.select("conv", "n", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    return rows.select("conv", "n", "role", "text"), workspace.materialize(spark, marked, workspace.sub(work_dir, "marked"))


def cheapest_edits(spark: SparkSession, marked: DataFrame, work_dir: str) -> DataFrame:
    """``conv``, ``cost`` and ``audit``: the letters of the cheapest edits, in order."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    state = F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0)
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    kind = F.substring(F.element_at(kinds, initial), state + 1, F.lit(1))
    spans = marked.groupBy("conv", F.shiftright("n", SPAN_BITS).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("n", kind.alias("kind"))))["kind"], "").alias("kinds"))
    charts, level = spans.mapInArrow(returning_memory(_parse_rows), f"conv string, span long, {SPAN}"), 0
    while True:
        charts = workspace.materialize(spark, charts, workspace.sub(work_dir, f"charts_{level}"))
        longest = charts.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
        if longest <= 1:
            break
        # Once a conversation has few spans left, they all meet; a longer one takes another round.
        bits = JOIN_BITS if longest > 1 << JOIN_BITS else 62
        wider = charts.groupBy("conv", F.shiftright("span", bits).alias("span")).agg(
            F.sort_array(F.collect_list(F.struct("span", "costs", "edits"))).alias("parts"))
        charts, level = wider.mapInArrow(returning_memory(_parse_spans), f"conv string, span long, {SPAN}"), level + 1
    whole = F.array_min(F.filter(F.array(*[F.struct(F.col("costs")[CELLS.index((0, q))].alias("cost"),
                                                    F.col("edits")[CELLS.index((0, q))].alias("audit")) for q in (0, 3)]),
                                 lambda found: found["cost"].isNotNull()))
    return charts.select("conv", whole.alias("best")).select("conv", "best.*")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``conv, n, role, text``, before each conversation one with its edits as text, to the repaired rows."""
    edits, at, place, length = "", 0, 0, 0
    conv, out = None, []

    def turn(edit: str, role: str = "", text: str = "") -> None:
        nonlocal place
        if edit != "K":
            role = "assistant" if (length - place) % 2 else "user"
        out.append((conv, place, role, text, edit))
        place += 1

    def insert() -> None:
        nonlocal at
        while at < len(edits) and edits[at] == "I":
            turn("I")
            at += 1

    def written() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [()] * 5, TYPES)], FIELDS)
        out.clear()
        return batch

    for batch in batches:
        for start in range(0, len(batch), 64):
            for new, n, role, text in zip(*(c.to_pylist() for c in batch.slice(start, 64).columns)):
                if n < 0:
                    insert()
                    conv, edits, at, place, length = new, text, 0, 0, len(text) - text.count("D")
                    continue
                insert()
                if edits[at] != "D":
                    turn(edits[at], role, text)
                at += 1
            yield written()
    insert()
    yield written()


FIELDS = ["conv", "position", "role", "text", "edit"]
TYPES = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv``, ``position`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).

    A conversation's turns lie in one partition, in order. They stream through a task row by row, so its memory does
    not grow with the conversation.
    """
    heads = edits.select("conv", F.lit(-1).cast("long").alias("n"), F.lit("").alias("role"), F.col("audit").alias("text"))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = heads.unionByName(rows.select("conv", "n", "role", "text")).repartition(n, "conv").sortWithinPartitions("conv", "n")
    return together.mapInArrow(returning_memory(_edited), "conv string, position long, role string, text string, edit string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of whole conversations in order, to one digest of all ``role:text`` lines per conversation."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for start in range(0, len(batch), 64):
            part = batch.slice(start, 64)
            for new, role, text in zip(*(part.column(k).to_pylist() for k in (0, 2, 3))):
                if new != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = new, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist([{"conv": c, "repaired_sha256": d} for c, d in done], HASHED)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv": conv, "repaired_sha256": digest.hexdigest()}], HASHED)


HASHED = pa.schema([("conv", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(spark: SparkSession, conversations: DataFrame, ids: DataFrame, work_dir: str) -> DataFrame:
    """Per conversation in ``ids`` (``conv_id``): its faults, the cheapest repair and a digest of the repaired text.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Rows are taken by turn (NULL first), those of one turn by role
    and text. A NULL role or text counts as empty, and rows with a NULL ``conv_id`` form one conversation. ``gaps``
    counts turn numbers missing between the first and the last. Each row has one fault at most: ``blank``,
    ``duplicate`` (its role and text came before) or ``truncated`` (no sentence end). ``illegal`` counts neighbours in
    the wrong order. A conversation without rows has no faults and an empty repair.
    """
    rows, marked = numbered_rows(spark, conversations, work_dir)
    edits = workspace.materialize(spark, cheapest_edits(spark, marked, work_dir), workspace.sub(work_dir, "edits"))
    hashes = repaired_turns(rows, edits).mapInArrow(returning_memory(_hashed), "conv string, repaired_sha256 string")
    before = marked.select("conv", (F.col("n") + 1).alias("n"), F.col("initial").alias("before"))
    pairs = marked.join(before, ["conv", "n"]).where(~F.concat("before", "initial").isin(*LEGAL)).groupBy("conv").agg(
        F.count("*").alias("illegal"))
    counts = marked.groupBy("conv").agg(
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    asked = ids.select("conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv")).distinct()
    for part in (counts, pairs, edits, hashes):
        asked = asked.join(part, "conv", "left")
    return asked.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                     ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
