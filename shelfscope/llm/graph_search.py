"""Approximate nearest neighbours by inner product, over robust-pruned graphs.

Vectors are dealt into shards of a fixed size, each for vectors of similar
length, so that a very long one does not blur the differences between the
others. In each shard a directed graph is grown: a greedy search finds what
lies near a new vector, and pruning keeps the nearest of these unless another
kept one is clearly nearer to it, so that edges lead in different directions.
A query walks the graph of every shard with a beam, and the shards' best are
merged.

The graph is built on distances: one more coordinate gives all vectors of a
shard the same length, and then the nearest has the largest inner product.
Queries rank by the inner product of the original vectors. Everything is
computed in double precision. All searches of a batch walk together, so a step
is a few operations on whole arrays.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope import workspace

K = 20
SHARD_ROWS = 10_000
# In a shard, no vector is more than this many times as long as another.
LENGTHS = 16
QUERY_ROWS = 4_000
DEGREE = 32
BEAM = 48
QUERY_BEAM = 96
# An edge is dropped if a kept neighbour is this much nearer to its end than the start is (squared distances).
RELAX = 1.2 ** 2
BATCH = 500
# Points that searches start from, and points looked at in one step of a search.
ENTRIES = 32
STRIDE = 4


def walk(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points that greedy searches from ``entries`` meet, best first, and their negated inner products.

    ``edges`` holds -1 where a point has fewer neighbours; so does the result where fewer points were met.
    """
    n = len(queries)
    entries = entries[:beam]
    found = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf)
    first = -queries @ points[entries].T
    order = np.argsort(first, axis=1)
    found[:, :len(entries)], far[:, :len(entries)] = entries[order], np.take_along_axis(first, order, axis=1)
    waits = np.isfinite(far)
    seen = np.zeros((n, len(points) + 1), np.int16)  # the last column stands for -1
    seen[:, entries] = seen[:, -1] = -1
    active = np.arange(n)
    while len(active):
        # The best points not yet looked at, a few at a time.
        turn = np.argsort(~waits[active], axis=1, kind="stable")[:, :STRIDE]
        a = active[:, None]
        next_ = np.where(waits[a, turn][:, :, None], edges[found[a, turn]], -1).reshape(len(active), -1)
        waits[a, turn] = False
        new = seen[a, next_] == 0
        place = np.arange(1, next_.shape[1] + 1, dtype=np.int16)
        row, column = np.nonzero(new)
        seen[active[row], next_[row, column]] = place[column]
        new &= seen[a, next_] == place  # a point met twice in this step counts once
        row, column = np.nonzero(new)
        ends = next_[row, column]
        new_far = np.full(next_.shape, np.inf)
        new_far[row, column] = -np.einsum("ij,ij->i", points[ends], queries[active[row]])
        all_far = np.concatenate([far[active], new_far], axis=1)
        order = np.argpartition(all_far, beam, axis=1)[:, :beam] if all_far.shape[1] > beam else np.argsort(all_far, axis=1)
        order = np.take_along_axis(order, np.argsort(np.take_along_axis(all_far, order, axis=1), axis=1), axis=1)
        far[active] = np.take_along_axis(all_far, order, axis=1)
        found[active] = np.take_along_axis(np.concatenate([found[active], next_], axis=1), order, axis=1)
        waits[active] = np.take_along_axis(np.concatenate([waits[active], new], axis=1), order, axis=1)
        active = active[waits[active].any(axis=1)]
    return np.where(np.isfinite(far), found, -1), far


def prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each point of ``of`` among its ``candidates`` (-1: none)."""
    near = points[candidates]
    far = np.square(near - points[of][:, None]).sum(axis=2)
    far[(candidates < 0) | (candidates == of[:, None])] = np.inf
    out = np.full((len(of), degree), -1)
    row = np.arange(len(of))
    for k in range(degree):
        best = far.argmin(axis=1)
        left = np.isfinite(far[row, best])
        if not left.any():
            break
        out[left, k] = candidates[left, best[left]]
        between = np.square(near - near[row, best][:, None]).sum(axis=2)
        far[RELAX * between <= far] = np.inf
        far[row, best] = np.inf
    return out


def grow(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The graph over ``points``, all of the same length, and where searches start: the middle and a few random points.

    Points join in batches that double up to ``BATCH``.
    """
    edges = np.full((len(points), degree), -1)
    start = int(np.square(points - points.mean(axis=0)).sum(axis=1).argmin())
    order = np.random.default_rng(5).permutation(len(points))
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < len(order):
        new = order[done:done + min(BATCH, done)]
        near, _ = walk(points, edges, order[:min(done, ENTRIES)], points[new], beam)
        edges[new] = prune(points, new, near, degree)
        # Neighbours link back; whoever has too many then is pruned again.
        source = np.repeat(new, degree)
        target = edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(ends), int(count.max())), -1)
        back[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        both = np.concatenate([edges[ends], back], axis=1)
        size = (both >= 0).sum(axis=1)
        few = size <= degree
        packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
        edges[ends[few]] = packed[few, :degree]
        for wide in np.array_split(np.flatnonzero(~few), max(1, (~few).sum() // BATCH)):
            if len(wide):
                edges[ends[wide]] = prune(points, ends[wide], packed[wide, :int(size[wide].max())], degree)
        done += len(new)
    return edges, order[:ENTRIES]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(len(column), -1).astype(np.float64)


def _build(table: pa.Table) -> pa.Table:
    vectors = _matrix(table.column("embedding"))
    scaled = vectors / np.sqrt(np.square(vectors).sum(axis=1).max())
    edges, entries = grow(np.column_stack([scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]))
    return pa.table({"shard": table.column("shard")[:1], "entries": pa.array([entries]), "ids": pa.array([table.column("ids").to_pylist()]),
                     "points": pa.array([vectors.tobytes()], pa.binary()), "edges": pa.array([edges.astype(np.int32).tobytes()], pa.binary())})


def _search(k: int):
    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(queries) and len(index):
            ids = index.column("ids")[0].as_py()
            points = np.frombuffer(index.column("points")[0].as_py(), np.float64).reshape(len(ids), -1)
            edges = np.frombuffer(index.column("edges")[0].as_py(), np.int32).reshape(len(ids), -1)
            entries = np.array(index.column("entries")[0].as_py())
            vectors = _matrix(queries.column("embedding"))
            names = queries.column("vec_id").to_pylist()
            for first in range(0, len(names), BATCH):
                part = vectors[first:first + BATCH]
                near, _ = walk(points, edges, entries, part, max(QUERY_BEAM, 2 * k))
                exact = np.einsum("ijk,ik->ij", points[near], part)
                for name, found, score in zip(names[first:first + BATCH], near.tolist(), exact.tolist()):
                    best = sorted((-s, i) for p, s in zip(found, score) if p >= 0 for i in ids[p] if i != name)[:k]
                    for column, values in zip(out, ([name] * len(best), [i for _, i in best], [-s for s, _ in best])):
                        column += values
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: no NULL or non-finite component, not all zero, as long as most others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, work_dir: str, k: int = K,
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both have ``vec_id`` and ``embedding``. Nearness is the inner product; equal ones go by the smaller id, and a
    query never finds its own id. Vectors that cannot be compared (see :func:`usable`) take no part on either side.
    Equal vectors are one point of the graph, with the ``k + 1`` smallest of their ids; no more can be among the
    nearest ``k``.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = (usable(vectors).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
              .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    points = workspace.materialize(spark, points, workspace.sub(work_dir, "points"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    points = points.withColumn("lengths", F.round(F.log(squares) / (2 * math.log(LENGTHS))).cast("int"))
    shards, ranges = 0, []
    for lengths, n in sorted(points.groupBy("lengths").count().collect()):
        parts = -(-n // shard_rows)
        ranges.append((lengths, shards, parts))
        shards += parts
    dealt = points.join(F.broadcast(spark.createDataFrame(ranges, "lengths int, first int, parts int")), "lengths").select(
        "embedding", "ids", (F.col("first") + F.pmod(F.xxhash64("embedding"), F.col("parts"))).cast("int").alias("shard"))
    index = workspace.materialize(
        spark, dealt.groupBy("shard").applyInArrow(_build, "shard int, entries array<long>, ids array<array<long>>, points binary, edges binary"),
        workspace.sub(work_dir, "index"))
    asked = usable(queries).dropDuplicates(["vec_id"])
    parts = max(1, -(-asked.count() // QUERY_ROWS))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1)))))
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = asked.groupBy("shard", "part").cogroup(spread.groupBy("shard", "part")).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
