"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import workspace


def connected(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``: bigint) with the smallest node it is connected to: ``node``, ``root``.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the longest chain. Each step
    is a partial aggregate and a join, so a node with very many neighbours is
    reduced before it is shuffled, and its join can be split. Every round is
    written to ``work_dir`` and read back, so a lost executor costs one round.
    The joins ask for a merge: packed in its file, even a long table of links
    looks small enough to be sent whole to every task.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = workspace.materialize(spark, pairs, workspace.sub(work_dir, "edges"))
    seen, step = None, 0
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low.hint("merge"), "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")).distinct()
        pairs = workspace.materialize(spark, small, workspace.sub(work_dir, f"round_{step}"))
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
