"""Mixing sources to target weights by hash thresholds.

Every document has a fixed random hash. A source that must give part of its
words gives the documents whose hash lies below a threshold. The threshold
comes from histograms: words are summed by source and hash bucket, the bucket
in which the budget runs out is cut into finer buckets, and so on. Nothing is
sorted, and a source may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.operators import ordering

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Each of LEVELS histograms splits its bucket in 2**LEVEL_BITS.
LEVEL_BITS = 12
LEVELS = 4


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words between ASCII white space) and ``place`` (a hash of id and text, 48 bits)."""
    bits = LEVEL_BITS * LEVELS
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "place": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - bits)})


def source_targets(spark: SparkSession, sizes: DataFrame, work_dir: str, weights: tuple = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source_size`` and ``target``, its share of all words.

    Sources in code point order (NULL last) weigh ``weights``, repeating. No target exceeds ``most`` times its
    source's size; what is left over goes to the others by weight, again and again until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = ordering.number_rows(totals, [F.col("source").asc_nulls_last()], "n", start=0)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights)).cast("int"))
    weighed = workspace.materialize(spark, numbered.select("source", "source_size", weight.alias("weight")),
                                    workspace.sub(work_dir, "sources"))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(rate) >= F.col("source_size") * most
        n, held, free = weighed.agg(F.count_if(full), F.sum(F.when(full, F.col("source_size") * most)),
                                    F.sum(F.when(~full, F.col("weight")))).first() if rate else (
            0, 0, weighed.agg(F.sum("weight")).first()[0])
        if n == capped or not free:
            break
        rate, capped = (total - (held or 0)) / free, n
    return weighed.select("source", "source_size", F.least(
        F.col("weight") * F.lit(rate), F.col("source_size") * F.lit(float(most))).alias("target"))


def mix_plan(spark: SparkSession, sizes: DataFrame, work_dir: str, weights: tuple = WEIGHTS,
             most: int = MOST_COPIES) -> DataFrame:
    """Per source, how to reach its target: every document ``copies`` times, and once more if ``place < threshold``."""
    targets = source_targets(spark, sizes, work_dir, weights, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("copies", copies).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("bucket"))
    state = workspace.materialize(spark, state, workspace.sub(work_dir, "level_0"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        finer = F.shiftright("place", shift)
        s = state.select(F.col("source").alias("s"), F.col("bucket").alias("b"))
        inside = sizes.join(s, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright(finer, LEVEL_BITS) == F.col("b")))
        sums = inside.groupBy("source", finer.alias("finer")).agg(F.sum("size").alias("words"))
        upto = sums.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("finer")))
        # The first bucket that the budget does not cover; past the last one, all are covered.
        s = state.select(F.col("source").alias("s"), "budget")
        cut = (upto.join(s, F.col("source").eqNullSafe(F.col("s")))
               .groupBy("source").agg(
                   F.min(F.when(F.col("upto") > F.col("budget"), F.struct("finer", "upto", "words"))).alias("open"),
                   F.max("finer").alias("last"), F.sum("words").alias("all")))
        cut = cut.select(F.col("source").alias("s"), F.coalesce("open.finer", F.col("last") + 1).alias("finer"),
                         F.coalesce(F.col("open.upto") - F.col("open.words"), "all").alias("before"),
                         F.coalesce("open.words", F.lit(0)).alias("words"))
        state = state.drop("words").join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("budget") - F.coalesce("before", F.lit(0))).alias("budget"),
            F.coalesce("finer", F.shiftleft("bucket", LEVEL_BITS)).alias("bucket"), "words")
        state = workspace.materialize(spark, state, workspace.sub(work_dir, f"level_{level}"))
    # The last bucket holds one document, or rows equal in id and text: in if that comes nearer to the target.
    nearer = (F.col("words") > 0) & (F.col("budget") * 2 >= F.col("words"))
    return state.select("source", "source_size", "target", "copies",
                        (F.col("bucket") + F.coalesce(nearer, F.lit(False)).cast("long")).alias("threshold"))


def with_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of :func:`sized` with their source's ``source_size`` and ``target``, and the ``copies`` the mix takes."""
    p = plan.withColumnsRenamed({"source": "plan_source", "copies": "all_copies"})
    copies = (F.col("all_copies") + (F.col("place") < F.col("threshold")).cast("long")).cast("int")
    return (sizes.join(p, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("copies", copies).drop("plan_source", "all_copies", "threshold"))


def mix_sources(spark: SparkSession, docs: DataFrame, work_dir: str, weights: tuple = WEIGHTS,
                most: int = MOST_COPIES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    Reads ``doc_id``, ``text`` and ``source``. A NULL text has no words; NULL is a source like any other. Whole
    documents are taken, so a source may miss its target by half of one document. Rows equal in id, text and source
    are taken alike. The result depends on the rows only, not on their order or partitions.
    """
    sizes = workspace.materialize(spark, sized(docs.select("doc_id", "text", "source")).drop("text"),
                                  workspace.sub(work_dir, "sizes"))
    mixed = with_copies(sizes, mix_plan(spark, sizes, work_dir, weights, most))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` as the mix takes them: a document taken twice appears twice, one not taken is gone."""
    sizes = workspace.materialize(spark, sized(docs.select("doc_id", "text", "source")).drop("text"),
                                  workspace.sub(work_dir, "sizes"))
    plan = mix_plan(spark, sizes, work_dir)
    packed = sized(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row")))
    taken = with_copies(packed, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
