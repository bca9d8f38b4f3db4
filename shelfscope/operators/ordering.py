"""Distributed numbering: consecutive positions and ids without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import workspace

def number_rows(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None,
                start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order`` (which must be a total order).

    The rows are range-partitioned on ``order``; each partition is numbered on
    its own and shifted by the sizes of the partitions before it, so no task
    ever holds more than its own range. The partitioned rows are written to
    the shared folder first: range bounds are sampled anew whenever Spark
    evaluates the partitioning, and both steps must see the same ones.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = workspace.materialize(spark, df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()),
                                   workspace.new_run_dir(spark, "numbering"))
    return _numbered(ranged, order, name, start)


def _numbered(parted: DataFrame, order: list[Column], name: str, start: int) -> DataFrame:
    """Number rows by ``_part``, then ``order``; ``_part`` must come out the same in every evaluation."""
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(start - 1)).cast("long")) \
        .drop("_part", "_local", "_off")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df`` (the one row is broadcast)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


# Buckets that new ids are numbered in; each holds a small share of even a very large insert.
ID_BUCKETS = 4096


def number_ids(df: DataFrame, key: list[Column], base: DataFrame, name: str = "id") -> DataFrame:
    """Give every row a new id, consecutive from ``base``'s ``next_id``; ``key`` must be unique.

    Rows are numbered within buckets of the key's hash. The hash is the same
    in every evaluation, so the ids are too, and nothing is sampled or sorted
    as a whole.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(ID_BUCKETS)).cast("int"))
    numbered = with_scalars(_numbered(parted, key, "_pos", 1), base)
    return numbered.withColumn(name, (F.col("next_id") + F.col("_pos") - 1).cast("long")).drop("_pos", "next_id")
