"""Parquet tables that are looked up by key.

Rows lie in ``BUCKETS`` partitions by a hash of their key. A lookup reads only
the partitions that its keys fall into, and new rows are appended to theirs, so
a small change costs little however large the table. One writer at a time.

Many small appends leave many small files; :func:`compact` joins them, one
partition at a time. Ids come from a counter kept beside the rows, so that a new
one needs no look at the table either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfscope import workspace

BUCKETS = 256
# Readers of the table skip names that begin with an underscore.
COUNTER = "_next_id"


def bucket(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _with_bucket(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("bucket", IntegerType())])


def append(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Add ``rows``. The hint lets adaptive execution write about one file per bucket and split an outsized one."""
    (rows.withColumn("bucket", bucket(keys)).hint("rebalance", "bucket")
     .write.mode("append").partitionBy("bucket").parquet(path))


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The whole table; empty if it does not exist yet."""
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def matching(spark: SparkSession, path: str, schema: StructType, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The partitions that hold the keys of ``wanted``, whole: every row with such a key, and others beside it."""
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], schema)
    # At most BUCKETS numbers.
    buckets = [r[0] for r in wanted.select(bucket(keys).alias("bucket")).distinct().collect()]
    return (spark.read.schema(_with_bucket(schema)).parquet(path)
            .where(F.col("bucket").isin(buckets)).select(*schema.names))


def next_id(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``next_id``."""
    counter = spark.read.schema("next_id long").parquet(workspace.sub(path, COUNTER))
    return counter.agg(F.coalesce(F.max("next_id"), F.lit(1)).cast("long").alias("next_id"))


def append_with_ids(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Add ``rows``, whose ``id`` follows on from :func:`next_id`. The counter moves first, so no id is given twice."""
    counter = rows.agg((F.max("id") + 1).alias("next_id")).where("next_id is not null").coalesce(1)
    counter.write.mode("append").parquet(workspace.sub(path, COUNTER))
    append(rows, path, keys)


def compact(spark: SparkSession, path: str, schema: StructType, keys: list[str], staging: str, files: int = 8) -> int:
    """Rewrite every partition of more than ``files`` files; returns how many there were.

    The rows are staged before they replace the partition. Should the run break off in between, ``staging`` still
    holds them.
    """
    stored = spark.read.schema(_with_bucket(schema)).parquet(path)
    names = stored.select("bucket", F.input_file_name().alias("file")).distinct().groupBy("bucket").count()
    crowded = [r.bucket for r in names.where(F.col("count") > files).collect()]
    if crowded:
        staged = workspace.materialize(spark, stored.where(F.col("bucket").isin(crowded)).select(*schema.names), staging)
        (staged.withColumn("bucket", bucket(keys)).hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
    return len(crowded)
