"""Tables that a stream adds to in parts, one part per micro-batch.

A replayed batch replaces its own part, so nothing counts twice. What the parts
hold is meant to be folded together when it is read: sums are added up, of
several newest rows the newest stays. Any function will do that gives the same
result however the rows were split.

:func:`merge` folds all parts but the last into one table, so that readers need
not open every part there ever was. The last part stays apart because its batch
may still be replayed, and must then see the table as it was before.

With ``keys``, the rows of a part lie in buckets by a hash of these columns, and
readers that look for certain keys open only their buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfscope import workspace

# Fewer than a table has that is written once: every micro-batch may add a file to each.
BUCKETS = 32
LOG = "through long, name string"


def write(rows: DataFrame, path: str, batch: int, keys: list[str] | None = None) -> None:
    """Store ``rows`` as the part of micro-batch ``batch``, in place of an earlier try."""
    _put(rows, workspace.sub(path, f"parts/batch={batch}"), keys)


def read(spark: SparkSession, path: str, schema: StructType, before: int | None = None,
         wanted: DataFrame | None = None, keys: list[str] | None = None) -> DataFrame:
    """The rows of all parts, or of those before micro-batch ``before``; not folded beyond what was merged.

    With ``wanted``, only buckets that hold its ``keys`` are read: all rows with such a key, and others beside them.
    """
    through, merged = _merged(spark, path)
    found = [workspace.sub(path, "parts")] if workspace.exists(spark, workspace.sub(path, "parts")) else []
    rows = spark.createDataFrame([], schema)
    buckets = None
    if wanted is not None:
        # At most BUCKETS numbers.
        buckets = [r[0] for r in wanted.select(_bucket(keys).alias("bucket")).distinct().collect()]
    for place in [*found, *([merged] if merged else [])]:
        extra = [StructField("batch", IntegerType())] if place != merged else []
        extra += [StructField("bucket", IntegerType())] if keys else []
        stored = spark.read.schema(StructType([*schema.fields, *extra])).parquet(place)
        if place != merged:
            stored = stored.where(F.col("batch") > through)
            if before is not None:
                stored = stored.where(F.col("batch") < before)
        if buckets is not None:
            stored = stored.where(F.col("bucket").isin(buckets))
        rows = rows.unionByName(stored.select(*schema.names))
    return rows


def merge(spark: SparkSession, path: str, schema: StructType, fold: Callable[[DataFrame], DataFrame],
          keys: list[str] | None = None) -> None:
    """Fold all parts but the last into one table. Run it between two runs of the stream, not during one."""
    last = spark.read.schema("batch int").parquet(workspace.sub(path, "parts")).agg(F.max("batch")).first()[0]
    if last is None or last - 1 <= _merged(spark, path)[0]:
        return
    name = uuid.uuid4().hex
    _put(fold(read(spark, path, schema, before=last, keys=keys)), workspace.sub(path, f"merged/{name}"), keys)
    # Readers follow this log, so a merge that breaks off is never seen.
    (spark.createDataFrame([(last - 1, name)], LOG).coalesce(1)
     .write.mode("append").parquet(workspace.sub(path, "merges")))


def _bucket(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _put(rows: DataFrame, place: str, keys: list[str] | None) -> None:
    if keys:
        (rows.withColumn("bucket", _bucket(keys)).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(place))
    else:
        rows.write.mode("overwrite").parquet(place)


def _merged(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last micro-batch that was merged, and the folder of the merged table."""
    log = workspace.sub(path, "merges")
    if not workspace.exists(spark, log):
        return -1, None
    newest = spark.read.schema(LOG).parquet(log).agg(F.max(F.struct("through", "name"))).first()[0]
    return (newest["through"], workspace.sub(path, f"merged/{newest['name']}")) if newest else (-1, None)
