"""Every product's newest score, kept up to date as metrics rows arrive, and its moves between tiers.

Metrics rows may arrive up to ``delay`` late. Rows younger than that are held
back until the newest event time has passed them; then the moves they make are
appended to the table of changes for good. :func:`tier_changes` adds the moves
of the rows still held, so it is complete at any time.

Beside it, each product's newest metrics row is kept whole. The queue of products
due for scoring and the reports on newest scores read it in place of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import schemas, workspace
from shelfscope.functions import timeutil
from shelfscope.operators import reports, tiers
from shelfscope.sources import parts
from shelfscope.streaming.common import batch_dir, file_stream, run_available

KEY = ["product_id"]
NEWEST = T.StructType([*schemas.PRODUCT_METRICS.fields, T.StructField("last_scored", T.TimestampNTZType())])


def _newest(rows: DataFrame) -> DataFrame:
    """Each product's newest metrics row, and when any row of it was last written."""
    last = F.max("last_scored").alias("last_scored")
    return reports.newest_metrics(rows.drop("last_scored")).join(
        rows.groupBy("product_id").agg(last), "product_id").select(*NEWEST.names)


def stream_scores(spark: SparkSession, metrics_dir: str, state_dir: str, delay: dt.timedelta = dt.timedelta(hours=1)) -> None:
    """Process every metrics file landed in ``metrics_dir``. Call again after more files land.

    A row that arrives more than ``delay`` behind the newest one is left out of the changes if a later row of its
    product has settled by then. ``delay`` must be above zero.
    """
    newest_path, settled_path, held_path, changes_path = (
        workspace.sub(state_dir, name) for name in ("newest", "settled", "held", "changes"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        parts.write(_newest(batch.withColumn("last_scored", F.col("created_at"))), newest_path, epoch_id, KEY)
        waiting = tiers.usable_scores(batch)
        if epoch_id:
            waiting = waiting.unionByName(spark.read.schema(tiers.SCORES).parquet(batch_dir(held_path, epoch_id - 1)))
        waiting = workspace.materialize(spark, waiting, batch_dir(workspace.sub(state_dir, "waiting"), epoch_id))
        latest = waiting.agg(F.max("created_at")).first()[0]
        over = F.col("created_at") <= timeutil.ntz(latest - delay) if latest else F.lit(False)
        ready = waiting.where(over)
        known = tiers.newest_scores(parts.read(spark, settled_path, tiers.SCORES, epoch_id, ready, KEY))
        ready = tiers.later_than(ready, known)
        tiers.tier_changes(ready, known).write.mode("overwrite").parquet(batch_dir(changes_path, epoch_id))
        parts.write(tiers.newest_scores(ready), settled_path, epoch_id, KEY)
        # Last, since readers go by the newest batch found here.
        waiting.where(~over).write.mode("overwrite").parquet(batch_dir(held_path, epoch_id))

    stream = file_stream(spark, metrics_dir, schemas.PRODUCT_METRICS)
    run_available(stream.writeStream.foreachBatch(apply)
                  .option("checkpointLocation", workspace.sub(state_dir, "checkpoint")))


def _held(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame]:
    """The last finished micro-batch and the rows it held back. The newest usable row is always among them."""
    path = workspace.sub(state_dir, "held")
    if not workspace.exists(spark, path):
        return -1, spark.createDataFrame([], tiers.SCORES)
    held = spark.read.schema(T.StructType([*tiers.SCORES.fields, T.StructField("batch", T.IntegerType())])).parquet(path)
    last = held.agg(F.max("batch")).first()[0]
    last = -1 if last is None else last
    return last, held.where(F.col("batch") == last).drop("batch")


def tier_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every move between tiers so far, those of rows still held back included."""
    last, held = _held(spark, state_dir)
    known = tiers.newest_scores(parts.read(spark, workspace.sub(state_dir, "settled"), tiers.SCORES, last + 1, held, KEY))
    fresh = tiers.tier_changes(tiers.later_than(held, known), known)
    if last < 0:
        return fresh
    done = spark.read.schema(T.StructType([*fresh.schema.fields, T.StructField("batch", T.IntegerType())])).parquet(
        workspace.sub(state_dir, "changes")).where(F.col("batch") <= last)
    return done.drop("batch").unionByName(fresh)


def newest_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each product's newest metrics row, for :func:`reports.scored_products`."""
    return reports.newest_metrics(parts.read(spark, workspace.sub(state_dir, "newest"), NEWEST, keys=KEY).drop("last_scored"))


def last_scored(spark: SparkSession, state_dir: str) -> DataFrame:
    """When each product was last scored, as the metrics that :func:`catalog.products_due_latest` asks for."""
    rows = parts.read(spark, workspace.sub(state_dir, "newest"), NEWEST, keys=KEY)
    return rows.groupBy("product_id").agg(F.max("last_scored").alias("created_at"))


def merge(spark: SparkSession, state_dir: str) -> None:
    """Join the parts of past micro-batches, for instance once a day."""
    parts.merge(spark, workspace.sub(state_dir, "newest"), NEWEST, _newest, KEY)
    parts.merge(spark, workspace.sub(state_dir, "settled"), tiers.SCORES, tiers.newest_scores, KEY)
