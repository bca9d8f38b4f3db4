"""Continuous alerting: new products paired with high scores written within an hour of their creation.

Products and metrics rows are two streams with event time ``created_at`` and
a one-hour watermark. A stream-stream join with an event-time range keeps
only the state the hour needs. Pairs are appended to an alerts table, one
folder per micro-batch; the top 10 per one-hour window (by the metrics row's
time) are ranked when the table is read, and one JSON payload per window goes
to the outbox once the window has closed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope import config, schemas, workspace
from shelfscope.functions import timeutil
from shelfscope.streaming.common import batch_dir, file_stream, run_available

PAIR_COLUMNS = ["window_start", "product_id", "metric_id", "title", "platform", "opportunity_score",
                "ai_recommendation", "metric_time"]


def _pairs(products: DataFrame, metrics: DataFrame, delay: str, threshold) -> DataFrame:
    p = (products.select(F.col("id").alias("product_id"), "title", "platform",
                         timeutil.as_instant(F.col("created_at")).alias("p_time"))
         .withWatermark("p_time", delay))
    m = (metrics.where((F.col("opportunity_score") >= F.lit(threshold)) & F.col("product_id").isNotNull())
         .select(F.col("id").alias("metric_id"), F.col("product_id").alias("m_pid"), "opportunity_score",
                 "ai_recommendation", F.col("created_at").alias("metric_time"),
                 timeutil.as_instant(F.col("created_at")).alias("m_time"))
         .withWatermark("m_time", delay))
    joined = p.join(m, F.expr("product_id = m_pid AND m_time >= p_time AND m_time <= p_time + INTERVAL 1 HOUR"))
    return joined.select(timeutil.floor_hour(F.col("metric_time")).alias("window_start"), "product_id", "metric_id",
                         "title", "platform", "opportunity_score", "ai_recommendation", "metric_time")


def ranked_alerts(pairs: DataFrame, k: int = config.ALERT_TOP_K) -> DataFrame:
    """Top ``k`` pairs per window by score, then product id, then metric id."""
    order = Window.partitionBy("window_start").orderBy(
        F.col("opportunity_score").desc(), F.col("product_id").asc(), F.col("metric_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "product_id", "metric_id", "title",
                         "platform", "opportunity_score")


def read_pairs(spark: SparkSession, alerts_path: str) -> DataFrame:
    if not workspace.exists(spark, alerts_path):
        return spark.createDataFrame([], "window_start timestamp_ntz, product_id bigint, metric_id bigint, "
                                         "title string, platform string, opportunity_score decimal(5,2), "
                                         "ai_recommendation string, metric_time timestamp_ntz")
    return spark.read.parquet(alerts_path).select(*PAIR_COLUMNS)


def flush_payloads(spark: SparkSession, alerts_path: str, outbox_path: str, closed_before=None) -> None:
    """Append one payload per window not yet announced whose end is at or before ``closed_before``
    (every remaining window when None).

    An announced window is known by its own outbox row, so a payload and the
    record that it was sent cannot come apart.
    """
    pairs = read_pairs(spark, alerts_path)
    rows_path = workspace.sub(outbox_path, "rows")
    if workspace.exists(spark, rows_path):
        sent = spark.read.parquet(rows_path).select((F.col("created_at") - F.expr("INTERVAL 1 HOUR")).alias("window_start"))
        pairs = pairs.join(sent.distinct(), "window_start", "left_anti")
    if closed_before is not None:
        pairs = pairs.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= closed_before)
    top = ranked_alerts(pairs)
    fields = ["rank", "product_id", "title", "platform", "opportunity_score"]
    per_window = top.groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("alerts"))
    pending = workspace.sub(outbox_path, f"_pending/{uuid.uuid4().hex}")
    per_window = workspace.materialize(spark, per_window, pending)
    if per_window.isEmpty():
        return
    payload = F.to_json(F.struct(F.lit("high_opportunity").alias("alert_type"),
                                 F.col("window_start").cast("string").alias("window_start"),
                                 F.size("alerts").alias("opportunities_found"), F.col("alerts").alias("products")),
                        {"ignoreNullFields": "false"})
    sent_at = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    per_window.select(F.lit("alerts").alias("channel"), sent_at.alias("created_at"),
                      payload.alias("payload")).write.mode("append").parquet(rows_path)


def stream_alerts(spark: SparkSession, products_dir: str, metrics_dir: str, state_dir: str,
                  delay: str = "1 hour", threshold=config.ALERT_THRESHOLD) -> None:
    """Process every landed products and metrics file; pairs go to ``<state_dir>/alerts``, payloads to the outbox."""
    alerts_path = workspace.sub(state_dir, "alerts")
    outbox = workspace.sub(state_dir, "outbox")
    pairs = _pairs(file_stream(spark, products_dir, schemas.PRODUCTS),
                   file_stream(spark, metrics_dir, schemas.PRODUCT_METRICS), delay, threshold)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        workspace.materialize(spark, batch, batch_dir(alerts_path, epoch_id))

    query = run_available(pairs.writeStream.foreachBatch(apply).option("checkpointLocation", workspace.sub(state_dir, "checkpoint")))
    # Behind the watermark no pair can arrive any more, so these windows are complete in the table too.
    reached = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark")
    if reached:
        flush_payloads(spark, alerts_path, outbox, closed_before=timeutil.ntz(dt.datetime.fromisoformat(reached.rstrip("Z"))))


def alerts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ranked alerts: top 10 pairs per one-hour window."""
    return ranked_alerts(read_pairs(spark, workspace.sub(state_dir, "alerts")))
