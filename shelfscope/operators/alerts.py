"""Opportunity alerts: one monitoring poll, the replay of every hourly poll, and alert payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import config
from shelfscope.functions import timeutil
from shelfscope.operators import reports

ALERT_FIELDS = ["title", "platform", "opportunity_score", "ai_recommendation"]


def opportunity_monitor(scored: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """One poll at ``as_of``: a single alert row listing the recent high opportunities, or no row at all."""
    rows = reports.recent_high_opportunities(scored, as_of)
    folded = rows.agg(
        F.count(F.lit(1)).cast("int").alias("opportunities_found"),
        reports.ordered_list("rank", ALERT_FIELDS, "products"))
    return folded.where(F.col("opportunities_found") > 0).select(
        F.lit("high_opportunity").alias("alert_type"), timeutil.ntz(as_of).alias("alert_time"),
        "opportunities_found", "products")


def alert_outbox_rows(alerts: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Outbox rows (channel ``alerts``) for alert rows: ``channel, created_at, payload``."""
    payload = F.to_json(F.struct(
        F.col("alert_type"), F.col("alert_time").cast("string").alias("timestamp"),
        F.col("opportunities_found"), F.col("products")), {"ignoreNullFields": "false"})
    return alerts.select(F.lit("alerts").alias("channel"), timeutil.ntz(as_of).alias("created_at"),
                         payload.alias("payload"))


def hourly_alert_backfill(products: DataFrame, metrics: DataFrame, k: int = config.ALERT_TOP_K,
                          threshold=config.ALERT_THRESHOLD) -> DataFrame:
    """For every whole hour, the alert its poll would have sent given the rows existing then.

    A product and one of its high-scoring metrics rows qualify at hour ``h``
    when the product was created within the hour before ``h`` and the metrics
    row existed at ``h``: at most two hours per pair, generated directly. The
    top ``k`` per hour uses a per-group limit, so a busy hour never ships all
    of its pairs to one task.
    """
    p = products.select(F.col("id").alias("product_id"), "title", "platform", F.col("created_at").alias("p_created"))
    m = metrics.where((F.col("opportunity_score") >= F.lit(threshold)) & F.col("product_id").isNotNull()).select(
        F.col("id").alias("metric_id"), F.col("product_id").alias("m_pid"), "opportunity_score",
        "ai_recommendation", F.col("created_at").alias("m_created"))
    pairs = p.join(m, p["product_id"] == m["m_pid"])
    first = timeutil.ceil_hour(F.greatest(F.col("p_created"), F.col("m_created")))
    last = timeutil.floor_hour(F.col("p_created") + F.expr("INTERVAL 1 HOUR"))
    hours = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).otherwise(F.array())
    polled = pairs.select("*", F.explode(hours).alias("poll_time"))
    order = Window.partitionBy("poll_time").orderBy(
        F.col("opportunity_score").desc(), F.col("product_id").asc(), F.col("metric_id").asc())
    ranked = polled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("poll_time", F.col("rank").cast("int").alias("rank"), "product_id", "title", "platform",
                         "opportunity_score", "ai_recommendation")
