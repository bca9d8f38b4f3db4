"""Scheduled entry points: the daily and weekly research runs and the hourly opportunity monitor.

A clock (cron, an orchestrator) calls :func:`run_due` with the current time;
it runs whatever is due then. The daily run (09:00) and the weekly run
(Mondays 10:00) use the preset keyword and category lists; the monitor runs
at every whole hour. A preset run is a new session whose searches are the
preset plan; it uses the captures of its own period, a day or a week, whose
address matches a planned search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import config, workspace
from shelfscope.functions import timeutil
from shelfscope.operators import alerts, listings, ordering, reports
from shelfscope.plans import research

DAILY_AT = dt.time(9, 0)
WEEKLY_AT = (0, dt.time(10, 0))  # Monday

RESULT = T.StructType([
    T.StructField("entry", T.StringType()), T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("run_id", T.LongType()), T.StructField("products_found", T.IntegerType()),
    T.StructField("opportunities_identified", T.IntegerType()), T.StructField("alerts_sent", T.IntegerType()),
])


def due_entries(as_of: dt.datetime) -> list[str]:
    """Entry points due at ``as_of``."""
    due = []
    if as_of.time() == DAILY_AT:
        due.append("daily")
    if as_of.weekday() == WEEKLY_AT[0] and as_of.time() == WEEKLY_AT[1]:
        due.append("weekly")
    if as_of.minute == 0 and as_of.second == 0 and as_of.microsecond == 0:
        due.append("hourly")
    return due


def preset_session(sessions: DataFrame, keywords: list[str], as_of: dt.datetime) -> DataFrame:
    """A new session row for a preset run: the next id, the default platforms and the preset keywords."""
    nxt = sessions.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    return nxt.select(
        "id", F.concat(F.lit("research_"), timeutil.epoch_seconds(timeutil.ntz(as_of)).cast("string")).alias("session_name"),
        F.array(*[F.lit(p) for p in config.DEFAULT_PLATFORMS]).alias("platforms"),
        F.array(*[F.lit(k) for k in keywords]).alias("keywords_searched"),
        F.lit(None).cast("int").alias("products_found"), F.lit(None).cast("int").alias("opportunities_identified"),
        F.lit("running").alias("status"), timeutil.ntz(as_of).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"))


def within(moment: Column, as_of: dt.datetime, days: int) -> Column:
    """Whether ``moment`` lies in the ``days`` up to ``as_of``."""
    now = timeutil.ntz(as_of)
    return (moment > now - F.make_dt_interval(F.lit(days))) & (moment <= now)


def preset_captures(t: research.Tables, session: DataFrame, categories: list[str], as_of: dt.datetime, days: int) -> DataFrame:
    """Captures of the ``days`` before ``as_of`` answering the preset plan's searches, once per category, as captures of the new run.

    Pages match a planned search by address, store catalogues by keyword.
    Every pair of capture and category gets an id of its own, in the order of
    the stored ones.
    """
    plan = listings.search_plan(session, categories)
    urls = listings.search_urls(plan).where(F.col("url").isNotNull())
    pages = plan.join(urls.select("run_id", "search_order", "url"), ["run_id", "search_order"]).select(
        "run_id", "category", "category_pos", "url").distinct()
    stores = plan.where(F.col("platform") == "shopify").select("run_id", "category_pos", "keyword").distinct()
    stored = t.captures.where(within(F.col("fetched_at"), as_of, days)).drop("run_id")
    found = stored.where(F.col("source") != "shopify").drop("category").join(pages, "url").unionByName(
        stored.where(F.col("source") == "shopify").join(stores, "keyword"))
    new_id = F.col("capture_id") * len(categories) + F.col("category_pos") - 1
    return found.withColumn("capture_id", new_id).select(*t.captures.columns)


def delivered_since(t: research.Tables, session: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows that adapters delivered in the ``days`` before ``as_of``, as rows of the new run."""
    rows = t.listings.where(within(F.col("collected_at"), as_of, days))
    return ordering.with_scalars(rows.drop("run_id"), session.select(F.col("id").alias("run_id"))).select(*t.listings.columns)


def run_preset(spark: SparkSession, t: research.Tables, entry: str, keywords: list[str], categories: list[str],
               days: int, as_of: dt.datetime, out_dir: str, standing: research.Standing = research.Standing()) -> DataFrame:
    session = workspace.materialize(spark, preset_session(t.sessions, keywords, as_of),
                                  workspace.sub(out_dir, "preset_session"))
    run_tables = research.Tables(t.products, t.metrics, t.responses, delivered_since(t, session, as_of, days),
                                 preset_captures(t, session, categories, as_of, days), t.stores, t.sessions.unionByName(session))
    ledger = research.research_run(spark, run_tables, out_dir, None, as_of, standing=standing).ledger
    return ledger.select(F.lit(entry).alias("entry"), timeutil.ntz(as_of).alias("run_at"), F.col("id").alias("run_id"),
                         "products_found", "opportunities_identified", F.lit(None).cast("int").alias("alerts_sent"))


def latest_due(as_of: dt.datetime) -> list[tuple[str, dt.datetime]]:
    """Each entry point with the last time at or before ``as_of`` that it was due."""
    hour = as_of.replace(minute=0, second=0, microsecond=0)
    week = [hour - dt.timedelta(hours=h) for h in range(7 * 24 + 1)]
    return [(entry, next(t for t in week if entry in due_entries(t))) for entry in ("daily", "weekly", "hourly")]


def run_due(spark: SparkSession, t: research.Tables, as_of: dt.datetime, out_dir: str,
            standing: research.Standing = research.Standing()) -> DataFrame:
    """Run every entry point due at ``as_of``; one result row per entry run."""
    return run_entries(spark, t, [(entry, as_of) for entry in due_entries(as_of)], out_dir, standing)


def run_entries(spark: SparkSession, t: research.Tables, entries: list[tuple[str, dt.datetime]], out_dir: str,
                standing: research.Standing = research.Standing()) -> DataFrame:
    """Run the given entry points, each as of its own time; one result row per entry run."""
    results = []
    for entry, as_of in entries:
        sub = workspace.sub(out_dir, entry)
        if entry == "daily":
            results.append(run_preset(spark, t, entry, config.DAILY_KEYWORDS, config.DAILY_CATEGORIES, 1, as_of, sub, standing))
        elif entry == "weekly":
            results.append(run_preset(spark, t, entry, config.WEEKLY_KEYWORDS, config.WEEKLY_CATEGORIES, 7, as_of, sub, standing))
        else:
            alert = workspace.materialize(
                spark, alerts.opportunity_monitor(reports.scored_products(t.products, t.metrics), as_of),
                workspace.sub(sub, "alert"))
            if not alert.isEmpty():
                alerts.alert_outbox_rows(alert, as_of).write.mode("append").parquet(workspace.sub(sub, "outbox"))
            counted = alert.agg(F.count(F.lit(1)).cast("int").alias("alerts_sent"))
            results.append(counted.select(
                F.lit(entry).alias("entry"), timeutil.ntz(as_of).alias("run_at"), F.lit(None).cast("long").alias("run_id"),
                F.lit(None).cast("int").alias("products_found"), F.lit(None).cast("int").alias("opportunities_identified"),
                "alerts_sent"))
    out = spark.createDataFrame([], RESULT)
    for r in results:
        out = out.unionByName(r)
    return out
