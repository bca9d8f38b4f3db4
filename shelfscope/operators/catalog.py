"""Catalogue upkeep: inserting new products, upserting metrics, retention and the re-scoring queue.

Parquet tables support neither MERGE nor DELETE, so every operator here is a
pure function from the old table (and new input) to new rows or a new table.
Callers append the result or write it to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import config, schemas
from shelfscope.functions import timeutil
from shelfscope.operators import conform, ordering

PRODUCT_COLUMNS = [f.name for f in schemas.PRODUCTS.fields]
RECORD_COLUMNS = [c for c in PRODUCT_COLUMNS if c not in ("id", "created_at", "updated_at")]
METRIC_COLUMNS = [f.name for f in schemas.PRODUCT_METRICS.fields]


def _ts(value: dt.datetime) -> Column:
    return timeutil.ntz(value)


def _days_before(as_of: dt.datetime, days: int):
    return _ts(as_of) - F.make_dt_interval(F.lit(days))


def first_arrivals(accepted_rows: DataFrame) -> DataFrame:
    """The row with the smallest ``arrival_seq`` per exact ``(title, platform)`` key.

    A partial aggregate: a key repeated by many rows is reduced on the map side
    before the shuffle, so a hot key costs no more than any other.
    """
    others = [c for c in accepted_rows.columns if c not in ("title", "platform", "arrival_seq")]
    best = accepted_rows.groupBy("title", "platform").agg(F.min(F.struct("arrival_seq", *others)).alias("r"))
    return best.select("title", "platform", "r.*")


def new_keys(accepted_rows: DataFrame, products: DataFrame) -> DataFrame:
    """First arrivals of the keys that the catalogue does not hold yet (exact comparison)."""
    firsts = first_arrivals(accepted_rows)
    stored = products.select("title", "platform")
    return firsts.join(stored, ["title", "platform"], "left_anti")


def next_id(products: DataFrame) -> DataFrame:
    """One row, ``next_id``: max(id) + 1, or 1 for an empty catalogue."""
    return products.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("next_id"))


def insert_new_products(products: DataFrame, conformed: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF,
                        first_id: DataFrame | None = None) -> DataFrame:
    """New catalogue rows for accepted listing keys absent from ``products``; the first arrival wins.

    ``conformed`` is the output of :func:`conform.conform_listings`. Ids are
    consecutive from ``first_id`` (one row, ``next_id``; by default max(id) + 1), in key order. Existing products
    never change.
    """
    fresh = new_keys(conform.accepted(conformed), products)
    numbered = ordering.number_ids(fresh, [F.col("title"), F.col("platform")],
                                  next_id(products) if first_id is None else first_id)
    return numbered.select(
        "id", *RECORD_COLUMNS,
        _ts(as_of).alias("created_at"), _ts(as_of).alias("updated_at"))


def ingest_counts(conformed: DataFrame, products: DataFrame) -> DataFrame:
    """Per run: listing rows, errors, stored (skipped duplicates included), inserted, duplicates and success rate."""
    fresh = new_keys(conform.accepted(conformed), products)
    inserted = fresh.groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted"))
    per_run = conformed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("errors"))
    joined = per_run.join(inserted, "run_id", "left")
    stored = F.col("listing_rows") - F.col("errors")
    ins = F.coalesce(F.col("inserted"), F.lit(0))
    return joined.select(
        "run_id", "listing_rows", stored.alias("products_stored"), "errors", ins.cast("bigint").alias("inserted"),
        (stored - ins).alias("duplicates"),
        F.when(F.col("listing_rows") == 0, F.lit(0.0))
        .otherwise(stored * F.lit(100.0) / F.col("listing_rows")).alias("success_rate"))


def upsert_metrics(metrics: DataFrame, incoming: DataFrame | None = None) -> DataFrame:
    """Replay metrics rows as upserts on ``(product_id, date_analyzed)``; one row per key.

    The earliest row (created_at, then id) keeps ``id``, ``created_at`` and
    ``keyword_difficulty``; the latest supplies the six value columns, NULLs
    included. Rows with NULL ``product_id`` never conflict. Both ends are
    partial aggregates, so a heavily repeated key collapses before the shuffle.
    """
    rows = metrics if incoming is None else metrics.unionByName(incoming.select(*METRIC_COLUMNS))
    solo = F.when(F.col("product_id").isNull(), F.col("id"))
    values = ["trend_score", "competition_level", "profit_potential", "market_demand", "ai_recommendation",
              "opportunity_score"]
    merged = rows.groupBy("product_id", "date_analyzed", solo.alias("_solo")).agg(
        F.min(F.struct("created_at", "id", "keyword_difficulty")).alias("first"),
        F.max(F.struct("created_at", "id", *values)).alias("last"))
    return merged.select(
        F.col("first.id").alias("id"), "product_id", "date_analyzed",
        F.col("last.trend_score").alias("trend_score"),
        F.col("last.competition_level").alias("competition_level"),
        F.col("last.profit_potential").alias("profit_potential"),
        F.col("last.market_demand").alias("market_demand"),
        F.col("first.keyword_difficulty").alias("keyword_difficulty"),
        F.col("last.ai_recommendation").alias("ai_recommendation"),
        F.col("last.opportunity_score").alias("opportunity_score"),
        F.col("first.created_at").alias("created_at"))


def purge_plan(products: DataFrame, metrics: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF,
               days: int = config.RETENTION_DAYS, threshold=config.WINNING_THRESHOLD) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Retention: ``(deleted_ids, kept_products, kept_metrics)``.

    A product is deleted when it is older than ``days`` (strictly) and no
    metrics row of it ever scored ``threshold`` or more. Its metrics rows go
    with it; rows with NULL ``product_id`` stay.
    """
    protected = (metrics.where((F.col("opportunity_score") >= F.lit(threshold)) & F.col("product_id").isNotNull())
                 .select(F.col("product_id").alias("id")).distinct())
    old = products.where(F.col("created_at") < _days_before(as_of, days))
    deleted = old.select("id").join(protected, "id", "left_anti").distinct()
    kept_products = products.join(deleted, "id", "left_anti")
    kept_metrics = metrics.join(deleted.select(F.col("id").alias("product_id")), "product_id", "left_anti") \
        .select(*metrics.columns)
    return deleted.select(F.col("id").alias("product_id")), kept_products, kept_metrics


def products_due(products: DataFrame, metrics: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF,
                 limit: int | None = config.DEFAULT_DUE_LIMIT) -> DataFrame:
    """Products never scored or with any metrics row older than seven days, once per such row, newest first."""
    m = metrics.select(F.col("id").alias("metric_id"), F.col("product_id").alias("_pid"),
                       F.col("created_at").alias("_mc"))
    joined = products.join(m, products["id"] == m["_pid"], "left")
    due = joined.where(F.col("metric_id").isNull() | (F.col("_mc") < _days_before(as_of, config.RESCORE_AFTER_DAYS)))
    ordered = due.orderBy(F.col("created_at").desc(), F.col("id").asc(), F.col("metric_id").asc_nulls_first())
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("id", "title", "platform", "category", "price", "created_at")


def products_due_latest(products: DataFrame, metrics: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF,
                        limit: int | None = config.DEFAULT_DUE_LIMIT) -> DataFrame:
    """Products never scored or whose newest score is over seven days old, each once, newest first, with ``position``."""
    newest = (metrics.where(F.col("product_id").isNotNull())
              .groupBy(F.col("product_id").alias("_pid")).agg(F.max("created_at").alias("_last")))
    joined = products.join(newest, products["id"] == newest["_pid"], "left")
    due = joined.where(F.col("_pid").isNull() | (F.col("_last") < _days_before(as_of, config.RESCORE_AFTER_DAYS)))
    cols = [c for c in products.columns]
    order = [F.col("created_at").desc(), F.col("id").asc()]
    if limit is not None:
        from pyspark.sql import Window
        top = due.select(*cols).orderBy(*order).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ordering.number_rows(due.select(*cols), order).withColumn("position", F.col("position").cast("int"))
