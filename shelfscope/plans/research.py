"""The research run and its pieces: scoring the due batch, notifications, the run ledger and schedules.

A research run collects listings from captured pages and delivered rows,
stores the new products, scores the batch of products due for analysis,
builds the market report, sends the completion notification to the outbox
and records the run. All tables it changes are written under its own folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import config, schemas, workspace
from shelfscope.functions import timeutil
from shelfscope.operators import catalog, listings, ordering, reports, scoring
from shelfscope.plans.ingest import ingest
from shelfscope.sources import pages
from shelfscope.sources.tables import read_table


@dataclass
class Tables:
    """The stored tables one run reads."""
    products: DataFrame
    metrics: DataFrame
    responses: DataFrame
    listings: DataFrame
    captures: DataFrame
    stores: DataFrame
    sessions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Tables":
        def t(n):
            return read_table(spark, data_dir, n)
        return cls(t("products"), t("product_metrics"), t("responses"), t("listings"), t("captures"), t("stores"),
                   t("research_sessions"))


# ---------------------------------------------------------------- scoring the due batch

def scored_batch(products: DataFrame, metrics: DataFrame, responses: DataFrame,
                 as_of: dt.datetime = config.DEFAULT_AS_OF, limit: int | None = config.RESEARCH_BATCH_LIMIT) -> DataFrame:
    """The due batch (newest first, ``position`` from 1), each product fully analysed against the whole catalogue."""
    batch = catalog.products_due_latest(products, metrics, as_of, limit)
    analysed = scoring.analyze(batch, responses, catalog=products)
    return analysed.withColumn("tier", scoring.tier_expr(F.col("opportunity_score")))


def _round2(c: str) -> Column:
    return F.round(F.col(c), 2).cast("decimal(5,2)")


def batch_rows(batch: DataFrame) -> DataFrame:
    """The scored batch in the stored metrics layout: one row per product."""
    return batch.select(
        F.col("id").alias("product_id"),
        _round2("trend_exact").alias("trend_score"), "competition_level",
        _round2("profit_score_exact").alias("profit_potential"),
        _round2("demand_exact").alias("market_demand"), "opportunity_score", "tier")


def new_metrics_rows(batch: DataFrame, metrics: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Metrics rows dated ``date(as_of)`` for the batch, with new ids after the table's largest."""
    rows = batch.select(
        F.col("id").alias("product_id"), F.to_date(timeutil.ntz(as_of)).alias("date_analyzed"),
        _round2("trend_exact").alias("trend_score"), "competition_level",
        _round2("profit_score_exact").alias("profit_potential"), _round2("demand_exact").alias("market_demand"),
        F.lit(None).cast("decimal(5,2)").alias("keyword_difficulty"), "ai_recommendation", "opportunity_score",
        timeutil.ntz(as_of).alias("created_at"))
    numbered = ordering.number_ids(rows, [F.col("product_id")], catalog.next_id(metrics))
    return numbered.select(*[f.name for f in schemas.PRODUCT_METRICS.fields])


def apply_batch(metrics: DataFrame, fresh: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The metrics table after upserting ``fresh``: the touched keys merged, every other row unchanged."""
    day = F.to_date(timeutil.ntz(as_of))
    keys = fresh.select(F.col("product_id").alias("_k")).distinct()
    tagged = metrics.join(keys, metrics["product_id"] == keys["_k"], "left")
    touched = tagged.where(F.col("_k").isNotNull() & (F.col("date_analyzed") == day)).drop("_k")
    untouched = tagged.where(F.col("_k").isNull() | (F.col("date_analyzed") != day)
                             | F.col("date_analyzed").isNull()).drop("_k")
    merged = catalog.upsert_metrics(touched, fresh)
    return untouched.select(*merged.columns).unionByName(merged)


def batch_summary(batch: DataFrame) -> DataFrame:
    """Exactly one row: the batch size and its high, medium and low tier counts (zeros for an empty batch)."""
    return batch.agg(
        F.count(F.lit(1)).alias("total_analyzed"),
        F.count_if(F.col("tier") == "high").alias("high_opportunity"),
        F.count_if(F.col("tier") == "medium").alias("medium_opportunity"),
        F.count_if(F.col("tier") == "low").alias("low_opportunity"))


def batch_recommendations(batch: DataFrame) -> DataFrame:
    """The batch's high-tier products in batch order: position, title, platform, score and advice."""
    return batch.where(F.col("tier") == "high").select(
        F.col("position").cast("int").alias("position"), F.col("title").alias("product"), "platform",
        F.col("opportunity_score").alias("score"), F.col("ai_recommendation").alias("recommendation"))


def write_metrics_table(df: DataFrame, path: str) -> None:
    """Write a metrics table partitioned by ``date_analyzed``, so one day can be replaced on its own.

    The rebalance hint lets adaptive execution write about one file per day
    while still splitting a day that holds an outsized share of the rows.
    """
    (df.select(*[f.name for f in schemas.PRODUCT_METRICS.fields]).hint("rebalance", "date_analyzed")
     .write.mode("overwrite").partitionBy("date_analyzed").parquet(path))


def read_metrics_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PRODUCT_METRICS).parquet(path).select(
        *[f.name for f in schemas.PRODUCT_METRICS.fields])


def upsert_day(spark: SparkSession, metrics_path: str, fresh: DataFrame, as_of: dt.datetime, staging: str) -> None:
    """Merge ``fresh`` rows (all dated ``date(as_of)``) into that day's partition of the table at ``metrics_path``.

    Only the one partition is read and rewritten: the merged day is staged
    first, then replaces the partition through dynamic partition overwrite.
    Every other day stays untouched on disk.
    """
    day = F.to_date(timeutil.ntz(as_of))
    today = read_metrics_table(spark, metrics_path).where(F.col("date_analyzed") == day)
    merged = workspace.materialize(spark, apply_batch(today, fresh, as_of), staging)
    (merged.select(*[f.name for f in schemas.PRODUCT_METRICS.fields]).hint("rebalance", "date_analyzed")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date_analyzed").parquet(metrics_path))


def score_due_products(spark: SparkSession, products: DataFrame, metrics: DataFrame, responses: DataFrame,
                       out_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                       limit: int | None = config.RESEARCH_BATCH_LIMIT,
                       metrics_path: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score the due batch and upsert today's rows; returns ``(scored rows, batch summary, metrics afterwards)``.

    ``metrics_path`` names a metrics table partitioned by ``date_analyzed``
    (see :func:`write_metrics_table`), updated in place: only today's partition
    is rewritten. Without one, ``metrics`` is read-only input; today's merged
    rows are kept in ``<out_dir>/merged_day`` and stand in for its own.
    """
    batch = workspace.materialize(spark, scored_batch(products, metrics, responses, as_of, limit).drop(
        "image_urls", "tags", "description"), workspace.sub(out_dir, "batch"))
    fresh = workspace.materialize(spark, new_metrics_rows(batch, metrics, as_of), workspace.sub(out_dir, "fresh"))
    if metrics_path is None:
        today = F.col("date_analyzed").eqNullSafe(F.to_date(timeutil.ntz(as_of)))
        merged = workspace.materialize(spark, apply_batch(metrics.where(today), fresh, as_of), workspace.sub(out_dir, "merged_day"))
        after = metrics.where(~today).select(*merged.columns).unionByName(merged)
    else:
        upsert_day(spark, metrics_path, fresh, as_of, workspace.sub(out_dir, "merged_day"))
        after = read_metrics_table(spark, metrics_path)
    summary = workspace.materialize(spark, batch_summary(batch), workspace.sub(out_dir, "batch_summary"))
    return batch_rows(batch), summary, after


# ---------------------------------------------------------------- notification and ledger

def session_of(sessions: DataFrame, run_id: int | None) -> DataFrame:
    """The session row of ``run_id``; the one with the largest id when none is given."""
    if run_id is not None:
        return sessions.where(F.col("id") == run_id)
    return sessions.orderBy(F.col("id").desc()).limit(1)


def workflow_id(created_at: Column) -> Column:
    return F.concat(F.lit("research_"), timeutil.epoch_seconds(created_at).cast("string"))


def run_notification(session: DataFrame, union: DataFrame, summary: DataFrame, report: DataFrame,
                     as_of: dt.datetime = config.DEFAULT_AS_OF, k: int = config.NOTIFICATION_TOP_K) -> DataFrame:
    """One row: the run's completion notice with its summary and first ``k`` top opportunities."""
    total = union.groupBy("run_id").agg(F.count(F.lit(1)).alias("total_products"))
    s = session.select(F.col("id").alias("run_id"), "created_at").join(total, "run_id", "left")
    facts = s.select(workflow_id(F.col("created_at")).alias("workflow_id"),
                     F.coalesce(F.col("total_products"), F.lit(0)).cast("bigint").alias("total_products"))
    facts = ordering.with_scalars(facts, summary.select(F.col("high_opportunity").alias("high_opportunities")))
    facts = ordering.with_scalars(facts, report.select(
        F.col("best_performing_platform").alias("top_platform"),
        F.slice("top_opportunities", 1, k).alias("top_opportunities")))
    return facts.select(
        "workflow_id", F.lit("completed").alias("status"), "total_products", "high_opportunities", "top_platform",
        timeutil.ntz(as_of).alias("completion_time"), "top_opportunities")


def notification_outbox_rows(notice: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Outbox rows (channel ``research``) for notification rows."""
    payload = F.to_json(F.struct(
        "workflow_id", "status", "top_opportunities",
        F.struct("total_products", "high_opportunities", "top_platform",
                 F.col("completion_time").cast("string").alias("completion_time")).alias("summary")),
        {"ignoreNullFields": "false"})
    return notice.select(F.lit("research").alias("channel"), timeutil.ntz(as_of).alias("created_at"),
                         payload.alias("payload"))


def run_ledger(sessions: DataFrame, union: DataFrame, products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every run's record, recomputed: its inputs, listings found, opportunities identified, status and times.

    ``products_found`` counts the run's listing rows before de-duplication;
    ``opportunities_identified`` counts the distinct catalogue products the
    run listed that have a metrics row scoring 7.0 or more. Listing keys are
    de-duplicated per run (a partial aggregate) before they meet the
    catalogue, so a key repeated by many rows is joined once.
    """
    found = union.groupBy("run_id").agg(F.count(F.lit(1)).alias("found"))
    winners = (metrics.where(F.col("opportunity_score") >= F.lit(config.WINNING_THRESHOLD))
               .select(F.col("product_id").alias("id")).distinct())
    winning_keys = products.join(winners, "id", "left_semi").select("title", "platform", "id")
    listed = union.select("run_id", "title", "platform").distinct()
    opp = (listed.join(winning_keys, ["title", "platform"])
           .groupBy("run_id").agg(F.countDistinct("id").alias("opp")))
    status = F.lower(F.col("status"))
    return (sessions.withColumnRenamed("id", "run_id").join(found, "run_id", "left").join(opp, "run_id", "left")
            .select(
                F.col("run_id").alias("id"),
                F.coalesce(F.col("session_name"), workflow_id(F.col("created_at"))).alias("session_name"),
                "platforms", "keywords_searched",
                F.coalesce(F.col("found"), F.lit(0)).cast("int").alias("products_found"),
                F.coalesce(F.col("opp"), F.lit(0)).cast("int").alias("opportunities_identified"),
                F.when(status.isin("completed", "failed", "running", "active"), status)
                .otherwise(F.col("status")).alias("status"),
                "created_at", "completed_at"))


# ---------------------------------------------------------------- the whole run

def run_union(t: Tables, sessions: DataFrame | None = None) -> DataFrame:
    """Every listing row reaching the given runs (all runs when None): extracted plus delivered.

    Captures and delivered rows are narrowed to the runs before any page is parsed.
    """
    caps, delivered = t.captures, t.listings
    if sessions is not None:
        ids = sessions.select(F.col("id").alias("run_id"))
        caps = caps.join(ids, "run_id", "left_semi")
        delivered = delivered.join(ids, "run_id", "left_semi")
    rows, _ = listings.collect_listings(caps, t.stores)
    return listings.union_listings(rows, delivered)


def _as_listings(collected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Extracted rows in the delivered-listings layout, arriving after the delivered rows.

    They arrive in fetch order, capture by capture and card by card
    (``capture_id``, ``position`` is unique), so the first arrival of a
    repeated key is always the same row.
    """
    base = delivered.agg(F.coalesce(F.max("arrival_seq"), F.lit(0)).alias("_base"))
    numbered = ordering.number_rows(collected, [F.col("capture_id"), F.col("position")], "_pos")
    numbered = ordering.with_scalars(numbered, base)
    cols = {f.name: F.lit(None).cast(f.dataType) for f in schemas.LISTINGS.fields}
    cols.update({c: F.col(c) for c in numbered.columns if c in cols})
    cols["arrival_seq"] = (F.col("_base") + F.col("_pos")).cast("long")
    cols["collected_at"] = F.lit(None).cast("timestamp_ntz")
    return numbered.select(*[cols[f.name].alias(f.name) for f in schemas.LISTINGS.fields])


@dataclass
class Standing:
    """Tables that runs keep up to date in place. Without a path, a run reads the stored table and keeps its changes apart.

    ``catalog``: started by :func:`shelfscope.plans.ingest.create_catalog`. ``metrics``: written by
    :func:`write_metrics_table`. ``pages``: parsed pages, started by the first run. ``replies``: model replies.
    """
    catalog: str | None = None
    metrics: str | None = None
    pages: str | None = None
    replies: str | None = None


@dataclass
class RunResult:
    ledger: DataFrame
    notification: DataFrame
    products: DataFrame
    metrics: DataFrame
    out_dir: str


def enrich_batch(spark: SparkSession, products: DataFrame, metrics: DataFrame, store_path: str, model,
                 as_of: dt.datetime, limit: int | None) -> DataFrame:
    """Ask the model about the due batch in two passes; returns the reply store afterwards.

    First the trend, demand and keyword prompts of batch products without a
    successful reply; then the advice prompts, which carry the signals scored
    from the first pass. Stored successes are never sent again.
    """
    from shelfscope.operators import enrichment
    batch = catalog.products_due_latest(products, metrics, as_of, limit)
    stored = spark.read.schema(schemas.RESPONSES).parquet(store_path)
    enrichment.enrich_products(spark, batch, stored, model, store_path, tasks=["trend", "demand", "keywords"])
    stored = spark.read.schema(schemas.RESPONSES).parquet(store_path)
    signals = scoring.analyze(batch, stored, catalog=products).select(
        "id", _round2("trend_exact").alias("trend_score"), "competition_level",
        _round2("profit_score_exact").alias("profit_potential"), _round2("demand_exact").alias("market_demand"))
    enrichment.enrich_products(spark, batch, stored, model, store_path, signals=signals, tasks=["recommendation"])
    return spark.read.schema(schemas.RESPONSES).parquet(store_path)


def research_run(spark: SparkSession, t: Tables, out_dir: str, run_id: int | None = None,
                 as_of: dt.datetime = config.DEFAULT_AS_OF, limit: int | None = config.RESEARCH_BATCH_LIMIT,
                 model=None, standing: Standing = Standing()) -> RunResult:
    """One research run end to end. It writes what it adds, never a whole table anew.

    New products and today's metrics rows go to the tables named in ``standing``; where it names none, they are kept
    under ``out_dir`` and the result's ``products`` and ``metrics`` join them to the stored rows. The quarantine, the
    outbox and the run's ledger row are written under ``out_dir``. With a ``model`` function the due batch is first
    enriched through the reply store (default: a copy of the stored replies under ``out_dir``); without one, stored
    replies are used.
    """
    stored_metrics = read_metrics_table(spark, standing.metrics) if standing.metrics else t.metrics
    session = workspace.materialize(spark, session_of(t.sessions, run_id), workspace.sub(out_dir, "session"))
    rid = session.select("id")
    caps = t.captures.join(rid.withColumnRenamed("id", "run_id"), "run_id", "left_semi")
    delivered = t.listings.join(rid.withColumnRenamed("id", "run_id"), "run_id", "left_semi")
    fetched = caps.where((F.col("status") == 200) & F.col("body").isNotNull())
    collected, rejects = listings.collect_listings(caps, t.stores, cards=pages.page_cards(fetched, standing.pages))
    collected = workspace.materialize(spark, collected, workspace.sub(out_dir, "collected"))
    rejects.write.mode("append").parquet(workspace.sub(out_dir, "rejects"))
    union = workspace.materialize(spark, listings.union_listings(collected, delivered), workspace.sub(out_dir, "union"))
    incoming = delivered.unionByName(_as_listings(collected, delivered))
    stored = ingest(spark, incoming, t.products, as_of, workspace.sub(out_dir, "ingest"), standing.catalog)
    products = stored.catalog
    replies = t.responses
    if model is not None:
        store = standing.replies or workspace.sub(out_dir, "responses")
        if not workspace.exists(spark, store):
            t.responses.write.parquet(store)
        replies = enrich_batch(spark, products, stored_metrics, store, model, as_of, limit)
    _, summary, metrics = score_due_products(spark, products, stored_metrics, replies, workspace.sub(out_dir, "scoring"),
                                             as_of, limit, standing.metrics)
    report = workspace.materialize(spark, reports.market_report(reports.scored_products(products, metrics), as_of),
                                   workspace.sub(out_dir, "report"))
    notice = workspace.materialize(spark, run_notification(session, union, summary, report, as_of),
                                   workspace.sub(out_dir, "notification"))
    notification_outbox_rows(notice, as_of).write.mode("append").parquet(workspace.sub(out_dir, "outbox"))
    ledger = run_ledger(session, union, products, metrics).withColumns(
        {"status": F.lit("completed"), "completed_at": timeutil.ntz(as_of)})
    ledger = workspace.materialize(spark, ledger, workspace.sub(out_dir, "research_sessions"))
    return RunResult(ledger, notice, products, metrics, out_dir)
