"""Jobs that read the stored tables from a folder and run one operator chain each.

Every function takes a ``SparkSession`` and the folder holding the tables
(one ``<name>.parquet`` per table) and returns a DataFrame. Jobs that also
write tables (quarantines, the catalogue, the outbox) put them under
``out_dir``, by default a fresh folder inside the session's shared checkpoint
folder, and return a result read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import config, workspace
from shelfscope.functions import text
from shelfscope.operators import catalog, competition, conform, listing_history, reports, scoring
from shelfscope.sources.tables import read_table, scan_products as _scan


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- sources

def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue, unchanged, with its declared types."""
    return _scan(spark, data_dir)


# ---------------------------------------------------------------- text

def key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the key terms of its title used to find competitors."""
    p = _t(spark, data_dir, "products")
    return p.select("id", text.key_terms(F.col("title")).alias("terms"))


def extract_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every stored trend or demand reply."""
    r = _t(spark, data_dir, "responses")
    rows = r.where(F.col("task").isin("trend", "demand") & F.col("response").isNotNull())
    return rows.select("prompt_hash", "answered_at", "task", text.extract_score(F.col("response")).alias("score"))


def extract_commercial_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial value of every stored keyword reply."""
    r = _t(spark, data_dir, "responses")
    rows = r.where((F.col("task") == "keywords") & F.col("response").isNotNull())
    return rows.select("prompt_hash", "answered_at",
                       text.extract_commercial_value(F.col("response")).alias("commercial_value"))


def extract_keywords(spark: SparkSession, data_dir: str, markers=("primary", "secondary", "long-tail")) -> DataFrame:
    """Keyword phrases of every stored keyword reply, once per section marker."""
    r = _t(spark, data_dir, "responses")
    rows = r.where((F.col("task") == "keywords") & F.col("response").isNotNull()).select(
        "prompt_hash", "answered_at", "response")
    per_marker = [rows.select("prompt_hash", "answered_at", F.lit(m).alias("marker"),
                              text.extract_keywords(F.col("response"), m).alias("keywords")) for m in markers]
    out = per_marker[0]
    for df in per_marker[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------- scoring

def trend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.trend_score(_t(spark, data_dir, "products"), _t(spark, data_dir, "responses"))


def market_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.market_demand(_t(spark, data_dir, "products"), _t(spark, data_dir, "responses"))


def profit_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.profit_potential(_t(spark, data_dir, "products"))


def competitor_count(spark: SparkSession, data_dir: str, cap: int | None = config.DEFAULT_COMPETITOR_CAP) -> DataFrame:
    return competition.competitor_count(_t(spark, data_dir, "products"), cap)


def competitor_count_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.competitor_count(_t(spark, data_dir, "products"), None)


def competition_level(spark: SparkSession, data_dir: str, cap: int | None = config.DEFAULT_COMPETITOR_CAP) -> DataFrame:
    return competition.competition_level(_t(spark, data_dir, "products"), cap)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.similar_products(_t(spark, data_dir, "products"))


def opportunity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.opportunity_score(_t(spark, data_dir, "products"), _t(spark, data_dir, "responses"))


def opportunity_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.opportunity_tier(_t(spark, data_dir, "product_metrics"))


def analyze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.analyze_products(_t(spark, data_dir, "products"), _t(spark, data_dir, "responses"))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.recommendations(_t(spark, data_dir, "products"), _t(spark, data_dir, "responses"))


def keyword_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.keyword_analysis(_t(spark, data_dir, "responses"))


# ---------------------------------------------------------------- reports

def _scored(spark, data_dir, latest=False):
    p, m = _t(spark, data_dir, "products"), _t(spark, data_dir, "product_metrics")
    return reports.scored_products_latest(p, m) if latest else reports.scored_products(p, m)


def scored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir)


def scored_products_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, latest=True)


def winning_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.winning_products(_t(spark, data_dir, "products"), _t(spark, data_dir, "product_metrics"))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.platform_summary(_scored(spark, data_dir))


def platform_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.platform_performance(_scored(spark, data_dir))


def trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trending_categories(_scored(spark, data_dir))


def top_opportunities(spark: SparkSession, data_dir: str, k: int = config.TOP_OPPORTUNITIES_K) -> DataFrame:
    return reports.top_opportunities(_scored(spark, data_dir), k)


def recent_high_opportunities(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return reports.recent_high_opportunities(_scored(spark, data_dir), as_of)


def market_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return reports.market_report(_scored(spark, data_dir), as_of)


def market_report_latest(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return reports.market_report(_scored(spark, data_dir, latest=True), as_of)


# ---------------------------------------------------------------- catalogue

def conform_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked listing rows; rejected rows are written to ``<out_dir>/quarantine``."""
    out = out_dir or workspace.new_run_dir(spark, "conform_listings")
    checked = workspace.materialize(spark, conform.conform_listings(_t(spark, data_dir, "listings")),
                                    workspace.sub(out, "checked"))
    conform.write_quarantine(checked, workspace.sub(out, "quarantine"))
    return checked


def conform_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.new_run_dir(spark, "conform_metrics")
    checked = workspace.materialize(
        spark, conform.conform_metrics(_t(spark, data_dir, "product_metrics"), _t(spark, data_dir, "products"), as_of),
        workspace.sub(out, "checked"))
    conform.write_quarantine(checked, workspace.sub(out, "quarantine"))
    return checked


def conform_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.new_run_dir(spark, "conform_products")
    checked = workspace.materialize(spark, conform.conform_products(_t(spark, data_dir, "products")),
                                    workspace.sub(out, "checked"))
    conform.write_quarantine(checked, workspace.sub(out, "quarantine"))
    return checked


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings_ops().normalize_listings(_t(spark, data_dir, "listings"))


def insert_new_products(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """New catalogue rows from the delivered listings; also appended to a catalogue copy under ``out_dir``."""
    from shelfscope.plans import ingest
    return ingest.ingest(spark, _t(spark, data_dir, "listings"), _t(spark, data_dir, "products"), as_of,
                         out_dir or workspace.new_run_dir(spark, "insert_new_products")).new_products


def ingest_listings(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Validate, quarantine and insert the delivered listings; per-run counts."""
    from shelfscope.plans import ingest
    return ingest.ingest(spark, _t(spark, data_dir, "listings"), _t(spark, data_dir, "products"), as_of,
                         out_dir or workspace.new_run_dir(spark, "ingest_listings")).summary


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run ingest counts, computed without writing anything."""
    checked = conform.conform_listings(_t(spark, data_dir, "listings"))
    return catalog.ingest_counts(checked, _t(spark, data_dir, "products"))


def upsert_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The metrics history replayed as upserts, written to ``<out_dir>/product_metrics``."""
    out = out_dir or workspace.new_run_dir(spark, "upsert_metrics")
    merged = catalog.upsert_metrics(_t(spark, data_dir, "product_metrics"))
    return workspace.materialize(spark, merged, workspace.sub(out, "product_metrics"))


def refresh_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products brought up to date with their newest listing; the whole catalogue is written to ``<out_dir>/products``."""
    out = out_dir or workspace.new_run_dir(spark, "refresh_catalog")
    products = _t(spark, data_dir, "products")
    rows = workspace.materialize(spark, listing_history.refreshed_products(
        products, conform.conform_listings(_t(spark, data_dir, "listings"))), workspace.sub(out, "refreshed"))
    rows.select(*products.columns).write.parquet(workspace.sub(out, "products"))
    return rows.where("refreshed").select("id", "previous_price", "price", "currency", "sales_count", "rating",
                                          "review_count", "updated_at")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged price of every listed item."""
    return listing_history.price_history(conform.conform_listings(_t(spark, data_dir, "listings")))


def purge_old_products(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                       days: int = config.RETENTION_DAYS, out_dir: str | None = None) -> DataFrame:
    """Retention; returns the deleted ids.

    The kept products and metrics, and the number of deleted products (``deleted_count``), are written under
    ``out_dir``.
    """
    out = out_dir or workspace.new_run_dir(spark, "purge_old_products")
    deleted, kept_p, kept_m = catalog.purge_plan(_t(spark, data_dir, "products"),
                                                 _t(spark, data_dir, "product_metrics"), as_of, days)
    deleted = workspace.materialize(spark, deleted, workspace.sub(out, "deleted"))
    deleted.agg(F.count("*").alias("deleted_products")).write.mode("overwrite").parquet(workspace.sub(out, "deleted_count"))
    kept_p.write.mode("overwrite").parquet(workspace.sub(out, "products"))
    kept_m.write.mode("overwrite").parquet(workspace.sub(out, "product_metrics"))
    return deleted


def products_due(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                 limit: int | None = config.DEFAULT_DUE_LIMIT) -> DataFrame:
    return catalog.products_due(_t(spark, data_dir, "products"), _t(spark, data_dir, "product_metrics"), as_of, limit)


def products_due_latest(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                        limit: int | None = config.DEFAULT_DUE_LIMIT) -> DataFrame:
    due = catalog.products_due_latest(_t(spark, data_dir, "products"), _t(spark, data_dir, "product_metrics"),
                                      as_of, limit)
    return due.select("id", "title", "platform", "category", "price", "created_at", "position")


# ---------------------------------------------------------------- listings

def _listings_ops():
    from shelfscope.operators import listings
    return listings


def extract_sold_listings(spark: SparkSession, data_dir: str, limit: int | None = config.CARDS_PER_PAGE) -> DataFrame:
    return _listings_ops().extract_sold_listings(_t(spark, data_dir, "captures"), limit)


def extract_listing_cards(spark: SparkSession, data_dir: str, limit: int | None = config.CARDS_PER_PAGE) -> DataFrame:
    return _listings_ops().extract_listing_cards(_t(spark, data_dir, "captures"), limit)


def flatten_store_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue products of every fetched store catalogue; rejects are written to ``<out_dir>/rejects``."""
    from shelfscope.sources import store_catalog
    out = out_dir or workspace.new_run_dir(spark, "flatten_store_catalog")
    rows, rejects = store_catalog.flatten_store_catalog(_t(spark, data_dir, "captures"), _t(spark, data_dir, "stores"))
    rejects.write.mode("append").parquet(workspace.sub(out, "rejects"))
    return rows


def _page_cards(spark, data_dir, source):
    from shelfscope.sources import pages
    caps = _t(spark, data_dir, "captures")
    return pages.page_cards(caps.where(F.col("source") == source) if source else caps)


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings_ops().card_prices(_page_cards(spark, data_dir, None))


def parse_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings_ops().card_sales(_page_cards(spark, data_dir, "ebay"))


def parse_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings_ops().card_ratings(_page_cards(spark, data_dir, "etsy"))


def top_store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings_ops().top_store_products(_t(spark, data_dir, "stores"), _t(spark, data_dir, "captures"))


def collect_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listing rows of all captured pages and catalogues, written to ``<out_dir>/listings``; rejects beside them."""
    out = out_dir or workspace.new_run_dir(spark, "collect_listings")
    rows, rejects = _listings_ops().collect_listings(_t(spark, data_dir, "captures"), _t(spark, data_dir, "stores"))
    rejects.write.mode("append").parquet(workspace.sub(out, "rejects"))
    return workspace.materialize(spark, rows, workspace.sub(out, "listings"))


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    ops = _listings_ops()
    rows, _ = ops.collect_listings(_t(spark, data_dir, "captures"), _t(spark, data_dir, "stores"))
    return ops.union_listings(rows, _t(spark, data_dir, "listings"))


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings_ops().collection_summary(union_listings(spark, data_dir),
                                              _t(spark, data_dir, "research_sessions"))


def search_plan(spark: SparkSession, data_dir: str, categories: list[str] | None = None) -> DataFrame:
    return _listings_ops().search_plan(_t(spark, data_dir, "research_sessions"), categories)


def search_urls(spark: SparkSession, data_dir: str, auction_base: str = config.AUCTION_SEARCH_BASE,
                craft_base: str = config.CRAFT_SEARCH_BASE) -> DataFrame:
    ops = _listings_ops()
    return ops.search_urls(ops.search_plan(_t(spark, data_dir, "research_sessions")), auction_base, craft_base)


# ---------------------------------------------------------------- batches, alerts and runs

def _research():
    from shelfscope.plans import research
    return research


def _batch(spark, data_dir, as_of, limit):
    p = _t(spark, data_dir, "products")
    return _research().scored_batch(p, _t(spark, data_dir, "product_metrics"), _t(spark, data_dir, "responses"),
                                    as_of, limit)


def score_due_products(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                       limit: int | None = config.RESEARCH_BATCH_LIMIT, out_dir: str | None = None) -> DataFrame:
    """Score the due batch; the upserted metrics table and the batch counts are written under ``out_dir``."""
    out = out_dir or workspace.new_run_dir(spark, "score_due_products")
    rows, _, _ = _research().score_due_products(
        spark, _t(spark, data_dir, "products"), _t(spark, data_dir, "product_metrics"),
        _t(spark, data_dir, "responses"), out, as_of, limit)
    return rows


def batch_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                  limit: int | None = config.DEFAULT_DUE_LIMIT) -> DataFrame:
    return _research().batch_summary(_batch(spark, data_dir, as_of, limit))


def batch_recommendations(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                          limit: int | None = config.DEFAULT_DUE_LIMIT) -> DataFrame:
    return _research().batch_recommendations(_batch(spark, data_dir, as_of, limit))


def opportunity_monitor(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """One monitoring poll; an alert payload is appended to ``<out_dir>/outbox`` only when there is an alert."""
    from shelfscope.operators import alerts
    out = out_dir or workspace.new_run_dir(spark, "opportunity_monitor")
    alert = workspace.materialize(spark, alerts.opportunity_monitor(_scored(spark, data_dir), as_of),
                                  workspace.sub(out, "alert"))
    if not alert.isEmpty():
        alerts.alert_outbox_rows(alert, as_of).write.mode("append").parquet(workspace.sub(out, "outbox"))
    return alert


def hourly_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfscope.operators import alerts
    return alerts.hourly_alert_backfill(_t(spark, data_dir, "products"), _t(spark, data_dir, "product_metrics"))


def run_notification(spark: SparkSession, data_dir: str, run_id: int | None = None,
                     as_of: dt.datetime = config.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The completion notice of run ``run_id`` (default: the newest); its JSON goes to ``<out_dir>/outbox``."""
    r = _research()
    t = r.Tables.load(spark, data_dir)
    out = out_dir or workspace.new_run_dir(spark, "run_notification")
    session = workspace.materialize(spark, r.session_of(t.sessions, run_id), workspace.sub(out, "session"))
    union = r.run_union(t, session)
    summary = r.batch_summary(r.scored_batch(t.products, t.metrics, t.responses, as_of, config.RESEARCH_BATCH_LIMIT))
    report = reports.market_report(reports.scored_products(t.products, t.metrics), as_of)
    notice = workspace.materialize(spark, r.run_notification(session, union, summary, report, as_of),
                                   workspace.sub(out, "notification"))
    r.notification_outbox_rows(notice, as_of).write.mode("append").parquet(workspace.sub(out, "outbox"))
    return notice


def run_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every run's record recomputed from the tables, written to ``<out_dir>/research_sessions``."""
    r = _research()
    t = r.Tables.load(spark, data_dir)
    out = out_dir or workspace.new_run_dir(spark, "run_ledger")
    ledger = r.run_ledger(t.sessions, r.run_union(t), t.products, t.metrics)
    return workspace.materialize(spark, ledger, workspace.sub(out, "research_sessions"))


def research_run(spark: SparkSession, data_dir: str, run_id: int | None = None,
                 as_of: dt.datetime = config.DEFAULT_AS_OF, out_dir: str | None = None,
                 model=None, standing=None) -> DataFrame:
    """One research run end to end (default: the newest session); returns its ledger row.

    With ``model`` (a function ``(system, prompt, options) -> str``) the due
    batch is enriched through the reply store before it is scored. ``standing``
    (:class:`shelfscope.plans.research.Standing`) names tables to update in place.
    """
    r = _research()
    out = out_dir or workspace.new_run_dir(spark, "research_run")
    return r.research_run(spark, r.Tables.load(spark, data_dir), out, run_id, as_of,
                          model=model, standing=standing or r.Standing()).ledger


def scheduled_research(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """The daily, weekly and hourly entry points, each run as of its last due time up to ``as_of``; one row each."""
    from shelfscope.plans import schedule
    r = _research()
    out = out_dir or workspace.new_run_dir(spark, "scheduled_research")
    return schedule.run_entries(spark, r.Tables.load(spark, data_dir), schedule.latest_due(as_of), out)


# ---------------------------------------------------------------- prompts

def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, demand, recommendation and keyword prompts per product; the recommendation prompt carries the
    product's signals as scored with no stored replies."""
    from shelfscope.operators import enrichment
    p = _t(spark, data_dir, "products")
    empty = spark.createDataFrame([], _t(spark, data_dir, "responses").schema)
    signals = scoring.analyze_products(p, empty).select(
        "id", "trend_score", "competition_level", "profit_potential", "market_demand")
    return enrichment.build_prompts(p, signals)


def pending_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfscope.operators import enrichment
    return enrichment.pending_prompts(_t(spark, data_dir, "products"), _t(spark, data_dir, "responses"))


def audit_replies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored prompt with the outcome of its replies; those without a usable one are written to ``<out_dir>/queue``."""
    from shelfscope.operators import replies
    out = out_dir or workspace.new_run_dir(spark, "audit_replies")
    audited = workspace.materialize(spark, replies.audit_replies(_t(spark, data_dir, "prompts"), _t(spark, data_dir, "responses")),
                                    workspace.sub(out, "audited"))
    replies.to_send_again(audited).write.parquet(workspace.sub(out, "queue"))
    return audited


def conform_sessions(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Run records checked against the sessions table's defaults and lengths; rejects quarantined."""
    out = out_dir or workspace.new_run_dir(spark, "conform_sessions")
    checked = workspace.materialize(spark, conform.conform_sessions(_t(spark, data_dir, "research_sessions"), as_of),
                                    workspace.sub(out, "checked"))
    conform.write_quarantine(checked, workspace.sub(out, "quarantine"))
    return checked


def score_movers(spark: SparkSession, data_dir: str, k: int = config.TOP_OPPORTUNITIES_K) -> DataFrame:
    """Products whose opportunity score rose most between their two newest analyses."""
    return reports.score_movers(_t(spark, data_dir, "products"), _t(spark, data_dir, "product_metrics"), k)


def keyword_index(spark: SparkSession, data_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Every keyword with the products it was found for; also written as the keywords table under ``out_dir``."""
    out = out_dir or workspace.new_run_dir(spark, "keyword_index")
    return workspace.materialize(spark, scoring.keyword_index(_t(spark, data_dir, "responses"), _t(spark, data_dir, "products")),
                                 workspace.sub(out, "keywords"))


# ---------------------------------------------------------------- the same item on several platforms

def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the family of products whose titles say the same."""
    from shelfscope.operators import families
    return families.product_families(spark, _t(spark, data_dir, "products"), workspace.new_run_dir(spark, "product_families"))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families that sell at different prices on different platforms."""
    from shelfscope.operators import families
    return families.price_gaps(_t(spark, data_dir, "products"), product_families(spark, data_dir))
