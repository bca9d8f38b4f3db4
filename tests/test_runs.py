"""End-to-end runs: a research run writes every table it changes, schedules run what is due, scans check types."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas, workspace
from shelfscope.operators import listings
from shelfscope.plans import jobs, research, schedule
from shelfscope.plans.ingest import create_catalog
from shelfscope.sources.tables import read_table

AS_OF = dt.datetime(2027, 1, 1)


def test_research_run_writes_its_tables(spark, sf_small):
    t = research.Tables.load(spark, sf_small)
    out = workspace.new_run_dir(spark, "test_research")
    result = research.research_run(spark, t, out, None, AS_OF, limit=50)
    ledger = result.ledger.collect()
    newest = t.sessions.agg(F.max("id")).first()[0]
    assert len(ledger) == 1 and ledger[0].id == newest and ledger[0].status == "completed"
    assert ledger[0].completed_at == AS_OF and ledger[0].products_found > 0
    products, metrics = result.products, result.metrics
    added = spark.read.parquet(workspace.sub(out, "ingest/new_products")).count()
    assert products.count() == t.products.count() + added
    assert spark.read.parquet(workspace.sub(out, "scoring/merged_day")).where("date_analyzed <> '2027-01-01'").count() == 0
    assert products.groupBy("id").count().where("count > 1").count() == 0
    today = metrics.where(F.col("date_analyzed") == F.lit("2027-01-01").cast("date"))
    assert today.count() == 50 and today.groupBy("product_id").count().where("count > 1").count() == 0
    assert metrics.groupBy("id").count().where("count > 1").count() == 0
    outbox = spark.read.parquet(workspace.sub(out, "outbox")).collect()
    assert len(outbox) == 1 and outbox[0].channel == "research" and '"status":"completed"' in outbox[0].payload
    notice = result.notification.first()
    assert notice.workflow_id.startswith("research_") and len(notice.top_opportunities) <= 5


def test_schedule_runs_what_is_due(spark, sf_small):
    assert schedule.due_entries(dt.datetime(2027, 1, 4, 10, 0)) == ["weekly", "hourly"]
    assert schedule.due_entries(dt.datetime(2027, 1, 1, 9, 0)) == ["daily", "hourly"]
    assert schedule.due_entries(dt.datetime(2027, 1, 1, 9, 30)) == []
    assert schedule.latest_due(AS_OF) == [("daily", dt.datetime(2026, 12, 31, 9)), ("weekly", dt.datetime(2026, 12, 28, 10)),
                                          ("hourly", AS_OF)]
    rows = jobs.scheduled_research(spark, sf_small, dt.datetime(2027, 1, 1, 9, 0)).collect()
    assert [r.entry for r in rows] == ["daily", "weekly", "hourly"]
    assert rows[0].run_id == read_table(spark, sf_small, "research_sessions").agg(F.max("id")).first()[0] + 1


def test_scan_rejects_mismatched_types(spark):
    folder = workspace.new_run_dir(spark, "test_scan")
    bad = spark.createDataFrame([(1, "t", "eBay", 1.5)], "id int, title string, platform string, price double")
    bad.write.parquet(workspace.sub(folder, "products.parquet"))
    with pytest.raises(ValueError, match="category"):
        jobs.scan_products(spark, folder)


def test_preset_run_has_one_row_per_card_and_category(spark):
    """One page of two cards, one catalogue of one product and one delivered row, in four categories."""
    def table(name, rows):
        fields = schemas.TABLES[name].fields
        return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], schemas.TABLES[name])

    card = ('<div class="s-item__wrapper"><h3 class="s-item__title">{0}</h3><span class="s-item__price">$5</span>'
            '<a class="s-item__link" href="u{0}"></a></div>')
    sessions = table("research_sessions", [])
    session = schedule.preset_session(sessions, ["mug"], AS_OF)
    url = listings.search_urls(listings.search_plan(session)).where("platform = 'ebay'").first().url
    shared = {"run_id": 1, "keyword": "mug", "status": 200, "fetched_at": AS_OF}
    captures = table("captures", [
        {"capture_id": 1, "source": "ebay", "url": url, "category": "x", "body": card.format("a") + card.format("b"), **shared},
        # Made-up pages of last week and of tomorrow answer the same search, but not in this run's day.
        {"capture_id": 3, "source": "ebay", "url": url, "category": "x", "body": card.format("old"), **shared,
         "fetched_at": AS_OF - dt.timedelta(days=7)},
        {"capture_id": 4, "source": "ebay", "url": url, "category": "x", "body": card.format("late"), **shared,
         "fetched_at": AS_OF + dt.timedelta(days=1)},
        {"capture_id": 2, "source": "shopify", "url": "http://s/products.json", "body": '{"products":[{"title":"c"}]}', **shared}])
    delivered = table("listings", [
        {"arrival_seq": 1, "run_id": 1, "source": "amazon", "title": "d", "platform": "Amazon", "collected_at": AS_OF - age}
        for age in (dt.timedelta(hours=1), dt.timedelta(days=2))])
    stores = table("stores", [{"niche": "mug", "position": 1, "store_name": "s", "url": "http://s/"}])
    t = research.Tables(table("products", []), table("product_metrics", []), table("responses", []), delivered, captures,
                        stores, sessions)
    out = workspace.new_run_dir(spark, "test_preset")
    row = schedule.run_preset(spark, t, "daily", ["mug"], ["A", "B", "C", "D"], 1, AS_OF, out).first()
    union = spark.read.parquet(workspace.sub(out, "union")).groupBy("title").count().collect()
    assert {r.title: r["count"] for r in union} == {"a": 4, "b": 4, "c": 4, "d": 1}
    assert row.products_found == 13
    assert spark.read.parquet(workspace.sub(out, "ingest/new_products")).count() == 4


def made_up_model(system, prompt, options):
    """A made-up model for the test: every reply scores 9, advice says so."""
    if "competition_level" in prompt:
        return "Highly Recommended: made-up advice for the test."
    return "Score: 9"


def test_research_run_with_model_passes(spark, sf_small):
    t = research.Tables.load(spark, sf_small)
    out = workspace.new_run_dir(spark, "test_research_model")
    metrics = research.research_run(spark, t, out, None, AS_OF, limit=20, model=made_up_model).metrics
    store = spark.read.schema(schemas.RESPONSES).parquet(workspace.sub(out, "responses"))
    fresh = store.where(F.col("model") == "llama3")
    assert fresh.where(F.col("task") == "recommendation").count() > 0
    today = metrics.where(F.col("date_analyzed") == F.lit("2027-01-01").cast("date")).collect()
    assert len(today) == 20 and all(r.ai_recommendation for r in today)
    again = research.Tables.load(spark, sf_small)
    research.research_run(spark, again, workspace.new_run_dir(spark, "test_research_model"), None, AS_OF, limit=20,
                          model=made_up_model, standing=research.Standing(replies=workspace.sub(out, "responses")))
    assert spark.read.schema(schemas.RESPONSES).parquet(workspace.sub(out, "responses")).count() == store.count()


def test_conform_keywords_rules(spark):
    from shelfscope.operators import conform
    rows = [(1, "mug", "eBay", None, None, "up", None, None), (2, None, None, None, None, None, None, AS_OF),
            (3, "k" * 201, None, None, None, None, None, AS_OF), (None, "x", None, None, None, None, None, AS_OF)]
    df = spark.createDataFrame(rows, schemas.KEYWORDS)
    got = {r.keyword: (r.reject_reason, r.created_at) for r in conform.conform_keywords(df, AS_OF).collect()}
    assert got["mug"] == (None, AS_OF) and got[None] == ("missing_keyword", AS_OF)
    assert got["k" * 201][0] == "too_long" and got["x"][0] == "missing_id"


def test_scoring_rewrites_only_todays_partition(spark, sf_small):
    import os
    t = research.Tables.load(spark, sf_small)
    out = workspace.new_run_dir(spark, "test_day_partition")
    path = workspace.sub(out, "metrics")
    research.write_metrics_table(t.metrics, path)
    local = path.removeprefix("file:")

    def other_days():
        found = {}
        for d in os.listdir(local):
            if d.startswith("date_analyzed=") and d != "date_analyzed=2027-01-01":
                for f in os.listdir(os.path.join(local, d)):
                    found[(d, f)] = os.path.getmtime(os.path.join(local, d, f))
        return found

    before = other_days()
    rows, summary, _ = research.score_due_products(spark, t.products, t.metrics, t.responses,
                                                   workspace.sub(out, "run"), AS_OF, 40, metrics_path=path)
    assert other_days() == before
    after = research.read_metrics_table(spark, path)
    today = after.where(F.col("date_analyzed") == F.lit("2027-01-01").cast("date"))
    assert today.select("product_id").distinct().count() >= 40
    assert after.count() == t.metrics.count() + today.count() - t.metrics.where(
        F.col("date_analyzed") == F.lit("2027-01-01").cast("date")).count()
    assert summary.first().total_analyzed == 40 == rows.count()


def test_scoring_twice_gives_the_same_rows(spark, sf_small):
    from tests.compare import rows_of_spark
    t = research.Tables.load(spark, sf_small)
    seen = []
    for _ in range(2):
        out = workspace.new_run_dir(spark, "test_score_twice")
        rows, _, metrics = research.score_due_products(spark, t.products, t.metrics, t.responses, out, AS_OF, 60)
        seen.append((rows_of_spark(rows, rows.columns), rows_of_spark(metrics, metrics.columns)))
    assert seen[0] == seen[1]


def test_standing_tables_are_updated_in_place(spark, sf_small):
    t = research.Tables.load(spark, sf_small)
    base = workspace.new_run_dir(spark, "test_standing")
    standing = research.Standing(*(workspace.sub(base, name) for name in ("catalogue", "metrics", "pages")))
    create_catalog(t.products, standing.catalog)
    research.write_metrics_table(t.metrics, standing.metrics)
    first = research.research_run(spark, t, workspace.sub(base, "first"), None, AS_OF, 20, standing=standing)
    apart = research.research_run(spark, t, workspace.sub(base, "apart"), None, AS_OF, 20)
    for name in ("products", "metrics"):
        assert getattr(first, name).drop("tags", "image_urls").exceptAll(getattr(apart, name).drop("tags", "image_urls")).count() == 0
        assert getattr(first, name).count() == getattr(apart, name).count()
    products, pages = first.products.count(), spark.read.parquet(standing.pages).count()
    assert pages > 0
    second = research.research_run(spark, t, workspace.sub(base, "second"), None, AS_OF, 20, standing=standing)
    assert second.products.count() == products and spark.read.parquet(standing.pages).count() == pages
