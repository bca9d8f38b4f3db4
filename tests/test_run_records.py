"""Run records, notices and keyword replies on small hand-worked tables."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfscope import schemas
from shelfscope.operators import listings, scoring
from shelfscope.plans import research

DAY = dt.datetime(2026, 12, 1)


@pytest.fixture
def table(spark):
    def make(name, rows):
        fields = schemas.TABLES[name].fields
        return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], schemas.TABLES[name])
    return make


@pytest.fixture
def sessions(table):
    return table("research_sessions", [
        {"id": 1, "session_name": "first", "platforms": ["eBay", "ebay", "Etsy"], "status": "COMPLETED", "created_at": DAY},
        {"id": 2, "platforms": [], "status": "odd", "created_at": DAY}])


@pytest.fixture
def union(table):
    """Two extracted rows and three delivered ones, a repeated row and one without a title among them."""
    extracted = table("listings", [{"run_id": 1, "source": "ebay", "title": "mug", "platform": "eBay", "currency": "USD"},
                                   {"run_id": 1, "source": "ebay", "title": "cup", "platform": "eBay", "currency": "USD"}])
    delivered = table("listings", [{"run_id": 1, "source": "ebay", "title": "mug", "platform": "eBay"},
                                   {"run_id": 1, "source": "amazon", "title": "pan", "platform": "Amazon", "currency": "EUR"},
                                   {"run_id": 1, "source": "ebay", "platform": "eBay"}])
    return listings.union_listings(extracted, delivered)


def test_union_keeps_every_row_and_its_origin(union):
    rows = sorted((r.origin, r.title or "", r.currency) for r in union.collect())
    assert rows == [("capture", "cup", "USD"), ("capture", "mug", "USD"),
                    ("delivered", "", "USD"), ("delivered", "mug", "USD"), ("delivered", "pan", "EUR")]


def test_collection_summary_counts_titles_per_requested_source(union, sessions):
    rows = {tuple(r) for r in listings.collection_summary(union, sessions).collect()}
    assert rows == {(1, "ebay", 3), (1, "etsy", 0), (1, None, 4), (2, None, 0)}


def test_ledger_counts_rows_and_distinct_winning_products(union, sessions, table):
    products = table("products", [{"id": 10, "title": "mug", "platform": "eBay"}, {"id": 11, "title": "cup", "platform": "eBay"},
                                  {"id": 12, "title": "pan", "platform": "Amazon"}, {"id": 13, "title": "jar", "platform": "eBay"}])
    scores = [(10, "7.00"), (10, "9.00"), (11, "6.99"), (12, "8.00"), (13, "9.00"), (None, "9.00")]
    metrics = table("product_metrics", [{"id": i, "product_id": p, "opportunity_score": Decimal(s)}
                                        for i, (p, s) in enumerate(scores)])
    first, second = research.run_ledger(sessions, union, products, metrics).orderBy("id").collect()
    assert (first.session_name, first.products_found, first.opportunities_identified, first.status) == ("first", 5, 2, "completed")
    seconds = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp())
    assert (second.session_name, second.products_found, second.opportunities_identified, second.status) == (
        f"research_{seconds}", 0, 0, "odd")


def test_notice_holds_the_first_opportunities_of_the_report(spark, union, sessions):
    summary = spark.createDataFrame([(9, 3, 4, 2)], "total_analyzed long, high_opportunity long, medium_opportunity long, low_opportunity long")
    report = spark.createDataFrame([("Etsy", [("a",), ("b",), ("c",)])],
                                   "best_performing_platform string, top_opportunities array<struct<title string>>")
    notice = research.run_notification(sessions.where("id = 1"), union, summary, report, DAY, k=2).collect()
    seconds = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp())
    assert [(r.workflow_id, r.status, r.total_products, r.high_opportunities, r.top_platform, r.completion_time,
             [t.title for t in r.top_opportunities]) for r in notice] == [
        (f"research_{seconds}", "completed", 5, 3, "Etsy", DAY, ["a", "b"])]


def test_keyword_analysis_reads_the_newest_successful_reply(table):
    # Model replies made up for this test.
    reply = ("Primary keywords:\nceramic mug\nSecondary keywords:\ngift idea\nLong-tail:\nhandmade mug for tea\n"
             "Commercial value: 8")
    later = DAY + dt.timedelta(days=1)
    rows = scoring.keyword_analysis(table("responses", [
        {"prompt_hash": "a", "product_id": 1, "task": "keywords", "response": "Primary:\nold phrase", "answered_at": DAY},
        {"prompt_hash": "b", "product_id": 1, "task": "keywords", "response": reply, "answered_at": later},
        {"prompt_hash": "c", "product_id": 1, "task": "keywords", "error": "timeout", "answered_at": later + dt.timedelta(days=1)},
        {"prompt_hash": "d", "product_id": 2, "task": "keywords", "error": "timeout", "answered_at": DAY},
        {"prompt_hash": "e", "product_id": 3, "task": "trend", "response": reply, "answered_at": DAY}])).collect()
    assert [tuple(r) for r in rows] == [(
        1, ["ceramic mug", "secondary keywords", "gift idea", "long", "tail"],
        ["gift idea", "long", "tail", "handmade mug for tea", "commercial value"],
        ["handmade mug for tea", "commercial value"], reply, 8.0)]
