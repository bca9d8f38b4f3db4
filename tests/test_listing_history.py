"""Price periods and catalogue refresh on hand-worked listings."""

import datetime as dt
from decimal import Decimal

from shelfscope import schemas, workspace
from shelfscope.operators import conform, listing_history
from shelfscope.plans import jobs
from tests.test_scoring import products

START = dt.datetime(2026, 12, 1)


def checked(spark, rows):
    """Checked listings from (arrival, title, hours after the start, price, currency, sales) tuples."""
    data = [{"arrival_seq": a, "title": t, "platform": "eBay", "collected_at": START + dt.timedelta(hours=h),
             "price": None if p is None else float(p), "currency": c, "sales_count": s} for a, t, h, p, c, s in rows]
    return conform.conform_listings(spark.createDataFrame(
        [tuple(r.get(f.name) for f in schemas.LISTINGS.fields) for r in data], schemas.LISTINGS))


def test_prices_that_return_start_a_new_period(spark):
    rows = [(1, "cup", 0, 5, "usd", None), (2, "cup", 30, 5, None, None), (2, "cup", 30, 5, None, None), (3, "cup", 31, 0, None, None),
            (4, "cup", 32, 6, None, None), (5, "cup", 60, 5, None, None), (6, "cup", 60, 5, "EUR", None), (7, "Cup", 1, 9, None, None)]
    got = sorted((r.title, r.period, float(r.price), r.currency, (r.valid_from - START).seconds // 3600 + 24 * (r.valid_from - START).days,
                  r.valid_to is None, r.listing_count) for r in listing_history.price_history(checked(spark, rows)).collect())
    assert got == [("Cup", 1, 9, "USD", 1, True, 1), ("cup", 1, 5, "USD", 0, False, 2), ("cup", 2, 6, "USD", 32, False, 1),
                   ("cup", 3, 5, "USD", 60, False, 1), ("cup", 4, 5, "EUR", 60, True, 1)]
    assert listing_history.price_history(checked(spark, rows).where("false")).count() == 0


def test_a_refreshed_catalogue_needs_no_refresh(spark):
    stored = products(spark, [(1, "eBay", 5, 10, None, "cup", None), (2, "eBay", 5, 10, None, "pot", None), (3, "eBay", 5, 10, None, "pan", None)])
    rows = checked(spark, [(1, "cup", 1, 6, "EUR", 12), (2, "cup", 2, 0, "EUR", None), (3, "pot", 3, 7, "EUR", None), (4, "pan", -1, 9, None, 99)])
    once = listing_history.refreshed_products(stored, rows)
    got = {r.id: (r.refreshed, r.price, r.currency, r.sales_count, r.previous_price) for r in once.collect()}
    five = Decimal("5.00")
    assert got == {1: (True, five, None, 10, five), 2: (True, Decimal("7.00"), "EUR", 10, five), 3: (False, five, None, 10, five)}
    again = listing_history.refreshed_products(once.select(*stored.columns), rows)
    assert again.where("refreshed").count() == 0


def test_the_whole_catalogue_is_written(spark, sf_small):
    out = workspace.new_run_dir(spark, "test_refresh")
    changed = jobs.refresh_catalog(spark, sf_small, out)
    written, stored = spark.read.parquet(workspace.sub(out, "products")), jobs.scan_products(spark, sf_small)
    ids = changed.select("id")
    assert written.schema.names == stored.schema.names and written.count() == stored.count() and ids.count() > 0
    assert written.join(ids, "id", "left_anti").exceptAll(stored.join(ids, "id", "left_anti")).count() == 0
