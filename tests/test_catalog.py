"""Catalogue upkeep: idempotent ingest and upsert, retention and re-scoring boundaries, distributed numbering."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope import schemas, workspace
from shelfscope.operators import catalog, conform, ordering
from shelfscope.plans import jobs
from shelfscope.plans.ingest import create_catalog, ingest, read_catalog
from shelfscope.sources import keyed
from shelfscope.sources.tables import read_table

AS_OF = dt.datetime(2027, 1, 1)


def metrics(spark, rows):
    """Metrics rows from (id, product_id, days_old, score, created_minutes_offset) tuples."""
    data = []
    for mid, pid, days, score, minutes in rows:
        created = AS_OF - dt.timedelta(days=days) + dt.timedelta(minutes=minutes)
        data.append((mid, pid, created.date(), None, "Low", None, None, None, f"advice {mid}",
                     None if score is None else Decimal(score), created))
    return spark.createDataFrame(data, schemas.PRODUCT_METRICS)


def products(spark, ages):
    now = AS_OF
    data = [(i, f"t{i}", "eBay", None, None, None, None, None, None, None, None, None, None, None,
             now - dt.timedelta(days=d), now - dt.timedelta(days=d)) for i, d in ages.items()]
    return spark.createDataFrame(data, schemas.PRODUCTS)


def test_ingest_is_idempotent(spark, sf_small):
    listings = read_table(spark, sf_small, "listings")
    start = read_table(spark, sf_small, "products")
    out = workspace.new_run_dir(spark, "test_ingest")
    path = workspace.sub(out, "catalogue")
    create_catalog(start, path)
    first = ingest(spark, listings, None, AS_OF, out, path)
    added = first.new_products.count()
    assert added > 0
    catalogue = read_catalog(spark, path)
    assert catalogue.count() == start.count() + added
    assert catalogue.groupBy("title", "platform").count().where("count > 1").count() == \
        start.groupBy("title", "platform").count().where("count > 1").count()
    ids = [r.id for r in first.new_products.orderBy("id").collect()]
    top = start.agg(F.max("id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + added))
    again = ingest(spark, listings, None, AS_OF, workspace.new_run_dir(spark, "test_ingest"), path)
    assert again.new_products.count() == 0
    assert read_catalog(spark, path).count() == start.count() + added
    summary = first.summary.collect()
    assert sum(r.inserted for r in summary) == added
    assert all(r.products_stored == r.inserted + r.duplicates for r in summary)
    # A table that is only read gets the same new products, beside it.
    beside = ingest(spark, listings, start, AS_OF, workspace.new_run_dir(spark, "test_ingest"))
    assert beside.new_products.exceptAll(first.new_products).count() == 0
    assert beside.catalog.count() == start.count() + added


def test_lookups_read_only_their_buckets(spark):
    path = workspace.sub(workspace.new_run_dir(spark, "test_keyed"), "table")
    schema = StructType.fromDDL("id long, name string")
    assert keyed.read(spark, path, schema).count() == 0
    for k in range(3):
        keyed.append_with_ids(spark.range(100 * k + 1, 100 * k + 101).selectExpr("id", "concat('n', id) name"), path, ["name"])
    assert keyed.next_id(spark, path).first()[0] == 301
    found = keyed.matching(spark, path, schema, spark.createDataFrame([("n7",), ("n250",), ("new",)], "name string"), ["name"])
    assert {7, 250} <= {r.id for r in found.collect()} and found.count() < 20
    assert len(found.inputFiles()) > 0 and "PartitionFilters: [bucket" in found._jdf.queryExecution().toString()
    before = sorted(keyed.read(spark, path, schema).collect())
    assert keyed.compact(spark, path, schema, ["name"], workspace.new_run_dir(spark, "test_keyed"), files=2) > 0
    assert sorted(keyed.read(spark, path, schema).collect()) == before
    assert keyed.next_id(spark, path).first()[0] == 301


def test_first_arrival_wins_and_rejects(spark):
    def row(seq, run, title, platform, price):
        return (seq, run, "ebay", title, platform, None, price) + (None,) * 9 + (AS_OF,)

    rows = [row(1, 1, "Mug", "eBay", 5.0), row(2, 1, "Mug", "eBay", 9.0), row(3, 2, "x" * 501, "eBay", 1.0),
            row(4, 2, "Big", "eBay", 1e12), row(5, 2, None, "eBay", 1.0), row(6, 2, "Cup", None, 1.005)]
    df = spark.createDataFrame(rows, schemas.LISTINGS)
    checked = {r.arrival_seq: r for r in conform.conform_listings(df).collect()}
    assert [checked[i].reject_reason for i in range(1, 7)] == [None, None, "too_long", "price_overflow",
                                                               "missing_title", "missing_platform"]
    assert checked[1].currency == "USD" and checked[4].price is None
    new = catalog.insert_new_products(products(spark, {}), conform.conform_listings(df), AS_OF).collect()
    assert [(r.id, r.title, r.price) for r in new] == [(1, "Mug", Decimal("5.00"))]


def test_upsert_keeps_identity_and_is_idempotent(spark):
    m = metrics(spark, [(1, 10, 1, "5.00", 0), (2, 10, 1, "6.00", 30), (3, 10, 1, None, 60), (4, None, 1, "1.00", 0),
                        (5, None, 1, "2.00", 0), (6, 11, 2, "7.00", 0)])
    merged = catalog.upsert_metrics(m)
    got = {r.id: r for r in merged.collect()}
    assert sorted(got) == [1, 4, 5, 6]
    assert got[1].opportunity_score is None and got[1].ai_recommendation == "advice 3"
    again = {r.id: r for r in catalog.upsert_metrics(merged).collect()}
    assert again == got


def test_purge_boundaries(spark):
    p = products(spark, {1: 31, 2: 31, 3: 31, 4: 30, 5: 5})
    m = metrics(spark, [(1, 1, 40, "7.00", 0), (2, 2, 40, "6.99", 0), (3, None, 40, "9.00", 0), (4, 2, 40, None, 0)])
    deleted, kept_p, kept_m = catalog.purge_plan(p, m, AS_OF, 30)
    assert sorted(r.product_id for r in deleted.collect()) == [2, 3]
    assert sorted(r.id for r in kept_p.collect()) == [1, 4, 5]
    assert sorted(r.id for r in kept_m.collect()) == [1, 3]


def test_due_boundaries(spark):
    p = products(spark, {1: 1, 2: 2, 3: 3})
    m = metrics(spark, [(1, 1, 7, "5.00", 0), (2, 2, 9, "5.00", 0), (3, 2, 8, "5.00", 0), (4, 2, 0, "5.00", 0)])
    due = [r.id for r in catalog.products_due(p, m, AS_OF, None).collect()]
    assert due == [2, 2, 3]
    latest = [(r.id, r.position) for r in catalog.products_due_latest(p, m, AS_OF, None).collect()]
    assert latest == [(3, 1)]


def test_numbering_matches_row_number(spark, sf_small):
    p = read_table(spark, sf_small, "products")
    order = [F.col("created_at").desc(), F.col("id").asc()]
    mine = ordering.number_rows(p, order, partitions=5).select("id", "position")
    plain = p.select("id", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_new_ids_are_consecutive_for_many_rows(spark):
    rows = spark.range(60_000).select(F.concat(F.lit("t"), F.col("id") % 59_999).alias("title"),
                                      F.when(F.col("id") < 59_999, "eBay").otherwise("Etsy").alias("platform"))
    base = spark.createDataFrame([(101,)], "next_id long")
    ids = ordering.number_ids(rows, [F.col("title"), F.col("platform")], base)
    assert ids.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first() == (101, 60_100, 60_000)


def test_purge_reports_its_count(spark, sf_small):
    out = workspace.new_run_dir(spark, "test_purge")
    deleted = jobs.purge_old_products(spark, sf_small, out_dir=out)
    assert spark.read.parquet(workspace.sub(out, "deleted_count")).first()[0] == deleted.count() > 0


def test_keyword_index_has_each_pair_once(spark, sf_small):
    rows = jobs.keyword_index(spark, sf_small)
    assert rows.count() == rows.select("keyword", "product_id").distinct().count() > 0
