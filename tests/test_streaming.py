"""Streams equal their batch forms after stops and restarts, and replayed input adds nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.operators import catalog, conform, listings
from shelfscope.plans.ingest import create_catalog
from shelfscope.sources.tables import read_table
from shelfscope.streaming import alerts, ingest
from tests import statements
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

AS_OF = dt.datetime(2027, 1, 1)


def land_in_parts(df, order_col, landing, parts):
    """Write ``df`` as ``parts`` files by ranges of ``order_col``; returns the per-part frames in landing order."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    return [df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
            for i in range(parts)]


def test_stream_ingest_equals_batch_after_restart(spark, sf_small):
    run = workspace.new_run_dir(spark, "test_stream_ingest")
    start = read_table(spark, sf_small, "products")
    rows = read_table(spark, sf_small, "listings")
    catalog_path = workspace.sub(run, "products")
    create_catalog(start, catalog_path)
    landing, state = workspace.sub(run, "landing"), workspace.sub(run, "state")
    pieces = land_in_parts(rows, "arrival_seq", landing, 4)
    for i, piece in enumerate(pieces):
        piece.repartition(1).write.mode("append").parquet(landing)
        if i % 2 == 1:
            ingest.stream_ingest(spark, landing, catalog_path, state, AS_OF)
    pieces[0].repartition(1).write.mode("append").parquet(landing)
    ingest.stream_ingest(spark, landing, catalog_path, state, AS_OF)
    got = ingest.new_products(spark, catalog_path, start).drop("id")
    want = catalog.insert_new_products(start, conform.conform_listings(rows), AS_OF).drop("id")
    cols = want.columns
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_stream_alerts_equal_stated_sql(spark, sf_mid):
    run = workspace.new_run_dir(spark, "test_stream_alerts")
    p = read_table(spark, sf_mid, "products")
    m = read_table(spark, sf_mid, "product_metrics")
    lo = min(p.agg(F.min("created_at")).first()[0], m.agg(F.min("created_at")).first()[0])
    hi = max(p.agg(F.max("created_at")).first()[0], m.agg(F.max("created_at")).first()[0])
    bounds = [lo + (hi - lo) * i / 3 for i in range(4)]
    bounds[-1] = hi + dt.timedelta(seconds=1)
    pdir, mdir, state = workspace.sub(run, "p"), workspace.sub(run, "m"), workspace.sub(run, "state")
    for i in range(3):
        for df, d in ((p, pdir), (m, mdir)):
            part = df.where((F.col("created_at") >= F.lit(bounds[i].isoformat(sep=" ")).cast("timestamp_ntz"))
                            & (F.col("created_at") < F.lit(bounds[i + 1].isoformat(sep=" ")).cast("timestamp_ntz")))
            part.repartition(1).write.mode("append").parquet(d)
        if i != 0:
            alerts.stream_alerts(spark, pdir, mdir, state)
    alerts.flush_payloads(spark, workspace.sub(state, "alerts"), workspace.sub(state, "outbox"))
    names, expected = rows_of_duck(duck(sf_mid), statements.sql("stream_alerts"))
    got = rows_of_spark(alerts.alerts_table(spark, state), names)
    missing, extra = diff(expected, got)
    assert not missing and not extra
    outbox = spark.read.parquet(workspace.sub(state, "outbox/rows"))
    windows = {r.window_start for r in alerts.alerts_table(spark, state).select("window_start").distinct().collect()}
    assert outbox.count() == len(windows) and outbox.where(F.col("channel") != "alerts").count() == 0
