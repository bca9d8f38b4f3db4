"""Running totals and newest scores equal the same results from the whole history, however the rows arrive."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas, workspace
from shelfscope.functions.timeutil import ntz
from shelfscope.operators import catalog, reports, tiers
from shelfscope.operators import totals as day_totals
from shelfscope.sources.tables import read_table
from shelfscope.streaming import scores, totals
from tests.compare import rows_of_spark

NOON = dt.datetime(2026, 12, 1, 12)


def land(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def same(got, want):
    assert set(got.columns) == set(want.columns)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_reports_from_totals(spark, data_root, sample):
    path = os.path.join(data_root, sample)
    products, metrics = read_table(spark, path, "products"), read_table(spark, path, "product_metrics")
    run = workspace.new_run_dir(spark, "test_totals")
    landing, state = workspace.sub(run, "landing"), workspace.sub(run, "state")
    for part in range(4):  # in no order of time
        land(metrics.where(F.pmod(F.xxhash64("id"), F.lit(4)) == part), landing)
        totals.stream_market_totals(spark, landing, products, state)
        if part == 2:
            totals.merge(spark, state)
    scored = reports.scored_products(products, metrics)
    stored = totals.market_totals(spark, state)
    same(stored, day_totals.day_totals(scored))
    same(day_totals.platform_summary(stored), reports.platform_summary(scored))
    same(totals.market_report(spark, state), reports.market_report(scored))


def metric_rows(spark, rows):
    """Metrics rows from (id, product, minutes after noon, score) tuples."""
    data = [(i, p, NOON.date(), None, None, None, None, None, None, None if s is None else Decimal(str(s)),
             NOON + dt.timedelta(minutes=m)) for i, p, m, s in rows]
    return spark.createDataFrame(data, schemas.PRODUCT_METRICS)


def moves(df):
    return sorted((r.metric_id, r.old_tier, r.new_tier, float(r.old_score), float(r.new_score)) for r in df.collect())


def test_moves_between_tiers(spark):
    rows = metric_rows(spark, [
        (1, 1, 0, 5), (2, 1, 10, 6), (3, 1, 20, 0), (4, 1, 30, None), (5, 1, 40, 6.5), (6, 1, 24 * 60, 8),
        (7, 2, 5, 8), (9, 2, 5, 5), (8, 2, 5, 7.5), (10, None, 6, 9), (11, None, 7, 1), (12, 1, 72 * 60, 7.49)])
    assert moves(tiers.tier_changes(tiers.usable_scores(rows))) == [
        (2, "low", "medium", 5, 6), (6, "medium", "high", 6.5, 8), (9, "high", "low", 7.5, 5),
        (12, "high", "medium", 8, 7.49)]


def test_late_rows_and_replays(spark):
    run = workspace.new_run_dir(spark, "test_scores")
    landing, state = workspace.sub(run, "landing"), workspace.sub(run, "state")
    batches = [[(1, 1, 0, 5), (2, 1, 30, 8)], [(3, 1, 10, 6), (4, 2, 40, 9)],  # row 3 comes 20 minutes late
               [(5, 2, 200, 2)], [(6, 1, 20, 2), (7, 1, 210, 2)]]              # row 6 comes three hours late
    expected = [[(2, "low", "high", 5, 8)], [(2, "medium", "high", 6, 8), (3, "low", "medium", 5, 6)]]
    expected += [expected[1] + [(5, "high", "low", 9, 2)], expected[1] + [(5, "high", "low", 9, 2), (7, "high", "low", 8, 2)]]
    for batch, want in zip(batches, expected):
        land(metric_rows(spark, batch), landing)
        scores.stream_scores(spark, landing, state)
        assert moves(scores.tier_changes(spark, state)) == want
        if len(batch) == 1:
            scores.merge(spark, state)
            assert moves(scores.tier_changes(spark, state)) == want
    # As after a crash between the last batch and its entry in the stream's log.
    for entry in ("3", ".3.crc"):
        os.remove(workspace.sub(state, f"checkpoint/commits/{entry}").removeprefix("file:"))
    scores.stream_scores(spark, landing, state)
    assert moves(scores.tier_changes(spark, state)) == expected[-1]


def test_newest_scores_replace_the_history(spark, sf_small):
    products, metrics = read_table(spark, sf_small, "products"), read_table(spark, sf_small, "product_metrics")
    run = workspace.new_run_dir(spark, "test_newest")
    landing, state = workspace.sub(run, "landing"), workspace.sub(run, "state")
    bounds = [dt.datetime(2026, 1, 1), dt.datetime(2026, 10, 1), dt.datetime(2026, 12, 1), dt.datetime(2028, 1, 1)]
    for low, high in zip(bounds, bounds[1:]):
        land(metrics.where((F.col("created_at") >= ntz(low)) & (F.col("created_at") < ntz(high))), landing)
        scores.stream_scores(spark, landing, state)
    scores.merge(spark, state)
    same(scores.tier_changes(spark, state), tiers.tier_changes(tiers.usable_scores(metrics)))
    same(reports.scored_products_latest(products, scores.newest_metrics(spark, state)),
         reports.scored_products_latest(products, metrics))
    same(catalog.products_due_latest(products, scores.last_scored(spark, state)), catalog.products_due_latest(products, metrics))
