"""Running report totals: metrics files land in a folder, and reports no longer read the score history.

Each micro-batch stores its counts and sums per day, platform and category, and
its best product-days. Both can be folded together in any order, so late rows,
restarts and replayed batches give the same report as all rows at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import config, schemas, workspace
from shelfscope.operators import reports, totals
from shelfscope.sources import parts
from shelfscope.streaming.common import file_stream, run_available


def _best(scored: DataFrame) -> DataFrame:
    """As many of the best product-days as a report lists."""
    winning = scored.where(F.col("opportunity_score") >= F.lit(config.WINNING_THRESHOLD))
    return winning.orderBy(*reports.best_first()).limit(config.TOP_OPPORTUNITIES_K).select(*reports.SCORED_COLUMNS)


def _scored_schema(spark: SparkSession):
    empty = [spark.createDataFrame([], s) for s in (schemas.PRODUCTS, schemas.PRODUCT_METRICS)]
    return reports.scored_products(*empty).schema


def stream_market_totals(spark: SparkSession, metrics_dir: str, products: DataFrame, state_dir: str) -> None:
    """Add every metrics file landed in ``metrics_dir`` to the totals in ``state_dir``.

    A row counts with its product's platform, category and price in ``products`` at this time; rows whose product is
    not there do not count. Call again after more files land.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        scored = reports.scored_products(products, batch).persist()
        parts.write(totals.day_totals(scored), workspace.sub(state_dir, "totals"), epoch_id)
        parts.write(_best(scored), workspace.sub(state_dir, "best"), epoch_id)
        scored.unpersist()

    stream = file_stream(spark, metrics_dir, schemas.PRODUCT_METRICS)
    run_available(stream.writeStream.foreachBatch(apply)
                  .option("checkpointLocation", workspace.sub(state_dir, "checkpoint")))


def market_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The totals so far, one row per day, platform and category."""
    return totals.added_up(parts.read(spark, workspace.sub(state_dir, "totals"), totals.SCHEMA))


def market_report(spark: SparkSession, state_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The market report over all rows so far, made from the totals and the best product-days alone."""
    stored = market_totals(spark, state_dir)
    best = parts.read(spark, workspace.sub(state_dir, "best"), _scored_schema(spark))
    return reports.report_of(reports.top_opportunities(best), totals.platform_performance(stored),
                             totals.trending_categories(stored), as_of)


def merge(spark: SparkSession, state_dir: str) -> None:
    """Join the parts of past micro-batches, for instance once a day."""
    parts.merge(spark, workspace.sub(state_dir, "totals"), totals.SCHEMA, totals.added_up)
    parts.merge(spark, workspace.sub(state_dir, "best"), _scored_schema(spark), _best)
