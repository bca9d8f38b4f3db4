"""Counts and sums per day, platform and category, and the reports that can be made from them.

Totals of different rows can be added up, so they are computed once for the
rows that arrive and reports never need the score history again. Sums are exact
decimals: a report from totals equals the report from all rows to the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import config
from shelfscope.operators import reports

KEY = ["date_analyzed", "platform", "category"]
# Total -> (column, type of its sum).
SUMS = {"price": ("price", "decimal(20,2)"), "trend": ("trend_score", "decimal(15,2)"),
        "score": ("opportunity_score", "decimal(15,2)")}
SCHEMA = T.StructType([
    T.StructField("date_analyzed", T.DateType()), T.StructField("platform", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("row_count", T.LongType()),
    *[field for name, (_, kind) in SUMS.items() for field in (
        T.StructField(f"{name}_count", T.LongType()),
        T.StructField(f"{name}_sum", T.DecimalType(*map(int, kind[8:-1].split(",")))))],
    T.StructField("winning_count", T.LongType())])


def day_totals(scored: DataFrame, threshold=config.WINNING_THRESHOLD) -> DataFrame:
    """Totals of product-days; a NULL and an empty category are two categories."""
    sums = [c for name, (column, kind) in SUMS.items() for c in (
        F.count(column).alias(f"{name}_count"), F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(f"{name}_sum"))]
    return scored.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("row_count"), *sums,
        F.count_if(F.col("opportunity_score") >= F.lit(threshold)).alias("winning_count"))


def added_up(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per ``by`` (default: day, platform and category) with the sums of all other columns."""
    by = KEY if by is None else by
    return totals.groupBy(*by).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in SCHEMA if f.name not in KEY])


def _mean(name: str) -> Column:
    return F.col(f"{name}_sum").cast("double") / F.nullif(F.col(f"{name}_count"), F.lit(0))


def platform_summary(totals: DataFrame) -> DataFrame:
    """As :func:`reports.platform_summary`."""
    return added_up(totals, ["platform"]).select(
        "platform", F.col("row_count").alias("total_products"), _mean("price").alias("avg_price"),
        _mean("score").alias("avg_opportunity_score"), F.col("winning_count").alias("winning_products_count"))


def platform_performance(totals: DataFrame) -> DataFrame:
    """As :func:`reports.platform_performance`."""
    return reports.ranked_platforms(added_up(totals, ["platform"]).select(
        "platform", F.col("row_count").alias("total_products"), _mean("score").alias("avg_opportunity_score"),
        F.col("winning_count").alias("high_opportunity_count")))


def trending_categories(totals: DataFrame) -> DataFrame:
    """As :func:`reports.trending_categories`."""
    return reports.ranked_categories(added_up(totals.where("category != ''"), ["category"]).select(
        "category", F.col("row_count").alias("product_count"), _mean("trend").alias("avg_trend_score"),
        _mean("score").alias("avg_opportunity_score")))
