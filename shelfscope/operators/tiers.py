"""Moves of products between score tiers, in the order their metrics rows were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope import schemas
from shelfscope.operators.scoring import tier_expr

# Compared as a whole, the newest row of a product is the greatest.
ROW = ["created_at", "id", "opportunity_score"]
SCORES = StructType([schemas.PRODUCT_METRICS[name] for name in ["product_id", *ROW]])


def usable_scores(metrics: DataFrame) -> DataFrame:
    """Rows of a product with a score; NULL and 0 mark a failed analysis."""
    return metrics.where("product_id is not null and opportunity_score != 0").select("product_id", *ROW)


def newest_scores(scores: DataFrame) -> DataFrame:
    """Each product's newest row by ``created_at``, then ``id``."""
    return scores.groupBy("product_id").agg(F.max(F.struct(*ROW)).alias("r")).select("product_id", "r.*")


def later_than(scores: DataFrame, known: DataFrame) -> DataFrame:
    """The rows that come after their product's row in ``known``, if it has one there."""
    before = known.select("product_id", F.struct("created_at", "id").alias("_known"))
    return (scores.join(before, "product_id", "left")
            .where(F.col("_known").isNull() | (F.struct("created_at", "id") > F.col("_known"))).drop("_known"))


def tier_changes(scores: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per row of ``scores`` whose tier differs from that of its product's row just before.

    ``known`` holds at most one earlier row per product; it counts as a row before but gives no change itself.
    Rows are compared within each day first, then each day's first row with the last one of the day before it, so a
    product with very many rows is spread over its days.
    """
    rows = scores.select("product_id", *ROW, F.lit(True).alias("fresh"))
    if known is not None:
        rows = rows.unionByName(known.select("product_id", *ROW, F.lit(False).alias("fresh")))
    rows = rows.withColumn("day", F.to_date("created_at"))
    row = F.struct(*ROW, "fresh")
    in_day = Window.partitionBy("product_id", "day").orderBy("created_at", "id")
    days = rows.groupBy("product_id", "day").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    within = rows.select("product_id", row.alias("r"), F.lag("opportunity_score").over(in_day).alias("old_score"))
    across = days.select("product_id", F.col("first").alias("r"),
                         F.lag("last.opportunity_score").over(Window.partitionBy("product_id").orderBy("day")).alias("old_score"))
    old, new = tier_expr(F.col("old_score")), tier_expr(F.col("r.opportunity_score"))
    moved = within.unionByName(across).where(F.col("old_score").isNotNull() & F.col("r.fresh") & (old != new))
    return moved.select(F.col("r.id").alias("metric_id"), "product_id", F.col("r.created_at").alias("changed_at"),
                        old.alias("old_tier"), new.alias("new_tier"), "old_score",
                        F.col("r.opportunity_score").alias("new_score"))
