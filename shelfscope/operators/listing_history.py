"""What repeated listings of an item tell over time: its prices, and the newest state of its catalogue row.

An item is a title and platform, compared exactly. Listings count in the order they were collected, equal times by
arrival; a row delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators import conform

ITEM = ["title", "platform"]


def _starts(values: Column, over) -> Column:
    """1 where ``values`` differs from the row before or there is none, else 0."""
    return F.when(F.lag(values).over(over) == values, 0).otherwise(1)


def price_history(checked: DataFrame) -> DataFrame:
    """Periods of unchanged price and currency of every item, from checked listings with a price above 0.

    Runs of equal prices are folded within each day first. An item with very many listings is thereby spread over its
    days, and only their runs meet in one place.
    """
    rows = conform.accepted(checked).where("price > 0").select(
        *ITEM, F.to_date("collected_at").alias("day"), "collected_at", "arrival_seq", "price", F.upper("currency").alias("currency"))
    cost = F.struct("price", "currency")
    in_day = Window.partitionBy(*ITEM, "day").orderBy("collected_at", "arrival_seq")
    in_item = Window.partitionBy(*ITEM).orderBy("start")
    runs = (rows.withColumn("new_price", _starts(cost, in_day)).withColumn("counts", _starts(F.col("arrival_seq"), in_day))
            .withColumn("run", F.sum("new_price").over(in_day))
            .groupBy(*ITEM, "day", "run").agg(F.min(F.struct("collected_at", "arrival_seq")).alias("start"),
                                              F.first("price").alias("price"), F.first("currency").alias("currency"),
                                              F.sum("counts").alias("listings")))
    periods = (runs.withColumn("new_price", _starts(cost, in_item)).withColumn("period", F.sum("new_price").over(in_item).cast("int"))
               .groupBy(*ITEM, "period").agg(F.first("price").alias("price"), F.first("currency").alias("currency"),
                                             F.min("start.collected_at").alias("valid_from"), F.sum("listings").alias("listing_count")))
    until = F.lead("valid_from").over(Window.partitionBy(*ITEM).orderBy("period"))
    return periods.select(*ITEM, "period", "price", "currency", "valid_from", until.alias("valid_to"), "listing_count")


def refreshed_products(products: DataFrame, checked: DataFrame) -> DataFrame:
    """``products`` brought up to date with each item's newest checked listing, if it is newer than the stored row.

    Price and currency stay if the listing has no price (NULL or 0), other values where it has NULL. Two columns are
    added: ``refreshed``, and ``previous_price``, the price stored before.
    """
    values = ["price", "currency", "sales_count", "rating", "review_count"]
    newest = (conform.accepted(checked).where("collected_at is not null").groupBy(*[F.col(c).alias(f"_{c}") for c in ITEM])
              .agg(F.max(F.struct("collected_at", "arrival_seq", *values)).alias("_new")))
    newer = F.coalesce(F.col("_new.collected_at") > F.col("updated_at"), F.lit(False))
    joined = products.join(newest, (F.col("title") == F.col("_title")) & (F.col("platform") == F.col("_platform")), "left")
    joined = joined.withColumn("refreshed", newer).withColumn("previous_price", F.col("price"))
    new = {"updated_at": F.col("_new.collected_at")}
    for name in values:
        usable = F.col("_new.price") != 0 if name in ("price", "currency") else F.lit(True)
        new[name] = F.when(usable, F.col(f"_new.{name}"))
    return joined.select(*[F.coalesce(F.when(F.col("refreshed"), new[c]), F.col(c)).alias(c) if c in new else F.col(c)
                           for c in products.columns], "refreshed", "previous_price")
