"""Reports over the scored catalogue: product-days, winners, platforms, categories and top-k lists.

Every report starts from :func:`scored_products`, the inner join of products
to all of their metrics rows (one row per product-day), or from
:func:`scored_products_latest`, which keeps each product's newest row so that
reports count products. Top-k lists sort with a distributed top-k
(``orderBy().limit()``) before ranking the few rows left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import config
from shelfscope.functions import timeutil
from shelfscope.operators import ordering

METRIC_VALUE_COLUMNS = ["trend_score", "competition_level", "profit_potential", "market_demand",
                        "ai_recommendation", "opportunity_score"]
SCORED_COLUMNS = ["product_id", "title", "platform", "category", "price", "created_at", "metric_id",
                  "date_analyzed", *METRIC_VALUE_COLUMNS[:4], "ai_recommendation", "opportunity_score",
                  "metric_created_at"]


def _ts(value: dt.datetime) -> Column:
    return timeutil.ntz(value)


def _metric_side(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        F.col("id").alias("metric_id"), F.col("product_id").alias("m_product_id"), "date_analyzed",
        *METRIC_VALUE_COLUMNS, F.col("created_at").alias("metric_created_at"))


def scored_products(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every product joined to all of its metrics rows: one row per product-day."""
    p = products.select(F.col("id").alias("product_id"), "title", "platform", "category", "price", "created_at")
    m = _metric_side(metrics)
    return p.join(m, p["product_id"] == m["m_product_id"], "inner").select(*SCORED_COLUMNS)


def newest_metrics(metrics: DataFrame) -> DataFrame:
    """Each product's newest metrics row: greatest date_analyzed, then created_at, then id.

    A partial aggregate, so a product with a long history collapses on the map side.
    """
    value_cols = [c for c in metrics.columns if c not in ("product_id", "date_analyzed", "created_at", "id")]
    best = (metrics.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.max(F.struct("date_analyzed", "created_at", "id", *value_cols)).alias("m")))
    return best.select("product_id", "m.*").select(*metrics.columns)


def scored_products_latest(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each product joined to its newest metrics row only."""
    return scored_products(products, newest_metrics(metrics))


def winning_products(products: DataFrame, metrics: DataFrame,
                     threshold=config.WINNING_THRESHOLD) -> DataFrame:
    """All product columns plus opportunity, trend, profit and advice for every metrics row scoring 7.0 or more."""
    m = metrics.where(F.col("opportunity_score") >= F.lit(threshold)).select(
        F.col("product_id").alias("_pid"), "opportunity_score", "trend_score", "profit_potential", "ai_recommendation")
    joined = products.join(m, products["id"] == m["_pid"], "inner").drop("_pid")
    return joined.orderBy(F.col("opportunity_score").desc()).select(
        *products.columns, "opportunity_score", "trend_score", "profit_potential", "ai_recommendation")


def _mean(c: Column) -> Column:
    """Mean of the non-NULL values as a double: exact decimal sum divided by the count."""
    return F.sum(c).cast("double") / F.count(c)


def platform_summary(scored: DataFrame, threshold=config.WINNING_THRESHOLD) -> DataFrame:
    """Per platform over product-days: rows, average price, average score and winning rows."""
    return scored.groupBy("platform").agg(
        F.count(F.lit(1)).alias("total_products"),
        _mean(F.col("price")).alias("avg_price"),
        _mean(F.col("opportunity_score")).alias("avg_opportunity_score"),
        F.count_if(F.col("opportunity_score") >= F.lit(threshold)).alias("winning_products_count"),
    )


def _ranked(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    """Rank rows by ``order`` (a total order) from 1, keeping the first ``limit``.

    With a limit, a distributed top-k runs first and only the ``limit`` rows
    left are ranked together; without one, rows are numbered by range
    partitions, so no single task ranks them all.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ordering.number_rows(df, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def platform_performance(scored: DataFrame, threshold=config.WINNING_THRESHOLD) -> DataFrame:
    """Per platform: rows, average score and high-opportunity rows, best average first (NULL first)."""
    agg = scored.groupBy("platform").agg(
        F.count(F.lit(1)).alias("total_products"),
        _mean(F.col("opportunity_score")).alias("avg_opportunity_score"),
        F.count_if(F.col("opportunity_score") >= F.lit(threshold)).alias("high_opportunity_count"),
    )
    return ranked_platforms(agg)


def ranked_platforms(platforms: DataFrame) -> DataFrame:
    """Platforms with their counts and averages, best average first (NULL first)."""
    order = [F.col("avg_opportunity_score").desc_nulls_first(), F.col("platform").asc()]
    return _ranked(platforms, order, None).select("rank", "platform", "total_products", "avg_opportunity_score",
                                            "high_opportunity_count")


def trending_categories(scored: DataFrame, k: int = config.TRENDING_CATEGORIES_K,
                        min_rows: int = config.TRENDING_MIN_ROWS) -> DataFrame:
    """Top ``k`` categories with at least ``min_rows`` rows, by average trend then average score (NULL first)."""
    agg = (scored.where(F.col("category").isNotNull() & (F.col("category") != ""))
           .groupBy("category").agg(
               F.count(F.lit(1)).alias("product_count"),
               _mean(F.col("trend_score")).alias("avg_trend_score"),
               _mean(F.col("opportunity_score")).alias("avg_opportunity_score")))
    return ranked_categories(agg, k, min_rows)


def ranked_categories(categories: DataFrame, k: int = config.TRENDING_CATEGORIES_K,
                      min_rows: int = config.TRENDING_MIN_ROWS) -> DataFrame:
    """The top ``k`` of the categories with at least ``min_rows`` rows, given their counts and averages."""
    agg = categories.where(F.col("product_count") >= min_rows)
    order = [F.col("avg_trend_score").desc_nulls_first(), F.col("avg_opportunity_score").desc_nulls_first(),
             F.col("category").asc()]
    return _ranked(agg, order, k).select("rank", "category", "product_count", "avg_trend_score",
                                         "avg_opportunity_score")


def best_first() -> list[Column]:
    """Product-days by score, ties by product then metric id."""
    return [F.col("opportunity_score").desc(), F.col("product_id").asc(), F.col("metric_id").asc()]


def top_opportunities(scored: DataFrame, k: int = config.TOP_OPPORTUNITIES_K,
                      threshold=config.WINNING_THRESHOLD) -> DataFrame:
    """Top ``k`` product-days scoring at least ``threshold``, best first, ties by product then metric id."""
    rows = scored.where(F.col("opportunity_score") >= F.lit(threshold))
    return _ranked(rows, best_first(), k).select("rank", "title", "platform", "category", "price", "opportunity_score",
                                                 "ai_recommendation")


def recent_high_opportunities(scored: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF,
                              k: int = config.ALERT_TOP_K, threshold=config.ALERT_THRESHOLD) -> DataFrame:
    """What one monitoring poll at ``as_of`` sees: products created in the last hour already scoring 8.0 or more."""
    now = _ts(as_of)
    rows = scored.where(
        (F.col("created_at") >= now - F.expr("INTERVAL 1 HOUR")) & (F.col("created_at") <= now)
        & (F.col("metric_created_at") <= now) & (F.col("opportunity_score") >= F.lit(threshold)))
    return _ranked(rows, best_first(), k).select("rank", "title", "platform", "opportunity_score", "ai_recommendation")


TOP_STRUCT = ["title", "platform", "category", "price", "opportunity_score", "ai_recommendation"]
PLATFORM_STRUCT = ["platform", "total_products", "avg_opportunity_score", "high_opportunity_count"]
CATEGORY_STRUCT = ["category", "product_count", "avg_trend_score", "avg_opportunity_score"]


def ordered_list(rank_col: str, fields: list[str], name: str) -> Column:
    """Aggregate ranked rows into an array of structs in rank order (NULL rows skipped)."""
    collected = F.sort_array(F.collect_list(
        F.when(F.col(rank_col).isNotNull(), F.struct(F.col(rank_col).alias("_r"), *[F.col(f) for f in fields]))))
    return F.transform(collected, lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name)


def market_report(scored: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF,
                  k: int = config.TOP_OPPORTUNITIES_K) -> DataFrame:
    """The market report as one row: top opportunities, platform performance, trending categories, summary."""
    return report_of(top_opportunities(scored, k), platform_performance(scored), trending_categories(scored), as_of)


def report_of(opportunities: DataFrame, platforms: DataFrame, categories: DataFrame,
              as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The market report made of its three ranked sections.

    They are bounded (k rows, one per platform, 15 categories), stacked into
    one frame and folded into arrays by a single global aggregate.
    """
    top = opportunities.select(F.col("rank").alias("top_rank"), *TOP_STRUCT)
    plat = platforms.select(F.col("rank").alias("plat_rank"), *[F.col(c).alias(f"p_{c}") for c in PLATFORM_STRUCT])
    cats = categories.select(F.col("rank").alias("cat_rank"), *[F.col(c).alias(f"c_{c}") for c in CATEGORY_STRUCT])
    stacked = top.unionByName(plat, allowMissingColumns=True).unionByName(cats, allowMissingColumns=True)
    tops = ordered_list("top_rank", TOP_STRUCT, "top_opportunities")
    plats = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("plat_rank").isNotNull(), F.struct(
            F.col("plat_rank").alias("_r"), *[F.col(f"p_{c}").alias(c) for c in PLATFORM_STRUCT])))),
        lambda s: F.struct(*[s[c].alias(c) for c in PLATFORM_STRUCT])).alias("platform_performance")
    catl = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("cat_rank").isNotNull(), F.struct(
            F.col("cat_rank").alias("_r"), *[F.col(f"c_{c}").alias(c) for c in CATEGORY_STRUCT])))),
        lambda s: F.struct(*[s[c].alias(c) for c in CATEGORY_STRUCT])).alias("trending_categories")
    report = stacked.agg(tops, plats, catl)
    return report.select(
        _ts(as_of).alias("report_generated"),
        "top_opportunities", "platform_performance", "trending_categories",
        F.size("top_opportunities").cast("int").alias("total_high_opportunities"),
        F.coalesce(F.get(F.col("platform_performance"), 0)["platform"], F.lit("N/A")).alias("best_performing_platform"),
        F.coalesce(F.get(F.col("trending_categories"), 0)["category"], F.lit("N/A")).alias("top_trending_category"),
    )


def score_movers(products: DataFrame, metrics: DataFrame, k: int = config.TOP_OPPORTUNITIES_K) -> DataFrame:
    """The ``k`` products whose score rose most between their two newest metrics rows.

    "Newest" orders by date_analyzed, then created_at, then id. Both the newest
    row and the newest of the remaining rows come from partial aggregates, so a
    product with a long history never sits whole in one task. Products with one
    row, or a NULL score on either row, have no move. Ties go to the smaller id.
    """
    rows = metrics.where(F.col("product_id").isNotNull())
    key = F.struct("date_analyzed", "created_at", "id", "opportunity_score")
    newest = rows.groupBy("product_id").agg(F.max(key).alias("n"))
    rest = rows.join(newest, "product_id").where(F.col("id") != F.col("n.id"))
    previous = rest.groupBy("product_id").agg(F.max(key).alias("p"))
    moved = (newest.join(previous, "product_id")
             .select("product_id", F.col("n.opportunity_score").alias("opportunity_score"),
                     F.col("p.opportunity_score").alias("previous_score"),
                     F.col("n.date_analyzed").alias("date_analyzed"),
                     F.col("p.date_analyzed").alias("previous_date"))
             .where(F.col("opportunity_score").isNotNull() & F.col("previous_score").isNotNull())
             .withColumn("change", (F.col("opportunity_score") - F.col("previous_score")).cast("decimal(6,2)")))
    named = moved.join(products.select(F.col("id").alias("product_id"), "title", "platform"), "product_id")
    order = [F.col("change").desc(), F.col("product_id").asc()]
    return _ranked(named, order, k).select("rank", "product_id", "title", "platform", "previous_date",
                                           "previous_score", "date_analyzed", "opportunity_score", "change")
