"""Per-product scoring: trend, profit, demand, competition and the overall opportunity score.

Every score is a column expression over a product row joined to its stored
model replies, so a whole catalogue is scored in one plan with no Python.
Decimal arithmetic keeps the weighted sum exact before rounding half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import config
from shelfscope.functions import text
from shelfscope.operators import competition

EXACT = "decimal(30,20)"


def _dec(value) -> Column:
    return F.lit(value).cast(EXACT)


def latest_replies(responses: DataFrame, task: str) -> DataFrame:
    """The reply used per product for ``task``: successful (response set, no error), newest, ties to the greater hash.

    A partial aggregate per product, so a product with many retries is
    collapsed on the map side before the shuffle.
    """
    ok = responses.where((F.col("task") == task) & F.col("response").isNotNull() & F.col("error").isNull())
    best = ok.groupBy("product_id").agg(F.max(F.struct("answered_at", "prompt_hash", "response")).alias("r"))
    return best.select("product_id", F.col("r.prompt_hash").alias("prompt_hash"), F.col("r.response").alias("response"))


def reply_columns(responses: DataFrame, tasks=("trend", "demand", "recommendation")) -> DataFrame:
    """One row per product with the reply text used for each task: ``product_id, <task>_reply``.

    A single pass over the replies: one partial aggregate keeps, per product
    and task, the newest successful reply (ties to the greater hash).
    """
    ok = responses.where(F.col("task").isin(*tasks) & F.col("response").isNotNull() & F.col("error").isNull())
    aggs = [F.max(F.when(F.col("task") == t, F.struct("answered_at", "prompt_hash", "response"))).alias(t)
            for t in tasks]
    best = ok.groupBy("product_id").agg(*aggs)
    return best.select("product_id", *[F.col(f"{t}.response").alias(f"{t}_reply") for t in tasks])


def _reply_score_exact(reply: Column) -> Column:
    """``extract_score`` as an exact decimal: the captured digits, clamped to 1-10, or 5."""
    digits = text.first_pattern_match(reply, text.SCORE_PATTERNS)
    raw = digits.try_cast("double")
    as_dec = digits.try_cast(EXACT)
    return (
        F.when(raw.isNull(), _dec(config.DEFAULT_REPLY_SCORE))
        .when(raw >= 10, _dec(10))
        .when(raw <= 1, _dec(1))
        .otherwise(as_dec)
    )


def trend_expr(reply: Column) -> Column:
    """Trend score (exact decimal) from a trend reply; 5 without one."""
    return F.when(reply.isNull(), _dec(config.DEFAULT_REPLY_SCORE)).otherwise(_reply_score_exact(reply))


def demand_expr(reply: Column) -> Column:
    """Demand score (exact decimal) from a demand reply plus sales and review boosts, clamped to 1-10."""
    base = F.when(reply.isNull(), _dec(config.DEFAULT_REPLY_SCORE)).otherwise(_reply_score_exact(reply))
    boosted = _boost(base, F.col("sales_count"), config.DEMAND_SALES_BOOSTS)
    bound, extra = config.DEMAND_REVIEW_BOOST
    boosted = F.when(F.col("review_count") > bound, boosted + _dec(extra)).otherwise(boosted)
    return F.least(_dec(10), F.greatest(_dec(1), boosted)).cast(EXACT)


def with_trend(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Adds ``trend_exact`` (decimal) and ``explanation`` from each product's latest trend reply."""
    replies = latest_replies(responses, "trend").select(
        F.col("product_id").alias("_tid"), F.col("response").alias("explanation"))
    joined = products.join(replies, products["id"] == replies["_tid"], "left").drop("_tid")
    return joined.withColumn("trend_exact", trend_expr(F.col("explanation")))


def trend_score(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Per product: trend score parsed from its stored trend reply, default 5, within 1-10."""
    scored = with_trend(products.select("id"), responses)
    return scored.select("id", F.col("trend_exact").cast("double").alias("trend_score"), "explanation")


def _boost(base: Column, count: Column, steps) -> Column:
    expr = None
    for bound, boost in steps:
        cond = count > bound
        expr = F.when(cond, base + _dec(boost)) if expr is None else expr.when(cond, base + _dec(boost))
    return expr.otherwise(base)


def with_demand(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Adds ``demand_exact``: the demand reply's score plus sales and review boosts, clamped to 1-10."""
    replies = latest_replies(responses, "demand").select(F.col("product_id").alias("_did"), F.col("response").alias("_demand_reply"))
    joined = products.join(replies, products["id"] == replies["_did"], "left").drop("_did")
    return joined.withColumn("demand_exact", demand_expr(F.col("_demand_reply"))).drop("_demand_reply")


def market_demand(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Per product: demand score from its stored reply plus sales and review boosts, within 1-10."""
    cols = products.select("id", "sales_count", "review_count")
    return with_demand(cols, responses).select("id", F.col("demand_exact").cast("double").alias("market_demand"))


def margin_expr(platform: Column) -> Column:
    """Estimated margin by lower-cased platform name."""
    lowered = F.lower(platform)
    expr = None
    for name, margin in config.PLATFORM_MARGINS.items():
        expr = F.when(lowered == name, _dec(margin)) if expr is None else expr.when(lowered == name, _dec(margin))
    return expr.otherwise(_dec(config.DEFAULT_MARGIN))


def with_profit(products: DataFrame) -> DataFrame:
    """Adds ``margin_exact``, ``profit_exact`` (price times margin, NULL price as 0) and ``profit_score_exact``."""
    margin = margin_expr(F.col("platform"))
    profit = (F.coalesce(F.col("price").cast(EXACT), _dec(0)) * margin).cast(EXACT)
    score = None
    for bound, points in config.PROFIT_BUCKETS:
        cond = F.col("profit_exact") > _dec(bound)
        score = F.when(cond, _dec(points)) if score is None else score.when(cond, _dec(points))
    score = score.otherwise(_dec(config.PROFIT_FLOOR_SCORE))
    boosted = F.least(_dec(10), _boost(score, F.col("sales_count"), config.PROFIT_SALES_BOOSTS)).cast(EXACT)
    return (products.withColumn("margin_exact", margin.cast(EXACT))
            .withColumn("profit_exact", profit)
            .withColumn("profit_score_exact", boosted))


def profit_potential(products: DataFrame) -> DataFrame:
    """Per product: estimated margin and profit, and the bucketed profit score with its sales boost."""
    scored = with_profit(products.select("id", "platform", "price", "sales_count"))
    return scored.select(
        "id",
        F.col("margin_exact").cast("double").alias("estimated_margin"),
        F.col("profit_exact").cast("double").alias("estimated_profit"),
        F.col("profit_score_exact").cast("double").alias("profit_score"),
    )


def opportunity_expr(trend: Column, profit: Column, demand: Column, points: Column) -> Column:
    """Weighted sum of the four signals, exact, rounded half up to two places; a NULL component counts as 5."""
    def part(c, w):
        return F.coalesce(c.cast(EXACT), _dec(config.MISSING_COMPONENT)) * _dec(w)
    total = (part(trend, config.WEIGHT_TREND) + part(profit, config.WEIGHT_PROFIT)
             + part(demand, config.WEIGHT_DEMAND) + part(points, config.WEIGHT_COMPETITION))
    return F.round(total.cast(EXACT), 2).cast("decimal(5,2)")


def tier_expr(score: Column) -> Column:
    """'high' from 7.50, 'medium' from 5.50, else 'low'; a NULL score counts as 0."""
    s = F.coalesce(score, F.lit(0).cast("decimal(5,2)"))
    return (F.when(s >= F.lit(config.HIGH_TIER_THRESHOLD), "high")
            .when(s >= F.lit(config.MEDIUM_TIER_THRESHOLD), "medium").otherwise("low"))


def analyze(products: DataFrame, responses: DataFrame, catalog: DataFrame | None = None,
            cap: int | None = config.DEFAULT_COMPETITOR_CAP) -> DataFrame:
    """Full analysis of ``products``: all signals, exact, plus the overall score.

    Competitors are counted against ``catalog`` (default: ``products`` itself),
    so a small batch is still compared with the whole catalogue. The three
    replies come from one aggregate over ``responses``; the product rows meet
    them and the competition levels in two joins.
    Returns the product columns plus ``trend_exact``, ``explanation``,
    ``profit_score_exact``, ``demand_exact``, ``competitor_count``,
    ``competition_level``, ``competition_score``, ``competition_points``,
    ``ai_recommendation`` and ``opportunity_score``.
    """
    levels = competition.competition_level(catalog if catalog is not None else products, cap=cap, probes=products)
    levels = levels.withColumnRenamed("id", "_cid")
    replies = reply_columns(responses).withColumnRenamed("product_id", "_rid")
    scored = products.join(replies, products["id"] == replies["_rid"], "left").drop("_rid")
    scored = (scored.withColumn("trend_exact", trend_expr(F.col("trend_reply")))
              .withColumn("explanation", F.col("trend_reply"))
              .withColumn("demand_exact", demand_expr(F.col("demand_reply")))
              .withColumn("ai_recommendation", F.col("recommendation_reply"))
              .drop("trend_reply", "demand_reply", "recommendation_reply"))
    scored = with_profit(scored)
    scored = scored.join(levels, scored["id"] == levels["_cid"], "left").drop("_cid")
    return scored.withColumn(
        "opportunity_score",
        opportunity_expr(F.col("trend_exact"), F.col("profit_score_exact"), F.col("demand_exact"), F.col("competition_points")),
    )


def _money(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(5,2)")


def analyze_products(products: DataFrame, responses: DataFrame, catalog: DataFrame | None = None,
                     cap: int | None = config.DEFAULT_COMPETITOR_CAP) -> DataFrame:
    """One analysis row per product, the stored metrics layout: scores rounded half up to two places."""
    scored = analyze(products, responses, catalog, cap)
    return scored.select(
        "id",
        _money(F.col("trend_exact")).alias("trend_score"),
        "competition_level",
        _money(F.col("profit_score_exact")).alias("profit_potential"),
        _money(F.col("demand_exact")).alias("market_demand"),
        F.lit(0).cast("decimal(5,2)").alias("keyword_difficulty"),
        "ai_recommendation",
        "opportunity_score",
        F.array().cast("array<string>").alias("risk_factors"),
        F.array().cast("array<string>").alias("success_indicators"),
    )


def opportunity_score(products: DataFrame, responses: DataFrame, cap: int | None = config.DEFAULT_COMPETITOR_CAP) -> DataFrame:
    """Per product: the overall opportunity score."""
    return analyze(products, responses, cap=cap).select("id", "opportunity_score")


def opportunity_tier(metrics: DataFrame) -> DataFrame:
    """Per stored metrics row: its batch tier."""
    return metrics.select("id", "opportunity_score", tier_expr(F.col("opportunity_score")).alias("tier"))


def recommendations(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Per product: the stored advice reply, unparsed; NULL without one."""
    advice = latest_replies(responses, "recommendation").select(
        F.col("product_id").alias("_rid"), F.col("response").alias("ai_recommendation"))
    ids = products.select("id")
    return ids.join(advice, ids["id"] == advice["_rid"], "left").select("id", "ai_recommendation")


def keyword_analysis(responses: DataFrame) -> DataFrame:
    """Per product with a successful keyword reply: its three keyword lists, raw text and commercial value."""
    replies = latest_replies(responses, "keywords")
    r = F.col("response")
    return replies.select(
        "product_id",
        text.extract_keywords(r, "primary").alias("primary_keywords"),
        text.extract_keywords(r, "secondary").alias("secondary_keywords"),
        text.extract_keywords(r, "long-tail").alias("long_tail_keywords"),
        r.alias("raw_analysis"),
        text.extract_commercial_value(r).alias("commercial_value"),
    )


def keyword_index(responses: DataFrame, products: DataFrame) -> DataFrame:
    """Every keyword phrase of a product's stored keyword reply: ``keyword, platform, product_id``, each pair once."""
    phrases = keyword_analysis(responses).select("product_id", F.explode(F.array_distinct(F.concat(
        "primary_keywords", "secondary_keywords", "long_tail_keywords"))).alias("keyword"))
    platforms = products.select(F.col("id").alias("product_id"), "platform")
    return phrases.join(platforms, "product_id").select("keyword", "platform", "product_id")
