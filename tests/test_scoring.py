"""Scoring formulas on hand-built products: every threshold is strict and exact, and components combine exactly."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators import competition, scoring


def products(spark, rows):
    """Products from (id, platform, price, sales, reviews, title, category) tuples; other columns empty."""
    now = dt.datetime(2026, 12, 1)
    data = [(i, title, plat, cat, None if price is None else Decimal(str(price)), None, sales, None, reviews, None,
             None, None, None, None, now, now) for i, plat, price, sales, reviews, title, cat in rows]
    return spark.createDataFrame(data, schemas.PRODUCTS)


def replies(spark, rows):
    """Made-up stored replies for the test, from (product_id, task, response, error, minute) tuples."""
    data = [(f"h{i}", pid, task, "m", resp, err, dt.datetime(2026, 12, 1, 0, minute))
            for i, (pid, task, resp, err, minute) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RESPONSES)


def test_profit_cases(spark):
    p = products(spark, [(1, "eBay", 200, 100, None, "a", "x"), (2, "Shopify", 120, 101, None, "b", "x"),
                         (3, "Etsy", 30, 50, None, "c", "x"), (4, "Other", 40, 51, None, "d", "x"),
                         (5, "Amazon", 29.99, None, None, "e", "x"), (6, "eBay", None, None, None, "f", "x")])
    got = {r.id: r.profit_score for r in scoring.profit_potential(p).collect()}
    assert got == {1: 8.0, 2: 10.0, 3: 5.0, 4: 4.0, 5: 2.0, 6: 2.0}


def test_demand_cases(spark):
    p = products(spark, [(1, "eBay", 1, 1001, 501, "a", "x"), (2, "eBay", 1, 1000, 500, "b", "x"),
                         (3, "eBay", 1, 101, 501, "c", "x"), (4, "eBay", 1, None, None, "d", "x")])
    r = replies(spark, [(1, "demand", "Score: 7", None, 1), (2, "demand", "7 out of 10", None, 1),
                        (3, "demand", "score: 9.5", None, 1), (4, "demand", "Score: 9", "timeout", 2)])
    got = {row.id: row.market_demand for row in scoring.market_demand(p, r).collect()}
    assert got == {1: 9.5, 2: 8.0, 3: 10.0, 4: 5.0}


def test_latest_successful_reply_wins(spark):
    p = products(spark, [(1, "eBay", 1, None, None, "a", "x")])
    r = replies(spark, [(1, "trend", "Score: 3", None, 1), (1, "trend", "Score: 8", None, 5),
                        (1, "trend", None, "boom", 9), (1, "trend", "Error: model down", None, 3)])
    row = scoring.trend_score(p, r).collect()[0]
    assert (row.trend_score, row.explanation) == (8.0, "Score: 8")


@pytest.mark.parametrize("count,level", [(9, "Low"), (10, "Medium"), (49, "Medium"), (50, "High"), (199, "High"),
                                         (200, "Very High")])
def test_competition_levels(spark, count, level):
    df = spark.createDataFrame([(count,)], "n long")
    lvl, _, _ = competition.level_columns(F.col("n"))
    assert df.select(lvl).first()[0] == level


@pytest.mark.parametrize("trend,profit,demand,points,expected", [
    ("8", "9", "7", 9, "8.15"), ("6", "7", "7", 6, "6.60"), ("5", "5", "5", 5, "5.00"), ("7.5", "7", "8", 6, "7.28"),
    (None, None, None, None, "5.00")])
def test_opportunity_score(spark, trend, profit, demand, points, expected):
    df = spark.createDataFrame([(trend, profit, demand, points)], "t string, p string, d string, c int")
    expr = scoring.opportunity_expr(F.col("t").cast("decimal(5,2)"), F.col("p").cast("decimal(5,2)"),
                                    F.col("d").cast("decimal(5,2)"), F.col("c"))
    assert df.select(expr).first()[0] == Decimal(expected)


@pytest.mark.parametrize("score,tier", [("7.50", "high"), ("7.49", "medium"), ("5.50", "medium"), ("5.49", "low"),
                                        (None, "low")])
def test_tiers(spark, score, tier):
    df = spark.createDataFrame([(score,)], "s string")
    assert df.select(scoring.tier_expr(F.col("s").cast("decimal(5,2)"))).first()[0] == tier


def test_analysis_row_shape(spark):
    p = products(spark, [(1, "eBay", 200, 100, None, "Red Ring", "Jewelry"), (2, "Etsy", 10, None, None, "tired string red ring", "jewelry")])
    r = replies(spark, [(1, "trend", "Score: 8", None, 1), (1, "recommendation", "Buy it.", None, 1)])
    rows = {x.id: x for x in scoring.analyze_products(p, r).collect()}
    assert rows[1].trend_score == Decimal("8.00") and rows[1].ai_recommendation == "Buy it."
    assert rows[1].keyword_difficulty == Decimal("0.00") and rows[1].risk_factors == []
    assert rows[1].competition_level == "Low" and rows[2].trend_score == Decimal("5.00")


def test_analysis_matches_component_queries(spark, sf_mid):
    from shelfscope.sources.tables import read_table
    p, r = read_table(spark, sf_mid, "products"), read_table(spark, sf_mid, "responses")
    full = {x.id: x for x in scoring.analyze_products(p, r).collect()}
    trend = {x.id: x.trend_score for x in scoring.trend_score(p, r).collect()}
    demand = {x.id: x.market_demand for x in scoring.market_demand(p, r).collect()}
    profit = {x.id: x.profit_score for x in scoring.profit_potential(p).collect()}
    levels = {x.id: x for x in competition.competition_level(p).collect()}
    advice = {x.id: x.ai_recommendation for x in scoring.recommendations(p, r).collect()}
    assert len(full) == p.count()
    for i, row in full.items():
        assert row.trend_score == Decimal(str(round(trend[i] + 1e-12, 2))).quantize(Decimal("0.01"))
        assert float(row.market_demand) == pytest.approx(demand[i], abs=0.005)
        assert float(row.profit_potential) == profit[i]
        assert row.competition_level == levels[i].competition_level
        assert row.ai_recommendation == advice[i]
        pts = levels[i].competition_points
        exact = (Decimal(str(trend[i])) * Decimal("0.25") + Decimal(str(profit[i])) * Decimal("0.30")
                 + Decimal(str(demand[i])) * Decimal("0.30") + Decimal(pts) * Decimal("0.15"))
        assert row.opportunity_score == exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
