"""Reports: empty input, NULL-first ordering and the single-row market report."""

import datetime as dt

from shelfscope import schemas
from shelfscope.operators import alerts, reports


def test_empty_report(spark):
    p = spark.createDataFrame([], schemas.PRODUCTS)
    m = spark.createDataFrame([], schemas.PRODUCT_METRICS)
    row = reports.market_report(reports.scored_products(p, m)).collect()
    assert len(row) == 1
    r = row[0]
    assert r.top_opportunities == [] and r.platform_performance == [] and r.trending_categories == []
    assert (r.total_high_opportunities, r.best_performing_platform, r.top_trending_category) == (0, "N/A", "N/A")
    assert alerts.opportunity_monitor(reports.scored_products(p, m)).count() == 0


def test_report_sections_follow_their_queries(spark, sf_mid):
    from shelfscope.sources.tables import read_table
    scored = reports.scored_products(read_table(spark, sf_mid, "products"), read_table(spark, sf_mid, "product_metrics"))
    report = reports.market_report(scored, dt.datetime(2027, 1, 1)).first()
    top = reports.top_opportunities(scored).orderBy("rank").collect()
    assert [t.title for t in report.top_opportunities] == [t.title for t in top]
    plat = reports.platform_performance(scored).orderBy("rank").collect()
    assert [x.platform for x in report.platform_performance] == [x.platform for x in plat]
    assert report.best_performing_platform == plat[0].platform
    cats = reports.trending_categories(scored).orderBy("rank").collect()
    assert report.top_trending_category == cats[0].category
    assert report.total_high_opportunities == len(top)
