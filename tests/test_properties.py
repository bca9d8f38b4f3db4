"""Properties that must hold for any data: tiers partition the batch, results depend neither on partitioning nor
on the session time zone, and only page parsing and model calls leave the JVM."""

import pytest

from shelfscope.plans import jobs
from tests.compare import rows_of_spark

JVM_ONLY = ["competitor_count", "analyze_products", "market_report", "platform_summary", "trending_categories",
            "ingest_summary", "upsert_metrics", "products_due_latest", "hourly_alert_backfill", "keyword_analysis",
            "flatten_store_catalog", "extract_score", "key_terms", "similar_products", "pending_prompts"]
PYTHON_MARKERS = ("EvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def test_tiers_partition_the_batch(spark, sf_mid):
    for limit in (100, None):
        row = jobs.batch_summary(spark, sf_mid, limit=limit).first()
        assert row.high_opportunity + row.medium_opportunity + row.low_opportunity == row.total_analyzed
    assert jobs.batch_summary(spark, sf_mid, limit=None).first().total_analyzed == \
        jobs.products_due_latest(spark, sf_mid, limit=None).count()


@pytest.mark.parametrize("name", ["competitor_count", "market_report", "products_due_latest", "insert_new_products"])
def test_results_do_not_depend_on_partitioning(spark, sf_mid, name):
    seen = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = getattr(jobs, name)(spark, sf_mid)
            seen.append(rows_of_spark(df, df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_outside_parsing_and_models(spark, sf_mid, name):
    plan = getattr(jobs, name)(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert not any(m in plan for m in PYTHON_MARKERS), name


@pytest.mark.parametrize("name", ["hourly_alert_backfill", "recent_high_opportunities", "products_due_latest",
                                  "insert_new_products", "conform_metrics"])
def test_results_do_not_depend_on_session_time_zone(spark, sf_mid, name):
    seen = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = getattr(jobs, name)(spark, sf_mid)
            seen.append(rows_of_spark(df, df.columns))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1]
