"""Row checks against the stored tables' rules: defaults, NOT NULL, lengths, precision and references.

Each check marks a row with the first failing rule in ``reject_reason``
instead of failing the job, so one bad row never stops the others. The
rejected rows go to a quarantine table with :func:`write_quarantine`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import config, schemas
from shelfscope.functions import timeutil


def _too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | F.coalesce(F.length(F.col(name)) > limit, F.lit(False))
    return cond


def conform_listings(listings: DataFrame) -> DataFrame:
    """Incoming listing rows in the catalogue's types, each with the first failing rule or NULL.

    Currency defaults to USD; price and rating are rounded half up to two
    places, and a value that does not fit its decimal type is NULL. The rules,
    in order: missing_title, missing_platform, too_long, price_overflow,
    rating_overflow.
    """
    price = F.col("price").try_cast(schemas.PRICE)
    rating = F.col("rating").try_cast(schemas.RATING)
    reason = (F.when(F.col("title").isNull(), "missing_title")
              .when(F.col("platform").isNull(), "missing_platform")
              .when(_too_long({**config.PRODUCT_LENGTH_LIMITS, "currency": 10}), "too_long")
              .when(F.col("price").isNotNull() & price.isNull(), "price_overflow")
              .when(F.col("rating").isNotNull() & rating.isNull(), "rating_overflow"))
    with_currency = listings.withColumn("currency", F.coalesce(F.col("currency"), F.lit(config.DEFAULT_CURRENCY)))
    return with_currency.select(
        "arrival_seq", "run_id", "source", "title", "platform", "category",
        price.alias("price"), "currency", "sales_count", rating.alias("rating"), "review_count", "seller_info",
        "product_url", "image_urls", "description", "tags", "collected_at", reason.alias("reject_reason"))


def conform_metrics(metrics: DataFrame, products: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Metrics rows with defaults applied and orphans or over-long levels marked.

    A NULL ``product_id`` is accepted; repeated keys are left to the upsert.
    """
    ids = products.select(F.col("id").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    joined = metrics.join(ids, metrics["product_id"] == ids["_pid"], "left")
    reason = (F.when(F.col("product_id").isNotNull() & F.col("_known").isNull(), "orphan_product")
              .when(_too_long(config.METRICS_LENGTH_LIMITS), "too_long"))
    now = timeutil.ntz(as_of)
    return joined.select(
        "id", "product_id",
        F.coalesce(F.col("date_analyzed"), F.to_date(now)).alias("date_analyzed"),
        "competition_level", "opportunity_score",
        F.coalesce(F.col("created_at"), now).alias("created_at"),
        reason.alias("reject_reason"))


def conform_products(products: DataFrame) -> DataFrame:
    """Audit of the stored catalogue: the first failing rule per row, or NULL.

    ``duplicate_key`` marks every row of a repeated exact ``(title, platform)``
    except the one with the smallest id. The first id per key is a partial
    aggregate, so a key held by many rows collapses before the shuffle.
    """
    first = products.groupBy("title", "platform").agg(F.min("id").alias("_first_id"))
    joined = products.join(first, (products["title"] == first["title"]) & (products["platform"] == first["platform"]),
                           "left").select(products["*"], "_first_id")
    reason = (F.when(F.col("title").isNull(), "missing_title")
              .when(F.col("platform").isNull(), "missing_platform")
              .when(_too_long(config.PRODUCT_LENGTH_LIMITS), "too_long")
              .when(F.col("id") > F.col("_first_id"), "duplicate_key"))
    return joined.select("id", "title", "platform", reason.alias("reject_reason"))


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col("reject_reason").isNotNull())


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col("reject_reason").isNull()).drop("reject_reason")


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append the rejected rows of a checked frame, with their reason, to the quarantine table at ``path``."""
    rejected(df).write.mode("append").parquet(path)


SESSION_LENGTH_LIMITS = {"session_name": 100, "status": 20}
KEYWORD_LENGTH_LIMITS = {"keyword": 200, "platform": 50, "trend_direction": 20}


def conform_sessions(sessions: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Run records with the sessions table's defaults applied and its rules checked.

    ``status`` defaults to 'active' and ``created_at`` to ``as_of``. The rules,
    in order: missing_id, too_long (session_name over 100 or status over 20
    characters).
    """
    now = timeutil.ntz(as_of)
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(_too_long(SESSION_LENGTH_LIMITS), "too_long"))
    return sessions.select(
        "id", "session_name", "platforms", "keywords_searched", "products_found", "opportunities_identified",
        F.coalesce(F.col("status"), F.lit("active")).alias("status"),
        F.coalesce(F.col("created_at"), now).alias("created_at"), "completed_at", reason.alias("reject_reason"))


def conform_keywords(keywords: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Keyword rows with the keywords table's defaults applied and its rules checked.

    ``created_at`` defaults to ``as_of``. The rules, in order: missing_id,
    missing_keyword, too_long (keyword over 200, platform over 50 or
    trend_direction over 20 characters).
    """
    now = timeutil.ntz(as_of)
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(F.col("keyword").isNull(), "missing_keyword")
              .when(_too_long(KEYWORD_LENGTH_LIMITS), "too_long"))
    cols = [c for c in keywords.columns if c != "created_at"]
    return keywords.select(*cols, F.coalesce(F.col("created_at"), now).alias("created_at"),
                           reason.alias("reject_reason"))
