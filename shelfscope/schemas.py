"""Declared schemas of every stored and incoming table.

Readers always pass these schemas, so nothing is inferred and a file whose
column types differ fails instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_STRS = T.ArrayType(T.StringType())
PRICE = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
SCORE = T.DecimalType(5, 2)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Fields of a listing record shared by the catalogue and incoming rows.
_RECORD_FIELDS = [
    ("title", _S), ("platform", _S), ("category", _S), ("price", PRICE), ("currency", _S),
    ("sales_count", _I), ("rating", RATING), ("review_count", _I), ("seller_info", _S),
    ("product_url", _S), ("image_urls", _STRS), ("description", _S), ("tags", _STRS),
]

PRODUCTS = _struct(("id", _L), *_RECORD_FIELDS, ("created_at", _TS), ("updated_at", _TS))

PRODUCT_METRICS = _struct(
    ("id", _L), ("product_id", _L), ("date_analyzed", T.DateType()), ("trend_score", SCORE),
    ("competition_level", _S), ("profit_potential", SCORE), ("market_demand", SCORE),
    ("keyword_difficulty", SCORE), ("ai_recommendation", _S), ("opportunity_score", SCORE),
    ("created_at", _TS),
)

# Incoming rows as adapters deliver them: raw float price and rating.
LISTINGS = _struct(
    ("arrival_seq", _L), ("run_id", _L), ("source", _S),
    *[(n, _D if n in ("price", "rating") else t) for n, t in _RECORD_FIELDS],
    ("collected_at", _TS),
)

CAPTURES = _struct(
    ("capture_id", _L), ("run_id", _L), ("source", _S), ("keyword", _S), ("category", _S),
    ("url", _S), ("status", _I), ("fetched_at", _TS), ("body", _S),
)

RESPONSES = _struct(
    ("prompt_hash", _S), ("product_id", _L), ("task", _S), ("model", _S), ("response", _S),
    ("error", _S), ("answered_at", _TS),
)

STORES = _struct(("niche", _S), ("position", _I), ("store_name", _S), ("url", _S), ("estimated_revenue", _S))

RESEARCH_SESSIONS = _struct(
    ("id", _L), ("session_name", _S), ("platforms", _STRS), ("keywords_searched", _STRS),
    ("products_found", _I), ("opportunities_identified", _I), ("status", _S),
    ("created_at", _TS), ("completed_at", _TS),
)

KEYWORDS = _struct(
    ("id", _L), ("keyword", _S), ("platform", _S), ("search_volume", _I),
    ("competition_score", RATING), ("trend_direction", _S), ("related_products", T.ArrayType(_L)),
    ("created_at", _TS),
)

# A listing record after conformance: the catalogue's types, no id or timestamps.
CONFORMED_LISTINGS = _struct(
    ("arrival_seq", _L), ("run_id", _L), ("source", _S), *_RECORD_FIELDS, ("collected_at", _TS),
    ("reject_reason", _S),
)

# Store catalogue JSON; tags and price are read as text because either may arrive as several JSON types.
STORE_CATALOG_JSON = T.StructType([
    T.StructField("products", T.ArrayType(_struct(
        ("title", _S), ("handle", _S), ("body_html", _S), ("tags", _S),
        ("variants", T.ArrayType(_struct(("price", _S)))),
    )), True),
])

# Extracted listing rows, one per card or catalogue product.
COLLECTED_LISTINGS = _struct(
    ("capture_id", _L), ("position", _I), ("run_id", _L), ("source", _S), ("keyword", _S),
    ("category", _S), ("title", _S), ("platform", _S), ("price", _D), ("currency", _S),
    ("sales_count", _I), ("rating", _D), ("review_count", _I), ("product_url", _S),
    ("description", _S), ("tags", _STRS),
)

OUTBOX = _struct(("channel", _S), ("created_at", _TS), ("payload", _S))

PROMPTS = _struct(("product_id", _L), ("task", _S), ("system", _S), ("prompt", _S), ("prompt_hash", _S))

TABLES = {
    "products": PRODUCTS,
    "product_metrics": PRODUCT_METRICS,
    "listings": LISTINGS,
    "captures": CAPTURES,
    "responses": RESPONSES,
    "prompts": PROMPTS,
    "stores": STORES,
    "research_sessions": RESEARCH_SESSIONS,
    "keywords": KEYWORDS,
}
