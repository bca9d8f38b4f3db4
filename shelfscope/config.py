"""Business constants of the scoring model, in one place.

The numbers below define the scoring formulas; changing them changes results.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

# The moment treated as "now" when a caller gives none.
DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, 0, 0, 0)

# Estimated margin after fees, by lower-cased platform name; any other platform gets DEFAULT_MARGIN.
PLATFORM_MARGINS = {"ebay": Decimal("0.25"), "amazon": Decimal("0.15"), "etsy": Decimal("0.35"), "shopify": Decimal("0.45")}
DEFAULT_MARGIN = Decimal("0.25")

# Profit score by estimated profit (strictly greater than the bound), checked top-down.
PROFIT_BUCKETS = [(Decimal(50), Decimal(9)), (Decimal(25), Decimal(7)), (Decimal(10), Decimal(5)), (Decimal(5), Decimal(3))]
PROFIT_FLOOR_SCORE = Decimal(2)
# Sales boosts for the profit score: (sales strictly above, boost), first match only.
PROFIT_SALES_BOOSTS = [(100, Decimal("1.5")), (50, Decimal("1.0"))]

# Demand boosts: sales (first match only), then reviews.
DEMAND_SALES_BOOSTS = [(1000, Decimal("1.5")), (100, Decimal("1.0"))]
DEMAND_REVIEW_BOOST = (500, Decimal("1.0"))

# Competition levels by competitor count: (lower bound inclusive, level, own score, points used by the overall score).
COMPETITION_LEVELS = [
    (0, "Low", 8, 9),
    (10, "Medium", 6, 6),
    (50, "High", 4, 4),
    (200, "Very High", 2, 2),
]
UNKNOWN_COMPETITION_POINTS = 5
# The per-product competitor fetch limit of the original lookup.
DEFAULT_COMPETITOR_CAP = 100

# Overall score weights.
WEIGHT_TREND = Decimal("0.25")
WEIGHT_PROFIT = Decimal("0.30")
WEIGHT_DEMAND = Decimal("0.30")
WEIGHT_COMPETITION = Decimal("0.15")
MISSING_COMPONENT = Decimal(5)

# Score thresholds, all inclusive.
WINNING_THRESHOLD = Decimal("7.00")  # reports, retention
HIGH_TIER_THRESHOLD = Decimal("7.50")  # batch tiers
MEDIUM_TIER_THRESHOLD = Decimal("5.50")
ALERT_THRESHOLD = Decimal("8.00")  # monitoring

# Title words ignored when extracting key terms.
STOP_WORDS = ["the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "by", "new", "used"]
MAX_KEY_TERMS = 5

# Default score when a model reply holds no number.
DEFAULT_REPLY_SCORE = 5.0

# Report sizes.
TOP_OPPORTUNITIES_K = 20
TRENDING_CATEGORIES_K = 15
TRENDING_MIN_ROWS = 3
ALERT_TOP_K = 10
NOTIFICATION_TOP_K = 5

# Batch sizes and ages.
DEFAULT_DUE_LIMIT = 100
RESEARCH_BATCH_LIMIT = 200
RESCORE_AFTER_DAYS = 7
RETENTION_DAYS = 30
CARDS_PER_PAGE = 50
CARDS_PER_SEARCH_IN_RUN = 25
STORES_PER_KEYWORD = 3

# Language-model request settings passed through to the caller's function.
MODEL_OPTIONS = {"model": "llama3", "temperature": 0.3, "top_p": 0.9, "max_tokens": 1000}
# Open calls per task, and prompts that a task sends before their replies are stored.
CALLS_IN_FLIGHT = 8
CALLS_PER_TASK = 256
# A portion of prompts that is answered and stored in less time doubles the next one.
SHORT_PORTION_SECONDS = 30
MODEL_TASKS = ["trend", "demand", "recommendation", "keywords"]

# What a reply begins with when it is a report that the call failed.
FAILED_REPLY_STARTS = ["Error", "Connection error"]

# Search presets of the scheduled runs: keywords and categories, as the daily and weekly jobs use them.
DAILY_KEYWORDS = ["trending", "viral", "popular", "bestseller", "hot item"]
DAILY_CATEGORIES = ["Electronics", "Fashion", "Home & Garden", "Sports"]
WEEKLY_KEYWORDS = ["new products", "innovative", "gadgets", "accessories", "tools", "beauty", "fitness", "tech", "kitchen", "outdoor"]
WEEKLY_CATEGORIES = ["Electronics", "Fashion", "Home & Garden", "Sports", "Beauty", "Automotive"]
DEFAULT_KEYWORDS = ["trending products"]
DEFAULT_PLATFORMS = ["ebay", "etsy", "amazon", "shopify"]

# Search addresses of the two page-based marketplaces.
AUCTION_SEARCH_BASE = "https://www.auction-site.example/sch/i.html"
AUCTION_SEARCH_SUFFIX = "&_sop=12&LH_Sold=1&LH_Complete=1"
CRAFT_SEARCH_BASE = "https://www.craft-market.example/search"

# Column length limits of the stored tables, in Unicode code points.
PRODUCT_LENGTH_LIMITS = {"title": 500, "platform": 50, "category": 100, "currency": 10}
METRICS_LENGTH_LIMITS = {"competition_level": 20}
DEFAULT_CURRENCY = "USD"
