"""Listing collection: page and catalogue extraction, delivered rows, the search plan and per-run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import config
from shelfscope.functions import text
from shelfscope.sources import pages, store_catalog

COLLECTED_COLUMNS = ["capture_id", "position", "run_id", "source", "keyword", "category", "title", "platform",
                     "price", "currency", "sales_count", "rating", "review_count", "product_url", "description",
                     "tags"]
RECORD_COLUMNS = ["title", "platform", "category", "price", "currency", "sales_count", "rating", "review_count",
                  "seller_info", "product_url", "image_urls", "description", "tags"]
UNION_COLUMNS = ["run_id", "source", "title", "platform", "category", "price", "currency", "sales_count", "rating",
                 "review_count", "product_url", "description", "tags"]


def _capture_info(captures: DataFrame) -> DataFrame:
    return captures.select("capture_id", "run_id", "keyword", "category")


def _cards(captures: DataFrame, cards: DataFrame | None) -> DataFrame:
    return cards if cards is not None else pages.page_cards(captures)


def _page_rows(captures: DataFrame, source: str, limit: int | None, cards: DataFrame | None) -> DataFrame:
    c = _cards(captures.where(F.col("source") == source), cards).where(F.col("source") == source)
    c = c.where(F.col("title_found") & F.col("price_found"))
    if limit is not None:
        c = c.where(F.col("position") <= limit)
    return c.drop("source").join(_capture_info(captures), "capture_id")


def sold_listing_columns() -> list[Column]:
    """Auction card fields as listing columns (platform eBay)."""
    return [F.lit("eBay").alias("platform"), text.parse_price(F.col("price_text")).alias("price"),
            text.parse_sales_count(F.col("sold_text")).alias("sales_count"),
            F.when(F.col("link_found"), F.col("href")).otherwise(F.lit("")).alias("product_url")]


def listing_card_columns() -> list[Column]:
    """Craft-market card fields as listing columns (platform Etsy)."""
    return [F.lit("Etsy").alias("platform"), text.parse_price(F.col("price_text")).alias("price"),
            text.parse_rating(F.col("rating_label")).alias("rating"),
            F.lit(None).cast("int").alias("review_count"), F.col("href").alias("product_url")]


def extract_sold_listings(captures: DataFrame, limit: int | None = config.CARDS_PER_PAGE,
                          cards: DataFrame | None = None) -> DataFrame:
    """Auction result cards as listing rows: the first ``limit`` cards per page, incomplete ones dropped."""
    rows = _page_rows(captures, "ebay", limit, cards)
    return rows.select("capture_id", "position", "run_id", "keyword", "category", "title", *sold_listing_columns())


def extract_listing_cards(captures: DataFrame, limit: int | None = config.CARDS_PER_PAGE,
                          cards: DataFrame | None = None) -> DataFrame:
    """Craft-market cards as listing rows: the first ``limit`` cards per page, incomplete ones dropped."""
    rows = _page_rows(captures, "etsy", limit, cards)
    return rows.select("capture_id", "position", "run_id", "keyword", "category", "title", *listing_card_columns())


def card_prices(cards: DataFrame) -> DataFrame:
    """Every card with a price element, no card limit: its price text and parsed price."""
    return cards.where(F.col("price_found")).select(
        "capture_id", "position", "price_text", text.parse_price(F.col("price_text")).alias("price"))


def card_sales(cards: DataFrame) -> DataFrame:
    """Every auction card, no card limit: its sold text and units sold."""
    return cards.select("capture_id", "position", "sold_text",
                        text.parse_sales_count(F.col("sold_text")).alias("sales_count"))


def card_ratings(cards: DataFrame) -> DataFrame:
    """Every craft-market card, no card limit: its rating label and rating."""
    return cards.select("capture_id", "position", F.col("rating_label").alias("label"),
                        text.parse_rating(F.col("rating_label")).alias("rating"))


def top_store_products(stores: DataFrame, captures: DataFrame, per_keyword: int = config.STORES_PER_KEYWORD) -> DataFrame:
    """Catalogue captures of the first ``per_keyword`` stores found for each keyword, whatever their status."""
    listed = stores.select("niche", "position", "store_name", "url").distinct()
    ranked = listed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("niche").orderBy(F.col("position").asc(), F.col("url").asc())))
    kept = ranked.where(F.col("_rank") <= per_keyword).select(
        "niche", "position", "store_name", F.col("url").alias("store_url"))
    cats = captures.where(F.col("source") == "shopify").select("capture_id", "keyword", "url")
    joined = cats.join(kept, (cats["keyword"] == kept["niche"]) & (cats["url"] == store_catalog.catalog_url(kept["store_url"])))
    best = joined.groupBy("capture_id").agg(F.min(F.struct("position", "store_url", "niche", "store_name")).alias("s"))
    return best.select("capture_id", F.col("s.niche").alias("niche"), F.col("s.position").alias("position"),
                       F.col("s.store_name").alias("store_name"), F.col("s.store_url").alias("store_url"))


def collect_listings(captures: DataFrame, stores: DataFrame, limit: int = config.CARDS_PER_SEARCH_IN_RUN,
                     cards: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All listing rows of the captured pages and catalogues, and the rejected catalogues and products.

    Auction and craft-market pages keep their first ``limit`` cards; store
    catalogues count only for the first stores found per keyword. One keyword
    fetched for several categories yields its cards once per category.
    """
    fetched = captures.where((F.col("status") == 200) & F.col("body").isNotNull())
    cards = cards if cards is not None else pages.page_cards(fetched)
    kept = cards.where(F.col("title_found") & F.col("price_found") & (F.col("position") <= limit))
    info = fetched.select("capture_id", "run_id", "keyword", "category")
    page_rows = kept.join(info, "capture_id")
    is_sold = F.col("source") == "ebay"
    sold, craft = sold_listing_columns(), listing_card_columns()
    page_rows = page_rows.select(
        "capture_id", "position", "run_id", "source", "keyword", "category", "title",
        F.when(is_sold, F.lit("eBay")).otherwise(F.lit("Etsy")).alias("platform"),
        text.parse_price(F.col("price_text")).alias("price"),
        F.lit(config.DEFAULT_CURRENCY).alias("currency"),
        F.when(is_sold, sold[2]).alias("sales_count"),
        F.when(~is_sold, craft[2]).alias("rating"),
        F.lit(None).cast("int").alias("review_count"),
        F.when(is_sold, sold[3]).otherwise(craft[4]).alias("product_url"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("array<string>").alias("tags"))
    store_rows, rejects = store_catalog.flatten_store_catalog(fetched, stores)
    chosen = top_store_products(stores, captures).select("capture_id")
    store_rows = store_rows.join(chosen, "capture_id", "left_semi").select(
        "capture_id", "position", "run_id", F.lit("shopify").alias("source"), "keyword", "category", "title",
        "platform", "price", F.lit(config.DEFAULT_CURRENCY).alias("currency"), F.lit(None).cast("int").alias("sales_count"),
        F.lit(None).cast("double").alias("rating"), F.lit(None).cast("int").alias("review_count"), "product_url",
        "description", "tags")
    rows = page_rows.unionByName(store_rows)
    return rows, rejects


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Delivered listing rows on the common record; only a NULL currency changes, to USD."""
    cols = {"currency": F.coalesce(F.col("currency"), F.lit(config.DEFAULT_CURRENCY))}
    return listings.select("arrival_seq", "run_id", "source",
                           *[cols[c].alias(c) if c in cols else F.col(c) for c in RECORD_COLUMNS])


def union_listings(collected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Extracted rows (origin 'capture') plus delivered rows (origin 'delivered'), duplicates kept."""
    a = collected.select(F.lit("capture").alias("origin"), *UNION_COLUMNS)
    b = normalize_listings(delivered).select(F.lit("delivered").alias("origin"), *UNION_COLUMNS)
    return a.unionByName(b)


def collection_summary(union: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per run: listings with a title per requested source (zero when none) and in total (source NULL)."""
    counts = (union.where(F.col("title").isNotNull())
              .groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("run_id").agg(F.sum("n").alias("total"))
    wanted = sessions.select(F.col("id").alias("run_id"),
                             F.explode(F.array_distinct(F.transform("platforms", F.lower))).alias("source"))
    per_source = (wanted.join(counts, ["run_id", "source"], "left")
                  .select("run_id", "source", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("listing_count")))
    whole = (sessions.select(F.col("id").alias("run_id")).join(totals, "run_id", "left")
             .select("run_id", F.lit(None).cast("string").alias("source"),
                     F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("listing_count")))
    return per_source.unionByName(whole)


def search_plan(sessions: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Every run's searches: keywords, then categories, then platforms, numbered in that nesting order."""
    cats = list(categories) if categories else [""]
    cat_array = F.array(*[F.lit(c) for c in cats])
    plan = (sessions
            .select(F.col("id").alias("run_id"), "platforms", F.posexplode("keywords_searched").alias("kp", "keyword"))
            .select("*", F.posexplode(cat_array).alias("cp", "category"))
            .select("*", F.posexplode("platforms").alias("pp", "platform")))
    n_plat = F.size("platforms")
    order = (F.col("kp") * F.lit(len(cats)) + F.col("cp")) * n_plat + F.col("pp") + 1
    return plan.select(
        "run_id", (F.col("kp") + 1).cast("int").alias("keyword_pos"), "keyword",
        (F.col("cp") + 1).cast("int").alias("category_pos"), "category",
        (F.col("pp") + 1).cast("int").alias("platform_pos"), "platform",
        order.cast("int").alias("search_order"))


def form_encode(value: Column) -> Column:
    """Form encoding of a query value: space as '+', every other byte outside A-Z a-z 0-9 _ . - ~ as %XX."""
    encoded = F.url_encode(value)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_urls(plan: DataFrame, auction_base: str = config.AUCTION_SEARCH_BASE,
                craft_base: str = config.CRAFT_SEARCH_BASE) -> DataFrame:
    """The address each planned search fetches; NULL for platforms whose rows arrive another way."""
    platform = F.col("platform")
    url = (F.when(platform == "ebay", F.concat(F.lit(auction_base + "?_nkw="), form_encode(F.col("keyword")),
                                                F.lit(config.AUCTION_SEARCH_SUFFIX)))
           .when(platform == "etsy", F.concat(F.lit(craft_base + "?q="),
                                              F.replace(F.col("keyword"), F.lit(" "), F.lit("%20")))))
    return plan.select("run_id", "search_order", "platform", "keyword", url.alias("url"))
