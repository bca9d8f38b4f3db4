"""Store catalogue JSON to one row per catalogue product, entirely with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.functions.text import strip_ws


# A cast to double would also take words such as NaN and suffixes such as 12d.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def store_base(url: Column) -> Column:
    """A store address without a trailing slash."""
    return F.regexp_replace(url, "/$", "")


def catalog_url(store_url: Column) -> Column:
    """The catalogue address fetched for a store."""
    return F.concat(store_base(store_url), F.lit("/products.json"))


def _tags(raw: Column) -> Column:
    """Tags as a list: a JSON list as given, or a string split on commas with pieces stripped and empty ones dropped."""
    as_list = F.from_json(raw, "array<string>")
    pieces = F.filter(F.transform(F.split(raw, ",", -1), strip_ws), lambda p: p != "")
    return (F.when(raw.isNull(), F.array().cast("array<string>"))
            .when(strip_ws(raw).startswith("[") & as_list.isNotNull(), as_list)
            .otherwise(pieces))


def flatten_store_catalog(captures: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalogue products of every fetched store catalogue, and the rejects.

    Returns ``(rows, rejects)``. A capture whose body is not JSON or has no
    ``products`` array is rejected whole; a product whose first variant's
    price is present but not a number is rejected alone. The product URL is
    the listed store address (as listed) plus ``/products/`` and the handle.
    """
    fetched = captures.where((F.col("source") == "shopify") & (F.col("status") == 200))
    parsed = fetched.select(
        "capture_id", "run_id", "keyword", "url",
        F.from_json("body", schemas.STORE_CATALOG_JSON).alias("j"),
        F.json_object_keys("body").alias("_keys"))
    bad = parsed.where(F.col("j.products").isNull()).select(
        "capture_id", F.lit(None).cast("int").alias("position"),
        F.when(F.col("_keys").isNull(), "invalid_json").otherwise("no_products").alias("reason"))

    # The listed address of each catalogue: a store of the capture's niche first, then the smallest address.
    listed = stores.select(F.col("niche"), F.col("url").alias("store_url")).distinct()
    matches = (parsed.select("capture_id", "keyword", "url")
               .join(listed, catalog_url(listed["store_url"]) == F.col("url"))
               .groupBy("capture_id")
               .agg(F.min(F.struct((F.col("niche") != F.col("keyword")).alias("other"), "store_url")).alias("s"))
               .select("capture_id", F.col("s.store_url").alias("store_url")))

    items = (parsed.where(F.col("j.products").isNotNull())
             .select("capture_id", "run_id", "keyword", "url", F.posexplode("j.products").alias("pos", "p")))
    first_price = F.get(F.col("p.variants"), 0)["price"]
    price = (F.when(first_price.isNull(), F.lit(0.0))
             .when(first_price.rlike(PLAIN_NUMBER), first_price.try_cast("double")))
    items = items.join(matches, "capture_id", "left")
    base = F.coalesce(F.col("store_url"), F.regexp_replace(F.col("url"), "/products\\.json$", ""))
    rows = items.select(
        "capture_id", (F.col("pos") + 1).cast("int").alias("position"), "run_id", "keyword",
        F.coalesce(F.col("p.title"), F.lit("")).alias("title"),
        F.lit("Shopify").alias("platform"),
        F.lit(None).cast("string").alias("category"),
        price.alias("price"),
        F.concat(base, F.lit("/products/"), F.coalesce(F.col("p.handle"), F.lit(""))).alias("product_url"),
        F.coalesce(F.col("p.body_html"), F.lit("")).alias("description"),
        _tags(F.col("p.tags")).alias("tags"),
        first_price.alias("_raw_price"))
    bad_price = rows.where(F.col("price").isNull()).select(
        "capture_id", "position", F.lit("bad_price").alias("reason"))
    good = rows.where(F.col("price").isNotNull()).drop("_raw_price")
    return good, bad.unionByName(bad_price)
