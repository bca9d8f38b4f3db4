"""Page and catalogue extraction: rows rendered into pages come back out, and malformed input is handled."""

import datetime as dt
import json

from shelfscope import schemas, workspace
from shelfscope.operators import listings
from shelfscope.sources import pages, store_catalog
from shelfscope.sources.pages import auction_cards, craft_cards

NOW = dt.datetime(2026, 12, 1)


def auction_page(cards):
    """A made-up auction results page for the test; each card is (title_html, price_text, href or None, sold_text or None)."""
    items = []
    for title, price, href, sold in cards:
        link = f'<a class="s-item__link extra" href="{href}">' if href else ""
        end = "</a>" if href else ""
        parts = [f'<li class="s-item"><div class="clearfix s-item__wrapper">{link}']
        if title is not None:
            parts.append(f'<h3 class="s-item__title">{title}</h3>')
        parts.append(end)
        if price is not None:
            parts.append(f'<span class="s-item__price">{price}</span>')
        if sold is not None:
            parts.append(f'<span class="s-item__quantity-sold"><span class="BOLD">{sold}</span></span>')
        parts.append("</div></li>")
        items.append("".join(parts))
    return "<html><body><ul>" + "\n".join(items) + "<img src=x></ul></body></html>"


def craft_page(cards):
    """A made-up craft-market page for the test; each card is (title or None, href, price_html or None, rating or None)."""
    items = []
    for title, href, price, rating in cards:
        head = (f'<h3 data-test-id="listing-card-title"><a href="{href}" title="{title}">{title}</a></h3>'
                if title is not None else "")
        pr = f'<p><span data-test-id="listing-card-price">{price}</span></p>' if price is not None else ""
        rt = f'<span data-test-id="listing-card-rating" aria-label="{rating}"></span>' if rating is not None else ""
        items.append(f'<li><div data-test-id="listing-card" class="v2">{head}{pr}{rt}</div></li>')
    return "<html><body><ol>" + "".join(items) + "</ol></body></html>"


def captures(spark, rows):
    data = [(cid, 7, src, "kw", cat, url, status, NOW, body) for cid, src, cat, url, status, body in rows]
    return spark.createDataFrame(data, schemas.CAPTURES)


def test_auction_cards_raw():
    body = auction_page([("Plain  Title", "$1,299.99", "https://x/1", "1,234 sold"),
                         ('<span class="LIGHT">New Listing</span>Nested &amp; Bold', "Free", None, None),
                         (None, "$5", "https://x/3", None), ("No price", None, "https://x/4", None)])
    rows = auction_cards(body)
    assert [r["position"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["title"] == "Plain  Title" and rows[0]["href"] == "https://x/1"
    assert rows[1]["title"] == "New ListingNested & Bold" and rows[1]["link_found"] is False
    assert rows[2]["title_found"] is False and rows[3]["price_found"] is False


def test_craft_cards_resolve_links():
    body = craft_page([("Mug &amp; Cup", "/listing/1/mug", '<span>$</span><span>14.46</span>', "4.5 out of 5")])
    row = craft_cards(body, "https://www.craft-market.example/search?q=mug")[0]
    assert row["title"] == "Mug & Cup" and row["href"] == "https://www.craft-market.example/listing/1/mug"
    assert row["price_text"] == "$14.46" and row["rating_label"] == "4.5 out of 5"


def test_round_trip_and_limits(spark):
    cards = [(f"Item {i}", f"${i}.50", f"https://a/{i}", f"{i} sold") for i in range(1, 31)]
    cards[2] = ("Item 3", None, "https://a/3", None)  # no price: dropped, but still counts toward the limit
    body = auction_page(cards)
    craft = craft_page([(f"Craft {i}", f"/l/{i}", f"${i}", f"{i / 10} stars") for i in range(1, 4)])
    caps = captures(spark, [(1, "ebay", "A", "https://auction/s", 200, body),
                            (2, "ebay", "B", "https://auction/s", 200, body),
                            (3, "ebay", "A", "https://auction/s", 503, "<html>busy</html>"),
                            (4, "ebay", "A", "https://auction/s", None, None),
                            (5, "etsy", "", "https://craft.example/search?q=x", 200, craft)])
    sold = listings.extract_sold_listings(caps, 25).collect()
    assert len(sold) == 2 * 24
    first = [r for r in sold if r.capture_id == 1 and r.position == 1][0]
    assert (first.title, first.price, first.sales_count, first.category) == ("Item 1", 1.5, 1, "A")
    etsy = listings.extract_listing_cards(caps).orderBy("position").collect()
    assert [r.rating for r in etsy] == [0.1, 0.2, 0.3] and etsy[0].product_url == "https://craft.example/l/1"


def test_store_catalog_rows_and_rejects(spark):
    # Made-up store catalogues for the test, including a truncated body.
    good = {"products": [
        {"title": "Mug", "handle": "mug", "body_html": "<p>x</p>", "tags": "a, b,, c ", "variants": [{"price": "12.50"}]},
        {"handle": "no-title", "tags": ["x", "y"], "variants": []},
        {"title": "Bad", "handle": "bad", "variants": [{"price": "n/a"}]},
        {"title": "Num", "handle": "num", "variants": [{"price": 7}]}]}
    caps = captures(spark, [(1, "shopify", None, "https://s.example/products.json", 200, json.dumps(good)),
                            (2, "shopify", None, "https://t.example/products.json", 200, '{"products": [{"title"'),
                            (3, "shopify", None, "https://u.example/products.json", 200, '{"items": []}'),
                            (4, "shopify", None, "https://s.example/products.json", 404, "Not found")])
    stores = spark.createDataFrame([("kw", 1, "S", "https://s.example/", None)], schemas.STORES)
    rows, rejects = store_catalog.flatten_store_catalog(caps, stores)
    got = {r.position: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[1].tags == ["a", "b", "c"] and got[1].price == 12.5
    assert got[1].product_url == "https://s.example//products/mug"
    assert got[2].title == "" and got[2].price == 0.0 and got[2].tags == ["x", "y"] and got[2].description == ""
    assert got[4].price == 7.0
    reasons = {(r.capture_id, r.position): r.reason for r in rejects.collect()}
    assert reasons == {(1, 3): "bad_price", (2, None): "invalid_json", (3, None): "no_products"}


def test_search_urls_encode(spark):
    sessions = spark.createDataFrame(
        [(1, "s", ["ebay", "etsy", "amazon"], ["tea & cake~*", "mug"], None, None, "completed", NOW, None)],
        schemas.RESEARCH_SESSIONS)
    urls = listings.search_urls(listings.search_plan(sessions)).orderBy("search_order").collect()
    assert urls[0].url.endswith("?_nkw=tea+%26+cake~%2A&_sop=12&LH_Sold=1&LH_Complete=1")
    assert urls[1].url.endswith("?q=tea%20&%20cake~*") and urls[2].url is None
    assert [u.search_order for u in urls] == list(range(1, 7))


def test_stored_pages_are_not_parsed_again(spark, monkeypatch):
    store = workspace.sub(workspace.new_run_dir(spark, "test_pages"), "pages")
    body, other = (auction_page([(f"{name} {i}", "$1", "u", None) for i in range(3)]) for name in "ab")
    first = captures(spark, [(1, "ebay", "A", "u1", 200, body), (2, "ebay", "B", "u2", 200, body), (3, "ebay", "A", "u", 200, "<p>none</p>")])
    both = first.unionByName(captures(spark, [(4, "ebay", "A", "u1", 200, other)]))
    assert pages.page_cards(first, store).count() == 6
    assert spark.read.parquet(store).count() == 2
    got = pages.page_cards(both, store)
    assert sorted(got.collect()) == sorted(pages.page_cards(both).collect())
    files = set(spark.read.parquet(store).inputFiles())
    # A parser that finds nothing shows which pages are parsed: none of those stored.
    monkeypatch.setattr(pages, "auction_cards", lambda body: [])
    assert pages.page_cards(both, store).count() == 9 and set(spark.read.parquet(store).inputFiles()) == files
