"""Listing cards out of captured search pages.

Spark has no HTML parser, so one small Python step turns each page body into
raw strings per card (title text, price text, link, sold text, rating label),
using the standard library's ``html.parser`` inside ``mapInArrow``. Pages
are independent, so this is a narrow, partition-parallel step with Arrow
batches in and out. Everything after it -- number parsing, card limits,
dropping incomplete cards, joins -- is ordinary Spark columns.

Two page layouts are understood:

* auction result pages (``ebay`` captures): a card is any element whose class
  list holds ``s-item__wrapper``; inside it, the first ``h3.s-item__title``,
  ``span.s-item__price``, ``a.s-item__link`` and ``span.s-item__quantity-sold``;
* craft-market search pages (``etsy`` captures): a card is any element with
  ``data-test-id="listing-card"``; inside it, the first ``a`` of the first
  ``h3[data-test-id=listing-card-title]``, the first
  ``[data-test-id=listing-card-price]`` and ``[data-test-id=listing-card-rating]``.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscope.sources import keyed

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                           "source", "track", "wbr"])

CARD = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("title_found", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_found", T.BooleanType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("link_found", T.BooleanType()),
    T.StructField("href", T.StringType()),
    T.StructField("sold_text", T.StringType()),
    T.StructField("rating_label", T.StringType()),
])
# One row per distinct page; a page without cards has an empty array.
PARSED = T.StructType([T.StructField("page", T.StringType()), T.StructField("cards", T.ArrayType(CARD))])


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def descendants(self) -> Iterator["_Node"]:
        stack = list(reversed([c for c in self.children if isinstance(c, _Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, _Node)]))

    def first(self, pred) -> "_Node | None":
        for node in self.descendants():
            if pred(node):
                return node
        return None


def _ordered_text(node: _Node) -> str:
    """All text below ``node`` in document order, entities already decoded."""
    out: list[str] = []
    stack: list = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        else:
            stack.extend(reversed(item.children))
    return "".join(out)


class _TreeBuilder(HTMLParser):
    """A forgiving tree builder: unknown end tags are ignored, an end tag closes everything opened after its match."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(body: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(body)
    builder.close()
    return builder.root


def _has_class(node: _Node, tag: str | None, token: str) -> bool:
    return (tag is None or node.tag == tag) and token in node.classes()


def _test_id(node: _Node, value: str, tag: str | None = None) -> bool:
    return (tag is None or node.tag == tag) and node.attrs.get("data-test-id") == value


def _first_matches(card: _Node, preds: dict) -> dict:
    """The first descendant of ``card`` matching each named predicate, in one walk of the card."""
    found = dict.fromkeys(preds)
    left = len(preds)
    for node in card.descendants():
        for name, pred in preds.items():
            if found[name] is None and pred(node):
                found[name] = node
                left -= 1
        if not left:
            break
    return found


AUCTION_FIELDS = {
    "title": lambda n: _has_class(n, "h3", "s-item__title"),
    "price": lambda n: _has_class(n, "span", "s-item__price"),
    "link": lambda n: _has_class(n, "a", "s-item__link"),
    "sold": lambda n: _has_class(n, "span", "s-item__quantity-sold"),
}
CRAFT_FIELDS = {
    "heading": lambda n: _test_id(n, "listing-card-title", "h3"),
    "price": lambda n: _test_id(n, "listing-card-price"),
    "rating": lambda n: _test_id(n, "listing-card-rating"),
}


def auction_cards(body: str) -> list[dict]:
    """Raw fields of every auction result card, in document order."""
    root = parse_html(body)
    rows = []
    cards = [n for n in root.descendants() if _has_class(n, None, "s-item__wrapper")]
    for pos, card in enumerate(cards, start=1):
        f = _first_matches(card, AUCTION_FIELDS)
        title, price, link, sold = f["title"], f["price"], f["link"], f["sold"]
        rows.append({
            "position": pos,
            "title_found": title is not None,
            "title": _ordered_text(title).strip() if title is not None else None,
            "price_found": price is not None,
            "price_text": _ordered_text(price) if price is not None else None,
            "link_found": link is not None,
            "href": link.attrs.get("href") if link is not None else None,
            "sold_text": _ordered_text(sold) if sold is not None else None,
            "rating_label": None,
        })
    return rows


def craft_cards(body: str, page_url: str | None) -> list[dict]:
    """Raw fields of every craft-market listing card, in document order; links resolved against the page."""
    root = parse_html(body)
    rows = []
    cards = [n for n in root.descendants() if _test_id(n, "listing-card")]
    for pos, card in enumerate(cards, start=1):
        f = _first_matches(card, CRAFT_FIELDS)
        heading, price, rating = f["heading"], f["price"], f["rating"]
        link = heading.first(lambda n: n.tag == "a") if heading is not None else None
        href = link.attrs.get("href") if link is not None else None
        rows.append({
            "position": pos,
            "title_found": link is not None,
            "title": link.attrs.get("title") if link is not None else None,
            "price_found": price is not None,
            "price_text": _ordered_text(price) if price is not None else None,
            "link_found": link is not None,
            "href": urljoin(page_url or "", href) if href is not None else None,
            "sold_text": None,
            "rating_label": rating.attrs.get("aria-label") if rating is not None else None,
        })
    return rows


def _parsed_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``page``, ``source``, ``url`` and ``body`` to each page's cards."""
    schema = to_arrow_schema(PARSED)
    for batch in batches:
        for row in range(len(batch)):
            page, source, url, body = (column[row].as_py() for column in batch.columns)
            cards = auction_cards(body) if source == "ebay" else craft_cards(body, url)
            yield pa.RecordBatch.from_pylist([{"page": page, "cards": cards}], schema)


def page_cards(captures: DataFrame, store: str | None = None) -> DataFrame:
    """One row of raw strings per card of every fetched (status 200) auction or craft-market page.

    A page fetched once per category is stored once per category with the same body. Copies are found by a hash, so
    only one body of each page moves through the shuffle and is parsed; its cards are joined back to every capture.

    ``store`` names a table of parsed pages that outlives the run (:mod:`shelfscope.sources.keyed`). Pages that it
    holds are not parsed again, and new ones are added to it.

    This module is shipped to the Python workers by value, so executors need no installed copy of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = captures.sparkSession
    pages = captures.where(F.col("source").isin("ebay", "etsy") & (F.col("status") == 200) & F.col("body").isNotNull())
    # Links of craft-market cards are resolved against the page's address, so it is part of what was parsed.
    address = F.when(F.col("source") == "etsy", F.coalesce("url", F.lit(""))).otherwise("")
    hashed = pages.select("capture_id", "source", "url", "body", F.md5(F.concat_ws("\n", "source", address, "body")).alias("page"))
    copies = hashed.select("capture_id", "source", "page")
    chosen = copies.groupBy("page").agg(F.min("capture_id").alias("capture_id"))
    if store:
        chosen = chosen.join(keyed.matching(spark, store, PARSED, copies, ["page"]).select("page"), "page", "left_anti")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bodies = hashed.join(chosen, ["page", "capture_id"], "left_semi").repartition(width, "page").dropDuplicates(["page"])
    parsed = bodies.select("page", "source", "url", "body").mapInArrow(_parsed_pages, PARSED)
    if store:
        keyed.append(parsed, store, ["page"])
        parsed = keyed.matching(spark, store, PARSED, copies, ["page"])
    return copies.join(parsed, "page").select("capture_id", "source", F.inline("cards"))
