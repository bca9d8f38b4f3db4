"""Listing ingest: validate delivered rows, quarantine the bad ones and append new keys to the catalogue.

A standing catalogue is a table looked up by ``(title, platform)``
(:mod:`shelfscope.sources.keyed`). An ingest reads the parts of it that the
listings' keys fall into and appends the new products; nothing else is read or
copied.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfscope import config, schemas, workspace
from shelfscope.operators import catalog, conform
from shelfscope.sources import keyed

KEY = ["title", "platform"]


@dataclass
class IngestResult:
    new_products: DataFrame
    summary: DataFrame
    catalog: DataFrame


def create_catalog(products: DataFrame, path: str) -> None:
    """Start a standing catalogue at ``path`` with the rows of ``products``."""
    keyed.append_with_ids(products, path, KEY)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return keyed.read(spark, path, schemas.PRODUCTS)


def stored_keys(spark: SparkSession, path: str, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The part of the catalogue at ``path`` that may hold keys of ``checked``, and the next free id."""
    return keyed.matching(spark, path, schemas.PRODUCTS, conform.accepted(checked), KEY), keyed.next_id(spark, path)


def ingest(spark: SparkSession, listings: DataFrame, products: DataFrame | None, as_of: dt.datetime = config.DEFAULT_AS_OF,
           out_dir: str | None = None, catalog_path: str | None = None) -> IngestResult:
    """Check ``listings``, quarantine rejects, and append new keys to the catalogue.

    The catalogue is the one at ``catalog_path`` (see :func:`create_catalog`); running again with it inserts nothing,
    since every key is then present. Without a path it is ``products``, which stays as it is: the new rows are kept in
    ``<out_dir>/new_products``, and the resulting catalogue is both together.
    """
    out = out_dir or workspace.new_run_dir(spark, "ingest")
    checked = workspace.materialize(spark, conform.conform_listings(listings), workspace.sub(out, "checked"))
    conform.write_quarantine(checked, workspace.sub(out, "quarantine"))
    current, first_id = stored_keys(spark, catalog_path, checked) if catalog_path else (products, None)
    new_rows = workspace.materialize(spark, catalog.insert_new_products(current, checked, as_of, first_id),
                                     workspace.sub(out, "new_products"))
    summary = workspace.materialize(spark, catalog.ingest_counts(checked, current), workspace.sub(out, "summary"))
    if catalog_path:
        keyed.append_with_ids(new_rows, catalog_path, KEY)
        return IngestResult(new_rows, summary, read_catalog(spark, catalog_path))
    return IngestResult(new_rows, summary, products.unionByName(new_rows))
