"""Read the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfscope import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema; nothing is inferred."""
    return read_path(spark, table_path(data_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet location holding table ``name``'s rows with the declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue, all 16 columns with declared types, values unchanged.

    Raises ValueError if a column of the files is missing, unknown or of another type.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, "products")).schema}
    declared = {f.name: f.dataType for f in schemas.TABLES["products"]}
    if found != declared:
        wrong = sorted(n for n in found.keys() | declared.keys() if found.get(n) != declared.get(n))
        raise ValueError(f"products does not have its declared columns: {', '.join(wrong)}")
    return read_table(spark, data_dir, "products")
