"""From raw documents to a training corpus of token ids, in five stages.

Low-quality documents go, one document of each group of near duplicates
stays, documents that repeat test items go, the sources are mixed by weight,
and what is left is written as compressed token shards. Every stage is written
as Parquet before the next one reads it, so a run that breaks off has lost one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import workspace
from shelfscope.llm import decontaminate, ngram_join, quality, source_mix, token_store
from shelfscope.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return ngram_join.first_of_each_class(spark, docs, workspace.new_run_dir(spark, "near_duplicates"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.without_overlaps(spark, docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mix.mixed_documents(spark, docs, workspace.new_run_dir(spark, "mixed_sources"))


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return token_store.token_store(spark, docs, workspace.new_run_dir(spark, "stored_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``; returns the last stage's result."""
    out = workspace.new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = workspace.materialize(spark, stage(spark, docs, data_dir), workspace.sub(out, f"stage_{number}"))
    return docs
