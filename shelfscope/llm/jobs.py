"""The operators applied to the stored tables; every job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import workspace
from shelfscope.llm import (decontaminate, graph_search, likelihood_rules, ngram_join, quality, repeats, source_mix,
                            token_counts, token_store, word_language)
from shelfscope.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats a passage of a test item."""
    return decontaminate.overlaps(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the bytes removed because they repeat elsewhere, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents")
    return repeats.digests(repeats.remove_repeats(spark, docs, workspace.new_run_dir(spark, "removed_repeats")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return graph_search.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"),
                                workspace.new_run_dir(spark, "nearest_vectors"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words a mix of the sources takes."""
    return source_mix.mix_sources(spark, _table(spark, data_dir, "documents"), workspace.new_run_dir(spark, "mixed_sources"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its probability of good quality, and whether it is kept."""
    return quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its main language by the languages of its words."""
    return word_language.document_languages(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its class of near duplicates and how many documents it links to."""
    return ngram_join.ngram_join(spark, _table(spark, data_dir, "documents"), workspace.new_run_dir(spark, "near_duplicates"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in bytes and tokens."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token shards; per document, what is read back from them."""
    return token_store.token_store(spark, _table(spark, data_dir, "documents"), workspace.new_run_dir(spark, "stored_tokens"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counted signs of bad text, and whether it reads like the labelled good documents."""
    good = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return likelihood_rules.judged(_table(spark, data_dir, "documents"), good)
