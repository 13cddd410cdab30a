"""Turn raw documents into a sharded training corpus.

Five stages: keep documents in a known language, keep one of each group of near copies,
remove documents that hold benchmark items, mix the sources, and assign shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, mixing, ngram_join, sharding
from tidemark.llm.staging import stage

LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the model tells; it learns from those with a ``lang``.

    Documents without letters go, and those where no language reaches LEAST_LANGUAGE_SCORE.
    """
    told = language_id.predict(docs.withColumnsRenamed({"score": "_score", "lang_pred": "_lang_pred"}), language_id.train(docs),
                               keep=tuple({"score": "_score", "lang_pred": "_lang_pred"}.get(c, c) for c in docs.columns))
    kept = told.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.drop("lang_pred", "score").withColumnsRenamed({"_score": "score", "_lang_pred": "lang_pred"}).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    return ngram_join.one_of_each(docs).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents in which a benchmark item is found."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read every document once, and those of small sources up to twice, in shuffled order."""
    return mixing.mix(docs, max_repeats=2.0).select(*docs.columns)


def assigned_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard, one of 40, and its slot there."""
    return sharding.shard_rows(docs, "doc_id", sharding.even_topology(40))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", assigned_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each to what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
