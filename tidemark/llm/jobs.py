"""Corpus jobs: each takes (spark, source_dir) and covers the whole of its tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, exact_dedup, language_id, mixing, ngram_join, sharding, staging, toxicity, vector_dedup, warc
from tidemark.llm import repeated_passages as passages
from tidemark.llm import token_counts as tokens


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document on one of 40 equal shards, and show where it lies with a 41st."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    topology = sharding.even_topology(40)
    return sharding.shard_rows(docs, "doc_id", topology).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.place(F.col("doc_id"), sharding.extended(topology)).alias("grown_shard"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the sources in the flattest mix that repeats none more than four times."""
    return mixing.mix(_table(spark, source_dir, "documents")).select(
        "doc_id", "source", "mix_tokens", "mix_repeat", "mix_block", "mix_order")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return ngram_join.similar_texts(_table(spark, source_dir, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with a network that a quarter of the documents never trains."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    return language_id.predict(docs, model).select(
        "doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source_dir: str, labelled_rows: int = 20_000) -> DataFrame:
    """Score every document's toxicity with trees fitted on up to about ``labelled_rows`` labelled documents.

    A quarter of the documents never trains the model.
    """
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where("toxic is not null").where(~language_id.held_out(F.col("doc_id")))
    share = labelled_rows / max(labels.count(), 1)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit(share * (1 << 40))
    chosen = labels.where(drawn).select("doc_id", "toxic")
    model = toxicity.train(docs.join(F.broadcast(chosen), "doc_id"))
    return toxicity.score(docs, model).select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every document's words and tokens."""
    return tokens.token_counts(_table(spark, source_dir, "documents"), tokens.sentencepiece_vocabulary())


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings whose cosine similarity is 0.9 or more, and keep the first of each group."""
    return vector_dedup.similar_vectors(_table(spark, source_dir, "embeddings"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as WARC in the shared folder, and list the records as read back."""
    folder = f"{staging.shared_folder(spark)}/archives-{uuid4().hex}"
    warc.write_archives(_table(spark, source_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the benchmark items found in documents, and where."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs again anywhere in the documents."""
    return passages.remove_repeats(_table(spark, source_dir, "documents")).drop("kept")


def equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with equal texts, blanks aside, and keep the longest original of each group."""
    return exact_dedup.equal_texts(_table(spark, source_dir, "documents"))
