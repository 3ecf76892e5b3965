"""One job per text operator: ``job(spark, folder) -> DataFrame``.

``folder`` holds the tables documents, pages, benchmark and embeddings as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm import (contamination, fingerprints, host_reputation, language, licences, line_quality, mixing,
                          near_duplicates, personal_data, repeated_passages, token_alignment, token_lengths, vector_clusters)

URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules for its url, then by its host's reputation."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    outcomes = host_reputation.page_outcomes(host_reputation.with_host_and_path(pages.select("url", "html")))
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licences.scan_licences(_documents(spark, folder))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in two or more documents, with the copy to keep."""
    return repeated_passages.repeated_passages(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that fit each context limit."""
    return token_lengths.length_histogram(token_lengths.encoded_lengths(_documents(spark, folder)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    held_out marks the quarter that the model never saw, to measure it by.
    """
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in a document."""
    return contamination.find_contamination(_documents(spark, folder),
                                            spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind and place.

    The digest of the pattern spans tells whether two runs found the same ones.
    """
    docs = _documents(spark, folder)
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return line_quality.judge_quality(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights 5, 2, 1 takes each document."""
    return mixing.mix_documents(_documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every document."""
    return token_alignment.align_tokens(_documents(spark, folder))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return fingerprints.fingerprint_groups(_documents(spark, folder))


def vector_clusters_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the clusters' inertia."""
    return vector_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
