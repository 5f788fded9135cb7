"""The corpus jobs over a folder of Parquet tables, one function per job.

Each takes ``(spark, tables_dir)`` and returns digests of what the job finds: counts,
places and checksums by which results can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreports.llm import (
    decontamination,
    exact_duplicates,
    filter_audit,
    language_scores,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    secrets,
    shards,
    token_files,
)
from clickreports.llm.tables import documents
from clickreports.sources.tables import read_table
from clickreports.workspace import fresh_dir

SHARDS = 16


def _count_of(spans: str, kind: str | int) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: base rules counted, and the places of all matches."""
    found = secrets.find_secrets(documents(spark, tables_dir))
    base_kinds = [r.kind for r in secrets.RULES if r.is_base]
    base = F.filter("secrets", lambda s: s["kind"].isin(base_kinds))
    counts = [_count_of("secrets", kind).alias(f"n_{kind}") for kind in base_kinds]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.describe(base), 256).alias("base_sha256"),
        secrets.describe(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under word counts and an attention model."""
    return language_scores.score_documents(documents(spark, tables_dir))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the token ids of every document lie in packed sequences."""
    return packing.packed(documents(spark, tables_dir)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards are of equal size."""
    slotted = shards.with_slots(documents(spark, tables_dir))
    return shards.sharded(slotted, shards.rebalance(slotted, SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back by its key from newly written token files."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path)
    return token_files.read_documents(spark, path)


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.benchmark_hits(
        documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(documents(spark, tables_dir), license_scan.notices(spark))


def quality_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    verdicts = quality_rules.quality_verdicts(
        documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    )
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    rule = near_duplicates.NearDuplicateRule(shingle_words=2, similarity_percent=80)
    return near_duplicates.near_duplicates(documents(spark, tables_dir), rule)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes, for every order of them and language."""
    return filter_audit.audit_filters(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = exact_duplicates.exact_duplicates(documents(spark, tables_dir))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
