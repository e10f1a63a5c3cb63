"""The text operators as jobs over whole tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import (
    decontamination, language_id, license_scan, line_dedup, mixing, near_duplicates, piece_encoding, quality_rules, shards,
    token_counts, url_filter,
)
from caseflow.session import read_table

N_SHARDS = 24


def find_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of its wording is there."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, and how much of each fits the context limit."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest doc_id."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_hash", "component")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources gain weight, in one random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its number of edited words."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those whose language is known."""
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"))


def address_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its place there; shards hold nearly equal bytes."""
    placed = shards.shard_documents(read_table(spark, tables_dir, "documents"), N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page, by path rules and the list of unwanted hosts."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' texts, each group of nearly equal lines left in only one place."""
    return line_dedup.dedupe_lines(read_table(spark, tables_dir, "documents"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is good enough to keep."""
    judged = quality_rules.quality_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text that they decode to."""
    encoded = piece_encoding.encode_pieces(read_table(spark, tables_dir, "documents"))
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return piece_encoding.decode_pieces(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
