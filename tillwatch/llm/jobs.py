"""Corpus jobs over the tables of a folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (decontaminate, filter_audit, language_id, line_dedup, packing, phrases, quality_rules,
                           secret_scan, sharding, similar_docs, source_mix, token_counts, url_filter)
from tillwatch.llm.runtime import prepare
from tillwatch.session import scratch_path
from tillwatch.sources.tables import read_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, name)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    docs = _table(spark, base_dir, "documents")
    found = secret_scan.scan_versions(docs, scratch_path(spark, "secret-ledger"), path_col="doc_id")
    return secret_scan.span_digests(found, "doc_id")


def held_out() -> Column:
    """Documents that language models never learn from: one in four, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_languages(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.train(docs.where(~held_out() & F.col("doc_id").isNotNull()))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document by its text, learnt from the documents that are not held out."""
    docs = _table(spark, base_dir, "documents")
    found = language_id.language_column(spark, train_languages(docs))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def dedupe_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, how many went as repeats, and the digest of what stays."""
    out = line_dedup.drop_repeated_lines(_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return url_filter.judge_urls(_table(spark, base_dir, "pages"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shuffled shards whose document counts are at most one apart."""
    out = sharding.shuffle_into_shards(_table(spark, base_dir, "documents"), shards=16)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document in the lower-case word vocabulary."""
    return token_counts.count_document_tokens(_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def apply_quality_rules(spark: SparkSession, base_dir: str, policy: str = "2026-01") -> DataFrame:
    """Quality measurements of every document and whether the policy keeps it."""
    ledger = quality_rules.measure(_table(spark, base_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"),
                         quality_rules.passes(policy).alias("kept"), "failed_bits")


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark, and of which items."""
    docs = _table(spark, base_dir, "documents")
    found = decontaminate.with_benchmark_hits(docs.select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select("doc_id", hits["n_words"].alias("n_words"), F.size(hits["words"]).cast("long").alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
                        (F.size(hits["words"]) > 0).alias("contaminated"))


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def group_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_docs.similar_groups(_table(spark, base_dir, "documents"))


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, per source."""
    return filter_audit.audit_filters(_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(_table(spark, base_dir, "documents"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    return source_mix.mix_sources(_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
