"""Stages that turn raw documents into packed training sequences.

Each takes ``(spark, docs, folder)``. A stage that filters or rewrites documents returns the
columns of ``docs``, whatever else they hold. ``doc_id`` identifies a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import decontaminate, jobs, language_id, line_dedup, packing, similar_docs
from tillwatch.llm.runtime import prepare
from tillwatch.sources.tables import read_table


# A text that the best language model makes longer than its own bytes is in none of the learned languages.
MAX_BITS_PER_BYTE = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a recognisable language go: null texts, texts without a letter, and texts that no
    learned language describes in fewer bits than they have."""
    prepare(spark)
    model = jobs.train_languages(docs)
    if not model.languages:  # Without usable labels, only the text can tell.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_column(spark, model)
    return docs.where(found["bits_per_byte"] < MAX_BITS_PER_BYTE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts lose the long lines that five documents or more share; one document keeps each line.
    A document left without a word goes."""
    prepare(spark)
    rewritten = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    others = [F.col(c) for c in docs.columns if c not in rewritten]
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("row")), carry="row")
    kept = kept.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[rewritten.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays. Texts are near copies
    if they share 80 percent of their runs of five words. Rows that repeat an id and text become one;
    different texts of one id are judged each by itself."""
    prepare(spark)
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    repeated = ids.where("rows > 1 or doc_id is null").limit(1).count() > 0
    key = F.col("doc_id")
    if repeated:  # The text tells rows of one id apart; null ids come last.
        key = F.struct(key.isNull().alias("no_id"), key.alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    groups = similar_docs.similar_groups(rows.select("key", "row.text"), id_col="key", words=5, percent=80)
    kept = rows.join(groups.where("component_id != key").select("key"), "key", "left_anti")
    return (kept.dropDuplicates(["key"]) if repeated else kept).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    prepare(spark)
    hits = "benchmark_hits_of_stage"
    found = decontaminate.with_benchmark_hits(docs, read_table(spark, base_dir, "benchmark"), hits_col=hits)
    return found.where(F.size(F.col(hits)["words"]) == 0).drop(hits)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 2048 tokens."""
    prepare(spark)
    return packing.pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json"))
