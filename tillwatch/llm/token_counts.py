"""Token counts of whole texts without building their token ids.

White space always ends a token of the word vocabulary and is itself dropped, so a text's
count is the sum over its white-space separated words. Each task counts the tokens of a
distinct word once with the tokenizer and joins the counts to each document's word
frequencies. A null or empty text has no tokens.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Distinct words whose counts a task keeps; when full, it starts again.
MAX_KNOWN_WORDS = 1_000_000


def tokenizer_text(spark: SparkSession, path: str):
    """The tokenizer file's content for all executors; files are a few megabytes at most."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def token_counter(spark: SparkSession, tokenizer_path: str) -> Column:
    """A column function: text -> tokens that the tokenizer file gives, without added begin or end."""
    shared = tokenizer_text(spark, tokenizer_path)

    @F.pandas_udf("long")
    def count_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores belong to its tasks
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, int] = {}
        for texts in batches:
            totals = []
            for text in texts:
                frequencies = Counter((text or "").encode().split())
                if new := [w for w in frequencies if w not in known]:
                    if len(known) > MAX_KNOWN_WORDS:
                        known, new = {}, list(frequencies)
                    counted = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                    known.update(zip(new, map(len, counted)))
                totals.append(sum(known[w] * n for w, n in frequencies.items()))
            yield pd.Series(totals, dtype="int64")
    return count_tokens


def count_document_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                          limit: int = 2048) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` for every row of ``docs``."""
    count = token_counter(docs.sparkSession, tokenizer_path)
    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(F.col(text_col)), F.lit(0))
                          .cast("long").alias("n_bytes"), count(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)
