"""Prepares a document table for training: each stage reads what the one before it kept.

A stage is ``(spark, docs, folder) -> DataFrame``. All but the last return documents with the
columns they came with; the last returns the documents' places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import stages
from tillwatch.session import saved
from tillwatch.sources.tables import read_table

STAGES = [
    ("language", stages.keep_known_languages),
    ("repeated lines", stages.drop_repeated_lines),
    ("near duplicates", stages.keep_one_of_similar),
    ("benchmark passages", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written as a table and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
