import os

from pyspark.sql import functions as F

from tillwatch.llm import stages
from tillwatch.session import saved


def test_stages_keep_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).withColumn("row", F.lit("own column"))
    start = docs
    docs = docs.union(spark.createDataFrame([(9001, None, "en", "s", 0, "x"), (9002, "12 34", "en", "s", 5, "x")], docs.schema))
    for stage in (stages.keep_known_languages, stages.drop_repeated_lines, stages.keep_one_of_similar,
                  stages.drop_contaminated):
        before, docs = docs, saved(stage(spark, docs, sf0001), "stage")
        assert docs.schema.names == before.schema.names
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
        if stage is stages.keep_known_languages:
            assert docs.count() == start.count()
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
    packed = stages.pack(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count() > 100


def test_near_copies_with_a_longer_end_go(spark):
    # Made-up words; 996 of the 1196 runs of five words are in both texts, 83 percent.
    words = [f"w{i}" for i in range(1200)]
    rows = [(1, " ".join(words[:1000])), (2, " ".join(words)), (3, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in stages.keep_one_of_similar(spark, docs, "").collect()} == {1, 3}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "中文", None), (3, "12 34", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in stages.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_repeated_ids_lose_only_copies(spark):
    # Made-up words. Id 2 has a copy of the first text and one of its own, and both rows of id 3 are the same.
    one, two, three = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, one), (2, one + " end"), (2, two), (3, three), (3, three), (None, three), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in stages.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (2, two), (3, three), (None, "no id")], key=str)
