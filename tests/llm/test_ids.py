import os

from tillwatch.llm import line_dedup, packing, similar_docs

BIG = (1 << 60) + 1
LINE = "a line made up for this test that is long enough to be dropped"


def test_large_ids_stay_exact_beside_a_null_one(spark):
    rows = [(BIG + i, f"{LINE}\nnumber {i}") for i in range(6)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    ids = {r[0] for r in rows}

    lines = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id for r in lines} == ids
    assert {r.doc_id for r in lines if r.n_dropped} == ids - {None, BIG + 5}

    groups = similar_docs.similar_groups(docs, words=4, percent=60).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: i and BIG for i in ids}

    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert {r.doc_id for r in pieces} == ids
