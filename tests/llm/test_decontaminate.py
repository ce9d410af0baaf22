import random
import re

import pytest
from pyspark.sql import functions as F

from tillwatch.llm import decontaminate


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        width = min(window, len(own))
        wanted = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if own and tuple(words[i:i + width]) in wanted:
                hit |= set(range(i, i + width))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [200_000, 7])
def test_hits_equal_a_direct_search(spark, odd_docs, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "MAX_WINDOWS", block)
    rng = random.Random(4)
    vocabulary = ["a", "B", "c9", "dé", "E", "中"]

    def made_up(n):
        return "".join(w + rng.choice([" ", ", ", "\n", "-"]) for w in rng.choices(vocabulary, k=n))

    items = [(i, made_up(rng.randrange(3, 9))) for i in range(12)] + [(12, None), (13, "..."), (None, "zz yy xx ww vv")]
    docs = odd_docs.select("doc_id", "text", F.lit(1).alias("hits")).union(spark.createDataFrame(
        [(100 + i, made_up(rng.randrange(60)) + "zz yy xx ww" * (i % 9 == 0), 1) for i in range(80)],
        "doc_id long, text string, hits int"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.with_benchmark_hits(docs, benchmark, window=4).collect()
    assert len(rows) == docs.count()
    for r in rows:
        h = r.benchmark_hits
        assert (h.n_words, len(h["words"]), h["items"]) == _expected(r.text, items, 4)
        assert all(_words(r.text[p.start:p.end]) for p in h["words"])


def test_no_documents_and_no_benchmark(spark, odd_docs, no_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.with_benchmark_hits(no_docs, empty).count() == 0
    assert all(r.benchmark_hits["items"] == [] for r in decontaminate.with_benchmark_hits(odd_docs, empty).collect())
