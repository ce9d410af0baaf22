import random
import re
import time
from collections import Counter

from tillwatch.llm import quality_rules


def _measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_a_direct_count(spark, odd_docs):
    rng = random.Random(1)
    made = [" ".join(rng.choices(["a", "b", "c\n", "#x", "long", "\n"], k=rng.randrange(120))) for _ in range(150)]
    docs = odd_docs.union(spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(made)], odd_docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = quality_rules.measure(docs).withColumn("base", quality_rules.passes("base")).collect()
    assert len(got) == docs.count()
    for r in got:
        n = _measure(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, texts[r.doc_id]
        assert r.base == (not (n[0] < 50 or 100 * n[4] > 50 * n[0]))


def test_ablation_counts_what_each_rule_removes(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (16,)], "failed_bits long")
    got = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablation(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (2, 1)}


def test_no_documents(no_docs):
    assert quality_rules.measure(no_docs).count() == 0


def test_a_million_spaces_take_no_time(spark):
    docs = spark.createDataFrame([(1, "a b" + " " * 1_000_000 + "c")], "doc_id long, text string")
    start = time.monotonic()
    assert [r.n_words for r in quality_rules.measure(docs).collect()] == [3]
    assert time.monotonic() - start < 20
