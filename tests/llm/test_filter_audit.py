import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from tillwatch.llm import filter_audit as A

LABELS = "doc_id long, quality int, toxic int"


def _fails(i, text, smallest):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and i > smallest[text]}


def _expected(docs, labels):
    """Every order applied to every document, one after the other."""
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    out, total = defaultdict(Counter), Counter()
    for i, text, part in docs:
        fails, (quality, toxic), part = _fails(i, text, smallest), labels.get(i, (0, 0)), part or ""
        for order in permutations("ABCDE"):
            alive = True
            for step, name in enumerate(order, 1):
                row = out[part, "".join(order), step]
                removed = alive and fails[name]
                row["redundant"] += fails[name] and not alive
                alive = alive and not removed
                row["kept"] += alive
                row["removed"] += removed
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                row["good_lost"] += removed and quality == 1
                row["toxic_lost"] += removed and toxic == 1
                total[part, name] += removed
    for (part, order, step), row in out.items():
        row["shapley"] = total[part, order[step - 1]]
    return {key: tuple(row[c] for c in A.COUNTS) for key, row in out.items()}


def test_report_equals_filters_applied_one_by_one(spark, odd_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Big", "a#b", "é"]
    texts = [" ".join(rng.choices(words[:rng.choice([40, 403])], k=rng.choice([20, 199, 200, 300]))) for _ in range(40)]
    docs = [(100 + i, rng.choice(texts), rng.choice(["x", "y", "", None])) for i in range(150)]
    docs += [(r.doc_id, r.text, r.id) for r in odd_docs.collect()]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(90, 200)}
    made = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumns(
        {"id": F.lit("clash"), "part": F.lit(1), "failed": F.lit(2)})
    got = A.audit_filters(made, spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _expected(docs, labels)
    assert len(got) == 3 * 600


def test_carry_save_counts_equal_single_bits():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 10, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint64)
        assert A.positional_popcount(words, 32).tolist() == [sum(int(w) >> b & 1 for w in words) for b in range(32)]


def test_no_documents(spark, no_docs):
    assert A.audit_filters(no_docs.withColumn("source", F.lit("x")), spark.createDataFrame([], LABELS)).count() == 0
