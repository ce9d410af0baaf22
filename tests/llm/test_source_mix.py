import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tillwatch.llm import source_mix as M
from tillwatch.session import saved

LABELS = "doc_id long, quality int, toxic int"


def _targets(sizes):
    """Shares by weight; what a source cannot take is dealt to the others again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, done = sum(sizes.values()), {}
    while True:
        left, open_weight = total - sum(done.values()), sum(weight[s] for s in names if s not in done)
        over = [s for s in names if s not in done and left * weight[s] / open_weight > 3 * sizes[s]]
        if not over:
            return {s: done.get(s, left * weight[s] / max(open_weight, 1)) for s in names}
        done |= {s: 3 * sizes[s] for s in over}


def _mixed(spark, rows, labels=()):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    return docs, M.mix_sources(docs, spark.createDataFrame(list(labels), LABELS))


def test_sources_come_near_their_targets(spark, odd_docs):
    rng = random.Random(4)
    share = {"a": 300, "b": 20, "c": 500, "ß": 10, None: 200, "z": 1}
    sources = [s for s, n in share.items() for _ in range(n)]
    rows = [(1000 + i, "word " * rng.randrange(1, 60), s) for i, s in enumerate(sources)]
    rows += [(r.doc_id, r.text, "odd") for r in odd_docs.collect()]
    docs, mixed = _mixed(spark, rows)
    got = mixed.collect()
    assert sorted(map(str, got)) == sorted(map(str, M.mix_sources(docs, spark.createDataFrame([], LABELS)).collect()))
    assert len(got) == len(rows)

    source_of, sizes, taken = {i: s for i, _, s in rows}, defaultdict(int), defaultdict(int)
    for i, text, s in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = _targets(sizes)
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - targets[s]) < 1e-6 * (1 + targets[s])
        assert 0 <= r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= (60 if s != "odd" else 30000), s


def test_buckets_change_only_where_the_budget_ends(spark):
    rows = [(i, "w " * (1 + i % 9), "ab"[i % 10 == 0]) for i in range(3000)]
    labels = [(i, i % 2, 0) for i in range(3000)]
    docs, _ = _mixed(spark, rows)
    drawn = saved(M.measured(docs, spark.createDataFrame(labels, LABELS)), "drawn")
    one, many = ({r.id: r for r in M.mix(drawn, n).collect()} for n in (10_000, 50))
    assert len(one) == len(many) == 3000
    assert sum(one[i].taken != many[i].taken for i in one) <= 10
    for s in "ab":
        for mixed in (one, many):
            own = [r for r in mixed.values() if r.source == s]
            assert abs(sum(r.taken for r in own) - own[0].target) < 10
    # Better documents are drawn more often: of source a, a part is taken once.
    part = [r for r in one.values() if r.source == "a"]
    good, poor = (sum(r.taken > 0 for r in part if r.weight == w) for w in (2.0, 0.5))
    assert good > 1.1 * poor > 0


def test_no_documents_and_no_words(spark):
    assert _mixed(spark, [])[1].count() == 0
    assert [tuple(r) for r in _mixed(spark, [(1, None, None)])[1].collect()] == [(1, 0, 0, 0.0, 0)]
