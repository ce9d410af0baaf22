import random

import pytest
from pyspark.sql import types as T

from statemachine import reconcile as brute
from tillwatch.operators.reconcile import order_outcomes, reconcile_orders

SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("event_time", T.LongType()),
])


def run(spark, rows, profile="basic", n_chunks=None):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((r.order_id, r.status) for r in order_outcomes(df, profile, n_chunks=n_chunks).collect())


# The sample log of the basic monitor, in arrival order.
F1 = """34729,create,,1558430842
34730,create,,1558430843
34729,pay,sd76f87d6,1558430844
34730,modify,3hu3k2432,1558430845
34731,create,,1558430846
34731,pay,35jue34we,1558430849
34732,create,,1558430852
34733,create,,1558430855
34734,create,,1558430859
34734,create,,1558431000
34733,pay,,1558431000
34732,pay,,1558449999"""


def lines_to_rows(text):
    rows = []
    for i, line in enumerate(text.splitlines()):
        f = line.split(",")
        rows.append((int(f[0]), i, f[1], int(f[3])))
    return rows


def test_sample_log_basic(spark):
    got = run(spark, lines_to_rows(F1))
    assert got == sorted([(34729, "paid"), (34731, "paid"), (34733, "paid"), (34732, "paid_late"),
                          (34730, "unpaid"), (34734, "unpaid"), (34734, "unpaid")])


@pytest.mark.parametrize("lines,expected", [
    ("34729,create,,1558430842\n34729,pay,,1558430843", [(34729, "paid")]),
    ("34732,create,,1558430842\n34732,pay,,1558431802", [(34732, "paid_late")]),
    ("34733,pay,,1558430842\n34733,create,,1558430843", [(34733, "paid_create_delayed")]),
    ("34734,pay,,1558430842\n34735,create,,1558431802", [(34734, "pay_without_create"), (34735, "unpaid")]),
    ("34736,pay,,1558430842\n34736,create,,1558430844", [(34736, "paid_create_delayed")]),
])
def test_delay_aware_scenarios(spark, lines, expected):
    assert run(spark, lines_to_rows(lines), "delay_aware") == sorted(expected)


# Finished-log edge cases: arrival order of one order's events, seconds after 1558430000.
EDGE = [
    ("c0 p899", ["paid"], ["paid"]),
    ("c0 p900", ["paid_late"], ["paid_late"]),
    ("c0 c0", ["unpaid"], ["unpaid"]),
    ("c0 c10 p20", ["paid", "unpaid"], ["paid", "unpaid"]),
    ("p0 p5", ["paid_late"], ["paid_late"]),
    ("p5 p0", ["paid"], ["paid"]),
    ("c0 p5 p6", ["paid", "pay_without_create"], ["paid", "pay_without_create"]),
    ("p0 c0", ["paid"], ["paid"]),
    ("p0 c1", ["paid"], ["paid_create_delayed"]),
    ("p2000 c0", ["paid"], ["paid"]),
    ("x0", [], []),
]


def test_edge_cases(spark):
    kinds = {"c": "create", "p": "pay", "x": "modify"}
    rows, exp_b, exp_d = [], [], []
    for k, (seqtext, basic, delay_aware) in enumerate(EDGE):
        rows += [(k, i + 10 * k, kinds[tok[0]], 1558430000 + int(tok[1:]))
                 for i, tok in enumerate(seqtext.split())]
        exp_b += [(k, s) for s in basic]
        exp_d += [(k, s) for s in delay_aware]
    assert run(spark, rows, "basic") == sorted(exp_b)
    assert run(spark, rows, "delay_aware") == sorted(exp_d)


def random_log(rng, n_orders, n_rows, neg=True):
    rows = []
    types = ["create", "pay", "create", "pay", "modify", "PAY", None]
    for seq in range(n_rows):
        o = rng.choice([0, 0, 0] + list(range(n_orders)))   # order 0 is hot
        typ = rng.choice(types)
        if neg and rng.random() < 0.15:
            t = rng.choice([-5, -1, 0, -900, -899, -901, -2000])
        else:
            t = rng.randint(0, 3000)
        rows.append((o, seq * 3 + rng.randint(0, 2), typ, t))
        if rng.random() < 0.1:                      # a delivered copy
            rows.append(rows[-1])
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("profile", ["basic", "delay_aware"])
def test_matches_row_by_row_rules(spark, profile):
    rows = []
    for seed in range(8):
        rng = random.Random(seed)
        rows += [(o + 100 * seed, s + 10_000 * seed, typ, t)
                 for o, s, typ, t in random_log(rng, n_orders=6, n_rows=300)]
    expected = brute(rows, profile)
    for n_chunks in (1, 7, 40):
        assert run(spark, rows, profile, n_chunks=n_chunks) == expected


def test_messages_and_channels(spark):
    df = spark.createDataFrame(lines_to_rows(F1), SCHEMA)
    rows = {(r.status, r.result_msg, r.channel) for r in reconcile_orders(df, "basic").collect()}
    assert ("paid", "payed successfully", "main") in rows
    assert ("unpaid", "order timeout ... ", "side") in rows
    rows = {(r.status, r.result_msg, r.channel)
            for r in reconcile_orders(spark.createDataFrame(lines_to_rows(
                "1,pay,,1558430842\n1,create,,1558430843"), SCHEMA), "delay_aware").collect()}
    assert rows == {("paid_create_delayed", " 支付成功 ,但是订单事件延迟 。。。", "main")}


def test_hot_order_is_split_across_chunks(spark):
    # A made-up log where one order holds a third of all rows.
    n = 30_000
    rows = [((0 if i % 3 == 0 else i), i, "create" if i % 2 else "pay", 1_700_000_000 + i) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    from pyspark.sql import functions as F
    from tillwatch.operators.reconcile import seq_chunk
    chunked = df.withColumn("chunk", seq_chunk(df, 1000, None))
    biggest = chunked.groupBy("order_id", "chunk").count().agg(F.max("count")).first()[0]
    assert biggest <= 1000 // 3 + 2
    # The same outcomes whichever way the log is cut.
    one = sorted(map(tuple, order_outcomes(df, "basic").collect()))
    assert sorted(map(tuple, order_outcomes(df, "basic", chunk_rows=1000).collect())) == one
    assert one == brute(rows, "basic")


def test_small_orders_are_not_cut(spark, monkeypatch):
    # Made-up orders of a few rows each, in a log of several chunks: nothing has to be carried between chunks.
    from tillwatch.operators import reconcile
    kept = []
    monkeypatch.setattr(reconcile, "_keep", lambda df, cached: kept.append(df) or df)
    rows = [(i % 1000, i, "create" if i % 3 else "pay", 1_700_000_000 + i) for i in range(4000)]
    got = order_outcomes(spark.createDataFrame(rows, SCHEMA), "basic", chunk_rows=1000)
    assert sorted(map(tuple, got.collect())) == brute(rows, "basic")
    assert not kept


def test_only_rows_of_large_orders_are_carried(spark, monkeypatch):
    # A made-up log where one order is larger than a chunk.
    from tillwatch.operators import reconcile
    kept = []
    monkeypatch.setattr(reconcile, "_keep", lambda df, cached: kept.append(df) or df)
    rows = [(0 if i % 2 else i, i, "create" if i % 3 else "pay", 1_700_000_000 + i) for i in range(4000)]
    got = order_outcomes(spark.createDataFrame(rows, SCHEMA), "basic", chunk_rows=1000)
    assert sorted(map(tuple, got.collect())) == brute(rows, "basic")
    assert kept and all({r.order_id for r in df.select("order_id").distinct().collect()} == {0} for df in kept)
