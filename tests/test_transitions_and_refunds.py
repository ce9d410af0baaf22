"""Transitions, refunds and outcomes by source, on small logs made up for the tests."""

import random
from collections import Counter

import pytest

from tillwatch.operators.outcomes import outcomes_by_source, refunds_due
from tillwatch.operators.transitions import event_transitions

SCHEMA = "order_id long, seq long, event_type string, event_time long, tx_id string"


@pytest.mark.parametrize("n_chunks", [1, 7, 40])
def test_transitions_across_ranges(spark, n_chunks):
    rng = random.Random(5)
    top = 2**63 - 1
    rows = [(rng.choice([1, 1, 1, 2, 3]), seq, rng.choice(["create", "pay", " pay", None]),
             rng.choice([0, 50, 900, top, -top]), None) for seq in range(300)]
    expected, last = {}, {}
    for order, _, kind, at, _ in rows:
        if order in last:
            expected.setdefault((last[order][0], kind), []).append((order, at - last[order][1]))
        last[order] = (kind, at)
    log = spark.createDataFrame(rows + rows[:20], SCHEMA)
    got = {(r.from_type, r.to_type): r for r in event_transitions(log, n_chunks).collect()}
    assert got.keys() == expected.keys()
    for pair, steps in expected.items():
        r, gaps = got[pair], [g for _, g in steps]
        assert (r.transitions, r.orders, r.backwards) == (len(gaps), len({o for o, _ in steps}), sum(g < 0 for g in gaps))
        assert r.mean_gap_s == pytest.approx(sum(gaps) / len(gaps))


def test_transitions_of_an_empty_log(spark):
    assert event_transitions(spark.createDataFrame([], SCHEMA)).collect() == []


# Events of one order (type, seconds, transaction id) and what is due.
REFUNDS = [
    ([("create", 0, ""), ("pay", 5, "a")], None),
    ([("create", 0, ""), ("pay", 5, "a"), ("pay", 6, "a")], None),
    ([("create", 0, ""), ("pay", 5, "a"), ("pay", 6, "b")], ("paid_on_time", 2, 0, 1)),
    ([("create", 0, ""), ("pay", 5, ""), ("pay", 6, None)], ("paid_on_time", 2, 0, 1)),
    ([("create", 0, ""), ("pay", 900, "a")], ("paid_late", 1, 0, 1)),
    ([("create", 0, ""), ("pay", 900, "a"), ("refund", 901, "a")], None),
    ([("pay", 0, "a"), ("create", 1, "")], None),
    ([("pay", 0, "a"), ("PAY", 1, "b")], ("pay_without_order", 1, 0, 1)),
    ([("refund", 0, "a")], None),
]


def test_refunds_due(spark):
    rows = [(o, 10 * o + i, *e) for o, (events, _) in enumerate(REFUNDS) for i, e in enumerate(events)]
    got = {r[0]: tuple(r)[1:] for r in refunds_due(spark.createDataFrame(rows + rows, SCHEMA)).collect()}
    assert got == {o: due for o, (_, due) in enumerate(REFUNDS) if due}


def test_outcomes_by_source(spark):
    outcomes = spark.createDataFrame([(1, "paid"), (1, "paid"), (2, "unpaid")], "order_id long, status string")
    carried = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 3)], "source string, order_id long")
    got = Counter(tuple(r) for r in outcomes_by_source(outcomes, carried).collect())
    assert got == Counter([("a", "paid", 3, 1, 2), ("a", "unpaid", 3, 1, 1), ("b", "paid", 1, 1, 2)])
