"""Outcome comparisons and totals against the row-by-row rules, on invented and small logs."""

import os
import random
from collections import defaultdict

from pyspark.sql import types as T
from statemachine import reconcile as brute
from test_reconcile import SCHEMA, random_log
from tillwatch.operators.feedparse import split_line
from tillwatch.operators.outcomes import profile_diff


def expected_diff(rows):
    a, b = defaultdict(list), defaultdict(list)
    for o, s in brute(rows, "basic"):
        a[o].append(s)
    for o, s in brute(rows, "delay_aware"):
        b[o].append(s)
    return {o: (sorted(a[o]), sorted(b[o])) for o in set(a) | set(b) if sorted(a[o]) != sorted(b[o])}


def test_profile_diff_on_random_logs(spark):
    rows = []
    for seed in range(6):
        rng = random.Random(100 + seed)
        rows += [(o + 100 * seed, s + 10_000 * seed, typ, t) for o, s, typ, t in random_log(rng, 6, 200)]
    got = {r.order_id: (list(r.basic_statuses), list(r.delay_aware_statuses))
           for r in profile_diff(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected_diff(rows) and got


def test_profile_diff_on_invented_cases(spark):
    # p0 c1: the delay-aware profile reports a create stamped after the pay.
    rows = [(1, 0, "pay", 100), (1, 1, "create", 101), (2, 2, "create", 100), (2, 3, "pay", 200)]
    got = [tuple(r) for r in profile_diff(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(1, ["paid"], ["paid_create_delayed"])]


def test_profile_diff_with_odd_rows(spark):
    """Rows made up for the test: without an order, without a time, delivered twice."""
    odd = [(None, 1, "pay", 100), (None, 2, "create", 101), (1, 3, "pay", None), (1, 4, "create", 101),
           (2, 5, "pay", -5), (2, 6, "create", 50), (2, 7, "pay", 60), (3, 8, "create", None), (4, 9, "pay", 7), (4, 10, "create", 8)]
    got = {r.order_id: (r.basic_statuses, r.delay_aware_statuses)
           for r in profile_diff(spark.createDataFrame(odd * 2, SCHEMA)).collect()}
    assert got == {None: (["paid"], ["paid_create_delayed"]), 4: (["paid"], ["paid_create_delayed"]),
                   2: (["paid", "pay_without_create"], ["pay_without_create"] * 2)}
