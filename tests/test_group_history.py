"""Periods of each order's group against matching anew at every instant, on rows made up for the test."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.operators.grouphistory import group_history, in_group_at
from tillwatch.plans import orders

START = 1_772_409_600  # 2026-03-02 00:00 UTC


def _group_at(rows, x):
    """The group of one order at second ``x``, from (seq, type, time, arrival) rows."""
    known = sorted(r for r in rows if r[3] <= x)
    create = next((r for r in known if r[1] == "create"), None)
    pay = next((r for r in known if r[1] == "pay"), None)
    if create and pay:
        if create[0] > pay[0]:
            return "pay_before_order"
        return "paid_on_time" if pay[2] < create[2] + 900 else "paid_late"
    if create:
        return "unpaid" if create[2] + 900 <= x else None
    return "pay_without_order" if pay and pay[2] <= x else None


def _periods(rows, seconds):
    out, grp, since = [], None, None
    for x in seconds:
        now = _group_at(rows, x)
        if now != grp:
            if grp:
                out.append((grp, since, x))
            grp, since = now, x
    return out + ([(grp, since, None)] if grp else [])


def test_periods_equal_matching_at_every_second(spark):
    # The log's order and the order of arrival differ; some rows come twice, some stamps are far off.
    rng, rows = random.Random(5), []
    for seq in rng.sample(range(10_000), 400):
        arrival = START + rng.randrange(6000)
        stamp = rng.choice([arrival - rng.randrange(2000), arrival + rng.randrange(900), -5, START * 10**6, 2**63 - 1])
        rows += [(seq, rng.randrange(90), rng.choice(["create", "pay", "pay", "Pay", None]), stamp, arrival)] * rng.choice([1, 1, 2])
    events = spark.createDataFrame(
        [(s, o, k, "", t, dt.datetime.fromtimestamp(a, dt.timezone.utc), 1) for s, o, k, t, a in rows], S.ORDER_EVENTS)
    periods = group_history(events).select("order_id", "grp", F.unix_seconds("valid_from").alias("a"), F.unix_seconds("valid_to").alias("b"))
    got = sorted((r.order_id, r.grp, r.a, r.b or 0) for r in periods.collect())
    last = max(r[4] for r in rows)
    expected = sorted((order, g, a, b or 0) for order in range(90)
                      for g, a, b in _periods([(s, k, t, at) for s, o, k, t, at in rows if o == order], range(START, last + 1)))
    assert got == expected and len({g for _, g, _, _ in got}) == 5


def test_empty_log(spark):
    assert group_history(spark.createDataFrame([], S.ORDER_EVENTS)).count() == 0


def test_overdue_orders_are_a_filter(spark, sf0001):
    events = spark.read.parquet(os.path.join(sf0001, "order_events.parquet"))
    at = F.timestamp_seconds(F.lit(orders.OVERDUE_AS_OF_EPOCH_S))
    got = sorted(r.order_id for r in in_group_at(group_history(events), "unpaid", at).collect())
    assert got == sorted(r.order_id for r in orders.orders_overdue_as_of(spark, sf0001).collect()) and got
