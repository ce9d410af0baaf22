"""The delivery plan and the repair of feed lines, on rows made up for these tests."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from statemachine import reconcile
from tillwatch import schemas as S
from tillwatch.operators.dispatch import dispatch_plan
from tillwatch.operators.feedparse import split_parsed
from tillwatch.operators.feedrepair import changed_outcomes, repair_lines
from tillwatch.plans import feed

T = 1_772_409_600


def test_dispatch_plan(spark):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = [(1, "create"), (1, "pay"), (2, "pay"), (2, "create"), (3, "create"), (3, "pay"), (3, "refund"), (4, "create"),
           (5, "create"), (5, "pay"), (5, "Cancel"), (6, "create"), (6, "pay"), (7, "create"), (7, "pay"), (8, "create"), (8, "pay")]
    events = spark.createDataFrame([(i, o, k, "", T, at, 1) for i, (o, k) in enumerate(log)], S.ORDER_EVENTS)
    day, hour = dt.date(2026, 3, 8), 3_600_000_000
    times = spark.createDataFrame(
        [(10, 1, 1, day, 5 * hour + 1), (9, 1, 2, day, 5 * hour + 1), (11, 2, 1, day, 2 * hour + hour // 2), (12, 3, 1, day, 0),
         (13, 4, 1, day, 0), (14, 5, 99, day, 0), (15, 6, None, None, 0), (16, 7, 2, day, 24 * hour)],
        "rec_id long, order_id long, store_id long, promised_on date, slot_start_us long")
    stores = spark.createDataFrame([(1, "America/New_York"), (2, "+08:00")], "store_id long, zone string")
    got = {r.order_id: (r.store_id, r.promised_on, r.us) for r in dispatch_plan(events, times, stores).select(
        "*", F.unix_micros("slot_start").alias("us")).collect()}
    midnight = int(dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    assert got == {
        1: (2, day, midnight - 3 * hour + 1),  # the earlier record
        2: (1, day, midnight + 7 * hour + hour // 2),  # 02:30 is skipped that night and becomes 03:30
        5: (None, day, None), 6: (None, None, None), 7: (2, day, None)}


def test_repair_of_lines(spark):
    lines = {1: "\ufeff7,create,,100", 2: "7;pay;t;200", 3: " 8\t,pay, t ,5.0\r", 4: "8.0.0,pay,t,5", 5: "9,pay;x", 6: "",
             7: "1;2,create,,3", 8: "a,b,c,d", 9: "10.0,create,x.0,5 .0", 10: "10.0,create,x.0,5,more"}
    bad = spark.createDataFrame(list(lines.items()), "line_no long, value string")
    repaired, left = repair_lines(bad)
    assert {tuple(r) for r in repaired.collect()} == {
        (1, 7, "create", "", 100), (2, 7, "pay", "t", 200), (3, 8, "pay", " t ", 5), (10, 10, "create", "x.0", 5)}
    assert dict(map(tuple, left.collect())) == {n: lines[n] for n in (4, 5, 6, 7, 8, 9)}


def test_changed_outcomes_equal_two_full_runs(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "order_feed_lines.parquet"))
    good, bad = split_parsed(lines.distinct())
    repaired, _ = repair_lines(bad)

    def outcomes(events):
        return Counter(reconcile([(r.order_id, r.line_no, r.event_type, r.event_time) for r in events.collect()]))

    before, after = outcomes(good), outcomes(good.union(repaired))
    expected = {(*k, before[k], after[k]) for k in before.keys() | after.keys() if before[k] != after[k]}
    assert {tuple(r) for r in changed_outcomes(good, repaired).collect()} == expected and expected
    assert {tuple(r) for r in feed.order_feed_repair_replay(spark, sf0001).collect()} == expected
