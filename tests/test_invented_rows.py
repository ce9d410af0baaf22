"""Small jobs and the batch feed monitor on rows made up for these tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from statemachine import MSG, reconcile
from test_sources import SAMPLE
from tillwatch import schemas as S
from tillwatch.operators import orderlog, ordertimes, outcomes
from tillwatch.plans.feed import monitor_feed_batch
from tillwatch.session import scratch_path

MICROSECONDS = 1_772_409_600_000_000  # an epoch-second column that holds microseconds


@pytest.fixture(scope="module")
def events(spark):
    at = dt.datetime(2026, 3, 2, 0, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 7, "create", "", 1_772_409_600, at, 1), (1, 7, "create", "", 1_772_409_600, at, 1),
            (2, 7, "pay", "t", -5, at, 1), (3, 8, "Pay", None, 0, at, 1), (4, 9, None, "", 60, at, 1),
            (5, 9, "create", "", MICROSECONDS, at, 2)]
    return spark.createDataFrame(rows, S.ORDER_EVENTS)


def _by_seq(df, column):
    return {r.seq: r[column] for r in df.collect()}


def test_lifecycle_deadline_and_event_time(events):
    assert sorted(r.seq for r in orderlog.filter_lifecycle_events(events).collect()) == [1, 2, 5]
    assert _by_seq(orderlog.with_deadline(events), "deadline_ms") == {
        1: 1_772_410_500_000, 2: -5000, 3: None, 4: None, 5: (MICROSECONDS + 900) * 1000}
    seconds = orderlog.with_event_time(events).select("seq", F.unix_seconds("event_ts").alias("s"))
    assert _by_seq(seconds, "s") == {1: 1_772_409_600, 2: -5, 3: 0, 4: 60, 5: None}


def test_a_stamp_in_microseconds_costs_no_report(events):
    for report in (outcomes.outcome_counts_daily, outcomes.payment_latency_daily, outcomes.conversion_rate_daily,
                   orderlog.distinct_orders_hourly, orderlog.hourly_activity):
        assert report(events).collect()


def test_promised_dates_against_order_dates(spark):
    rows = [(1, dt.date(2026, 3, 2), "2026-03-01 23:59:59"), (2, dt.date(2026, 3, 1), "2026-03-01 00:00:00"),
            (3, dt.date(2024, 2, 29), "2024-03-01 00:00:00"), (4, None, "2024-03-01 00:00:00")]
    table = spark.createDataFrame(rows, "rec_id long, promised_on date, local string").withColumn(
        "local_ts", F.col("local").cast("timestamp_ntz"))
    got = {r.rec_id: (r.is_after, r.is_before, r.is_equal) for r in ordertimes.compare_promised_dates(table).collect()}
    assert got == {1: (True, False, False), 2: (False, False, True), 3: (False, True, False), 4: (None, None, None)}


@pytest.mark.parametrize("profile", ["basic", "delay_aware"])
def test_feed_to_outcome_folders(spark, profile):
    values = SAMPLE.strip().split("\n") + ["not a line", "5,pay,,1558430842", f"6,create,,{MICROSECONDS}"]
    rows = [(i, v, "gw", None, 1) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows + rows[:3], S.ORDER_FEED_LINES)
    out = scratch_path(spark, "feed-test")
    got = monitor_feed_batch(spark, lines, out, profile).collect()
    parts = [v.split(",") for v in values if v != "not a line"]
    expected = reconcile([(int(p[0]), i, p[1], int(p[3])) for i, p in enumerate(parts)], profile)
    assert sorted((r.order_id, r.status) for r in got) == expected
    assert all(r.result_msg == MSG[profile][r.status] for r in got)
    assert [r.value for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["not a line"]
    folders = ("main", "side") if profile == "delay_aware" else ("outcomes/label=payed", "outcomes/label=timeoutorder")
    for folder, channel in zip(folders, ("main", "side")):
        written = spark.read.parquet(os.path.join(out, folder)).collect()
        assert len(written) == sum(r.channel == channel for r in got) > 0
