"""The monitor started from a finished log against one that has read the log."""

import os
from collections import Counter

from pyspark.sql import functions as F

from statemachine import monitor as per_batch
from tillwatch import schemas as S
from tillwatch.plans import streams
from tillwatch.session import ship_library
from tillwatch.streaming import jobs as J
from tillwatch.streaming.history import state_after


def _rows(events):
    return [(r.order_id, r.seq, r.event_type, r.event_time, r.batch_no) for r in events.collect()]


def _expected_state(rows):
    _, states = per_batch(rows, "basic", flush=False, states=True)
    return {o: (s.paid, s.timer, sorted(s.pending)) for o, s in states.items() if s.paid or s.timer or s.pending}


def test_state_equals_the_monitor_at_any_cut(spark, sf0001):
    ship_library(spark)
    events = spark.read.schema(S.ORDER_EVENTS).parquet(os.path.join(sf0001, "order_events.parquet"))
    marks = J.ingest_watermarks(events, S.BASIC.watermark_lag_ms)
    for last in (-1, 3000, 12000, 10**6):
        before = events.where(F.col("batch_no") <= last)
        got = {r.order_id: (r.paid, r.timer, r.pending_t) for r in state_after(before, marks).collect()}
        assert len(got) == before.where("event_type in ('create', 'pay')").select("order_id").distinct().count()
        assert {o: s for o, s in got.items() if s != (False, 0, [])} == _expected_state(_rows(before))


def test_history_and_live_outcomes_are_the_whole(spark, sf0001):
    events = spark.read.parquet(os.path.join(sf0001, "order_events.parquet"))
    whole = Counter(per_batch(_rows(events), "basic"))
    before, _ = per_batch(_rows(events.where("batch_no <= 10000")), "basic", flush=False, states=True)
    live = Counter((r.order_id, r.status) for r in streams.order_monitor_from_history(spark, sf0001).collect())
    assert Counter(before) + live == whole and live
