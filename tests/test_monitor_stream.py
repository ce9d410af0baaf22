"""The live monitor against the per-batch rules, on invented logs and on sf0.001."""

import os

import pytest
from pyspark.sql import functions as F

from statemachine import monitor as per_batch
from test_sources import SAMPLE
from tillwatch import schemas as S
from tillwatch.plans import streams
from tillwatch.session import scratch_path, ship_library
from tillwatch.streaming import jobs as J
from tillwatch.streaming.textfeed import monitor_text_lines

BASE = 1558430000


def run_stream(spark, rows, profile):
    """rows: (order_id, seq, event_type, event_time, batch_no); one file per batch, then a closing row."""
    ship_library(spark)
    J.use_rocksdb(spark)
    prof = S.get_profile(profile)
    run = scratch_path(spark, "test-monitor")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    last_b = max(r[4] for r in rows)
    rows = rows + [(-1, 10**9, "tick", 9_000_000_000_000, last_b + 1)]
    df = spark.createDataFrame([(s, o, t, "", e, None, b) for o, s, t, e, b in rows], S.ORDER_EVENTS)
    for batch in sorted({r[4] for r in rows}):
        df.where(F.col("batch_no") == batch).coalesce(1).write.mode("append").parquet(landing)
    static = spark.read.schema(S.ORDER_EVENTS).parquet(landing)
    marks = J.ingest_watermarks(static, prof.watermark_lag_ms)
    q = J.start_monitor(J.monitor_events(J.read_landing(spark, landing, S.ORDER_EVENTS, 1), prof, marks), out, ckpt, prof)
    J.run_to_end(q)
    return sorted((r.order_id, r.status) for r in J.read_monitor_output(spark, out, prof).collect())


# Watermark cases: one order, a row per batch; c create, p pay, x modify; seconds after BASE.
CASES = [
    ("c0 x901 p899", ["paid"], ["paid"]),
    ("c0 x902 p899", ["pay_without_create", "unpaid"], ["paid"]),
    ("c0 x1000 p1001", ["pay_without_create", "unpaid"], ["pay_without_create", "unpaid"]),
    ("p0 x10 c11", ["pay_without_create", "unpaid"], ["pay_without_create"]),
    ("x5000 x5000 c0 p5", ["paid"], ["paid"]),
]


@pytest.mark.parametrize("profile", ["basic", "delay_aware"])
def test_watermark_cases(spark, profile):
    kinds = {"c": "create", "p": "pay", "x": "modify"}
    rows, expected, seq, batch = [], [], 0, 0
    for k, (text, basic, delay_aware) in enumerate(CASES):
        for tok in text.split():
            # Each case is its own order; ignored rows move the shared watermark, so
            # cases are spread far apart in event time.
            rows.append((k, seq, kinds[tok[0]], BASE + 100_000 * k + int(tok[1:]), batch))
            seq += 1
            batch += 1
        expected += [(k, s) for s in (basic if profile == "basic" else delay_aware)]
    assert run_stream(spark, rows, profile) == sorted(expected)
    assert per_batch([(o, s, t, e, b) for o, s, t, e, b in rows], profile) == sorted(expected)


@pytest.mark.parametrize("profile", ["basic", "delay_aware"])
def test_order_events_stream_matches_per_batch_rules(spark, sf0001, profile):
    ev = spark.read.parquet(os.path.join(sf0001, "order_events.parquet"))
    rows = [(r.order_id, r.seq, r.event_type, r.event_time, r.batch_no) for r in ev.collect()]
    fn = streams.order_events_monitor_stream if profile == "basic" else streams.order_events_monitor_stream_delay_aware
    got = sorted((r.order_id, r.status) for r in fn(spark, sf0001).collect())
    assert got == per_batch(rows, profile)


def test_state_after_batch(spark, sf0001):
    ev = spark.read.parquet(os.path.join(sf0001, "order_events.parquet"))
    last = ev.approxQuantile("batch_no", [0.5], 0.0)[0]
    rows = [(r.order_id, r.seq, r.event_type, r.event_time, r.batch_no)
            for r in ev.where(F.col("batch_no") <= last).collect()]
    _, states = per_batch(rows, "basic", flush=False, states=True)
    expected = {o: (s.paid, s.timer, sorted(s.pending)) for o, s in states.items()
                if s.paid or s.timer != 0 or s.pending}
    got = {r.order_id: (r.paid, r.timer_ms, list(r.pending))
           for r in streams.monitor_state_after_batch(spark, sf0001, int(last)).collect()}
    assert got == expected


def test_text_files_to_live_outcomes(spark):
    """The sample log as a text file; a later file moves the watermark past every timer."""
    run = scratch_path(spark, "text-monitor")
    folder = os.path.join(run, "lines")
    os.makedirs(folder)

    def outcomes(name, text):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
        return sorted((r.order_id, r.status) for r in monitor_text_lines(spark, folder, os.path.join(run, "out")).collect())

    paid = [(34729, "paid"), (34731, "paid"), (34732, "paid_late"), (34733, "paid")]
    assert set(paid) <= set(outcomes("a.txt", SAMPLE))
    unpaid = [(34730, "unpaid"), (34734, "unpaid"), (34734, "unpaid")]
    assert outcomes("b.txt", "-1,tick,,9000000000000\n") == sorted(paid + unpaid)


def test_text_without_outcomes(spark):
    run = scratch_path(spark, "text-monitor")
    os.makedirs(os.path.join(run, "lines"))
    with open(os.path.join(run, "lines", "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("1,modify,,1558430842\nnot a feed line\n")
    assert monitor_text_lines(spark, os.path.join(run, "lines"), os.path.join(run, "out")).collect() == []
    # Many folders are listed by a few tasks.
    listing_tasks = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism"))
    assert listing_tasks == 4 * spark.sparkContext.defaultParallelism


def test_lines_keep_their_bytes_and_order(spark):
    """Two files of one ingest batch; a byte-order mark makes its line unusable, and timers past all dates fire at the end."""
    run = scratch_path(spark, "text-monitor")
    folder = os.path.join(run, "lines", "batch_no=7")
    os.makedirs(folder)
    # Made-up lines: an order stamped in microseconds, a repeated pay, a carriage return before the line feed.
    for name, text in (("b.txt", "2,pay,,1558430900\r\n2,pay,,1558430900\n3,create,,1558430842000000"),
                       ("a.txt", "\ufeff1,create,,1558430842\n2,create,,1558430842\n\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    out = os.path.join(run, "out")
    got = monitor_text_lines(spark, os.path.join(run, "lines"), out, end_of_input=True).collect()
    assert sorted((r.order_id, r.status) for r in got) == [(2, "paid"), (2, "pay_without_create"), (3, "unpaid")]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).orderBy("place").collect()
    assert [r.value for r in bad] == ["\ufeff1,create,,1558430842", ""]
    # A second call reads no old line again.
    assert len(monitor_text_lines(spark, os.path.join(run, "lines"), out, end_of_input=True).collect()) == len(got)
