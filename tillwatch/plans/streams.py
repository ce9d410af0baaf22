"""Streaming jobs run over the finished tables.

Each job serves its table as a landing folder of parquet files in ingest-batch
order and runs the streaming query in two legs or more with one checkpoint, with a
stop after each. The result is what the job's sink holds afterwards, so every run
also exercises a restart from the checkpoint.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.session import configure, saved, scratch_path, ship_library
from tillwatch.sources.tables import read_table
from tillwatch.streaming import jobs as J
from tillwatch.streaming.blocks import NO_ORDER
from tillwatch.streaming.history import state_after
from tillwatch.streaming.replay import replay
from tillwatch.streaming.seen import drop_numbered_replays


# Groups of orders in the monitor's state. A replay's large micro-batches touch every group, and each costs a call.
REPLAY_GROUPS = 1 << 11
# Partitions of a replay's state for each core.
STATE_PARTITIONS_PER_CORE = 4


@contextmanager
def _few_partitions(spark: SparkSession):
    """Streams first started inside keep their state in a few partitions for each core. Every partition costs a
    state store and a Python worker in each micro-batch, however few rows it has."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _closing_row(spark: SparkSession, df: DataFrame, seq_col: str, schema) -> DataFrame:
    """A row of an ignored type and no ingest batch, which ends the input: every pending timer fires."""
    values = {seq_col: (df.agg(F.max(seq_col)).first()[0] or 0) + 1}
    if "event_type" in schema.fieldNames():
        values.update(order_id=-1, event_type="end", tx_id="", event_time=0)
    else:
        values.update(value="-1,end,,0", source="end-of-input")
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def _run_legs(table: DataFrame, landing: str, start, closing: DataFrame | None = None, after_leg=None) -> None:
    """Replay ``table`` by ingest batch; ``start`` starts the stream, each time from the same checkpoint."""
    def run_leg():
        J.run_to_end(start())
        if after_leg:
            after_leg()
    replay(table, F.col("batch_no"), landing, run_leg, closing)


def _monitor(spark: SparkSession, base_dir: str, profile: str, feed: bool, max_batch: int | None = None,
             after_leg=None, run: str | None = None) -> DataFrame:
    configure(spark)
    ship_library(spark)
    J.use_rocksdb(spark)
    prof = S.get_profile(profile)
    name = "order_feed_lines" if feed else "order_events"
    schema = S.ORDER_FEED_LINES if feed else S.ORDER_EVENTS
    table = read_table(spark, base_dir, name)
    if max_batch is not None:
        table = table.where(F.col("batch_no") <= max_batch)
    run = run or scratch_path(spark, f"monitor-{name}-{prof.name}")
    landing, out, ckpt, qckpt, qout = (os.path.join(run, n) for n in
                                       ("landing", "out", "ckpt", "quarantine-ckpt", "quarantine"))
    closing = _closing_row(spark, table, "line_no" if feed else "seq", schema) if max_batch is None else None
    typed = J.parsed_feed_events if feed else lambda rows: rows
    marks = saved(J.ingest_watermarks(typed(table), prof.watermark_lag_ms), "watermarks")

    def start():
        events = typed(J.read_landing(spark, landing, schema))
        with _few_partitions(spark):
            return J.start_monitor(J.monitor_events(events, prof, marks, groups=REPLAY_GROUPS), out, ckpt, prof)

    _run_legs(table, landing, start, closing, after_leg)
    if feed:
        bad = J.quarantine_lines(J.read_landing(spark, landing, schema))
        with _few_partitions(spark):
            query = J.start_append(bad, qout, qckpt)
        J.run_to_end(query)
    return J.read_monitor_output(spark, out, prof)


def order_events_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monitor(spark, base_dir, "basic", feed=False)


def order_events_monitor_stream_delay_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monitor(spark, base_dir, "delay_aware", feed=False)


def order_feed_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monitor(spark, base_dir, "basic", feed=True)


def order_feed_monitor_stream_delay_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monitor(spark, base_dir, "delay_aware", feed=True)


def monitor_outcome_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of the live monitor's outcomes by status, read from its output as a stream."""
    run = scratch_path(spark, "monitor-totals")
    out_dir, totals, ckpt = (os.path.join(run, n) for n in ("monitor/out", "totals", "totals-ckpt"))

    def count_leg():
        outcomes = spark.readStream.schema(S.ORDER_RESULT).parquet(out_dir)
        agg = outcomes.groupBy("status", "channel").agg(F.count(F.lit(1)).alias("outcomes"))
        with _few_partitions(spark):
            query = J.start_complete(agg, totals, ckpt)
        J.run_to_end(query)

    _monitor(spark, base_dir, "basic", feed=False, after_leg=count_leg, run=os.path.join(run, "monitor"))
    return spark.read.parquet(totals).select("status", "channel", "outcomes")


# Last ingest batch whose state the restart snapshot reports.
STATE_AFTER_BATCH = 10000


def monitor_state_after_batch(spark: SparkSession, base_dir: str, last_batch: int = STATE_AFTER_BATCH) -> DataFrame:
    """Per-order state of the basic live monitor after ``last_batch``, read from its checkpoint."""
    empty = spark.createDataFrame([], "order_id bigint, paid boolean, timer_ms bigint, pending array<bigint>")
    configure(spark)
    if read_table(spark, base_dir, "order_events").where(F.col("batch_no") <= last_batch).limit(1).count() == 0:
        return empty
    run = scratch_path(spark, "monitor-state")
    monitor = os.path.join(run, "monitor")
    _monitor(spark, base_dir, "basic", feed=False, max_batch=last_batch, run=monitor)
    ckpt = os.path.join(monitor, "ckpt")
    groups = spark.read.format("statestore").option("stateVarName", "orders").load(ckpt)
    # In the basic profile an order without pending timers is in its initial state.
    return groups.select("key.order_group", F.inline("value.open")).select(
        F.when(F.col("order_group") != NO_ORDER, F.col("order_id")).alias("order_id"), "paid", F.col("timer").alias("timer_ms"),
        F.array_sort(F.array_distinct("pending_t")).alias("pending"))


def order_monitor_from_history(spark: SparkSession, base_dir: str, last_batch: int = STATE_AFTER_BATCH) -> DataFrame:
    """The basic monitor's outcomes of the ingest batches after ``last_batch``, started from the state that the
    earlier ones leave, which is worked out without streaming them."""
    run, table = _replay(spark, base_dir, "from-history")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    marks = saved(J.ingest_watermarks(table, S.BASIC.watermark_lag_ms), "watermarks")
    state = saved(state_after(table.where(F.col("batch_no") <= last_batch), marks), "history-state")
    later = table.where(F.col("batch_no") > last_batch)

    def start():
        events = J.read_landing(spark, landing, S.ORDER_EVENTS)
        return J.start_monitor(J.monitor_events(events, "basic", marks, state, REPLAY_GROUPS), out, ckpt)

    _run_legs(later, landing, start, _closing_row(spark, table, "seq", S.ORDER_EVENTS))
    return J.read_monitor_output(spark, out)


def _replay(spark: SparkSession, base_dir: str, name: str):
    configure(spark)
    ship_library(spark)
    J.use_rocksdb(spark)
    run = scratch_path(spark, name)
    return run, read_table(spark, base_dir, "order_events")


def order_log_dedupe_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered event once, in a table partitioned by arrival date, across a restart."""
    from tillwatch.functions.temporal import utc_date
    run, table = _replay(spark, base_dir, "dedupe")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))

    def start():
        rows = drop_numbered_replays(J.read_landing(spark, landing, S.ORDER_EVENTS), "seq")
        rows = rows.withColumn("arrival_date", utc_date(F.col("arrived_at")))
        return J.start_append(rows, out, ckpt, partition_by="arrival_date")

    _run_legs(table, landing, start)
    return spark.read.parquet(out).select(*S.ORDER_EVENTS.fieldNames())


def event_counts_tumbling_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute event-time counts, updated by every row however late, across a restart."""
    run, table = _replay(spark, base_dir, "tumbling")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))

    def start():
        rows = J.drop_replays(J.read_landing(spark, landing, S.ORDER_EVENTS), "seq")
        return J.start_complete(J.tumbling_counts(rows), out, ckpt)

    _run_legs(table, landing, start)
    return spark.read.parquet(out)


def late_rows_quarantine_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows arriving behind the basic monitor's watermark, diverted to a late-data table."""
    run, table = _replay(spark, base_dir, "late-rows")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    marks = saved(J.ingest_watermarks(table, S.BASIC.watermark_lag_ms), "watermarks")

    def start():
        rows = J.drop_replays(J.read_landing(spark, landing, S.ORDER_EVENTS), "seq")
        return J.start_append(J.late_against_watermark(rows, marks), out, ckpt)

    _run_legs(table, landing, start)
    return spark.read.parquet(out)


def orders_paid_on_time_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order emitted once, as soon as its first pay follows its first create in time."""
    run, table = _replay(spark, base_dir, "paid-on-time")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))

    def start():
        return J.start_append(J.paid_on_time(J.read_landing(spark, landing, S.ORDER_EVENTS)), out, ckpt)

    _run_legs(table, landing, start)
    return spark.read.parquet(out)


def live_vs_finished_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose basic live-monitor outcomes differ from the finished-log reconciliation:
    where the watermark fired a timer before a later row of the order arrived."""
    from tillwatch.operators.outcomes import outcome_diff, outcomes_by_side
    from tillwatch.operators.reconcile import order_outcomes
    live = _monitor(spark, base_dir, "basic", feed=False).select("order_id", "status")
    finished = order_outcomes(read_table(spark, base_dir, "order_events"), "basic")
    return outcome_diff(outcomes_by_side(finished=finished, live=live), "finished", "live")


def order_outcomes_by_gateway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live outcomes of the orders whose lines each gateway relayed, to find one that delays pays."""
    from tillwatch.operators.feedparse import split_line
    from tillwatch.operators.outcomes import outcomes_by_source
    live = _monitor(spark, base_dir, "basic", feed=True)
    lines = split_line(read_table(spark, base_dir, "order_feed_lines"))
    carried = lines.where(F.col("reason").isNull()).select("source", F.col("_order_id").alias("order_id")).distinct()
    return outcomes_by_source(live, saved(carried, "carried-orders"))


def stream_order_lines(spark: SparkSession, landing: str, out_dir: str, checkpoint: str):
    """Restartable parse of a landing folder of feed lines: one exactly-once file sink
    writes typed events under ``valid=true`` and malformed lines under ``valid=false``.
    Replayed lines are dropped. Returns the started query."""
    from tillwatch.operators.feedparse import split_line
    lines = J.drop_replays(J.read_landing(spark, landing, S.ORDER_FEED_LINES), "line_no")
    df = split_line(lines).select(
        "line_no", "value", "reason",
        F.col("_order_id").alias("order_id"), F.col("_event_type").alias("event_type"),
        F.col("_tx_id").alias("tx_id"), F.col("_event_time").alias("event_time"),
        F.col("reason").isNull().alias("valid"))
    return J.start_append(df, out_dir, checkpoint, partition_by="valid")
