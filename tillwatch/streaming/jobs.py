"""Structured Streaming jobs: the live monitor and the order-log stream jobs.

Every job reads a landing folder of parquet files with a fixed schema, keeps
its progress and state in a checkpoint folder, and writes through an
exactly-once file sink (or an idempotent ``foreachBatch``), so a stop and a
restart from the checkpoint neither loses nor repeats output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.arith import wrap_affine
from tillwatch.functions.temporal import epoch_instant
from tillwatch.operators.feedparse import split_line
from tillwatch.session import ROCKSDB_PROVIDER
from tillwatch.sources.sinks import label_column
from tillwatch.streaming.blocks import GROUPS, in_blocks
from tillwatch.streaming.monitor import (EVENT_ROWS, MATCH_ROWS, NO_WATERMARK, OUTPUT_SCHEMA, PAID_ON_TIME_SCHEMA, STATE_ROWS,
                                         OrderMonitorProcessor, PaidOnTimeProcessor)


# The latest and, negated, the earliest event time that moves Spark's watermark.
MAX_SECONDS = 9_000_000_000_000
# Event time of the row without an ingest batch that ends the input; see ``monitor.END_OF_INPUT_MS``.
END_SECONDS = 9_200_000_000_000


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so large per-order state spills to local disk."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def read_landing(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def ingest_watermarks(events: DataFrame, lag_ms: int) -> DataFrame:
    """Per ingest batch of a finished log: the watermark before and after it.

    W after batch k = (highest event_time over batches <= k) * 1000 - lag_ms.
    """
    from pyspark.sql import Window
    per = events.groupBy("batch_no").agg(F.max("event_time").alias("bm"))
    w = Window.orderBy("batch_no")
    per = per.withColumn("m", F.max("bm").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = per.withColumn("pm", F.lag("m").over(w))
    return per.select("batch_no",
                      (wrap_affine(F.col("pm"), 0, 1000) - F.lit(lag_ms)).alias("w_before"),
                      (wrap_affine(F.col("m"), 0, 1000) - F.lit(lag_ms)).alias("w_after"))


def with_bounded_disorder(events: DataFrame, delay_ms: int, only_types=None) -> DataFrame:
    """Track event-time progress with ``delay_ms`` of allowed disorder and keep late rows.

    A row without ``batch_no`` ends the input. With ``only_types``, rows of other types move the watermark and go.

    The watermark is declared on a derived event-time column that is dropped right
    away: Spark still advances the watermark (and fires event-time timers) from it,
    but no later operator filters rows against it.
    """
    # Timestamps end near 9.2e12 seconds; event times can be any 64-bit number.
    seconds = F.least(F.greatest("event_time", F.lit(-MAX_SECONDS)), F.lit(MAX_SECONDS))
    seconds = F.when(F.col("batch_no").isNull(), END_SECONDS).otherwise(seconds)
    marked = (events.withColumn("_event_ts", F.timestamp_seconds(seconds))
                    .withWatermark("_event_ts", f"{delay_ms} milliseconds"))
    if only_types:
        # Without a random part, which is never true, the condition would be applied before the watermark sees the rows.
        marked = marked.where(F.col("event_type").isin(*only_types) | (F.rand() + 1 < 0))
    return marked.drop("_event_ts")


def monitor_events(events: DataFrame, profile="basic", watermarks: DataFrame | None = None,
                   initial_state: DataFrame | None = None, groups: int = GROUPS) -> DataFrame:
    """The live monitor over a stream of typed events (``seq, order_id, event_type, event_time, batch_no``).

    The watermarks around each ingest batch come from the table ``watermarks`` or from columns ``w_before, w_after``
    of the events. ``initial_state`` has a row per order: ``order_id`` and the monitor's state.

    Late rows are kept: the event-time column used for the watermark is dropped
    before the stateful operator, so Spark tracks progress but filters nothing.
    """
    prof = S.get_profile(profile)
    known = [c for c in ("w_before", "w_after") if c in events.columns]
    ev = events.select("seq", "order_id", "event_type", "event_time", "batch_no", *known)
    if watermarks is not None:
        ev = ev.join(watermarks, "batch_no", "left")
    ev = with_bounded_disorder(ev, prof.watermark_lag_ms, only_types=("create", "pay"))
    if "w_before" in ev.columns:
        ev = ev.withColumn("w_before", F.coalesce("w_before", F.lit(NO_WATERMARK)))
    else:
        ev = ev.withColumns({c: F.lit(None).cast("long") for c in ("w_before", "w_after")})
    ev = ev.withColumn("batch_no", F.coalesce("batch_no", F.lit(0)))
    found = in_blocks(ev, EVENT_ROWS, groups).groupBy("order_group").transformWithState(
        OrderMonitorProcessor(prof), OUTPUT_SCHEMA, "Append", "EventTime",
        initialState=in_blocks(initial_state, STATE_ROWS, groups, gather=True).groupBy("order_group") if initial_state else None)
    return with_messages(found.select(F.inline(F.arrays_zip("order_id", "status"))), prof)


def with_messages(outcomes: DataFrame, prof) -> DataFrame:
    """``order_id, status`` with the message and the channel of each status."""
    def by_status(values: dict[str, str]):
        return F.create_map(*[F.lit(v) for pair in values.items() for v in pair])[F.col("status")]
    return outcomes.select("order_id", "status", by_status(prof.messages).alias("result_msg"),
                           by_status({s: prof.channel(s) for s in prof.messages}).alias("channel"))


def paid_on_time(events: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Orders of a stream of events whose first pay follows their first create in time, each once."""
    rows = events.where(F.col("event_type").isin("create", "pay"))
    matches = in_blocks(rows, MATCH_ROWS, groups).groupBy("order_group").transformWithState(
        PaidOnTimeProcessor(), PAID_ON_TIME_SCHEMA, "Append", "None")
    return matches.select(F.inline(F.arrays_zip(*matches.columns))).select(
        "order_id", "create_time", "pay_time", (F.col("pay_time") - F.col("create_time")).alias("latency_s"), "tx_id")


def parsed_feed_events(lines: DataFrame) -> DataFrame:
    """Typed events of the valid feed lines, with line_no as seq."""
    df = split_line(lines)
    return df.where(F.col("reason").isNull()).select(
        F.col("line_no").alias("seq"), F.col("_order_id").alias("order_id"),
        F.col("_event_type").alias("event_type"), F.col("_tx_id").alias("tx_id"),
        F.col("_event_time").alias("event_time"), "batch_no")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_monitor(outcomes: DataFrame, out_dir: str, checkpoint: str, profile="basic"):
    """Write monitor outcomes exactly once: under ``label=payed`` and ``label=timeoutorder`` (basic), or to two
    outputs ``main`` and ``side`` that are published together (delay-aware)."""
    if S.get_profile(profile).delay_aware:
        return (outcomes.writeStream.foreachBatch(write_two_outputs(out_dir)).option("checkpointLocation", checkpoint)
                        .trigger(availableNow=True).start())
    df, part = outcomes.withColumn("label", label_column()), "label"
    return (df.writeStream.format("parquet").partitionBy(part)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True).start(out_dir))


def write_two_outputs(out_dir: str):
    """foreachBatch writer: both channels of a micro-batch, then the note that publishes them.

    A micro-batch that is repeated after a stop replaces its own folders. What it had written before has no
    note, so a reader never sees one output without the other.
    """
    def write(outcomes: DataFrame, batch_id: int) -> None:
        outcomes = outcomes.persist()
        for channel, rows in zip(("main", "side"), route_outcomes(outcomes)):
            rows.write.mode("overwrite").parquet(os.path.join(out_dir, channel, f"micro_batch={batch_id}"))
        note = outcomes.sparkSession.createDataFrame([(batch_id,)], "micro_batch long")
        note.write.mode("overwrite").parquet(os.path.join(out_dir, "published", f"note-{batch_id}"))
        outcomes.unpersist()
    return write


def read_monitor_output(spark: SparkSession, out_dir: str, profile="basic") -> DataFrame:
    """All outcomes that :func:`start_monitor` has written."""
    if S.get_profile(profile).delay_aware:
        notes = spark.read.schema("micro_batch long").parquet(os.path.join(out_dir, "published", "*"))
        both = [spark.read.schema(f"{S.ORDER_RESULT.toDDL()}, micro_batch long").parquet(os.path.join(out_dir, channel))
                for channel in ("main", "side")]
        return both[0].union(both[1]).join(notes, "micro_batch", "left_semi").select(*S.RESULT_COLUMNS)
    return spark.read.schema(S.ORDER_RESULT).parquet(out_dir).select(*S.RESULT_COLUMNS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed feed lines with line_no, text and the failed rule, each line_no once.

    Copies of a line are identical, so only the malformed ones need to be remembered."""
    df = split_line(lines)
    return drop_replays(df.where(F.col("reason").isNotNull()).select("line_no", "value", "reason"), "line_no")


def start_append(df: DataFrame, out_dir: str, checkpoint: str, partition_by=None):
    """Append a stream to a parquet folder through the exactly-once file sink."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(partition_by)
    return w.trigger(availableNow=True).start(out_dir)


def drop_replays(stream: DataFrame, key: str) -> DataFrame:
    """Keep one copy of each delivered row, however late another copy or a new row arrives.

    The state holds every key seen, in RocksDB on local disk; a time limit on it would
    lose new rows from a producer whose clock is behind.
    """
    return stream.dropDuplicates([key])


def tumbling_counts(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Event-time window counts that every row updates, however late (no watermark on event time)."""
    is_c = F.coalesce(F.col("event_type") == "create", F.lit(False))
    is_p = F.coalesce(F.col("event_type") == "pay", F.lit(False))
    return (events.groupBy(F.window(epoch_instant(F.col("event_time")), width).alias("w"))
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.sum(is_c.cast("long")).alias("creates"),
                       F.sum(is_p.cast("long")).alias("pays"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "events", "creates", "pays"))


def overwrite_each_batch(path: str):
    """foreachBatch writer for complete-mode results: every batch replaces the table."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def start_complete(df: DataFrame, out_dir: str, checkpoint: str):
    return (df.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out_dir))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_against_watermark(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Rows at or behind the watermark left by the previous ingest batch."""
    df = events.join(watermarks, "batch_no", "left")
    late = F.col("w_before").isNotNull() & (wrap_affine(F.col("event_time"), 0, 1000) <= F.col("w_before"))
    return df.where(late).select(
        "seq", "order_id", "batch_no", "event_time",
        F.col("w_before").alias("watermark_ms"),
        (F.col("w_before") - wrap_affine(F.col("event_time"), 0, 1000)).alias("behind_ms"))


def route_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split monitor outcomes into the main channel (successes) and the side channel."""
    return outcomes.where(F.col("channel") == "main"), outcomes.where(F.col("channel") != "main")
