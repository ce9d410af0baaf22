"""Jobs over the raw order socket feed (``order_feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import feedparse as FP
from tillwatch.operators.feedrepair import changed_outcomes, repair_lines
from tillwatch.operators.reconcile import reconcile_orders, seq_stats
from tillwatch.schemas import ORDER_RESULT, get_profile
from tillwatch.session import configure, saved, scratch_path
from tillwatch.sources import sinks
from tillwatch.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "order_feed_lines")


def parse_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the typed order events and the quarantine as tables; returns the events as written."""
    landed = scratch_path(spark, "order-lines")
    land_order_lines(_lines(spark, base_dir), landed)
    return read_landed_events(spark, landed)


def quarantine_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return FP.quarantine_order_lines(_lines(spark, base_dir))


def feed_health_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return FP.feed_health_by_source(_lines(spark, base_dir))


def land_order_lines(lines: DataFrame, out_dir: str) -> None:
    """Parse a finished feed and land typed events and quarantined lines, one row per
    line_no, in one pass: a single write splits them into ``valid=true`` and
    ``valid=false`` folders."""
    df = FP.split_line(lines.distinct())
    df.select(
        "line_no", "value", "reason",
        F.col("_order_id").alias("order_id"), F.col("_event_type").alias("event_type"),
        F.col("_tx_id").alias("tx_id"), F.col("_event_time").alias("event_time"),
        F.col("reason").isNull().alias("valid"),
    ).write.mode("overwrite").partitionBy("valid").parquet(out_dir)


def read_landed_events(spark: SparkSession, landed: str) -> DataFrame:
    """The valid lines that :func:`land_order_lines` wrote, none included."""
    schema = "line_no long, order_id long, event_type string, tx_id string, event_time long, valid boolean"
    return spark.read.schema(schema).parquet(landed).where("valid").select("line_no", "order_id", "event_type", "tx_id", "event_time")


def monitor_feed_batch(spark: SparkSession, lines: DataFrame, out_dir: str, profile="basic") -> DataFrame:
    """Whole batch monitor over a finished text feed.

    Writes the quarantined lines (one per line_no), reconciles the valid rows
    with ``line_no`` as the arrival order, and writes main and side outcomes
    (``label=payed`` / ``label=timeoutorder`` for the basic profile, two folders
    ``main`` / ``side`` for the delay-aware one). Returns the outcomes as written.
    Replayed lines need no separate pass: the reconciliation drops copies of a
    line_no as it scans each order, and the quarantine drops them among the
    malformed lines only.
    """
    prof = get_profile(profile)
    stats = seq_stats(lines, "line_no")
    good, bad = FP.split_parsed(lines)
    sinks.write_table(bad.distinct(), sinks.sub(out_dir, "quarantine"))
    outcomes = reconcile_orders(good.withColumnRenamed("line_no", "seq"), prof, stats=stats)
    if prof.delay_aware:
        main, side = sinks.sub(out_dir, "main"), sinks.sub(out_dir, "side")
        sinks.write_split(outcomes, main, side, mode="overwrite")
        return spark.read.schema(ORDER_RESULT).parquet(main, side)
    path = sinks.sub(out_dir, "outcomes")
    sinks.write_labelled(outcomes, path, mode="overwrite")
    return sinks.read_labelled(spark, path)


def order_feed_monitor_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor_feed_batch(spark, _lines(spark, base_dir), scratch_path(spark, "feed-monitor"), "basic")


def order_feed_monitor_batch_delay_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor_feed_batch(spark, _lines(spark, base_dir), scratch_path(spark, "feed-monitor-da"),
                              "delay_aware")


def order_feed_repair_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repairs quarantined lines, saves the repaired events and what is beyond repair, and returns the order
    outcomes that change with the repaired lines."""
    good, bad = FP.split_parsed(_lines(spark, base_dir))
    repaired, beyond_repair = repair_lines(saved(bad.distinct(), "malformed-lines"))
    repaired = saved(repaired, "repaired-lines")
    saved(beyond_repair, "lines-beyond-repair")
    return changed_outcomes(good, repaired)
