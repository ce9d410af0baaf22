"""Date and time jobs over order time records (``order_times``) and the store directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import ordertimes as OT
from tillwatch.session import configure, scratch_path
from tillwatch.sources import sinks
from tillwatch.sources.tables import read_table

# Load time used by the processing-time stamp, standing for the clock at load.
LOAD_NOW = dt.datetime(2026, 3, 16, 12, 34, 56, 789123, tzinfo=dt.timezone.utc)


def _ot(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "order_times")


def assemble_order_datetimes(spark, base_dir):
    return OT.assemble_order_datetimes(_ot(spark, base_dir))


def order_calendar_fields(spark, base_dir):
    return OT.order_calendar_fields(_ot(spark, base_dir))


def shift_promised_dates(spark, base_dir):
    return OT.shift_promised_dates(_ot(spark, base_dir))


def compare_promised_dates(spark, base_dir):
    return OT.compare_promised_dates(_ot(spark, base_dir))


def promised_period_anchors(spark, base_dir):
    return OT.promised_period_anchors(_ot(spark, base_dir))


def slot_clock_fields(spark, base_dir):
    return OT.slot_clock_fields(_ot(spark, base_dir))


def shift_slot_times(spark, base_dir):
    return OT.shift_slot_times(_ot(spark, base_dir))


def format_order_datetimes(spark, base_dir):
    return OT.format_order_datetimes(_ot(spark, base_dir))


def parse_order_datetimes(spark, base_dir):
    return OT.parse_order_datetimes(_ot(spark, base_dir))


def local_to_epoch(spark, base_dir):
    return OT.local_to_epoch(_ot(spark, base_dir))


def order_instant_by_store(spark, base_dir):
    return OT.order_instant_by_store(_ot(spark, base_dir), read_table(spark, base_dir, "stores"))


def order_instant_by_row_zone(spark, base_dir):
    return OT.order_instant_by_row_zone(_ot(spark, base_dir))


def convert_paid_instants(spark, base_dir):
    return OT.convert_paid_instants(_ot(spark, base_dir))


def stamp_processing_time(spark, base_dir):
    return OT.stamp_processing_time(_ot(spark, base_dir), LOAD_NOW)


def write_normalized_order_times(spark: SparkSession, order_times: DataFrame, stores: DataFrame,
                                 out_path: str, report_path: str | None = None) -> int:
    """Write the cleaned order time table partitioned by the date of order_local, and a
    one-row report of the records with no usable order time; return that count."""
    clean = OT.normalize_order_times(order_times, stores)
    sinks.write_table(clean.withColumn("order_date", F.to_date("order_local")), out_path,
                      partition_by="order_date")
    written = spark.read.parquet(out_path)
    report = written.agg(F.count(F.lit(1)).alias("records"),
                         F.count(F.when(F.col("time_source").isNull(), 1)).alias("no_usable_time"))
    if report_path:
        sinks.write_table(report, report_path)
        report = spark.read.parquet(report_path)
    return report.first()["no_usable_time"]


def order_times_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    ot = _ot(spark, base_dir)
    run = scratch_path(spark, "order-times-clean")
    out, report = f"{run}/table", f"{run}/report"
    write_normalized_order_times(spark, ot, read_table(spark, base_dir, "stores"), out, report)
    return spark.read.parquet(out).drop("order_date")
