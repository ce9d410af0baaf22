"""Strict parsing of raw order feed lines into typed order events.

A line is ``order_id,event_type,tx_id,event_time`` (epoch seconds). It is split
at every ',' with empty trailing fields removed; at least four fields must
remain and any after the fourth are ignored. order_id and event_time must be
strictly signed integers (see :mod:`tillwatch.functions.numbers`); event_type
and tx_id are kept exactly as sent, '' included. Lines failing a rule go to
quarantine with the first rule they fail.

A line delivered twice arrives as an identical row (same line_no, text, gateway
and arrival), so ``distinct()`` keeps one per line_no as a hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import ascii_digits, is_signed_digits

REASON_FIELDS = "fewer than four fields"
REASON_ORDER_ID = "order_id is not a signed integer"
REASON_ORDER_ID_RANGE = "order_id out of 64-bit range"
REASON_EVENT_TIME = "event_time is not a signed integer"
REASON_EVENT_TIME_RANGE = "event_time out of 64-bit range"


def split_line(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``parsed``: order_id, event_type, tx_id, event_time (or NULL), and ``reason``."""
    text = F.when(F.endswith(F.col(value), F.lit(",")), F.rtrim(F.col(value), F.lit(","))).otherwise(F.col(value))
    # As a generated column the fields are found once a line, and not again wherever a rule or a filter reads them.
    lines = lines.select("*", F.explode_outer(F.array(F.split(text, ",", -1))).alias("_fields"))
    fields = F.col("_fields")
    f1, f4 = F.get(fields, 0), F.get(fields, 3)
    id_ok, time_ok = is_signed_digits(f1), is_signed_digits(f4)
    order_id = ascii_digits(f1).try_cast("bigint")
    event_time = ascii_digits(f4).try_cast("bigint")
    n = F.size(fields)
    reason = (F.when(F.col(value).isNull() | (n < 4), REASON_FIELDS)
               .when(~id_ok, REASON_ORDER_ID)
               .when(order_id.isNull(), REASON_ORDER_ID_RANGE)
               .when(~time_ok, REASON_EVENT_TIME)
               .when(event_time.isNull(), REASON_EVENT_TIME_RANGE))
    return lines.select(
        "*",
        reason.alias("reason"),
        order_id.alias("_order_id"),
        F.get(fields, 1).alias("_event_type"),
        F.get(fields, 2).alias("_tx_id"),
        event_time.alias("_event_time")).drop("_fields")


def parse_order_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed events ``order_id, event_type, tx_id, event_time`` of raw lines (any other
    columns, such as an arrival offset, are kept in front).

    ``on_error``: ``"drop"`` leaves malformed lines out (see :func:`quarantine_order_lines`
    to keep them), ``"fail"`` stops the job at the first malformed line, naming it.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    df = split_line(lines)
    keep = [c for c in lines.columns if c != "value"]
    if on_error == "fail":
        df = df.withColumn("_order_id", F.when(F.col("reason").isNull(), F.col("_order_id")).otherwise(
            F.raise_error(F.concat(F.lit("malformed order line ("), F.col("reason"), F.lit("): "),
                                   F.coalesce(F.col("value"), F.lit("NULL"))))))
    else:
        df = df.where(F.col("reason").isNull())
    return df.select(*keep, F.col("_order_id").alias("order_id"), F.col("_event_type").alias("event_type"),
                     F.col("_tx_id").alias("tx_id"), F.col("_event_time").alias("event_time"))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Valid lines, one per line_no: ``line_no, order_id, event_type, tx_id, event_time``."""
    df = split_line(lines.distinct())
    return df.where(F.col("reason").isNull()).select(
        "line_no",
        F.col("_order_id").alias("order_id"),
        F.col("_event_type").alias("event_type"),
        F.col("_tx_id").alias("tx_id"),
        F.col("_event_time").alias("event_time"))


def quarantine_order_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines, one per line_no, exactly as received, with the first failed rule."""
    df = split_line(lines.distinct())
    return df.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")


def split_parsed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs of one parse over already de-duplicated lines: (events, quarantine)."""
    df = split_line(lines)
    good = df.where(F.col("reason").isNull()).select(
        "line_no", F.col("_order_id").alias("order_id"), F.col("_event_type").alias("event_type"),
        F.col("_tx_id").alias("tx_id"), F.col("_event_time").alias("event_time"))
    bad = df.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")
    return good, bad


def feed_health_by_source(lines: DataFrame) -> DataFrame:
    """Per gateway: rows, distinct lines, replays, malformed lines and arrival span."""
    raw = lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))
    distinct = split_line(lines.distinct()).groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("malformed"))
    return raw.join(distinct, "source").select(
        "source", "rows", "lines", (F.col("rows") - F.col("lines")).alias("replays"),
        "malformed", "first_arrival", "last_arrival")
