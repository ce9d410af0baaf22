"""Repairs malformed feed lines and tells which order outcomes change once the repaired lines count.

Gateways damage lines in a few known ways: byte-order marks, semicolons for commas, white space around
numbers and whole numbers written as ``5.0``. Only the first and fourth field are numbers, so only these
are touched; a line that still fails strict parsing stays as received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.feedparse import split_parsed
from tillwatch.operators.reconcile import order_outcomes

EVENT_COLUMNS = ["line_no", "order_id", "event_type", "tx_id", "event_time"]


def repaired_text(line: Column) -> Column:
    line = F.replace(line, F.lit("\ufeff"), F.lit(""))
    line = F.when(F.contains(line, F.lit(",")), line).otherwise(F.translate(line, ";", ","))

    def mend(field: Column, place: Column) -> Column:
        number = F.regexp_replace(F.btrim(field, F.lit(" \t\r")), r"\.0\z", "")
        return F.when(place.isin(0, 3), number).otherwise(field)

    return F.array_join(F.transform(F.split(line, ",", -1), mend), ",")


def repair_lines(malformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(line_no, value)`` rows as typed events where repair helps, and the others as they are."""
    tried = malformed.select("line_no", repaired_text(F.col("value")).alias("value"))
    repaired, _ = split_parsed(tried)
    return repaired, malformed.join(repaired, "line_no", "left_anti").select("line_no", "value")


def changed_outcomes(events: DataFrame, repaired: DataFrame, profile="basic") -> DataFrame:
    """Per order and status, the number of outcomes ``before`` and ``after`` the repaired events count, where they differ.

    Orders are independent, so only those with a repaired event are reconciled again.
    """
    valid = events.select(*EVENT_COLUMNS).join(repaired.select("order_id").distinct(), "order_id", "left_semi").select(*EVENT_COLUMNS)

    def counts(rows: DataFrame, before: int) -> DataFrame:
        return order_outcomes(rows.withColumnRenamed("line_no", "seq"), profile).select(
            "order_id", "status", F.lit(before).alias("before"), F.lit(1 - before).alias("after"))

    both = counts(valid, 1).union(counts(valid.union(repaired.select(*EVENT_COLUMNS)), 0))
    return both.groupBy("order_id", "status").agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where(
        "before != after")
