"""Orders linked by pays that carry the same transaction id, as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.components import connected_components


def tx_links(events: DataFrame) -> DataFrame:
    """Per order and tx_id seen on several orders' pays: the order and the smallest such order."""
    pays = (events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
                  .select("order_id", "tx_id").distinct())
    shared = (pays.groupBy("tx_id").agg(F.count(F.lit(1)).alias("n"), F.min("order_id").alias("first_order"))
                  .where(F.col("n") >= 2).select("tx_id", "first_order"))
    return pays.join(shared, "tx_id").select("order_id", "first_order")


def shared_tx_id_groups(events: DataFrame) -> DataFrame:
    """Orders in groups of two or more linked by shared tx_ids: ``order_id, group_id, group_size``.

    Links chain through any number of orders; a group is named by its smallest order.
    """
    labels = (connected_components(tx_links(events), "order_id", "first_order")
              .select(F.col("node").alias("order_id"), F.col("component").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").where(F.col("group_size") >= 2).select("order_id", "group_id", "group_size")
