"""Jobs over the typed order log (``order_events``), and over order time records and stores.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import matching as M
from tillwatch.operators import orderlog as L
from tillwatch.operators import outcomes as O
from tillwatch.operators import txgroups as G
from tillwatch.operators.dailychanges import outcome_changes, report_new_days
from tillwatch.operators.dispatch import dispatch_plan
from tillwatch.operators.grouphistory import group_history
from tillwatch.operators.reconcile import reconcile_orders
from tillwatch.operators.transitions import event_transitions
from tillwatch.session import configure, saved, scratch_path
from tillwatch.sources.tables import read_table

# Cut-off of the overdue report: 2026-03-07 00:00:00 UTC.
OVERDUE_AS_OF_EPOCH_S = 1772841600


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "order_events")


def reconcile_orders_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outcome of the basic monitor over the finished order log."""
    return reconcile_orders(_events(spark, base_dir), "basic")


def reconcile_orders_delay_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outcome of the delay-aware monitor over the finished order log."""
    return reconcile_orders(_events(spark, base_dir), "delay_aware")


def orders_paid_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.orders_paid_on_time(_events(spark, base_dir))


def orders_paid_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.orders_paid_late(_events(spark, base_dir))


def orders_unpaid(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.orders_unpaid(_events(spark, base_dir))


def payments_without_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.payments_without_order(_events(spark, base_dir))


def payments_before_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.payments_before_order(_events(spark, base_dir))


def orders_overdue_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.orders_overdue_as_of(_events(spark, base_dir), OVERDUE_AS_OF_EPOCH_S)


def reconcile_profile_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.profile_diff(_events(spark, base_dir))


def outcome_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.outcome_counts_daily(_events(spark, base_dir))


def payment_latency_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.payment_latency_daily(_events(spark, base_dir))


def payment_latency_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.payment_latency_quantiles(_events(spark, base_dir))


def conversion_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.conversion_rate_daily(_events(spark, base_dir))


def order_lifecycle_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.order_lifecycle_summary(_events(spark, base_dir))


def unpaid_rate_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _events(spark, base_dir)
    return O.unpaid_rate_by_store(ev, read_table(spark, base_dir, "order_times"),
                                  read_table(spark, base_dir, "stores"))


def filter_lifecycle_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.filter_lifecycle_events(_events(spark, base_dir))


def events_with_deadline(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.with_deadline(_events(spark, base_dir))


def order_events_with_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.with_event_time(_events(spark, base_dir))


def top_orders_by_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.top_orders_by_events(_events(spark, base_dir), 20)


def heavy_orders_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.heavy_orders(_events(spark, base_dir))


def distinct_orders_hourly_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.distinct_orders_hourly(_events(spark, base_dir))


def arrival_lag_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.arrival_lag_hourly(_events(spark, base_dir))


def hourly_activity_shanghai(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.hourly_activity(_events(spark, base_dir), "Asia/Shanghai")


def event_type_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.event_type_variants(_events(spark, base_dir))


def order_log_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.order_log_quality_daily(_events(spark, base_dir))


def late_rows_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.late_rows_per_batch(_events(spark, base_dir))


def disorder_delay_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.disorder_delay_recommendation(_events(spark, base_dir))


def shared_tx_id_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.shared_tx_id_groups(_events(spark, base_dir))


def payment_deadline_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.payment_deadline_sensitivity(_events(spark, base_dir))


def order_event_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_transitions(_events(spark, base_dir))


def refunds_due(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.refunds_due(_events(spark, base_dir))


def unpaid_orders_by_store_zone_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _events(spark, base_dir)
    return O.unpaid_orders_by_zone_hour(ev, read_table(spark, base_dir, "order_times"),
                                        read_table(spark, base_dir, "stores"))


def order_group_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which group each order was in, from when to when, written as a table for look-ups at any moment."""
    return saved(group_history(_events(spark, base_dir)), "order-groups")


def order_outcome_changes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each day of the log changed in the order outcomes reported before it, worked out day by day."""
    events, store = _events(spark, base_dir), scratch_path(spark, "outcome-changes")
    report_new_days(events, store)
    return outcome_changes(spark, store)


def order_dispatch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid orders that still stand, with their store and the start of their delivery slot."""
    return dispatch_plan(_events(spark, base_dir), read_table(spark, base_dir, "order_times"),
                         read_table(spark, base_dir, "stores"))
