"""Properties of the jobs without reference SQL: approximations, groups, streams against batch."""

import math
import os
from collections import Counter

import pytest
from tillwatch.operators.reconcile import order_outcomes


@pytest.fixture(scope="module")
def events(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "order_events.parquet"))


def test_outcomes_do_not_depend_on_partitioning(spark, events):
    base = Counter(tuple(r) for r in order_outcomes(events, "basic").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert Counter(tuple(r) for r in order_outcomes(events.repartition(5), "basic", n_chunks=9).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def exact_counts(events):
    rows = events.dropDuplicates(["seq"])
    return {r.order_id: r["count"] for r in rows.groupBy("order_id").count().collect()}, rows.count()
