"""Lookup joins spread busy keys without changing the result; version counts on a small satellite."""

from __future__ import annotations

from parcelvault.operators.lookups import hot_keys, lookup_join
from parcelvault.operators.shipments import distinct_events
from parcelvault.plans.monitoring import satellite_version_churn, version_churn
from parcelvault.sources.feeds import read_feeds


def test_hot_keys_hold_more_than_a_partitions_share(spark):
    rows = spark.createDataFrame([(1 if i < 30 else i, None if i < 50 else 7 if i < 80 else i) for i in range(100)], "a long, b long")
    assert hot_keys(rows, "a", "b") == {"a": [1], "b": [7]}
    assert hot_keys(rows.limit(0), "a") == {"a": []}


def test_lookup_join_keeps_every_row_once(spark):
    keys = [1] * 40 + [None] * 5 + [2, 3, 99]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, k long")
    lookup = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "key long, name string")
    names = {1: "one", 2: "two", 3: "three"}
    for hot in ([], [1]):
        found = {tuple(r) for r in lookup_join(rows, lookup, "k", "key", hot).collect()}
        assert found == {(i, k, names.get(k)) for i, k in enumerate(keys)}


def test_version_churn(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1)], "hk string, v int")
    assert version_churn(rows, "s").collect() == [("s", 4, 2, 2.0, 3, 1, 0.5)]
    assert version_churn(rows.limit(0), "s").collect() == [("s", 0, 0, None, None, 0, None)]


def test_version_churn_shuffles_shipments_once(spark, small):
    """The satellites of shipments share rows that are stored by their key."""
    assert not [f for f in satellite_version_churn(spark, small).inputFiles() if "shipment_feed" in f]


def test_shipment_rows_are_not_sorted_before_they_are_dealt_out(spark, small):
    plan = distinct_events(read_feeds(spark, small)["shipment_feed"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[-1]
