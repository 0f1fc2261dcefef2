"""Concurrent table writes: every step runs, failures surface, tables read back whole."""

from __future__ import annotations

import re
import tempfile

import pytest
from parcelvault.sources.warehouse import Warehouse, run_concurrently


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_run_concurrently_runs_every_step_and_raises_failure():
    done = []

    def ok(i):
        done.append(i)

    def bad():
        raise ValueError("step failed")

    steps = [(lambda i=i: ok(i)) for i in range(6)] + [bad]
    with pytest.raises(ValueError):
        run_concurrently(steps, workers=3)
    assert sorted(done) == list(range(6))


def test_write_all_writes_each_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"))
    wh.create(["ref_status", "hub_carrier"])
    assert wh.read("ref_status").count() == 0
    status = spark.createDataFrame(
        [("DLV", "Delivered", "final", True, 1), ("TRN", "In transit", "moving", False, 2)],
        "status_code string, status_name string, status_category string, is_terminal boolean, display_order int",
    )
    carrier = spark.createDataFrame([("UPS",), ("DHL",), ("DHL",)], "carrier_code string")
    wh.write_all({"ref_status": status, "hub_carrier": carrier}, mode="append")
    assert wh.read("ref_status").count() == 2
    assert wh.read("hub_carrier").count() == 3
