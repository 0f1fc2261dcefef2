"""Streams over extracts stored as folders, and status history stored by several loads."""

from __future__ import annotations

import datetime as dt

import pytest
from parcelvault.operators.vault import merged_timeline
from parcelvault.plans import calendar
from parcelvault.sources.warehouse import stored_table


def test_late_rows_do_not_leave_two_open_intervals(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("T", "B", day(5), None, day(6)), ("T", "A", day(1), day(5), day(6)), ("T", "B", day(3), day(9), day(8)), ("T", "A", day(1), day(3), day(8)), ("T", "C", day(9), None, day(9))]
    stored = spark.createDataFrame(rows, "tracking_number string, status_code string, effective_from timestamp_ntz, effective_to timestamp_ntz, load_dts timestamp_ntz")
    got = [(r["status_code"], r["effective_from"], r["effective_to"]) for r in merged_timeline(stored).orderBy("effective_from").collect()]
    assert got == [("A", day(1), day(3)), ("B", day(3), day(9)), ("C", day(9), None)]


def test_only_a_missing_path_counts_as_a_missing_table(spark, tmp_path):
    assert stored_table(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")  # deliberately broken, made up for the test
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        stored_table(spark, f"{tmp_path}/broken").count()


def test_calendar_reports_dates_it_lacks(spark, small, tmp_path):
    path = calendar.report_missing_dates(spark, small, str(tmp_path))
    found = spark.read.parquet(path).collect()
    assert {r["kind"] for r in found} <= {"ship_date", "delivery_date"}
    assert any(r["not_a_date"] for r in found)
