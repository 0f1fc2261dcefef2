"""Rule-level properties on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelvault.functions import tariff
from parcelvault.functions.keys import hash_diff_text, hash_key_of_raw, to_hex
from parcelvault.functions.dates import key_date
from parcelvault.operators import vault as V

T = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def test_hash_key_vectors(spark):
    rows = spark.createDataFrame(
        [("CUST-000001", None), ("cust-000001 ", None), ("  CUST-000001", None), ("A", "B"), ("A|B", None), (" ", None)],
        "a string, b string",
    )
    out = rows.select(
        to_hex(hash_key_of_raw("a")).alias("one"), to_hex(hash_key_of_raw("a", "b")).alias("two")
    ).collect()
    assert [r.one for r in out[:3]] == ["5ed913af7ed84bead46be391046731e2"] * 3
    assert out[3].two == "685d9b3124d3d6e4e6260e32506211d7"
    assert out[4].one == "9d368b60797119caf08148d6bf6d5d99"
    assert out[5].one is None and out[0].two is None


def test_hash_diff_vectors(spark):
    rows = spark.createDataFrame([("A", None), ("A", "")], "a string, b string")
    got = [r[0] for r in rows.select(F.md5(hash_diff_text(rows, ["a", "b"]))).collect()]
    assert got == ["1032ddbbe6db54243758ee67efd522a5", "5b05b946831c91b2679e608c2215a3a0"]


def test_tariff_edge_cases(spark):
    rows = spark.createDataFrame(
        [(1.00, 51.0, 1, 50.25, 6, 20240228, 1), (20.09, 3049.0, 7, 50.25, 9, 20240228, None),
         (1.0, 1.0, 3, None, 3, 20240231, 1), (1.0, 1.0, None, None, None, None, None)],
        "w double, d double, s int, v double, st int, k int, days int",
    )
    out = rows.select(
        tariff.shipping_cost("w", "d", "s").alias("cost"),
        tariff.insurance_cost("v", "s").alias("ins"),
        tariff.delivery_date_key("st", "k", "days").alias("dkey"),
        *tariff.outcome_flags("st"),
        tariff.planned_transit_days("s").alias("planned"),
    ).collect()
    assert out[0].cost == 4.96 and out[1].cost == 92.85
    assert out[0].ins == 0.0 and out[1].ins == 0.0 and out[2].ins is None and out[3].ins == 0.0
    assert out[0].dkey == 20240229 and out[1].dkey is None and out[2].dkey is None
    assert (out[1].is_lost, out[1].is_return, out[1].is_damaged) == (True, False, False)
    assert (out[3].is_lost, out[3].is_return, out[3].is_damaged) == (False, False, False)
    assert out[3].planned == 3


def test_key_date_rejects_impossible_dates(spark):
    got = spark.createDataFrame([(20240229,), (20240231,), (20221231,), (None,), (13,)], "k int").select(
        key_date("k").alias("d")
    ).collect()
    assert [r.d for r in got] == [dt.date(2024, 2, 29), None, dt.date(2022, 12, 31), None, None]


def _payload_rows(spark, payloads):
    return spark.createDataFrame(
        [("k1", T[i], "src", p) for i, p in enumerate(payloads)],
        "hk string, load_dts timestamp_ntz, record_source string, v string",
    )


def test_satellite_versions_and_reads(spark):
    rows = _payload_rows(spark, ["A", "A", "B", "A"])
    sat = V.load_satellite(rows, "hk", ["v"])
    assert [(r.load_dts, r.v) for r in sat.orderBy("load_dts").collect()] == [(T[0], "A"), (T[2], "B"), (T[3], "A")]
    ended = V.end_dated(sat, "hk").orderBy("load_dts").collect()
    assert [r.load_end_dts for r in ended] == [T[2], T[3], None]
    assert V.as_of(sat, "hk", T[2]).collect()[0].v == "B"
    assert V.as_of(sat, "hk", dt.datetime(2023, 12, 31)).count() == 0
    # The same batch again adds nothing.
    assert V.load_satellite(rows, "hk", ["v"], existing=sat).count() == 0


def test_satellite_same_time_conflict_keeps_greatest_diff(spark):
    rows = spark.createDataFrame(
        [("k1", T[0], "b", "A"), ("k1", T[0], "a", "B"), ("k1", T[0], "a", "B")],
        "hk string, load_dts timestamp_ntz, record_source string, v string",
    )
    sat = V.load_satellite(rows, "hk", ["v"]).collect()
    assert len(sat) == 1
    staged = V.with_hash_diff(rows, ["v"])
    assert V.conflicts(staged, "hk").collect()[0].payloads == 2


def test_hub_keeps_first_sighting_and_replay_adds_nothing(spark):
    rows = spark.createDataFrame(
        [("h", "K", T[1], "z"), ("h", "K", T[0], "y"), ("h", "K", T[0], "x")],
        "hk string, bk string, load_dts timestamp_ntz, record_source string",
    )
    hub = V.load_hub(rows, "hk", "bk")
    got = hub.collect()
    assert len(got) == 1 and got[0].load_dts == T[0] and got[0].record_source == "x"
    assert V.load_hub(rows, "hk", "bk", existing=hub).count() == 0


def test_status_timeline_reopened_link(spark):
    # Made-up status rows of one shipment: A, B, A, with a repeated row.
    events = spark.createDataFrame(
        [("TRK1", "A", "Moving", False, T[0], T[1], "s"), ("TRK1", "B", "Problem", False, T[1], T[2], "s"),
         ("TRK1", "B", "Problem", False, T[1], T[2], "s"), ("TRK1", "A", "Moving", False, T[2], T[3], "s")],
        "tracking_number string, status_code string, status_category string, is_terminal boolean, "
        "status_ts timestamp_ntz, extract_ts timestamp_ntz, record_source string",
    )
    tl = V.status_timeline(events).orderBy("effective_from").collect()
    assert [(r.status_code, r.effective_from, r.effective_to) for r in tl] == [
        ("A", T[0], T[1]), ("B", T[1], T[2]), ("A", T[2], None)]
    timeline = V.status_timeline(events)
    stored = V.effectivity_rows(timeline, F.concat_ws("|", "tracking_number", "status_code"))
    assert stored.count() == 5
    assert stored.select("lnk_shipment_status_hk").distinct().count() == 2
    read = V.read_timeline(stored)
    assert read.where(F.col("effective_to").isNull()).count() == 1
    assert stored.groupBy("lnk_shipment_status_hk", "load_dts").count().where("count > 1").count() == 0
