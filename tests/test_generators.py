"""Generated star: repeatable, partition-independent, with the expected distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelvault.plans import calendar, generate


def test_calendar_defaults(spark, small):
    cal = calendar.generate_calendar(spark, small)
    assert cal.count() == 1096
    assert cal.where("is_weekend").count() == 313
    assert cal.where("is_holiday").count() == 0
    first = cal.orderBy("date_key").first()
    assert (first.date_key, first.day_of_week, first.day_name, first.week_of_year) == (20230101, 7, "Sun", 52)


def test_addresses_distribution_and_repeatability(spark, small):
    a = generate.generate_addresses(spark, small, 10_000)
    assert a.count() == 10_000
    types = {r.address_type: r["count"] for r in a.groupBy("address_type").count().collect()}
    assert types == {"Residential": 3333, "Commercial": 3334, "PO Box": 3333}
    assert a.where(F.col("street_line2").isNotNull()).count() == 2000
    again = generate.generate_addresses(spark, small, 10_000).repartition(3)
    assert a.exceptAll(again).count() == 0


def test_customers_distribution(spark, small):
    c = generate.generate_customers(spark, small, 5_000)
    assert c.where("customer_type = 'Business'").count() == 1250
    tiers = {r.loyalty_tier: r["count"] for r in c.groupBy("loyalty_tier").count().collect()}
    assert set(tiers.values()) == {1000}
    span = c.agg(F.min("registration_date"), F.max("registration_date")).first()
    assert span[0] >= dt.date(2023, 1, 2) and span[1] <= dt.date(2025, 12, 31)
    wide = generate.generate_customers(spark, small, 1_234_567).where("customer_key = 1234567").first()
    assert wide.customer_id == "CUST-1234567"


def test_shipments_ranges(spark, small):
    s = generate.generate_shipments(spark, small, 20_000)
    stats = s.agg(
        F.min("ship_date_key"), F.max("ship_date_key"), F.min("shipping_cost_usd"), F.max("shipping_cost_usd"),
        F.min("origin_address_key"), F.max("origin_address_key"), F.count_if(F.col("delivery_date_key").isNull()),
    ).first()
    assert stats[0] >= 20230101 and stats[1] <= 20251230
    assert stats[2] >= 3.87 and stats[3] <= 92.85
    assert stats[4] >= 1 and stats[5] <= 10_000
    delivered = s.where("status_key = 6").count() / 20_000
    assert 0.62 < delivered < 0.68
    assert s.where(F.col("service_type_key").isin(3, 4, 7) & (F.col("transit_days_actual") > F.col("transit_days_planned"))).count() == 0
