"""Hand-made extracts: rows as dictionaries, every column that isn't named null."""

from __future__ import annotations

import datetime as dt

from parcelvault.sources.feeds import FEED_DDL, feed_schema


def night(n: int) -> dt.datetime:
    """Load time of the n-th nightly batch."""
    return dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=n)


def feeds_of(spark, **rows: list[dict]):
    """All extracts; those not named are empty."""
    made = {}
    for name in FEED_DDL:
        fields = feed_schema(name).names
        own = [{"extract_ts": night(0), "record_source": "test"} | r for r in rows.get(name, [])]
        assert all(set(r) <= set(fields) for r in own)
        made[name] = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in own], feed_schema(name))
    return made


def masters() -> dict[str, list[dict]]:
    """One carrier, service and package, and two statuses."""
    return {
        "carrier_master": [{"carrier_key": 1, "carrier_code": "c1"}],
        "service_catalog": [{"service_type_key": 1, "service_code": "s1"}],
        "package_catalog": [{"package_type_key": 1, "package_code": "p1"}],
        "status_codes": [{"status_key": 1, "status_code": "new"}, {"status_key": 6, "status_code": "done"}],
    }


def customer(key: int, n: int = 0, **more) -> dict:
    return {"customer_key": key, "customer_id": f"cx-{key}", "first_name": "A", "last_name": "B", "loyalty_tier": "Basic", "extract_ts": night(n)} | more


def address(key: int, n: int = 0, **more) -> dict:
    return {"address_key": key, "street_line1": f"{key} Way", "postal_code": "1", "country": "US", "region": "East", "extract_ts": night(n)} | more


def shipment(key: int, n: int = 0, **more) -> dict:
    return {"shipment_key": key, "tracking_number": f"trk{key}", "ship_date_key": 20240105, "sender_customer_key": 1, "receiver_customer_key": 2,
            "origin_address_key": 1, "dest_address_key": 2, "carrier_key": 1, "service_type_key": 1, "package_type_key": 1, "status_key": 1,
            "weight_kg": 1.0, "distance_km": 1.0, "status_ts": night(n), "extract_ts": night(n)} | more
