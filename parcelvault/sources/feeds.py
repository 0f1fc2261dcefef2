"""The raw extracts a warehouse load receives, read with their declared schemas.

Every extract row carries ``extract_ts`` (the nightly batch load time) and
``record_source``.  Readers never infer schemas: a missing column or one that
cannot be cast to its declared type fails the job before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_DDL: dict[str, str] = {
    "shipment_feed": (
        "shipment_key bigint, tracking_number string, ship_date_key int, "
        "origin_address_key bigint, dest_address_key bigint, "
        "sender_customer_key bigint, receiver_customer_key bigint, carrier_key int, "
        "service_type_key int, package_type_key int, status_key int, weight_kg double, "
        "declared_value_usd double, distance_km double, transit_days_actual int, "
        "delivery_attempts int, status_ts timestamp_ntz, extract_ts timestamp_ntz, "
        "record_source string"
    ),
    "customer_feed": (
        "customer_key bigint, customer_id string, first_name string, last_name string, "
        "company_name string, customer_type string, email string, phone string, "
        "registration_date date, loyalty_tier string, extract_ts timestamp_ntz, "
        "record_source string"
    ),
    "address_feed": (
        "address_key bigint, street_line1 string, street_line2 string, city string, "
        "state_province string, postal_code string, country string, latitude double, "
        "longitude double, address_type string, region string, extract_ts timestamp_ntz, "
        "record_source string"
    ),
    "carrier_master": (
        "carrier_key int, carrier_code string, carrier_name string, carrier_type string, "
        "headquarters string, fleet_size int, rating double, extract_ts timestamp_ntz, "
        "record_source string"
    ),
    "service_catalog": (
        "service_type_key int, service_code string, service_name string, "
        "delivery_speed string, max_weight_kg double, max_length_cm double, "
        "tracking_included boolean, insurance_included boolean, signature_required boolean, "
        "extract_ts timestamp_ntz, record_source string"
    ),
    "package_catalog": (
        "package_type_key int, package_code string, package_name string, category string, "
        "max_weight_kg double, max_dimensions_cm string, is_fragile boolean, "
        "requires_cooling boolean, extract_ts timestamp_ntz, record_source string"
    ),
    "status_codes": (
        "status_key int, status_code string, status_name string, status_category string, "
        "is_terminal boolean, display_order int, extract_ts timestamp_ntz, record_source string"
    ),
}

FEEDS = tuple(FEED_DDL)

# Source surrogate key of each extract; the key of its lookups.
FEED_KEY = {
    "shipment_feed": "shipment_key",
    "customer_feed": "customer_key",
    "address_feed": "address_key",
    "carrier_master": "carrier_key",
    "service_catalog": "service_type_key",
    "package_catalog": "package_type_key",
    "status_codes": "status_key",
}


def feed_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(FEED_DDL[name])


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_feed(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless every declared column exists and casts to its declared type."""
    stored = spark.read.parquet(feed_path(root, name))
    present = {f.name: f.dataType for f in stored.schema.fields}
    missing = [f.name for f in feed_schema(name).fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    # Analysis of the casts raises for any impossible conversion; nothing runs.
    stored.select(
        *[F.col(f.name).cast(f.dataType) for f in feed_schema(name).fields]
    ).schema


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared column order and types."""
    stored = spark.read.parquet(feed_path(root, name))
    schema = feed_schema(name)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feeds(spark: SparkSession, root: str, names=FEEDS) -> dict[str, DataFrame]:
    return {n: read_feed(spark, root, n) for n in names}
