"""Shipment extract rows: validation, current state per shipment, and the fact rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions import tariff
from parcelvault.functions.dates import key_date
from parcelvault.functions.keys import normalize
from parcelvault.model import FACT_SHIPMENTS
from parcelvault.operators.dedup import latest

# Load rules, checked in this order; a row is quarantined with the first it breaks.
REJECT_RULES = (
    "missing_tracking_number",
    "bad_ship_date",
    "bad_weight",
    "bad_transit_days",
)

# A status row is identified by its shipment, business time and batch.
EVENT_KEY = ["shipment_key", "status_ts", "extract_ts"]


def reject_reason(df: DataFrame) -> Column:
    """Name of the first load rule a shipment row breaks, or null if it is valid."""
    return (
        F.when(normalize("tracking_number").isNull(), F.lit("missing_tracking_number"))
        .when(key_date("ship_date_key").isNull(), F.lit("bad_ship_date"))
        .when(F.col("weight_kg") <= 0, F.lit("bad_weight"))
        .when(F.col("transit_days_actual") < 0, F.lit("bad_transit_days"))
    )


def with_reject_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", reject_reason(df))


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(reject_reason(df).isNull())


def rejected_rows(df: DataFrame) -> DataFrame:
    return with_reject_reason(df).where(F.col("reason").isNotNull())


def current_rows(df: DataFrame) -> DataFrame:
    """One row per shipment: the greatest (status_ts, extract_ts).

    Rows equal in shipment, status time and batch are copies, so the choice is
    unique.
    """
    return latest(df, ["shipment_key"], ["status_ts", "extract_ts"])


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per (shipment_key, status_ts, extract_ts); such rows are copies.

    Copies are few, so rows are dealt out by shipment before any is dropped:
    looking for copies earlier would only sort every row once more.
    """
    return latest(df.repartition("shipment_key"), EVENT_KEY, ["record_source"])


def to_fact(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the tariff and outcome rules and shape rows to the fact table.

    ``keep`` names input columns carried along after the fact's own columns.
    """
    enriched = df.select(
        "shipment_key",
        F.upper(F.trim("tracking_number")).alias("tracking_number"),
        "ship_date_key",
        tariff.delivery_date_key("status_key", "ship_date_key", "transit_days_actual").alias(
            "delivery_date_key"
        ),
        "origin_address_key",
        "dest_address_key",
        "sender_customer_key",
        "receiver_customer_key",
        "carrier_key",
        "service_type_key",
        "package_type_key",
        "status_key",
        "weight_kg",
        "declared_value_usd",
        tariff.shipping_cost("weight_kg", "distance_km", "service_type_key").alias(
            "shipping_cost_usd"
        ),
        tariff.insurance_cost("declared_value_usd", "service_type_key").alias(
            "insurance_cost_usd"
        ),
        "distance_km",
        tariff.planned_transit_days("service_type_key").alias("transit_days_planned"),
        tariff.actual_transit_days("status_key", "transit_days_actual").alias(
            "transit_days_actual"
        ),
        "delivery_attempts",
        *tariff.outcome_flags("status_key"),
        *keep,
    )
    fact_cols = [F.col(c.name).cast(c.type).alias(c.name) for c in FACT_SHIPMENTS.columns]
    return enriched.select(*fact_cols, *keep)


def fact_from_feed(feed: DataFrame) -> DataFrame:
    """The current valid row of each shipment, priced and flagged as a fact row."""
    return to_fact(current_rows(valid_rows(feed)))
