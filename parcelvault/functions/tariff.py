"""Tariff and outcome rules of the delivery fact, as column expressions.

Money is computed in decimal on the inputs' shortest decimal forms and rounded
half away from zero to cents, then returned as double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelvault.functions.dates import date_key, key_date

# Shipping price: base fee, rate per kg and rate per km.
BASE_FEE = Decimal("3.50")
RATE_PER_KG = Decimal("1.2")
RATE_PER_KM = Decimal("0.005")
# Surcharge by service key; any other key, or null, pays none.
SERVICE_SURCHARGE = {2: 8, 3: 15, 4: 25, 6: 5, 7: 50, 8: 12, 10: 3}
# Services whose price includes insurance of 2% of the declared value.
INSURED_SERVICES = (3, 4, 6)
INSURANCE_RATE = Decimal("0.02")
# Promised transit days by service key; any other key, or null, gets 3.
PLANNED_DAYS = {1: 5, 2: 2, 3: 1, 4: 0, 5: 5, 6: 2, 7: 7, 8: 14, 9: 3, 10: 3}
DEFAULT_PLANNED_DAYS = 3
# Statuses whose shipment reached the receiver's door: delivered, attempt
# failed, returned to sender, arrived damaged.
REACHED_STATUSES = (6, 7, 8, 10)
STATUS_RETURNED, STATUS_LOST, STATUS_DAMAGED = 8, 9, 10
STATUS_DELIVERED = 6

_EXACT = "decimal(24,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """Double to its shortest decimal form (exact for up to 8 decimals)."""
    return _col(c).cast(_EXACT)


def _lookup(key: Column, table: dict, default) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(F.lit(default))


def surcharge(service_key) -> Column:
    return _lookup(_col(service_key), SERVICE_SURCHARGE, 0).cast("decimal(6,2)")


def shipping_cost(weight_kg, distance_km, service_key) -> Column:
    """3.50 + 1.2/kg + 0.005/km + service surcharge, rounded to cents."""
    total = (
        F.lit(BASE_FEE)
        + F.lit(RATE_PER_KG) * exact(weight_kg)
        + F.lit(RATE_PER_KM) * exact(distance_km)
        + surcharge(service_key)
    )
    return F.round(total, 2).cast("double")


def insurance_cost(declared_value, service_key) -> Column:
    """2% of the declared value for insured services (null value stays null); else 0."""
    insured = F.coalesce(_col(service_key).isin(*INSURED_SERVICES), F.lit(False))
    charge = F.round(F.lit(INSURANCE_RATE) * exact(declared_value), 2).cast("double")
    return F.when(insured, charge).otherwise(F.lit(0.0))


def planned_transit_days(service_key) -> Column:
    return _lookup(_col(service_key), PLANNED_DAYS, DEFAULT_PLANNED_DAYS).cast("int")


def reached_receiver(status_key) -> Column:
    return F.coalesce(_col(status_key).isin(*REACHED_STATUSES), F.lit(False))


def actual_transit_days(status_key, transit_days) -> Column:
    return F.when(reached_receiver(status_key), _col(transit_days).cast("int"))


def delivery_date_key(status_key, ship_date_key, transit_days) -> Column:
    """Ship date plus actual days, as ``yyyyMMdd``, for statuses that reached the receiver."""
    days = actual_transit_days(status_key, transit_days)
    return date_key(F.date_add(key_date(ship_date_key), days))


def outcome_flags(status_key) -> list[Column]:
    s = _col(status_key)
    return [
        F.coalesce(s == STATUS_RETURNED, F.lit(False)).alias("is_return"),
        F.coalesce(s == STATUS_DAMAGED, F.lit(False)).alias("is_damaged"),
        F.coalesce(s == STATUS_LOST, F.lit(False)).alias("is_lost"),
    ]
