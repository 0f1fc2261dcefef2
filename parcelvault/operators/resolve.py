"""Replace surrogate references of shipment rows with business keys, and stage them.

Each surrogate key resolves through the lookup row with that key and the
greatest extract_ts (ties: greatest business key).  Business keys are trimmed
and upper-cased; addresses use the composite key street line 1, postal code
and country.  Staging then adds every hub and link hash key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.keys import SEPARATOR, escape, normalize
from parcelvault.operators import lookups as L


@dataclass
class Lookups:
    customer: DataFrame
    address: DataFrame
    carrier: DataFrame
    service: DataFrame
    package: DataFrame
    status: DataFrame

    @classmethod
    def from_feeds(cls, feeds: dict[str, DataFrame]) -> "Lookups":
        """Lookups of every participant."""
        return cls(
            customer=L.customer_lookup(feeds["customer_feed"]),
            address=L.address_lookup(feeds["address_feed"]).select("address_key", "address_bk"),
            carrier=L.code_lookup(feeds["carrier_master"], "carrier_key", "carrier_code"),
            service=L.code_lookup(feeds["service_catalog"], "service_type_key", "service_code"),
            package=L.code_lookup(feeds["package_catalog"], "package_type_key", "package_code"),
            status=L.status_lookup(feeds["status_codes"]).select("status_key", "status_code", "status_category", "is_terminal"),
        )


def _renamed(df: DataFrame, mapping: dict) -> DataFrame:
    return df.select(*[F.col(k).alias(v) for k, v in mapping.items()])


# Keys of the large lookups, which a few busy accounts can dominate.
WIDE_KEYS = {
    "customer": ("sender_customer_key", "receiver_customer_key"),
    "address": ("origin_address_key", "dest_address_key"),
}


# What tells the shipment rows of one account or address apart.
APART = ("shipment_key", "tracking_number_bk")


def resolve(rows: DataFrame, lk: Lookups, roles: tuple[str, ...] = ("all",), busy_in: DataFrame | None = None) -> DataFrame:
    """Add business keys of every participant to shipment rows (null when unresolved).

    Busy accounts and addresses are looked for in ``busy_in``, by default the
    rows themselves: where these take a shuffle to work out, name what they come from.
    """
    out = rows.withColumn("tracking_number_bk", normalize("tracking_number"))
    want = set(roles)
    every = "all" in want
    wide = [k for role, keys in WIDE_KEYS.items() if every or role in want for k in keys]
    hot = L.hot_keys(rows if busy_in is None else busy_in, *wide) if wide else {}
    apart = tuple(c for c in APART if c in out.columns)
    if every or "customer" in want:
        out = L.lookup_join(out, _renamed(lk.customer, {"customer_key": "_sk", "customer_id": "sender_id"}), "sender_customer_key", "_sk", hot["sender_customer_key"], apart)
        out = L.lookup_join(out, _renamed(lk.customer, {"customer_key": "_rk", "customer_id": "receiver_id"}), "receiver_customer_key", "_rk", hot["receiver_customer_key"], apart)
    if every or "address" in want:
        out = L.lookup_join(out, _renamed(lk.address, {"address_key": "_ok", "address_bk": "origin_bk"}), "origin_address_key", "_ok", hot["origin_address_key"], apart)
        out = L.lookup_join(out, _renamed(lk.address, {"address_key": "_dk", "address_bk": "dest_bk"}), "dest_address_key", "_dk", hot["dest_address_key"], apart)
    if every or "carrier" in want:
        out = L.join_master(out, _renamed(lk.carrier, {"carrier_key": "_ck", "carrier_code": "carrier_code"}), "carrier_key", "_ck")
    if every or "service" in want:
        out = L.join_master(out, _renamed(lk.service, {"service_type_key": "_vk", "service_code": "service_code"}), "service_type_key", "_vk")
    if every or "package" in want:
        out = L.join_master(out, _renamed(lk.package, {"package_type_key": "_pk", "package_code": "package_code"}), "package_type_key", "_pk")
    if every or "status" in want:
        out = L.join_master(out, _renamed(lk.status, {"status_key": "_tk", "status_code": "status_code"}), "status_key", "_tk")
    return out


def hash_texts(*texts: Column) -> Column:
    """16-byte MD5 of already escaped key texts joined by ``|``; null if any is null."""
    cond = None
    for t in texts:
        cond = t.isNotNull() if cond is None else (cond & t.isNotNull())
    return F.when(cond, F.unhex(F.md5(F.concat_ws(SEPARATOR, *texts))))


def esc(name: str) -> Column:
    return escape(F.col(name))


# Hash keys of a resolved shipment row, in the link's declared participant order.
def stage_columns() -> dict[str, Column]:
    return {
        "hub_shipment_hk": hash_texts(esc("tracking_number_bk")),
        "sender_hk": hash_texts(esc("sender_id")),
        "receiver_hk": hash_texts(esc("receiver_id")),
        "origin_hk": hash_texts(F.col("origin_bk")),
        "dest_hk": hash_texts(F.col("dest_bk")),
        "carrier_hk": hash_texts(esc("carrier_code")),
        "service_hk": hash_texts(esc("service_code")),
        "package_hk": hash_texts(esc("package_code")),
        "lnk_shipment_hk": hash_texts(
            esc("tracking_number_bk"),
            esc("sender_id"),
            esc("receiver_id"),
            esc("carrier_code"),
            esc("service_code"),
            esc("package_code"),
            F.col("origin_bk"),
            F.col("dest_bk"),
        ),
        "lnk_shipment_status_hk": hash_texts(esc("tracking_number_bk"), esc("status_code")),
    }


def stage(resolved: DataFrame, *keys: str) -> DataFrame:
    """Add hub and link hash keys (all, or those named), load time and record source; never drops rows."""
    hashes = {name: column for name, column in stage_columns().items() if not keys or name in keys}
    return resolved.withColumns(hashes).withColumn("load_dts", F.col("extract_ts"))
