"""Build and audit the delivery star from the raw extracts.

The fact holds the current valid row of each shipment, priced and flagged by
the tariff rules; each dimension holds the latest extract row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions import tariff
from parcelvault.model import STAR_TABLES, VAULT_TABLES
from parcelvault.operators import shipments as S
from parcelvault.operators.audit import orphan_counts, row_counts
from parcelvault.operators.conform import conform
from parcelvault.operators.dedup import latest_whole_row
from parcelvault.plans.calendar import calendar
from parcelvault.sources.feeds import FEEDS, check_feed, read_feed, read_feeds
from parcelvault.sources.warehouse import Warehouse, job_location

STAR_ORDER = [
    "dim_date", "dim_address", "dim_customer", "dim_carrier",
    "dim_service_type", "dim_package_type", "dim_status", "fact_shipments",
]

# Dimension, fact column and dimension key of each reference the orphan audit checks.
ORPHAN_ROLES = [
    ("ship_date", "ship_date_key", "dim_date", "date_key"),
    ("origin", "origin_address_key", "dim_address", "address_key"),
    ("destination", "dest_address_key", "dim_address", "address_key"),
    ("sender", "sender_customer_key", "dim_customer", "customer_key"),
    ("receiver", "receiver_customer_key", "dim_customer", "customer_key"),
    ("carrier", "carrier_key", "dim_carrier", "carrier_key"),
    ("service_type", "service_type_key", "dim_service_type", "service_type_key"),
    ("package_type", "package_type_key", "dim_package_type", "package_type_key"),
    ("status", "status_key", "dim_status", "status_key"),
]


# ------------------------------------------------------------------ dimensions


def customer_dimension(feed: DataFrame) -> DataFrame:
    """Latest record per customer key (ties: greatest row, nulls least), id normalised."""
    top = latest_whole_row(feed, ["customer_key"], ["extract_ts"])
    return conform(top.withColumn("customer_id", F.upper(F.trim("customer_id"))), STAR_TABLES["dim_customer"])


def address_dimension(feed: DataFrame) -> DataFrame:
    """Latest record per address key; values copied unchanged."""
    top = latest_whole_row(feed, ["address_key"], ["extract_ts"])
    return conform(top, STAR_TABLES["dim_address"])


def master_dimension(feed: DataFrame, table: str) -> DataFrame:
    spec = STAR_TABLES[table]
    top = latest_whole_row(feed, [spec.key[0]], ["extract_ts"])
    return conform(top, spec)


def star_tables(spark: SparkSession, feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight star tables built from the extracts."""
    return {
        "dim_date": conform(calendar(spark), STAR_TABLES["dim_date"]),
        "dim_address": address_dimension(feeds["address_feed"]),
        "dim_customer": customer_dimension(feeds["customer_feed"]),
        "dim_carrier": master_dimension(feeds["carrier_master"], "dim_carrier"),
        "dim_service_type": master_dimension(feeds["service_catalog"], "dim_service_type"),
        "dim_package_type": master_dimension(feeds["package_catalog"], "dim_package_type"),
        "dim_status": master_dimension(feeds["status_codes"], "dim_status"),
        "fact_shipments": S.fact_from_feed(feeds["shipment_feed"]),
    }


def load_star(spark: SparkSession, sf_dir: str, location: str) -> Warehouse:
    """Write the eight star tables and the shipment quarantine; a rerun replaces them."""
    feeds = read_feeds(spark, sf_dir)
    wh = Warehouse(spark, location)
    wh.write_all(star_tables(spark, feeds), mode="overwrite")
    quarantine = S.rejected_rows(feeds["shipment_feed"])
    quarantine.write.mode("overwrite").parquet(f"{wh.location}/quarantine/shipment_feed")
    return wh


def build_star_from_feeds(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Load the star from the extracts and return the written fact table."""
    wh = load_star(spark, sf_dir, location or job_location(spark, "star"))
    return wh.read("fact_shipments")


# ------------------------------------------------------------------ audits


def orphan_report(star: dict[str, DataFrame]) -> DataFrame:
    """One row of nine counts: fact rows whose reference is null or finds no member."""
    roles = [(name, col, star[dim].select(key)) for name, col, dim, key in ORPHAN_ROLES]
    return orphan_counts(star["fact_shipments"], roles)


def verify_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of the eight star tables and the nine-way orphan audit, as check rows."""
    star = star_tables(spark, read_feeds(spark, sf_dir))
    counts = row_counts({n: star[n] for n in STAR_ORDER}).select(
        F.lit("row_count").alias("check_name"), F.col("table_name").alias("subject"),
        F.col("row_count").alias("violations"),
    )
    orphans = orphan_report(star)
    stacked = orphans.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("subject"), F.col(f"orphan_{name}").alias("violations"))
        for name, *_ in ORPHAN_ROLES
    ])).alias("o")).select(F.lit("orphan").alias("check_name"), "o.subject", "o.violations")
    return counts.unionByName(stacked)


def star_orphan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nine orphan counts over the current shipments, against the extracts' keys."""
    feeds = read_feeds(spark, sf_dir)
    current = S.current_rows(feeds["shipment_feed"])
    cal = calendar(spark).select("date_key")
    roles = [
        ("ship_dates", "ship_date_key", cal),
        ("origins", "origin_address_key", feeds["address_feed"].select(F.col("address_key"))),
        ("destinations", "dest_address_key", feeds["address_feed"].select(F.col("address_key"))),
        ("senders", "sender_customer_key", feeds["customer_feed"].select("customer_key")),
        ("receivers", "receiver_customer_key", feeds["customer_feed"].select("customer_key")),
        ("carriers", "carrier_key", feeds["carrier_master"].select("carrier_key")),
        ("service_types", "service_type_key", feeds["service_catalog"].select("service_type_key")),
        ("package_types", "package_type_key", feeds["package_catalog"].select("package_type_key")),
        ("statuses", "status_key", feeds["status_codes"].select("status_key")),
    ]
    return orphan_counts(current, roles)


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of each extract, repeats included, sorted by table name."""
    feeds = read_feeds(spark, sf_dir)
    return row_counts(feeds).orderBy("table_name")


def create_warehouse_model(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Check the extracts' columns, then create the 32 empty typed tables."""
    for name in FEEDS:
        check_feed(spark, sf_dir, name)
    wh = Warehouse(spark, location or job_location(spark, "model"))
    tables = list(STAR_TABLES) + list(VAULT_TABLES)
    wh.create(tables)
    counts = [
        wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(("star" if t in STAR_TABLES else "vault")).alias("model"),
            F.lit(t).alias("table_name"),
            F.lit(len(wh.read(t).columns)).alias("column_count"),
            "row_count",
        )
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------------ row-level rules


def conform_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw shipment rows shaped to the fact's columns, order, types and defaults."""
    return conform(read_feed(spark, sf_dir, "shipment_feed"), STAR_TABLES["fact_shipments"])


def validate_shipment_feed(spark: SparkSession, sf_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rejected shipment rows with the first load rule each breaks."""
    rejected = S.rejected_rows(read_feed(spark, sf_dir, "shipment_feed")).select(
        "shipment_key", "tracking_number", "extract_ts", "status_ts", "reason"
    )
    target = quarantine or f"{job_location(spark, 'quarantine')}/shipment_feed"
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def latest_shipment_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current row per shipment by status time, with version count and first batch."""
    feed = read_feed(spark, sf_dir, "shipment_feed")
    stats = feed.groupBy("shipment_key").agg(
        F.count_distinct("status_ts").alias("versions"), F.min("extract_ts").alias("first_extract_ts")
    )
    current = S.current_rows(feed).select(
        "shipment_key", "tracking_number", "status_key", "status_ts", "extract_ts", "weight_kg", "transit_days_actual"
    )
    return current.join(stats, "shipment_key")


def current_customer_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest record per customer key with the business id trimmed and upper-cased."""
    return customer_dimension(read_feed(spark, sf_dir, "customer_feed"))


def current_address_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest record per address key."""
    return address_dimension(read_feed(spark, sf_dir, "address_feed"))


def _events(spark, sf_dir):
    return S.distinct_events(read_feed(spark, sf_dir, "shipment_feed"))


def shipping_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tariff price of every distinct shipment status row."""
    return _events(spark, sf_dir).select(
        *S.EVENT_KEY, tariff.shipping_cost("weight_kg", "distance_km", "service_type_key").alias("shipping_cost_usd")
    )


def insurance_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insurance charge of every distinct shipment status row."""
    return _events(spark, sf_dir).select(
        *S.EVENT_KEY, tariff.insurance_cost("declared_value_usd", "service_type_key").alias("insurance_cost_usd")
    )


def planned_transit_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promised transit days of each distinct shipment status row."""
    return _events(spark, sf_dir).select(
        *S.EVENT_KEY, tariff.planned_transit_days("service_type_key").alias("transit_days_planned")
    )


def delivery_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actual transit days and delivery date key where the shipment reached the receiver."""
    return _events(spark, sf_dir).select(
        *S.EVENT_KEY,
        tariff.actual_transit_days("status_key", "transit_days_actual").alias("transit_days_actual"),
        tariff.delivery_date_key("status_key", "ship_date_key", "transit_days_actual").alias("delivery_date_key"),
    )


def outcome_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returned, damaged and lost flags of each distinct shipment status row."""
    return _events(spark, sf_dir).select(*S.EVENT_KEY, *tariff.outcome_flags("status_key"))

