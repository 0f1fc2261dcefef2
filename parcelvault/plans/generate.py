"""Generate a synthetic delivery star of any size, repeatably, and audit it.

Rows come from ``spark.range``; every value is a draw keyed on the row number
(``functions.draws``), so the same inputs give the same rows whatever the
partitioning.  Descriptive lookups (cities, streets, names, companies) are
taken from the extracts, numbered in code point order by a distributed dense
index, and joined on the cycled index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions import draws as D
from parcelvault.functions import tariff
from parcelvault.functions.dates import CALENDAR_START, date_key
from parcelvault.model import STAR_TABLES
from parcelvault.operators.audit import reference_violations, row_counts
from parcelvault.operators.conform import conform
from parcelvault.operators.dedup import dense_index, latest_whole_row
from parcelvault.plans.calendar import calendar
from parcelvault.plans.star import ORPHAN_ROLES, STAR_ORDER, master_dimension, orphan_report
from parcelvault.sources.feeds import feed_schema, read_feed, read_feeds
from parcelvault.sources.warehouse import Warehouse, job_location

SHIPMENTS = 1_000_000
ADDRESSES = 10_000
CUSTOMERS = 5_000

# Status key drawn per 100 shipments, in this order of cumulative weights.
STATUS_WEIGHTS = [(6, 65), (4, 5), (5, 5), (3, 5), (2, 5), (7, 3), (8, 3), (1, 2), (9, 2), (10, 2), (11, 2), (12, 1)]
SHIP_DAYS = 1095  # ship dates fall on 2023-01-01 plus 0..1094 days
REGISTRATION_END = dt.date(2025, 12, 31)
ADDRESS_TYPES = ["Residential", "Commercial", "PO Box"]  # by row number mod 3
LOYALTY_TIERS = ["Platinum", "Gold", "Silver", "Bronze", "Standard"]  # by row number mod 5
COUNTRY = "US"
EMAIL_DOMAIN = "@example.com"


def _cycle(seq: DataFrame, lookup: DataFrame, index_expr, idx_name: str) -> DataFrame:
    """Join each row to the lookup entry at ``index_expr`` (lookups are small or broadcast by AQE)."""
    return seq.withColumn(idx_name, index_expr).join(lookup, idx_name, "left").drop(idx_name)


def _size(lookup: DataFrame) -> int:
    """Number of lookup entries; lookups are distinct names or codes, so counting is cheap."""
    n = lookup.count()
    if n == 0:
        raise ValueError("a generator lookup is empty")
    return n


# ------------------------------------------------------------------ seeds


def generate_seed_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 42 lookup members the fact rules depend on, with their rule-bearing flags."""
    feeds = read_feeds(spark, sf_dir, ["carrier_master", "service_catalog", "package_catalog", "status_codes"])

    def members(feed, lookup, key, code, a=None, b=None):
        top = latest_whole_row(feed, [key], ["extract_ts"])
        return top.select(
            F.lit(lookup).alias("lookup"), F.col(key).cast("int").alias("member_key"),
            F.upper(F.trim(code)).alias("code"),
            (F.col(a) if a else F.lit(False)).alias("flag_a"), (F.col(b) if b else F.lit(False)).alias("flag_b"),
        )

    return (
        members(feeds["status_codes"], "status", "status_key", "status_code", "is_terminal")
        .unionByName(members(feeds["carrier_master"], "carrier", "carrier_key", "carrier_code"))
        .unionByName(members(feeds["service_catalog"], "service_type", "service_type_key", "service_code",
                             "insurance_included", "signature_required"))
        .unionByName(members(feeds["package_catalog"], "package_type", "package_type_key", "package_code",
                             "is_fragile", "requires_cooling"))
    )


# ------------------------------------------------------------------ addresses


def address_lookups(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cities (with their mean centre) and street names, each indexed from 0."""
    trimmed = feed.select(
        F.trim("city").alias("city"), F.trim("state_province").alias("state_province"),
        F.trim("region").alias("region"), "latitude", "longitude",
        F.regexp_replace(F.trim("street_line1"), r"^[0-9]+\s*", "").alias("street"),
    )
    cities = trimmed.groupBy("city", "state_province", "region").agg(
        F.avg("latitude").alias("base_lat"), F.avg("longitude").alias("base_lon")
    ).withColumn("_label", F.concat_ws("\u0000", "city", "state_province", "region"))
    city_idx = dense_index(cities, "_label", "city_idx")
    cities = cities.join(city_idx, "_label").drop("_label")
    streets = dense_index(trimmed.where(F.length("street") > 0), "street", "street_idx")
    return cities, streets


def addresses(spark: SparkSession, feed: DataFrame, rows: int = ADDRESSES) -> DataFrame:
    cities, streets = address_lookups(feed)
    n_cities, n_streets = _size(cities), _size(streets)
    seq = spark.range(1, rows + 1).withColumnRenamed("id", "n")
    seq = _cycle(seq, cities, ((F.col("n") - 1) % n_cities).cast("long"), "city_idx")
    seq = _cycle(seq, streets, (F.floor((F.col("n") - 1) / n_cities) % n_streets).cast("long"), "street_idx")
    n = F.col("n")
    jitter_lat = (D.remainder(n, 11, 100) - 50).cast("decimal(20,0)") / F.lit(500)
    jitter_lon = (D.remainder(n, 13, 100) - 50).cast("decimal(20,0)") / F.lit(500)
    out = seq.select(
        n.alias("address_key"),
        F.concat(F.abs(D.remainder(n, 1, 9900) + 100).cast("string"), F.lit(" "), F.col("street")).alias("street_line1"),
        F.when(n % 5 == 0, F.concat(F.lit("Apt "), F.abs(D.remainder(n, 7, 500) + 1).cast("string"))).alias("street_line2"),
        "city",
        "state_province",
        F.lpad(F.abs(D.remainder(n, 3, 90000) + 10000).cast("string"), 5, "0").alias("postal_code"),
        F.lit(COUNTRY).alias("country"),
        F.round(F.col("base_lat").cast("decimal(20,8)") + jitter_lat, 4).cast("double").alias("latitude"),
        F.round(F.col("base_lon").cast("decimal(20,8)") + jitter_lon, 4).cast("double").alias("longitude"),
        F.element_at(F.array(*[F.lit(t) for t in ADDRESS_TYPES]), (n % 3 + 1).cast("int")).alias("address_type"),
        "region",
    )
    return conform(out, STAR_TABLES["dim_address"])


def generate_addresses(spark: SparkSession, sf_dir: str, rows: int = ADDRESSES) -> DataFrame:
    """Address dimension of ``rows`` members over cities and streets from the address extract."""
    return addresses(spark, read_feed(spark, sf_dir, "address_feed"), rows)


# ------------------------------------------------------------------ customers


def customers(spark: SparkSession, feed: DataFrame, rows: int = CUSTOMERS) -> DataFrame:
    firsts = dense_index(feed.select(F.trim("first_name").alias("first_name")), "first_name", "f_idx")
    lasts = dense_index(feed.select(F.trim("last_name").alias("last_name")), "last_name", "l_idx")
    comps = dense_index(
        feed.select(F.trim("company_name").alias("company")).where(F.length("company") > 0), "company", "k_idx"
    )
    n_first, n_last, n_comp = _size(firsts), _size(lasts), _size(comps)
    seq = spark.range(1, rows + 1).withColumnRenamed("id", "n")
    seq = _cycle(seq, firsts, ((F.col("n") - 1) % n_first).cast("long"), "f_idx")
    seq = _cycle(seq, lasts, (F.floor((F.col("n") - 1) / n_first) % n_last).cast("long"), "l_idx")
    seq = _cycle(seq, comps, ((F.col("n") - 1) % n_comp).cast("long"), "k_idx")
    n = F.col("n")
    business = n % 4 == 0

    def group(salt):
        return F.lpad(F.abs(D.remainder(n, salt, 9000) + 1000).cast("string"), 4, "0")

    out = seq.select(
        n.alias("customer_key"),
        D.padded_id(n, "CUST-", 6).alias("customer_id"),
        "first_name",
        "last_name",
        F.when(business, F.col("company")).alias("company_name"),
        F.when(business, F.lit("Business")).otherwise(F.lit("Individual")).alias("customer_type"),
        F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"), n.cast("string"), F.lit(EMAIL_DOMAIN)).alias("email"),
        F.concat(F.lit("555-"), group(17), F.lit("-"), group(19)).alias("phone"),
        D.date_before(n, 23, REGISTRATION_END, SHIP_DAYS).alias("registration_date"),
        F.element_at(F.array(*[F.lit(t) for t in LOYALTY_TIERS]), (n % 5 + 1).cast("int")).alias("loyalty_tier"),
    )
    return conform(out, STAR_TABLES["dim_customer"])


def generate_customers(spark: SparkSession, sf_dir: str, rows: int = CUSTOMERS) -> DataFrame:
    """Customer dimension of ``rows`` members over names and companies from the customer extract."""
    return customers(spark, read_feed(spark, sf_dir, "customer_feed"), rows)


# ------------------------------------------------------------------ shipments


def _key_choice(spark, master: DataFrame, key: str, n, salt: int, name: str, seq: DataFrame) -> DataFrame:
    keys = dense_index(master.select(F.col(key).cast("long").alias(key)), key, f"_{name}_idx")
    size = _size(keys)
    seq = seq.withColumn(f"_{name}_idx", D.bucket(n, salt, size).cast("long"))
    # The keys of a master list: counted above, so the broadcast size is known.
    return seq.join(F.broadcast(keys.withColumnRenamed(key, name)), f"_{name}_idx", "left").drop(f"_{name}_idx")


def transit_days_draw(n, service) -> F.Column:
    """Actual transit days by service: same-day 0, overnight 1, others drawn in a range."""
    s = F.col(service)
    return (
        F.when(s == 4, F.lit(0))
        .when(s == 3, F.lit(1))
        .when(s.isin(2, 6), D.bucket(n, 43, 3) + 1)
        .when(s.isin(1, 5), D.bucket(n, 47, 7) + 2)
        .when(s == 8, D.bucket(n, 53, 14) + 5)
        .otherwise(D.bucket(n, 59, 5) + 1)
    ).cast("int")


def known_weights(statuses: DataFrame) -> list[tuple[int, int]]:
    """The weights of those statuses that the master list has."""
    drawn = statuses.where(F.col("status_key").isin([key for key, _ in STATUS_WEIGHTS])).select("status_key").distinct()
    known = {r[0] for r in drawn.collect()}  # no more than there are weights
    if not known:
        raise ValueError("the status list has none of the statuses to draw")
    return [(key, weight) for key, weight in STATUS_WEIGHTS if key in known]


def shipments(spark: SparkSession, feeds: dict[str, DataFrame], rows: int = SHIPMENTS,
              n_addresses: int = ADDRESSES, n_customers: int = CUSTOMERS) -> DataFrame:
    seq = spark.range(1, rows + 1).withColumnRenamed("id", "n")
    n = F.col("n")
    for master, key, salt, name in (
        ("carrier_master", "carrier_key", 13, "carrier_key"),
        ("service_catalog", "service_type_key", 17, "service_type_key"),
        ("package_catalog", "package_type_key", 19, "package_type_key"),
    ):
        seq = _key_choice(spark, feeds[master], key, n, salt, name, seq)
    ship_date = D.date_after(n, 1, CALENDAR_START, SHIP_DAYS)
    base = seq.select(
        n.alias("shipment_key"),
        D.padded_id(n, "TRK", 12).alias("tracking_number"),
        ship_date.alias("_ship_date"),
        (D.bucket(n, 3, n_addresses) + 1).alias("origin_address_key"),
        (D.bucket(n, 5, n_addresses) + 1).alias("dest_address_key"),
        (D.bucket(n, 7, n_customers) + 1).alias("sender_customer_key"),
        (D.bucket(n, 11, n_customers) + 1).alias("receiver_customer_key"),
        F.col("carrier_key").cast("int"),
        F.col("service_type_key").cast("int"),
        F.col("package_type_key").cast("int"),
        D.weighted_choice(n, 23, known_weights(feeds["status_codes"])).alias("status_key"),
        D.on_grid(n, 29, "0.1", 2000, "0.01").cast("double").alias("weight_kg"),
        D.on_grid(n, 31, "5", 50000, "0.01").cast("double").alias("declared_value_usd"),
        (D.bucket(n, 37, 3000) + 50).cast("double").alias("distance_km"),
        (D.bucket(n, 41, 3) + 1).cast("int").alias("delivery_attempts"),
        transit_days_draw(n, "service_type_key").alias("_days"),
    )
    reached = tariff.reached_receiver("status_key")
    out = base.select(
        "*",
        date_key("_ship_date").alias("ship_date_key"),
        F.when(reached, F.col("_days")).alias("transit_days_actual"),
        F.when(reached, date_key(F.date_add("_ship_date", F.col("_days")))).alias("delivery_date_key"),
        tariff.shipping_cost("weight_kg", "distance_km", "service_type_key").alias("shipping_cost_usd"),
        tariff.insurance_cost("declared_value_usd", "service_type_key").alias("insurance_cost_usd"),
        tariff.planned_transit_days("service_type_key").alias("transit_days_planned"),
        *tariff.outcome_flags("status_key"),
    )
    return conform(out, STAR_TABLES["fact_shipments"])


def generate_shipments(spark: SparkSession, sf_dir: str, rows: int = SHIPMENTS, addresses_n: int = ADDRESSES,
                       customers_n: int = CUSTOMERS) -> DataFrame:
    """Shipment fact of ``rows`` shipments with repeatable draws and tariff rules."""
    feeds = read_feeds(spark, sf_dir, ["carrier_master", "service_catalog", "package_catalog", "status_codes"])
    return shipments(spark, feeds, rows, addresses_n, customers_n)


# ------------------------------------------------------------------ whole star


def generated_star(spark: SparkSession, feeds: dict[str, DataFrame], n: int = SHIPMENTS, a: int = ADDRESSES,
                   c: int = CUSTOMERS) -> dict[str, DataFrame]:
    return {
        "dim_date": conform(calendar(spark), STAR_TABLES["dim_date"]),
        "dim_address": addresses(spark, feeds["address_feed"], a),
        "dim_customer": customers(spark, feeds["customer_feed"], c),
        "dim_carrier": master_dimension(feeds["carrier_master"], "dim_carrier"),
        "dim_service_type": master_dimension(feeds["service_catalog"], "dim_service_type"),
        "dim_package_type": master_dimension(feeds["package_catalog"], "dim_package_type"),
        "dim_status": master_dimension(feeds["status_codes"], "dim_status"),
        "fact_shipments": shipments(spark, feeds, n, a, c),
    }


def write_generated_star(spark: SparkSession, sf_dir: str, location: str, n: int = SHIPMENTS,
                         a: int = ADDRESSES, c: int = CUSTOMERS) -> Warehouse:
    """Create the eight empty typed tables, then write each generated table."""
    feeds = read_feeds(spark, sf_dir)
    wh = Warehouse(spark, location)
    wh.create(STAR_ORDER)
    wh.write_all(generated_star(spark, feeds, n, a, c), mode="overwrite")
    return wh


def generate_star_schema(spark: SparkSession, sf_dir: str, n: int = SHIPMENTS, a: int = ADDRESSES,
                         c: int = CUSTOMERS, location: str | None = None) -> DataFrame:
    """Write a generated star and report each table's rows."""
    wh = write_generated_star(spark, sf_dir, location or job_location(spark, "generated-star"), n, a, c)
    return row_counts({t: wh.read(t) for t in STAR_ORDER})


def verify_generated_star(spark: SparkSession, sf_dir: str, n: int = SHIPMENTS, a: int = ADDRESSES,
                          c: int = CUSTOMERS, location: str | None = None) -> DataFrame:
    """Row counts, the nine-way orphan report, and delivery dates the calendar misses."""
    wh = write_generated_star(spark, sf_dir, location or job_location(spark, "generated-star"), n, a, c)
    star = {t: wh.read(t) for t in STAR_ORDER}
    counts = row_counts(star).select(
        F.lit("row_count").alias("check_name"), F.col("table_name").alias("subject"), F.col("row_count").cast("double").alias("value")
    )
    orphans = orphan_report(star).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("subject"), F.col(f"orphan_{name}").cast("double").alias("value"))
        for name, *_ in ORPHAN_ROLES
    ])).alias("o")).select(F.lit("orphan").alias("check_name"), "o.subject", "o.value")
    fk = reference_violations(star["fact_shipments"], [
        ("delivery_date", F.col("delivery_date_key"), star["dim_date"].select("date_key")),
    ]).select(F.lit("fk_violation").alias("check_name"), F.col("reference_name").alias("subject"),
              F.col("violations").cast("double").alias("value"))
    return counts.unionByName(orphans).unionByName(fk)


def star_as_extracts(star: dict[str, DataFrame], load_dts: dt.datetime, source: str) -> dict[str, DataFrame]:
    """Present a generated star as extracts of one batch, so the vault loaders apply unchanged."""
    ts = F.lit(load_dts).cast("timestamp_ntz")

    def stamp(df):
        return df.withColumn("extract_ts", ts).withColumn("record_source", F.lit(source))

    fact = stamp(star["fact_shipments"].withColumn("status_ts", ts))
    return {
        "shipment_feed": fact.select(*feed_schema("shipment_feed").names),
        "customer_feed": stamp(star["dim_customer"]),
        "address_feed": stamp(star["dim_address"]),
        "carrier_master": stamp(star["dim_carrier"]),
        "service_catalog": stamp(star["dim_service_type"]),
        "package_catalog": stamp(star["dim_package_type"]),
        "status_codes": stamp(star["dim_status"]),
    }


GENERATED_LOAD_DTS = dt.datetime(2026, 1, 1)
GENERATED_SOURCE = "generated_star"


def generated_star_to_vault(spark: SparkSession, sf_dir: str, n: int = SHIPMENTS, a: int = ADDRESSES,
                            c: int = CUSTOMERS, location: str | None = None) -> DataFrame:
    """Convert a freshly generated star into the vault in one load; rows per vault table."""
    from parcelvault.plans.vault_jobs import backfill, vault_counts

    loc = location or job_location(spark, "generated-vault")
    wh = write_generated_star(spark, sf_dir, f"{loc}/star", n, a, c)
    star = {t: wh.read(t) for t in STAR_ORDER}
    vault = backfill(spark, star_as_extracts(star, GENERATED_LOAD_DTS, GENERATED_SOURCE), f"{loc}/vault")
    return vault_counts(vault).select("table_name", F.col("row_count").cast("double").alias("row_count"))
