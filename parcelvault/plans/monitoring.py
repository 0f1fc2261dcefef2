"""How the vault's loads behave: versions kept by each satellite, and the delay of each nightly batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.plans import vault_loads as VL
from parcelvault.sources.feeds import FEEDS, read_feed, read_feeds

#: How each satellite's versions follow from the extracts.
SATELLITES = {
    "sat_shipment_details": VL.sat_shipment_details,
    "sat_shipment_financials": VL.sat_shipment_financials,
    "sat_shipment_delivery": VL.sat_shipment_delivery,
    "sat_customer_details": VL.sat_customer_details,
    "sat_customer_business": VL.sat_customer_business,
    "sat_address_details": VL.sat_address_details,
    "sat_address_geo": VL.sat_address_geo,
    "sat_carrier_details": VL.sat_carrier_details,
    "sat_carrier_operations": VL.sat_carrier_operations,
    "sat_service_type": VL.sat_service_type,
    "sat_package_type": VL.sat_package_type,
    "sat_shipment_status_eff": VL.shipment_status_timeline,
}


#: References of a shipment row that no satellite holds.
UNUSED = ("sender_customer_key", "receiver_customer_key", "origin_address_key", "dest_address_key", "carrier_key", "package_type_key")


def version_churn(versions: DataFrame, satellite: str, *key: str) -> DataFrame:
    """One row on the versions of a satellite, whose parent key is the first column unless columns are named."""
    keys = versions.groupBy(*(key or versions.columns[:1])).agg(F.count(F.lit(1)).alias("n"))
    return keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("versions"),
        F.count(F.lit(1)).alias("parent_keys"),
        F.avg("n").alias("versions_per_key"),
        F.max("n").alias("max_versions"),
        F.count_if(F.col("n") > 1).alias("changed_keys"),
        F.avg(F.when(F.col("n") > 1, 1.0).otherwise(0.0)).alias("changed_share"),
    ).select(F.lit(satellite).alias("satellite"), "*")


def satellite_version_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions per key of every satellite and the share of keys that ever changed, to size incremental loads.

    Shipment rows are stored by their hash key once, for all satellites that hang on them.
    """
    feeds = read_feeds(spark, sf_dir)
    feeds = VL.shipments_by_key(spark, feeds | {"shipment_feed": feeds["shipment_feed"].drop(*UNUSED)})
    # A status link belongs to one shipment, by whose key its intervals lie together.
    keys = {"sat_shipment_status_eff": ("hub_shipment_hk", "lnk_shipment_status_hk")}
    return reduce(DataFrame.unionByName, [version_churn(build(feeds), name, *keys.get(name, ())) for name, build in SATELLITES.items()])


def vault_load_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours from extract to the first committed load of each nightly batch, and its rows still waiting.

    Failed attempts and later replays don't count.  Extract rows are counted
    before the join, so it sees a row for each table and batch.
    """
    batches = reduce(DataFrame.unionByName, [
        read_feed(spark, sf_dir, name).groupBy("extract_ts").agg(F.count(F.lit(1)).alias("n")).withColumn("source_table", F.lit(name))
        for name in FEEDS
    ])
    log = spark.read.parquet(f"{sf_dir}/load_log.parquet").where(F.col("committed_ts").isNotNull())
    first = log.groupBy("source_table", "extract_ts").agg(F.min("committed_ts").alias("visible_ts"))
    seconds = (F.col("visible_ts") - F.col("extract_ts")).cast("interval second").cast("decimal(18,6)")
    timed = batches.join(first, ["source_table", "extract_ts"], "left").withColumn("delay", seconds)
    waiting = F.col("delay").isNull()
    return timed.groupBy("extract_ts").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(waiting, F.col("n")).otherwise(0)).alias("pending_rows"),
        (F.sum(F.col("n") * F.col("delay")).cast("double") / F.sum(F.when(~waiting, F.col("n"))) / 3600).alias("mean_delay_hours"),
        (F.max("delay").cast("double") / 3600).alias("max_delay_hours"),
    )
