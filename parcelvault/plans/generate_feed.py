"""Nightly shipment extracts with status histories, made from the generated shipment fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions import draws as D
from parcelvault.functions.dates import key_date
from parcelvault.operators.lookups import status_lookup
from parcelvault.plans.generate import ADDRESSES, CUSTOMERS, SHIPMENTS, shipments
from parcelvault.sources.feeds import FEED_DDL, feed_schema, read_feeds
from parcelvault.sources.warehouse import job_location

FIRST_STATUS = 1
#: Statuses on the way, in order; a shipment passes those below its last one.
ON_THE_WAY = (2, 3, 4, 5)
#: Of 100 rows, how many reach a later extract than the next one.
LATE = 2


def status_history(fact: DataFrame, statuses: DataFrame) -> DataFrame:
    """One extract row for each status that a shipment held, the last being that of its fact row.

    The first status falls on the morning of the ship date, the last on the
    evening of the delivery date or, without one, one to six days later; the
    others are spread evenly between them.
    """
    open_keys = [r[0] for r in status_lookup(statuses).where(F.col("status_key").isin(*ON_THE_WAY) & ~F.col("is_terminal")).select("status_key").collect()]
    n, last = F.col("shipment_key"), F.col("status_key")
    between = F.filter(F.array(*[F.lit(k) for k in sorted(open_keys)]).cast("array<int>"), lambda k: k < last)
    path = F.when(last == FIRST_STATUS, F.array(last)).otherwise(F.concat(F.array(F.lit(FIRST_STATUS)), between, F.array(last)))
    shipped = key_date("ship_date_key")
    end = F.coalesce(key_date("delivery_date_key"), F.date_add(shipped, (D.bucket(n, 61, 6) + 1).cast("int")))
    minutes = lambda day, hour, salt: F.timestamp_add("MINUTE", (D.bucket(n, salt, 180) + hour * 60).cast("int"), day.cast("timestamp_ntz"))
    rows = fact.withColumn("begin", minutes(shipped, 6, 67)).withColumn("end", minutes(end, 18, 71)).withColumn("steps", F.size(path) - 1)
    rows = rows.select("*", F.posexplode(path).alias("step", "held"))
    span = F.expr("timestampdiff(SECOND, begin, end)")
    at = F.when(F.col("step") == 0, F.col("begin")).otherwise(
        F.timestamp_add("SECOND", F.floor(span * F.col("step") / F.col("steps")).cast("int"), F.col("begin")))
    rows = rows.withColumn("status_ts", at)
    row = n * 8 + F.col("step")
    wait = F.when(D.bucket(row, 73, 100) < LATE, D.bucket(row, 79, 28) + 3).otherwise(0)
    night = F.date_add(F.to_date(F.timestamp_add("HOUR", F.lit(-2), F.col("status_ts"))), (wait + 1).cast("int"))
    made = {
        "status_key": F.col("held"), "extract_ts": F.timestamp_add("HOUR", F.lit(2), night.cast("timestamp_ntz")), "record_source": F.lit("generated"),
        "transit_days_actual": F.when(F.col("step") == F.col("steps"), F.col("transit_days_actual")),
    }
    return rows.select(*[made.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in feed_schema("shipment_feed")])


def generate_shipment_feed(spark: SparkSession, sf_dir: str, rows: int = SHIPMENTS, addresses_n: int = ADDRESSES, customers_n: int = CUSTOMERS,
                           location: str | None = None) -> DataFrame:
    """Write ``shipment_feed.parquet`` with a folder for each night, which the batch loads can read, and return its rows."""
    feeds = read_feeds(spark, sf_dir, ["carrier_master", "service_catalog", "package_catalog", "status_codes"])
    history = status_history(shipments(spark, feeds, rows, addresses_n, customers_n), feeds["status_codes"])
    path = f"{location or job_location(spark, 'generated-extracts')}/shipment_feed.parquet"
    # Ranges keep a night in few files, and split one that is too large for a task.
    history.withColumn("night", F.to_date("extract_ts")).repartitionByRange("night", "shipment_key").write.partitionBy("night").parquet(path)
    return spark.read.schema(f"{FEED_DDL['shipment_feed']}, night date").parquet(path).drop("night")
