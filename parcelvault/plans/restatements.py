"""How the reported revenue of a month changes after its close.

Books close at 00:00 on the first day of each month, on what the vault's
satellites hold by then.  Extracts that arrive later restate earlier months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvault.plans import vault_loads as VL
from parcelvault.sources.feeds import read_feeds


def next_close(moment: str) -> Column:
    """The first close after a moment."""
    return F.add_months(F.trunc(F.to_date(moment), "month"), 1)


def restated_months(financials: DataFrame, delivery: DataFrame) -> DataFrame:
    """(ship_month, close_date, shipments, cents, and the changes of both) for each close that changes a month's figures.

    The versions of a shipment are put on one timeline and reduced to its
    state at each close.  A changed state takes the shipment out of its old
    month and adds it to the new one; sums of these moves are the changes.
    What is known before a month's first close counts at that close.
    """
    costs = F.struct(sum(F.coalesce(F.col(c).cast("decimal(20,2)"), F.lit(0)) for c in VL.SHIPMENT_FINANCIALS).alias("usd"))
    versions = financials.select("hub_shipment_hk", "load_dts", costs.alias("cost")).unionByName(
        delivery.select("hub_shipment_hk", "load_dts", F.struct(F.trunc("ship_date", "month").alias("month")).alias("shipped")), allowMissingColumns=True)
    # Without a frame of its own the window takes in all versions of one load time.
    timeline = Window.partitionBy("hub_shipment_hk").orderBy("load_dts")
    known = versions.select(
        "hub_shipment_hk", "load_dts", next_close("load_dts").alias("close"), F.last("shipped", ignorenulls=True).over(timeline)["month"].alias("month"),
        F.coalesce(F.last("cost", ignorenulls=True).over(timeline)["usd"], F.lit(0)).alias("usd"))
    closed = known.withColumn("later", F.lead("close").over(timeline)).where("later is null or later > close")
    state = F.struct("month", "usd")
    closed = closed.select("close", state.alias("now"), F.lag(state).over(timeline).alias("before"))
    moves = closed.select("close", F.explode(F.array(
        F.struct("now.month", "now.usd", F.lit(1).alias("n")), F.struct("before.month", (-F.col("before.usd")).alias("usd"), F.lit(-1).alias("n")))).alias("move"))
    changes = moves.where("move.month is not null").groupBy(
        F.col("move.month").alias("ship_month"), F.greatest("close", F.add_months("move.month", 1)).alias("close_date")
    ).agg(F.sum("move.n").alias("shipments_change"), F.sum("move.usd").alias("change")).where("shipments_change != 0 or change != 0")
    so_far = Window.partitionBy("ship_month").orderBy("close_date")
    return changes.select(
        "ship_month", "close_date", F.sum("shipments_change").over(so_far).alias("shipments"), F.sum("change").over(so_far).cast("double").alias("revenue_usd"),
        "shipments_change", F.col("change").cast("double").alias("revenue_change_usd"))


def revenue_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closes at which the shipments or revenue of a ship month differ from the close before."""
    feeds = read_feeds(spark, sf_dir, ["shipment_feed"])
    last = feeds["shipment_feed"].agg(next_close(F.max("extract_ts"))).first()[0]
    return restated_months(VL.sat_shipment_financials(feeds), VL.sat_shipment_delivery(feeds)).where(F.col("close_date") <= F.lit(last))
