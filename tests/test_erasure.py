"""Erasing inactive customers, and extracts made from the generated fact."""

from __future__ import annotations

from feeds import address, customer
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelvault.operators import shipments as S
from parcelvault.plans import generate, generate_feed
from parcelvault.sources.feeds import read_feed


def test_generated_extracts_lead_to_the_generated_fact(spark, small, tmp_path):
    fact = generate.generate_shipments(spark, small, 3000)
    feed = generate_feed.generate_shipment_feed(spark, small, 3000, location=str(tmp_path)).cache()
    rebuilt = S.fact_from_feed(read_feed(spark, str(tmp_path), "shipment_feed"))
    assert rebuilt.count() == 3000 and rebuilt.exceptAll(fact).isEmpty()
    w = Window.partitionBy("shipment_key").orderBy("status_ts")
    terminal = [r[0] for r in read_feed(spark, small, "status_codes").where("is_terminal").select("status_key").collect()]
    rows = feed.select("*", F.lag("status_ts").over(w).alias("before"), F.lag("status_key").over(w).alias("was"), F.lead("status_key").over(w).alias("next"))
    assert rows.where("before >= status_ts or was = status_key or (before is null and status_key != 1)").isEmpty()
    assert rows.where(F.col("next").isNotNull() & (F.col("status_key").isin(terminal) | F.col("transit_days_actual").isNotNull())).isEmpty()
    assert rows.where("hour(extract_ts) != 2 or extract_ts <= status_ts").isEmpty()
    late = feed.where("timestampdiff(HOUR, status_ts, extract_ts) >= 48").count() / feed.count()
    assert 0.01 <= late <= 0.03
