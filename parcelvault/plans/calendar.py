"""The date dimension, and the shipment dates it lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import CALENDAR_END, CALENDAR_START, calendar_columns, in_range, key_date
from parcelvault.sources.feeds import read_feed
from parcelvault.sources.warehouse import job_location


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with ISO week attributes."""
    days = (end - start).days + 1
    seq = spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return seq.select(*calendar_columns("d")).where(F.col("full_date") <= F.lit(end))


def dates_outside_calendar(feed: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Ship and delivery dates of shipment rows that the calendar lacks, with row counts.

    kind is ``ship_date`` or ``delivery_date``; ``date`` is null with
    ``not_a_date`` set when a ship date key spells no real date.
    """
    ship = key_date("ship_date_key")
    days = F.col("transit_days_actual")
    delivery = F.when(days >= 0, F.date_add(ship, days))
    rows = feed.select(
        F.col("ship_date_key"),
        ship.alias("ship_date"),
        delivery.alias("delivery_date"),
    )
    ship_out = rows.where(F.col("ship_date_key").isNotNull() & ~in_range("ship_date", start, end)).select(
        F.lit("ship_date").alias("kind"), F.col("ship_date").alias("date"),
        F.col("ship_date").isNull().alias("not_a_date"),
    )
    del_out = rows.where(F.col("delivery_date").isNotNull() & ~in_range("delivery_date", start, end)).select(
        F.lit("delivery_date").alias("kind"), F.col("delivery_date").alias("date"), F.lit(False).alias("not_a_date"),
    )
    return ship_out.unionByName(del_out).groupBy("kind", "date", "not_a_date").agg(F.count(F.lit(1)).alias("rows"))


def generate_calendar(spark: SparkSession, sf_dir: str, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    """Date dimension rows; dates of the shipment extract that they lack are written as a report."""
    report_missing_dates(spark, sf_dir, job_location(spark, "calendar"), start, end)
    return calendar(spark, start, end)


def report_missing_dates(spark: SparkSession, sf_dir: str, location: str, start: dt.date = CALENDAR_START,
                         end: dt.date = CALENDAR_END) -> str:
    """Write the shipment dates outside the calendar under a location; returns the report's path."""
    path = f"{location}/reports/dates_outside_calendar"
    dates_outside_calendar(read_feed(spark, sf_dir, "shipment_feed"), start, end).write.mode("overwrite").parquet(path)
    return path


def decode_ship_date_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct ship date key: its date (null if not real), calendar membership, row count."""
    feed = read_feed(spark, sf_dir, "shipment_feed")
    counts = feed.where(F.col("ship_date_key").isNotNull()).groupBy("ship_date_key").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    d = key_date("ship_date_key")
    return counts.select("ship_date_key", d.alias("ship_date"), in_range(d).alias("in_calendar"), "row_count")

