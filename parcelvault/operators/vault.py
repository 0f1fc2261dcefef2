"""Generic Data Vault loaders: hubs, links, satellites, effectivity and reference tables.

Every loader takes staged rows (hash keys already computed, ``load_dts`` and
``record_source`` present) and optionally the rows already stored, and returns
only the rows to append.  Storage is insert-only, so a replayed batch adds
nothing:

* hubs and links add keys not yet stored, with the load time and source of
  their first sighting;
* satellites add a row only when its hash diff differs from the previous
  version of the same parent; rows at or before the parent's latest stored
  load time are not inserted;
* the effectivity satellite stores, per status interval of a shipment, an
  opening row and, once the next status arrives, a closing row.

Grouping uses partial aggregation or a partial top-1 before each shuffle, so
repeated rows of a hot key are reduced inside the map tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelvault.functions.keys import hash_diff as hash_diff_of
from parcelvault.operators.dedup import latest

AUDIT = ["load_dts", "record_source"]


# ------------------------------------------------------------------ hubs, links


def load_hub(rows: DataFrame, hk: str, bk: str, existing: DataFrame | None = None) -> DataFrame:
    """Distinct unseen keys; the earliest sighting supplies load time and source."""
    keyed = rows.where(F.col(hk).isNotNull())
    first = keyed.groupBy(hk).agg(F.min(F.struct("load_dts", "record_source", bk)).alias("_f"))
    out = first.select(hk, F.col(f"_f.{bk}").alias(bk), "_f.load_dts", "_f.record_source")
    if existing is not None:
        out = out.join(existing.select(hk), hk, "left_anti")
    return out


def load_link(
    rows: DataFrame, hk: str, participants: list[str], existing: DataFrame | None = None, by: list[str] | None = None
) -> DataFrame:
    """Distinct unseen participant combinations, with their first load time and source.

    ``by`` names further columns: each combination then counts once for each of their values.
    """
    by = by or []
    cond = F.col(hk).isNotNull()
    for p in participants:
        cond = cond & F.col(p).isNotNull()
    keyed = rows.where(cond)
    # The link key implies its participants. The first is named too: rows that lie together by it then stay where they are.
    lead, *others = participants
    first = keyed.groupBy(*by, lead, hk).agg(F.min(F.struct("load_dts", "record_source", *others)).alias("_f"))
    out = first.select(*by, hk, lead, *[F.col(f"_f.{p}").alias(p) for p in others], "_f.load_dts", "_f.record_source")
    if existing is not None:
        out = out.join(existing.select(hk), hk, "left_anti")
    return out


def rejected_keys(rows: DataFrame, hk: str) -> DataFrame:
    """Staged rows whose business key was null or blank, so no hash key exists."""
    return rows.where(F.col(hk).isNull())


# ------------------------------------------------------------------ satellites


def with_hash_diff(rows: DataFrame, payload: list[str]) -> DataFrame:
    return rows.withColumn("hash_diff", hash_diff_of(rows, payload))


def collapse_same_time(rows: DataFrame, parent: str) -> DataFrame:
    """One row per (parent, load_dts): the greatest hash diff, then the smallest source."""
    return latest(
        rows,
        [parent, "load_dts"],
        [F.col("hash_diff").desc(), F.col("record_source").asc_nulls_last()],
    )


def conflicts(rows: DataFrame, parent: str) -> DataFrame:
    """Parents with different payloads at one load time, which the satellite key cannot hold."""
    return (
        rows.where(F.col(parent).isNotNull())
        .groupBy(parent, "load_dts")
        .agg(F.count_distinct("hash_diff").alias("payloads"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("payloads") > 1)
    )


def load_satellite(
    rows: DataFrame, parent: str, payload: list[str], existing: DataFrame | None = None
) -> DataFrame:
    """New satellite versions: a row whose hash diff differs from the previous version.

    ``rows`` carry the parent hash key, ``load_dts``, ``record_source`` and the
    payload columns.  ``existing`` holds the stored versions.
    """
    staged = with_hash_diff(rows.where(F.col(parent).isNotNull()), payload)
    staged = collapse_same_time(staged, parent).select(parent, *AUDIT, "hash_diff", *payload)
    w = Window.partitionBy(parent).orderBy("load_dts")
    if existing is None:
        changed = staged.withColumn("_prev", F.lag("hash_diff").over(w))
        keep = F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff"))
        return changed.where(keep).drop("_prev")
    stored = latest(existing.select(parent, "load_dts", "hash_diff"), [parent], ["load_dts"])
    stored = stored.select(parent, F.col("load_dts").alias("_stored_dts"), F.col("hash_diff").alias("_stored_hd"))
    fresh = staged.join(stored, parent, "left").where(
        F.col("_stored_dts").isNull() | (F.col("load_dts") > F.col("_stored_dts"))
    )
    changed = fresh.withColumn(
        "_prev", F.coalesce(F.lag("hash_diff").over(w), F.col("_stored_hd"))
    )
    keep = F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff"))
    return changed.where(keep).drop("_prev", "_stored_dts", "_stored_hd")


def end_dated(satellite: DataFrame, parent: str) -> DataFrame:
    """Add ``load_end_dts``: the next version's load time, null for the latest."""
    w = Window.partitionBy(parent).orderBy("load_dts")
    return satellite.withColumn("load_end_dts", F.lead("load_dts").over(w))


def current(satellite: DataFrame, parent: str) -> DataFrame:
    """Latest version of each parent."""
    return latest(satellite, [parent], ["load_dts"])


def as_of(satellite: DataFrame, parent: str, when: dt.datetime | Column) -> DataFrame:
    """Version valid at a moment of load time: the latest with ``load_dts <= when``."""
    moment = F.lit(when) if not isinstance(when, Column) else when
    return latest(satellite.where(F.col("load_dts") <= moment), [parent], ["load_dts"])


# ------------------------------------------------------------------ effectivity


def status_timeline(events: DataFrame) -> DataFrame:
    """Status intervals per shipment in business time.

    ``events`` carry ``tracking_number`` (normalised), ``status_code``,
    ``status_category``, ``is_terminal``, ``status_ts``, ``extract_ts`` and
    ``record_source``.  For one status time the row of the greatest batch
    counts; consecutive rows with one status form one interval, open-ended
    for the last.  ``opened_dts`` is the first batch that carried the
    interval's first row with its status (an event sent again later does not
    move it) and ``closed_dts`` the batch in which its end became known.

    All windows here partition by the shipment or finer, so the events are
    hash-partitioned by shipment once and every window reuses that layout.
    Events with a ``hub_shipment_hk`` lie together by it already, and keep it.
    """
    keyed = events.where(F.col("tracking_number").isNotNull() & F.col("status_code").isNotNull())
    hk = [c for c in events.columns if c == "hub_shipment_hk"]
    shipment = [*hk, "tracking_number"]
    keyed = (keyed if hk else keyed.repartition("tracking_number")).withColumn(
        "_seen",
        F.min("extract_ts").over(Window.partitionBy(*shipment, "status_ts", "status_code")),
    )
    point = latest(
        keyed,
        [*shipment, "status_ts"],
        ["extract_ts", "status_code", F.col("record_source").asc_nulls_last()],
    )
    w = Window.partitionBy(*shipment).orderBy("status_ts")
    starts = point.withColumn("_prev", F.lag("status_code").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("status_code"))
    )
    return starts.select(
        *shipment,
        "status_code",
        "status_category",
        "is_terminal",
        F.col("status_ts").alias("effective_from"),
        F.lead("status_ts").over(w).alias("effective_to"),
        F.col("_seen").alias("opened_dts"),
        F.greatest(F.col("_seen"), F.lead("_seen").over(w)).alias("closed_dts"),
        "record_source",
    )


EFF_PAYLOAD = ["status_category", "is_terminal", "effective_from", "effective_to"]


def effectivity_rows(timeline: DataFrame, link_hk: Column) -> DataFrame:
    """Insert-only rows for a timeline: one opening row per interval, one closing row per ended one.

    Rows of one link at one load time are kept apart by adding their order
    (by business time, opening before closing) in microseconds, so the key
    (link, load_dts) holds even when a status opens and closes in one batch.
    """
    opening = F.struct(F.col("opened_dts").alias("_dts"), F.lit(None).cast("timestamp_ntz").alias("effective_to"), F.lit(0).alias("_closing"))
    closing = F.struct(F.col("closed_dts").alias("_dts"), "effective_to", F.lit(1).alias("_closing"))
    shipment = [c for c in ("hub_shipment_hk", "tracking_number") if c in timeline.columns]
    rows = timeline.withColumn("lnk_shipment_status_hk", link_hk).select(
        *shipment, "lnk_shipment_status_hk", "record_source", "status_category", "is_terminal", "effective_from",
        F.explode(F.when(F.col("effective_to").isNull(), F.array(opening)).otherwise(F.array(opening, closing))).alias("_row"),
    ).select("*", "_row.*").drop("_row")
    # A link belongs to one shipment, whose intervals lie together.
    w = Window.partitionBy(*shipment, "lnk_shipment_status_hk", "_dts").orderBy("effective_from", "_closing")
    rows = rows.withColumn(
        "load_dts",
        F.timestamp_add("MICROSECOND", F.row_number().over(w) - 1, F.col("_dts")),
    )
    return with_hash_diff(rows, EFF_PAYLOAD).drop("_dts", "_closing", *shipment)


def read_timeline(stored: DataFrame) -> DataFrame:
    """Business-time reading of stored effectivity rows.

    For each link and ``effective_from`` the latest stored row counts, so a
    closing row replaces the opening row it closes.
    """
    return latest(stored, ["lnk_shipment_status_hk", "effective_from"], ["load_dts"])


def merged_timeline(stored: DataFrame) -> DataFrame:
    """Status intervals of each shipment from effectivity rows that several loads stored.

    A late row can start an interval earlier or split one, and the rows stored
    before stay.  So the latest row of each start time counts, a status that
    continues is one interval, and each ends where the next begins.
    """
    starts = latest(stored, ["tracking_number", "effective_from"], ["load_dts", "status_code"])
    in_order = Window.partitionBy("tracking_number").orderBy("effective_from")
    changes = starts.withColumn("_prev", F.lag("status_code").over(in_order)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("status_code"))
    )
    return changes.withColumn("effective_to", F.lead("effective_from").over(in_order)).drop("_prev")


# ------------------------------------------------------------------ reference tables


def load_reference(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Full refresh of a natural-key lookup: one row per key with audit columns."""
    return rows.select(key, *columns, *AUDIT)
