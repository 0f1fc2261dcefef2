"""Surrogate-key lookups and their joins to the shipment rows.

A few accounts send a large share of all shipments (one marketplace sender
can hold a tenth of the rows, or more), so a plain shuffle join on the sender
or address key would put that share into one task.  ``lookup_join`` salts
such keys: their rows are spread over all shuffle partitions and their lookup
rows repeated once per salt.  The short master lists need none of this;
``join_master`` leaves the choice of the join to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.keys import business_key_text, normalize
from parcelvault.operators.dedup import latest


def latest_lookup(df: DataFrame, key: str, value_cols: dict, tie: str) -> DataFrame:
    """One row per surrogate key from its greatest extract_ts (ties: greatest ``tie``)."""
    shaped = df.select(F.col(key), F.col("extract_ts"), *[v.alias(k) for k, v in value_cols.items()])
    return latest(shaped.where(F.col(key).isNotNull()), [key], ["extract_ts", tie]).drop("extract_ts")


def customer_lookup(customers: DataFrame) -> DataFrame:
    return latest_lookup(customers, "customer_key", {"customer_id": normalize("customer_id")}, "customer_id")


def address_lookup(addresses: DataFrame) -> DataFrame:
    shaped = addresses.select(
        "address_key",
        "extract_ts",
        normalize("street_line1").alias("street"),
        normalize("postal_code").alias("postal"),
        normalize("country").alias("country"),
    ).withColumn("address_bk", business_key_text("street", "postal", "country"))
    return latest(
        shaped.where(F.col("address_key").isNotNull()), ["address_key"], ["extract_ts", "address_bk"]
    ).drop("extract_ts")


def code_lookup(master: DataFrame, key: str, code: str, out: str | None = None) -> DataFrame:
    out = out or code
    return latest_lookup(master, key, {out: normalize(code)}, out)


def status_lookup(statuses: DataFrame) -> DataFrame:
    """Status key to its code, category and terminal flag (latest extract per key)."""
    shaped = statuses.select(
        "status_key",
        "extract_ts",
        normalize("status_code").alias("status_code"),
        "status_category",
        "is_terminal",
    )
    return latest(shaped.where(F.col("status_key").isNotNull()), ["status_key"], ["extract_ts", "status_code"]).drop(
        "extract_ts"
    )


def join_master(left: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str) -> DataFrame:
    """Left join to a master list with unique keys, which Spark broadcasts while its size allows."""
    renamed = lookup.withColumnRenamed(lookup_key, "_lk")
    return left.join(renamed, F.col(left_key) == F.col("_lk"), "left").drop("_lk")


def _salts(spark) -> int:
    """Spread a hot key over as many tasks as a shuffle has partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(rows: DataFrame, *keys: str) -> dict[str, list]:
    """For each key column, the values that hold more rows than an average shuffle partition.

    With k partitions, fewer than k values of a column can each hold over 1/k
    of the rows, so the lists are bounded whatever the data.  All columns are
    counted in one pass, with a partial aggregation: no task sees all rows of a value.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("role"), F.col(k).alias("value")) for k in keys]))
    counts = rows.select(pairs.alias("pair")).groupBy("pair.role", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg((F.sum("n") / len(keys)).alias("total"))  # a single row
    found = counts.join(F.broadcast(total), F.col("n") * _salts(rows.sparkSession) > F.col("total")).collect()
    return {k: sorted(r["value"] for r in found if r["role"] == k and r["value"] is not None) for k in keys}


def lookup_join(
    left: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str, hot: list, apart: tuple[str, ...] | None = None
) -> DataFrame:
    """Left join of rows to a lookup with unique keys, safe for hot and null keys.

    Rows whose key is in hot (see ``hot_keys``) or null get a salt from a hash
    of the row, and the lookup rows of hot keys are repeated once per salt, so
    one key's rows are spread over every shuffle partition instead of one
    task.  All other keys keep salt 0.  Adaptive execution may still turn the
    join into a broadcast when the lookup turns out small.  Lookup columns
    must not clash with left columns.

    ``apart`` names columns that tell the rows of one key apart, by default
    all.  Only these are hashed, so Spark needn't carry the others through the
    join unless something reads them later.
    """
    salts = _salts(left.sparkSession)
    repeats = F.when(F.col("_lk").isin(hot), F.lit(salts)).otherwise(F.lit(1)) if hot else F.lit(1)
    spread_lookup = lookup.withColumnRenamed(lookup_key, "_lk").withColumn("_lsalt", F.explode(F.sequence(F.lit(0), repeats - 1)))
    spread = F.col(left_key).isNull() | F.col(left_key).isin(hot) if hot else F.col(left_key).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in apart or left.columns])
    salted = left.withColumn("_salt", F.when(spread, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
    joined = salted.join(
        spread_lookup, (F.col(left_key) == F.col("_lk")) & (F.col("_salt") == F.col("_lsalt")), "left"
    )
    return joined.drop("_lk", "_lsalt", "_salt")
