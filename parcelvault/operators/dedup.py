"""Latest row per key, and a dense index over sorted distinct values.

``latest`` uses ``row_number() == 1`` over the key, which Spark plans as a
partial top-1 before the shuffle (``WindowGroupLimit``): repeated rows of a hot
key are reduced inside each map task, so no single task receives all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(c) -> Column:
    return c if isinstance(c, Column) else F.col(c).desc_nulls_last()


def latest(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order`` (strings mean descending, nulls least)."""
    w = Window.partitionBy(*keys).orderBy(*[_order(o) for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_whole_row(df: DataFrame, keys: list[str], first: list[str]) -> DataFrame:
    """Latest row per key by ``first`` columns, ties broken by every column, nulls least."""
    rest = [c for c in df.columns if c not in keys and c not in first]
    return latest(df, keys, list(first) + rest)


def dense_index(df: DataFrame, value: str, index: str = "idx") -> DataFrame:
    """Number the distinct values of one column from 0 in sorted (code point) order.

    Distributed: values are range-partitioned, numbered within each partition,
    and offset by the counts of the partitions before them (a table with one
    row per partition).
    """
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(value).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(value)) - 1
    )
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .select(F.col(value), (F.col("_local") + F.col("_offset")).cast("long").alias(index))
    )
