"""Sharding by extendible hashing: shards of bounded size named by hash-prefix bits.

All rows start in one shard.  While a shard is over the byte limit, it alone
is split on its next hash bit.  The directory is worked out from cells, the
sums of all rows whose hashes share BITS leading bits, so a split adds up
cells and never reads the rows again.  Cells that are still too large go on
with the next BITS bits of their own rows only.

The first bits hash the id and the text.  Rows that no such bit can part, as
they are the same, go on with bits that hash their place in the input.

Whole rows are then moved into their shards, a folder each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm.tables import documents, saved
from parcelvault.sources.warehouse import job_location

#: Bytes of text in a shard.
LIMIT = 1 << 26
BITS = 12
#: Rounds of BITS bits that one 64-bit hash serves.
ROUNDS = 5


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """(of, cell, depth, shard_bytes): how many of a cell's bits name its shard; null if even all of them leave it too large."""
    cells = rows.groupBy(F.col("shard").alias("of"), "cell").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(BITS)))).withColumn(
        "prefix", F.expr(f"cell div shiftleft(1, {BITS} - depth)"))
    fitting = prefixes.groupBy("of", "depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
    fitting = fitting.where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1)).drop("rows")
    found = prefixes.join(fitting, ["of", "depth", "prefix"], "left").groupBy("of", "cell")
    found = found.agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "shard_bytes"))).alias("s"))
    return found.select("of", F.col("cell").alias("in"), "s.depth", "s.shard_bytes")


def sharded(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The rows of docs, read from the shards they were written to, with (bytes, shard, depth, shard_bytes).

    Columns of docs that have one of these names, or the name folder, get the prefix doc_.
    shard: the hash bits that name it, empty if all rows fit one.  A null text
    has no bytes.  A row over the limit gets a shard of its own; all other
    shards keep to it, whatever repeats.  No rows give no shards.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), F.xxhash64("doc_id", "text").alias("content"),
        F.xxhash64(F.monotonically_increasing_id()).alias("place"), F.lit("").alias("shard"))
    rows, done, count = saved(rows, "shards"), [], 0
    for k in range(2 * ROUNDS):
        bits = F.shiftrightunsigned("content" if k < ROUNDS else "place", 64 - BITS * (k % ROUNDS + 1)).bitwiseAND((1 << BITS) - 1)
        rows = rows.withColumn("cell", bits)
        shards = saved(directory(rows, limit), "directory")
        count += shards.where(F.col("depth").isNotNull()).select("of", "depth", F.expr(f"`in` div shiftleft(1, {BITS} - depth)")).distinct().count()
        named = F.lpad(F.bin("cell"), BITS, "0")
        rows = rows.join(shards, (F.col("shard") == F.col("of")) & (F.col("cell") == F.col("in"))).drop("of", "in")
        done.append(rows.where(F.col("depth").isNotNull()).select(
            "row", "bytes", F.concat("shard", named.substr(F.lit(1), F.col("depth"))).alias("shard"),
            (F.col("depth") + BITS * k).alias("depth"), "shard_bytes"))
        if shards.where(F.col("depth").isNull()).isEmpty():
            break
        rows = rows.where(F.col("depth").isNull()).withColumn("shard", F.concat("shard", named)).drop("cell", "depth", "shard_bytes")
    own = ["bytes", "shard", "depth", "shard_bytes"]
    kept = [F.col("row")[c].alias(f"doc_{c}" if c.lower() in (*own, "folder") else c) for c in docs.columns]
    return written(reduce(DataFrame.unionByName, done).select(*kept, *own), count)


def written(rows: DataFrame, shards: int) -> DataFrame:
    """Write each shard to a folder of its own, named by its bits, and read all back.

    Shards are dealt to about as many tasks by name, which gives a task one or two of them.
    """
    path = job_location(rows.sparkSession, "shards")
    rows = rows.withColumn("folder", F.concat(F.lit("shard-"), "shard"))
    rows.repartitionByRange(max(1, shards), "folder").write.option("compression", "zstd").partitionBy("folder").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).drop("folder")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, of at most 64 MiB of text each."""
    return sharded(documents(spark, sf_dir)).select("doc_id", "bytes", "shard", "depth", "shard_bytes")
