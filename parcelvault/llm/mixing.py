"""Mixing sources to target weights: how many words each document gives to the mix.

Documents get hash-random keys.  Within a source they are put in key order,
range by range: word counts are summed for each range of keys, the sums
accumulated over the ranges, and then over the documents inside each range, so
no task orders a whole source.  The mix takes full epochs while the budget
lasts and then the documents up to the exact word at which it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelvault.llm.tables import LAST, documents, saved

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
#: Ranges of hash keys in a source.
RANGES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    sizes: one row for each source.  Sources in code point order, null last,
    weigh 1, 2, 3, repeating.  No target exceeds three times its source; what
    is over goes to the others by weight.  With sources in the order in which
    they fill up, the share of a unit of weight follows from running sums.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(weights, (place % len(WEIGHTS) + 1).cast("int")).cast("double"))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    most = MOST_EPOCHS * F.col("source_size").cast("double")
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    open_share = F.when(most > share * F.col("weight"), share)
    # The first source that doesn't fill up sets the share for itself and all after it.
    level = F.first("open", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    filled = weighed.withColumn("open", open_share).withColumn("level", level)
    return filled.select("source", "source_size", F.least(most, F.col("level") * F.col("weight")).alias("target"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, tie, size, source_size, target, taken) for every row of docs.

    size and taken count words; a null text has none.  Only the id and the
    text decide the order within a source, so reruns agree; rows that repeat
    both stand next to each other, in any order.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", "source", F.hash(F.coalesce("text", F.lit(""))).alias("tie"), key.alias("key"), word_count(F.col("text")).alias("size"))
    rows = saved(rows.withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES - 1).bit_length())), "mix")
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    in_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(in_source), F.lit(0))).alias("r")
    ranges = ranges.join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("of"), F.col("range").alias("in"), "before", "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("before") - F.col("within")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "source", "tie", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """docs as the mix takes them: a row for each full copy, and one with a document's first words where a budget ends in it.

    Rows that repeat id, text and source are one document with all their
    words.  A document without words is kept once.  No rows give no rows.
    """
    same = [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("_doc"), F.xxhash64("source").alias("_of")]
    taken = mixed_documents(docs).groupBy(*same, F.col("tie").alias("_tie")).agg(F.sum("taken").alias("_taken"), F.max("size").alias("_size"))
    found = docs.select("*", *same, F.hash(F.coalesce(docs["text"], F.lit(""))).alias("_tie"))
    found = found.join(taken, ["_doc", "_of", "_tie"]).dropDuplicates(["_doc", "_of", "_tie"])
    copies = F.when(F.col("_size") > 0, F.ceil(F.col("_taken") / F.col("_size"))).otherwise(F.lit(1)).cast("int")
    found = found.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies))).where(F.col("_copy") < copies)
    left = F.col("_taken") - F.col("_copy") * F.col("_size")
    words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    text = F.when((F.col("_size") > 0) & (left < F.col("_size")), F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    return mixed_documents(documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")
