"""Reading the corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.sources.warehouse import job_location

LAST = (1 << 63) - 1


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder under the shared scratch root and read them back.

    This cuts the lineage: a lost executor repeats only what follows.
    """
    path = job_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """(doc, tie, text): doc orders documents, those without an id last; tie tells apart
    different texts under one id.  A missing text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"), F.hash(text).alias("tie"), text.alias("text"), *more
    )


#: Most rows, and bytes, that Spark sends to Python at once.  Its own 10,000 rows or
#: 64 MB, held as Python objects, fill a worker's memory.
BATCH_ROWS, BATCH_BYTES = 2000, 8 << 20


def short_batches(spark: SparkSession) -> None:
    """Lower the session's limits of what is sent to Python at once; lower ones stay."""
    for name, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        name = f"spark.sql.execution.arrow.{name}"
        now = spark.conf.get(name).lower()
        if not now.removesuffix("b").isdigit() or not 0 < int(now.removesuffix("b")) <= most:
            spark.conf.set(name, str(most))
