"""Storage of the star and vault tables as Parquet under one location.

Tables are folders ``<location>/<model>/<table>``.  Storage is insert-only for
the vault: loaders compute the new rows, which are materialised before they
are appended to a table their own plan reads.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelvault.model import ALL_TABLES, Table
from parcelvault.operators.conform import conform


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job output: ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local session
    without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        root = tempfile.mkdtemp(prefix="parcelvault-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_location(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared scratch root for one run of a job."""
    return f"{scratch_root(spark)}/parcelvault/{job}-{uuid.uuid4().hex[:12]}"


# Spark jobs submitted at once by one job step; small tables then run beside
# large ones instead of waiting for them.
CONCURRENT_WRITES = 4


def run_concurrently(steps: list, workers: int | None = None) -> None:
    """Run independent write steps from a few threads; Spark schedules their jobs together.

    Every step is awaited, and the first failure is raised after all finished.
    """
    if len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=min(workers or CONCURRENT_WRITES, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    for f in futures:
        f.result()


def stored_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at a path, or None if nothing is there; any other read error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def dealt_by(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write rows to a new folder, bucketed by a key, and read them back.

    Joins, windows and groupings by that key then need no shuffle.  The catalog
    holds the table only until it has been read back; the files stay.
    """
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"dealt_{uuid.uuid4().hex}"
    dealt = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    dealt.format("parquet").option("path", path).option("compression", "zstd").saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


class Warehouse:
    """The star and vault tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, table: str) -> str:
        spec = ALL_TABLES[table]
        return f"{self.location}/{spec.model}/{table}"

    def create(self, tables: list[str]) -> None:
        """Create empty typed tables, replacing earlier data."""
        run_concurrently([
            (lambda name=name: self.spark.createDataFrame([], ALL_TABLES[name].schema)
             .write.mode("overwrite").parquet(self.path(name)))
            for name in tables
        ])

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Conform rows to the table's declared columns and write them."""
        conform(df, ALL_TABLES[table]).write.mode(mode).option("compression", "zstd").parquet(self.path(table))

    def write_all(self, tables: dict[str, DataFrame], mode: str = "append") -> None:
        """Write several independent tables, their Spark jobs submitted side by side."""
        run_concurrently([(lambda n=n, df=df: self.write(df, n, mode=mode)) for n, df in tables.items()])

    def read(self, table: str) -> DataFrame:
        spec: Table = ALL_TABLES[table]
        return self.spark.read.schema(spec.schema).parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return stored_table(self.spark, self.path(table)) is not None

    def row_count(self, table: str) -> DataFrame:
        return self.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
