"""Shape rows to a declared table: column order, types and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.model import Table


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in declared order, cast to declared types.

    A column the input omits gets its declared default, or null when it has
    none; an explicit null in the input stays null.  Extra input columns are
    dropped.
    """
    present = set(df.columns)
    cols = []
    for c in table.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.type).alias(c.name))
        elif c.has_default and c.default is not None:
            cols.append(F.lit(c.default).cast(c.type).alias(c.name))
        elif c.has_default and c.name == "load_dts":
            cols.append(F.localtimestamp().alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.type).alias(c.name))
    return df.select(*cols)
