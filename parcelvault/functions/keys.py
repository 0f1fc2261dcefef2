"""Business keys, hash keys and hash diffs as Spark column expressions.

Rules (changing them invalidates every stored hash):

* A business key part is trimmed and upper-cased; an empty result is null.
* Parts are escaped (each ``\\`` and ``|`` gets a preceding ``\\``) and joined by
  ``|``; the hash key is the MD5 of that UTF-8 text, stored as 16 bytes.  A null
  part makes the whole key null, and such rows are rejected by the loaders.
* A hash diff renders the payload columns in declared order with case and
  spaces kept, escaped as above, null written as ``\\N``; doubles through
  ``decimal(28,6)``, dates as ISO, timestamps with six fractional digits and
  booleans as ``true``/``false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
SEPARATOR = "|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c) -> Column:
    """Trim and upper-case a business key part; blank becomes null."""
    v = F.upper(F.trim(_col(c).cast("string")))
    return F.when(F.length(v) > 0, v)


def escape(c) -> Column:
    """Escape backslash and pipe with a preceding backslash."""
    v = F.replace(_col(c).cast("string"), F.lit("\\"), F.lit("\\\\"))
    return F.replace(v, F.lit("|"), F.lit("\\|"))


def business_key_text(*parts) -> Column:
    """Joined text of already normalised parts, or null if any part is null."""
    cols = [_col(p) for p in parts]
    joined = F.concat_ws(SEPARATOR, *[escape(c) for c in cols])
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else (cond & c.isNotNull())
    return F.when(cond, joined)


def hash_key(*parts) -> Column:
    """16-byte MD5 hash key of already normalised business key parts."""
    return F.unhex(F.md5(business_key_text(*parts)))


def hash_key_of_raw(*parts) -> Column:
    """Hash key of raw parts: each is normalised first."""
    return hash_key(*[normalize(p) for p in parts])


def render(c, data_type: T.DataType) -> Column:
    """Canonical text of one payload value for the hash diff (null stays null)."""
    c = _col(c)
    if isinstance(data_type, T.StringType):
        return escape(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return c.try_cast("decimal(28,6)").cast("string")
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def hash_diff_text(df: DataFrame, payload: list[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(
        SEPARATOR, *[F.coalesce(render(p, types[p]), F.lit(NULL_TOKEN)) for p in payload]
    )


def hash_diff(df: DataFrame, payload: list[str]) -> Column:
    """16-byte MD5 digest of a payload, for change detection."""
    return F.unhex(F.md5(hash_diff_text(df, payload)))


def to_hex(c) -> Column:
    """Lower-case hex text of a binary hash, for reports and comparisons."""
    return F.lower(F.hex(_col(c)))


def hex_binary_columns(df: DataFrame) -> DataFrame:
    """Render every binary column of a frame as lower-case hex text."""
    return df.select(
        *[
            to_hex(f.name).alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
