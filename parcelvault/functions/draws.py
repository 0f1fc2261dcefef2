"""Repeatable pseudo-random draws: every value is a pure function of a row number.

``signed_hash(n, salt)`` takes the first 15 hex digits of the MD5 of the
decimal text of ``n * salt`` and centres them on zero, giving a signed 60-bit
integer.  Because the draw depends only on the row number, output does not
depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF = 1 << 59  # centre of the 60-bit range


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_hash(n, salt: int) -> Column:
    text = (_col(n).cast("long") * F.lit(salt).cast("long")).cast("string")
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long") - F.lit(_HALF)


def remainder(n, salt: int, m) -> Column:
    """Signed remainder of the draw, strictly between -m and m."""
    return signed_hash(n, salt) % _col(m) if not isinstance(m, int) else signed_hash(n, salt) % F.lit(m)


def bucket(n, salt: int, m) -> Column:
    """Uniform integer in [0, m)."""
    return F.abs(remainder(n, salt, m))


def on_grid(n, salt: int, low: str, steps: int, step: str) -> Column:
    """``low + bucket * step`` computed in decimal (e.g. weights in cents)."""
    from decimal import Decimal

    return F.lit(Decimal(low)) + bucket(n, salt, steps).cast("decimal(20,0)") * F.lit(Decimal(step))


def date_after(n, salt: int, anchor: dt.date, days: int) -> Column:
    return F.date_add(F.lit(anchor), bucket(n, salt, days).cast("int"))


def date_before(n, salt: int, anchor: dt.date, days: int) -> Column:
    return F.date_sub(F.lit(anchor), bucket(n, salt, days).cast("int"))


def weighted_choice(n, salt: int, weights: list[tuple[int, int]]) -> Column:
    """Pick a value by comparing one draw in [0, total) with cumulative weights."""
    total = sum(w for _, w in weights)
    draw = bucket(n, salt, total)
    expr = None
    acc = 0
    for value, weight in weights[:-1]:
        acc += weight
        expr = F.when(draw < acc, F.lit(value)) if expr is None else expr.when(draw < acc, F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def padded_id(n, prefix: str, width: int) -> Column:
    """Prefix plus the number zero-padded to at least ``width`` digits, never truncated."""
    digits = _col(n).cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0")))
