"""Numeric guards, text-to-number checks, deterministic hashing and special functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def numeric_or_null(c: Column) -> Column:
    """A number when the trimmed text is an optional sign, digits and at most one point; else null."""
    t = F.trim(c)
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def is_numeric_text(c: Column) -> Column:
    return F.coalesce(F.trim(c).rlike(NUMERIC_TEXT), F.lit(False))


def div(a: Column, b: Column) -> Column:
    """Division that gives null on a zero divisor instead of raising."""
    return F.try_divide(a, b)


def clip(c: Column, lo: Column | float | None = None, hi: Column | float | None = None) -> Column:
    """Clamp, leaving nulls null (``greatest(null, 0)`` would give 0)."""
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo) if not isinstance(lo, Column) else lo)
    if hi is not None:
        out = F.least(out, F.lit(hi) if not isinstance(hi, Column) else hi)
    return F.when(c.isNull(), None).otherwise(out)


def hash_uniform(*cols: Column, seed: int = 0) -> Column:
    """A uniform draw in [0, 1) that depends only on the values and the seed.

    Unlike ``rand(seed)`` it does not change with partitioning or retries.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
