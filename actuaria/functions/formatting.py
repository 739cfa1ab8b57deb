"""Report formatting as text columns: currency, thousands and millions, percents, padded ids, dates.

Numbers are rounded half to even on their exact binary value and grouped with
commas, as Python's format mini-language does (``f"${x:,.0f}"``). Nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def currency(c: Column, decimals: int = 0) -> Column:
    """$1,234 (sign after the symbol for negatives: $-1,234)."""
    return F.concat(F.lit("$"), F.format_number(c, decimals))


def thousands(c: Column, decimals: int = 0) -> Column:
    """An amount in thousands: 25000 -> $25k."""
    return F.concat(F.lit("$"), F.format_number(c / 1_000, decimals), F.lit("k"))


def millions(c: Column, decimals: int = 1) -> Column:
    """An amount in millions: 2500000 -> $2.5M."""
    return F.concat(F.lit("$"), F.format_number(c / 1_000_000, decimals), F.lit("M"))


def grouped(c: Column, decimals: int = 0) -> Column:
    """A count or amount with thousands separators: 12,345."""
    return F.format_number(c, decimals)


def percent(c: Column, decimals: int = 1) -> Column:
    """A value already in percent points: 73.62 -> 73.6%."""
    return F.concat(F.format_number(c, decimals), F.lit("%"))


def padded_id(prefix: str, n: Column, width: int = 3) -> Column:
    """GMM-001 style ids; numbers wider than ``width`` keep all their digits."""
    digits = n.cast("long").cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits))


def date_text(c: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """A date as text: ISO (yyyy-MM-dd), Mexican (dd/MM/yyyy), month-year (MM/yyyy) and so on."""
    return F.date_format(c, pattern)


FORMATTERS = {"currency": currency, "thousands": thousands, "millions": millions, "grouped": grouped,
              "percent": percent, "date": date_text}


def format_columns(df: DataFrame, formats: dict[str, str | tuple]) -> DataFrame:
    """Replace each named column by its text form: ``{"prima": "currency", "pct": ("percent", 2)}``."""
    out = {}
    for col, spec in formats.items():
        kind, *args = (spec,) if isinstance(spec, str) else spec
        out[col] = FORMATTERS[kind](F.col(col), *args)
    return df.withColumns(out)
