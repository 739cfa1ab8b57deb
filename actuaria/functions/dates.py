"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "yyyy-MM-dd"
DAY_FIRST = "dd/MM/yyyy"

# Lower-case Spanish month names, January first.
MONTH_NAMES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
               "septiembre", "octubre", "noviembre", "diciembre"]


def parse_date(c: Column, fmt: str = ISO) -> Column:
    """Strict parse; impossible dates (2021-02-30) and other formats give null."""
    return F.try_to_date(c, fmt)


def as_of_lit(as_of: str | dt.date) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def completed_years(birth: Column, as_of: Column) -> Column:
    """Completed birthdays at ``as_of``; a 29 February birthday is not reached on 28 February."""
    before = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    return (F.year(as_of) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(d)


def month_name(d: Column) -> Column:
    return F.get(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d) - 1)
