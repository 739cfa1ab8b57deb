"""Attach per-segment parameters (a statistic per group) back onto the rows.

Most statistics here share one shape: aggregate per segment, join the parameters
back, evaluate a column expression. The parameter table is collected only when it
is provably small (at most ``max_rows`` rows, checked with a bounded ``limit``),
then broadcast; beyond that the join is left to the planner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 50_000


def small_or_none(params: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """A local copy of ``params`` when it has at most ``max_rows`` rows, else None."""
    rows = params.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return params.sparkSession.createDataFrame(rows, schema=params.schema)


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast when it has at most ``max_rows`` rows.

    A larger table is returned as it is, so the planner falls back to a shuffle join
    instead of shipping an unbounded table to every executor.
    """
    small = small_or_none(table, max_rows)
    return F.broadcast(small) if small is not None else table


def join_params(df: DataFrame, params: DataFrame, by: list[str], how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS, bounded: bool = False) -> DataFrame:
    """Join a per-group parameter table to ``df`` on ``by`` (nulls match nulls).

    ``bounded`` says the caller has already proven ``params`` small (for example a
    quantile table whose group count was checked), so it is broadcast as it is.
    """
    by = list(by)
    if not by:
        return attach_scalars(df, params)
    small = params if bounded else small_or_none(params, max_rows)
    p = small if small is not None else params
    renamed = p.select([F.col(c).alias(f"__k_{c}") if c in by else F.col(c) for c in p.columns])
    if small is not None:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(renamed[f"__k_{c}"]) for c in by])
    out = df.join(renamed, cond, how)
    return out.drop(*[f"__k_{c}" for c in by])


def attach_scalars(df: DataFrame, params: DataFrame) -> DataFrame:
    """Add the columns of a one-row statistics table to every row as literals."""
    rows = params.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("expected a one-row statistics table")
    row = rows[0]
    return df.withColumns({f.name: F.lit(row[f.name]).cast(f.dataType) for f in params.schema.fields})
