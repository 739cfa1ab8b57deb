"""Pivots with margins and cross-tabulations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "TOTAL"


def pivot_with_margins(df: DataFrame, index: str, column: Column, levels: dict[str, str],
                       value: Column | None, total_name: str = "total", scale: float = 1.0,
                       cast: str = "double") -> DataFrame:
    """Sum (or count, when ``value`` is None) per index row and named column level.

    ``levels`` maps output column name to the level value. Empty cells are 0; a
    'TOTAL' row is added with ``rollup`` and a total column sums every row's cells
    (levels outside ``levels`` count only in the total column).
    """
    def cell(cond: Column) -> Column:
        if value is None:
            return F.count_if(cond)
        return F.coalesce(F.sum(F.when(cond, value)) / scale, F.lit(0.0))

    aggs = [cell(column == F.lit(lv)).cast(cast).alias(name) for name, lv in levels.items()]
    aggs.append(cell(F.lit(True)).cast(cast).alias(total_name))
    g = df.rollup(index).agg(*aggs, F.grouping(index).alias("_g"))
    return g.select(F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(index)).alias(index),
                    *levels.keys(), total_name)


def value_counts(df: DataFrame, cols: list[str], by: list[str] | None = None, dropna: bool = True) -> DataFrame:
    """Frequency table of each of ``cols`` within ``by``: (by..., columna, valor, n, pct).

    The columns are stacked as text in one pass and counted with a plain aggregate,
    so every partition sends only its partial counts to the shuffle. ``pct`` is the
    share (0-100) of the value among the counted rows of its group and column; with
    ``dropna`` null values are neither listed nor counted in that total. The merged
    counts (one row per distinct value) are materialised once, and the totals are
    summed from them, so the input is read a single time.
    """
    from actuaria.operators.params import join_params
    from actuaria.session import reuse
    by = list(by or [])
    stacked = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").alias("valor")) for c in cols])).alias("_s"))
    stacked = stacked.select(*by, "_s.columna", "_s.valor")
    if dropna:
        stacked = stacked.where(F.col("valor").isNotNull())
    counts = reuse(stacked.groupBy(*by, "columna", "valor").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(*by, "columna").agg(F.sum("n").alias("_total"))
    out = join_params(counts, totals, [*by, "columna"])
    return out.select(*by, "columna", "valor", "n", (F.col("n") * 100.0 / F.col("_total")).alias("pct"))
