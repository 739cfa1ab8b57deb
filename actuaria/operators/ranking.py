"""Distributed positions, running sums and exact quantiles.

Spark's exact ``percentile`` keeps every distinct value of a group in one task, and a
window partitioned by a segment puts the whole segment in one task. With only a
handful of lines of business, a single segment can hold a third of all rows, so both
break down at scale. Here a row's position is found instead by a range-partitioned
sort over (segment, value, spreading key): each range partition is sorted locally,
counted, and the counts of the earlier partitions are added back from a table with
one row per partition (a proven size bound, so it is broadcast). Repeated values are
spread over many partitions by the hashed key, so a hot value never lands in a
single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.operators.params import MAX_BROADCAST_ROWS, join_params, small_or_none
from actuaria.session import reuse

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _sorted_ranges(df: DataFrame, sort: list[Column], num_partitions: int | None) -> DataFrame:
    # An explicit partition count keeps AQE from coalescing the ranges, so the
    # partition id seen by every consumer of this exchange is the same.
    n = _partitions(df, num_partitions)
    return df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)


def with_global_position(df: DataFrame, sort: Sequence[Column], name: str = "_gpos",
                         num_partitions: int | None = None) -> DataFrame:
    """1-based position of every row in the total order ``sort`` (pure JVM).

    ``sort`` must order rows totally (end it with a unique key) for positions to be
    repeatable; rows equal in every sort key are interchangeable.
    """
    ranged = _sorted_ranges(df, list(sort), num_partitions)
    # The range bounds come from a sample of the input, and an input read from a
    # shuffle has no fixed row order; the tagged rows are materialised once so the
    # per-partition counts and the rows they offset come from the same partitioning.
    tagged = reuse(ranged.withColumns({"_pid": F.spark_partition_id(),
                                       "_rid": F.monotonically_increasing_id()}))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), ROW_BITS)
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1).drop("_pid", "_rid", "_off")


def group_starts(df: DataFrame, by: Sequence[str], count_name: str = "_n", start_name: str = "_start") -> DataFrame:
    """Per group: row count and the global position of its first row when rows are sorted by ``by`` first."""
    by = list(by)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(c).asc_nulls_first() for c in by] or [F.lit(1)]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(start_name, F.coalesce(F.sum(count_name).over(w), F.lit(0)) + 1)


def with_group_position(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "pos",
                        count_name: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``by`` group under ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(by).orderBy(order))`` but
    without sending a whole group to one task. ``order`` must end with a unique key.
    """
    by = list(by)
    starts = group_starts(df, by)
    sort = [F.col(c).asc_nulls_first() for c in by] + list(order)
    positioned = with_global_position(df, sort, "_gpos", num_partitions)
    out = join_params(positioned, starts, by, how="inner")
    out = out.withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("long"))
    if count_name:
        out = out.withColumnRenamed("_n", count_name)
    else:
        out = out.drop("_n")
    return out.drop("_gpos", "_start")


def level_rank(col: str, levels: Sequence[str]) -> Column:
    """0-based place of a category among its ordered levels; null for any other value."""
    place = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(col))
    return F.when(place > 0, place - 1).cast("int")


def spread_key(*cols: str | Column) -> Column:
    """A hashed key that spreads repeated values over range partitions."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    key: Sequence[str] = (), p_name: str = "p", q_name: str = "q",
                    num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position p x (n - 1) over non-null values.

    Returns one row per group and probability. ``key`` columns (ideally a unique
    row key) spread repeated values; without them every column of ``df`` is hashed.
    """
    return exact_quantiles_bounded(df, value, probs, by, key, p_name, q_name, num_partitions)[0]


def exact_quantiles_bounded(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                            key: Sequence[str] = (), p_name: str = "p", q_name: str = "q",
                            num_partitions: int | None = None) -> tuple[DataFrame, bool]:
    """As :func:`exact_quantiles`, also saying whether the group count was proven small."""
    by = list(by)
    spread_cols = list(key) if key else list(df.columns)
    base = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)) if _is_fractional(df, value)
                    else F.col(value).isNotNull()) \
        .select(*by, F.col(value).cast("double").alias("_v"), spread_key(*spread_cols).alias("_h"))
    starts = group_starts(base, by)
    need = starts.withColumn(p_name, F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    h = F.col(p_name) * (F.col("_n") - 1)
    need = need.select(*by, p_name, (h - F.floor(h)).alias("_frac"),
                       (F.col("_start") + F.floor(h)).cast("long").alias("_lo"),
                       (F.col("_start") + F.ceil(h)).cast("long").alias("_hi"))
    need_small = small_or_none(need, MAX_BROADCAST_ROWS)
    sort = [F.col(c).asc_nulls_first() for c in by] + [F.col("_v").asc(), F.col("_h").asc()]
    positioned = with_global_position(base, sort, "_gpos", num_partitions)
    if need_small is not None:
        rows = need_small.collect()
        wanted = sorted({r["_lo"] for r in rows} | {r["_hi"] for r in rows})
        picks = positioned.where(F.col("_gpos").isin(wanted)).select("_gpos", "_v")
        need_df = F.broadcast(need_small)
    else:
        picks = positioned.select("_gpos", "_v")
        need_df = need
    lo = picks.select(F.col("_gpos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picks.select(F.col("_gpos").alias("_hi"), F.col("_v").alias("_vhi"))
    out = need_df.join(lo, "_lo").join(hi, "_hi")
    result = out.select(*by, p_name,
                        (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias(q_name))
    return result, need_small is not None


def _is_fractional(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def quantile_params(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = (),
                    key: Sequence[str] = ()) -> tuple[DataFrame, bool]:
    """Quantile columns per group, and whether that table is proven small enough to broadcast."""
    by = list(by)
    long, bounded = exact_quantiles_bounded(df, value, list(probs.values()), by, key)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name) for name, p in probs.items()]
    return long.groupBy(*by).agg(*aggs), bounded


def attach_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = (),
                     key: Sequence[str] = (), source: DataFrame | None = None) -> DataFrame:
    """Put per-group exact quantiles of ``value`` (from ``source``, default ``df``) on every row."""
    q, bounded = quantile_params(source if source is not None else df, value, probs, by, key)
    return join_params(df, q, list(by), bounded=bounded)


def running_sums(df: DataFrame, by: Sequence[str], order: Sequence[Column], weights: Sequence[str],
                 suffix: str = "_cum", num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``weights`` within ``by`` groups under ``order``.

    Each range partition is summed locally in an Arrow batch loop; the part of a
    group that lies in earlier partitions is added from a table with one row per
    partition.
    """
    by, weights = list(by), list(weights)
    sort = [F.col(c).asc_nulls_first() for c in by] + list(order)
    ranged = _sorted_ranges(df.withColumn("_pid", F.lit(0)), sort, num_partitions) \
        .withColumn("_pid", F.spark_partition_id())
    in_schema = ranged.schema
    out_schema = T.StructType(list(in_schema.fields)
                              + [T.StructField(w + suffix, T.DoubleType()) for w in weights]
                              + [T.StructField("_first", T.BooleanType())])

    def local_sums(batches):
        first_key = None
        carry_key = None
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(*[pdf[c] for c in by])) if by else [()] * len(pdf)
            keys = [tuple(None if (isinstance(x, float) and math.isnan(x)) or x is None else x for x in k)
                    for k in keys]
            if first_key is None:
                first_key = keys[0]
            grp = pd.Series(pd.factorize(pd.Series(keys, dtype=object))[0], index=pdf.index)
            out = pdf.copy()
            for w in weights:
                vals = pdf[w].astype("float64").fillna(0.0)
                cum = vals.groupby(grp).cumsum()
                if carry is not None:
                    cont = pd.Series([k == carry_key for k in keys], index=pdf.index)
                    cum = cum + cont * carry[w]
                out[w + suffix] = cum
            out["_first"] = [k == first_key for k in keys]
            carry_key = keys[-1]
            carry = {w: float(out[w + suffix].iloc[-1]) for w in weights}
            yield out

    tagged = reuse(ranged.mapInPandas(local_sums, out_schema))
    seg = tagged.groupBy("_pid", *by).agg(*[F.sum(F.coalesce(F.col(w).cast("double"), F.lit(0.0))).alias(w)
                                            for w in weights],
                                          F.max(F.col("_first").cast("int")).alias("_isfirst"))
    wgrp = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if by else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select("_pid", *by, "_isfirst",
                     *[F.coalesce(F.sum(w).over(wgrp), F.lit(0.0)).alias(w + "_before") for w in weights])
    carry_tbl = seg.where(F.col("_isfirst") == 1).drop("_isfirst") \
        .select("_pid", *[F.col(c).alias(f"_c_{c}") for c in by], *[w + "_before" for w in weights])
    out = tagged.join(F.broadcast(carry_tbl), "_pid")
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    out = out.withColumns({w + suffix: F.col(w + suffix) + F.when(F.col("_first") & same, F.col(w + "_before"))
                           .otherwise(F.lit(0.0)) for w in weights})
    return out.drop("_pid", "_first", *[f"_c_{c}" for c in by], *[w + "_before" for w in weights])
