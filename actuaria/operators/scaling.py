"""Fitted scalers, power transforms and normality checks.

Scalers and power transforms learn per-segment parameters with aggregates and
apply them as column expressions. The Box-Cox and Yeo-Johnson powers are fitted
by maximum likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.operators.params import join_params
from actuaria.operators.ranking import quantile_params

_STD_NORMAL = NormalDist()


@F.pandas_udf(T.DoubleType())
def normal_ppf(p: pd.Series) -> pd.Series:
    """Standard normal quantile (Wichura's algorithm, via the standard library)."""
    vals = p.to_numpy(dtype="float64", na_value=np.nan)
    out = np.full(vals.shape, np.nan)
    ok = (vals > 0) & (vals < 1)
    out[ok] = [_STD_NORMAL.inv_cdf(v) for v in vals[ok]]
    return pd.Series(out)


def scale_long(df: DataFrame, cols: Sequence[str], by: Sequence[str], key: str) -> DataFrame:
    """(key, by..., columna, valor) long form of numeric columns."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).cast("double").alias("valor"))
                             for c in cols]))
    return df.select(key, *by, kv.alias("kv")).select(key, *by, "kv.*")


def _params(stats: DataFrame, by: Sequence[str], centre: Column, spread: Column) -> DataFrame:
    return stats.select(*by, centre.alias("centro"), F.when(spread == 0, F.lit(1.0)).otherwise(spread).alias("escala"))


def fit_minmax(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., centro, escala) of each group's ``valor``. Every scaler is (valor - centro) / escala; no spread divides by 1."""
    stats = long.groupBy(*by).agg(F.min("valor").alias("lo"), F.max("valor").alias("hi"))
    return _params(stats, by, F.col("lo"), F.col("hi") - F.col("lo"))


def fit_standard(long: DataFrame, by: Sequence[str]) -> DataFrame:
    stats = long.groupBy(*by).agg(F.avg("valor").alias("mean"), F.stddev_pop("valor").alias("sd"))
    return _params(stats, by, F.col("mean"), F.col("sd"))


def fit_robust(long: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    stats = quantile_params(long, "valor", {"q1": 0.25, "med": 0.5, "q3": 0.75}, by, [key])[0]
    return _params(stats, by, F.col("med"), F.col("q3") - F.col("q1"))


def apply_scaler(long: DataFrame, params: DataFrame, by: Sequence[str], name: str = "escalado") -> DataFrame:
    """``long`` with its ``valor`` scaled by parameters that may come from other rows; nothing is clipped."""
    return join_params(long, params, by).withColumn(name, (F.col("valor") - F.col("centro")) / F.col("escala")) \
        .drop("centro", "escala")


def undo_scaler(long: DataFrame, params: DataFrame, by: Sequence[str], scaled: str, name: str) -> DataFrame:
    """The original values, from the scaled ones and the parameters that scaled them."""
    return join_params(long, params, by).withColumn(name, F.col(scaled) * F.col("escala") + F.col("centro")) \
        .drop("centro", "escala")


def minmax_scale(long: DataFrame, by: Sequence[str]) -> DataFrame:
    by = [*by, "columna"]
    return apply_scaler(long, fit_minmax(long, by), by)


def standard_scale(long: DataFrame, by: Sequence[str]) -> DataFrame:
    by = [*by, "columna"]
    return apply_scaler(long, fit_standard(long, by), by)


def robust_scale(long: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    by = [*by, "columna"]
    return apply_scaler(long, fit_robust(long, by, key), by)


# ---- power transforms -------------------------------------------------------------------

def box_cox_expr(x: Column, lam: Column) -> Column:
    return F.when(F.abs(lam) < 1e-12, F.ln(x)).otherwise((F.pow(x, lam) - 1) / lam)


def yeo_johnson_expr(x: Column, lam: Column) -> Column:
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def _fit_power(df: DataFrame, value: str, by: list[str], kind: str, lo: float = -5.0, hi: float = 5.0,
               rounds: int = 4, steps: int = 20) -> DataFrame:
    """Maximum-likelihood power per group; returns by, n, lambda, llf. Groups with one distinct value are left out.

    Each round scores evenly spaced candidates for every group in one aggregate, a column for each, and the
    next one looks closer around the best. The top of a parabola through the last three points ends the search.
    """
    x = F.col(value)
    base = df.where(x.isNotNull()).select(*by, value)
    log = F.ln(x) if kind == "boxcox" else F.signum(x) * F.log1p(F.abs(x))
    stats = base.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.sum(log).alias("_slog"))
    groups = {tuple(r[c] for c in by): r for r in stats.where("_lo < _hi").collect()}
    transform = box_cox_expr if kind == "boxcox" else yeo_johnson_expr
    keys = T.StructType([base.schema[c] for c in by])
    best = {key: ((lo + hi) / 2, None) for key in groups}
    width = (hi - lo) / 2
    for _ in range(rounds):
        tried = {key: np.clip(at + np.linspace(-width, width, steps + 1), lo, hi).tolist() for key, (at, _) in best.items()}
        table = df.sparkSession.createDataFrame([(*key, powers) for key, powers in tried.items()],
                                                T.StructType([*keys, T.StructField("_lam", T.ArrayType(T.DoubleType()))]))
        spreads = join_params(base, table, by, how="inner").groupBy(*by).agg(
            *[F.var_pop(transform(x, F.col("_lam")[i])).alias(f"_v{i}") for i in range(steps + 1)])
        for row in spreads.collect():
            key = tuple(row[c] for c in by)
            best[key] = _highest(tried[key], [_log_likelihood(power, row[f"_v{i}"], groups[key]) for i, power in enumerate(tried[key])])
        width = 2 * width / steps
    found = [(*key, groups[key]["n"], power, llf) for key, (power, llf) in best.items() if llf is not None]
    return df.sparkSession.createDataFrame(found, T.StructType([*keys, T.StructField("n", T.LongType()),
                                                               T.StructField("lambda", T.DoubleType()), T.StructField("llf", T.DoubleType())]))


def _log_likelihood(power: float, variance: float | None, group: Row) -> float:
    if variance is None or not 0 < variance < math.inf:
        return -math.inf
    return (power - 1) * group["_slog"] - group["n"] / 2 * math.log(variance)


def _highest(powers: list[float], llf: list[float]) -> tuple[float, float | None]:
    """The power with the highest likelihood, moved to the top of the parabola through it and its neighbours."""
    i = max(range(len(llf)), key=llf.__getitem__)
    if llf[i] == -math.inf:
        return powers[i], None
    if 0 < i < len(llf) - 1 and powers[i - 1] < powers[i] < powers[i + 1]:
        before, after = llf[i - 1] - llf[i], llf[i + 1] - llf[i]
        if -math.inf < before + after < 0:
            move = (before - after) / (2 * (before + after))
            return powers[i] + move * (powers[i + 1] - powers[i]), llf[i] - (before - after) ** 2 / (8 * (before + after))
    return powers[i], llf[i]


def fit_box_cox(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-Cox power over positive values per group."""
    return _fit_power(df.where(F.col(value) > 0), value, list(by), "boxcox")


def fit_yeo_johnson(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return _fit_power(df, value, list(by), "yeojohnson")


# ---- normality --------------------------------------------------------------------------

def shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and p-value by Royston's (1995) approximation, for 3 <= n <= 5000."""
    x = np.sort(np.asarray(x, dtype="float64"))
    n = len(x)
    if n < 3 or np.ptp(x) == 0:
        return float("nan"), float("nan")
    m = np.array([_STD_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(np.sum(m * m))
    u = 1.0 / math.sqrt(n)
    a = m / math.sqrt(mm)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        an = a[-1] + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
        if n > 5:
            an1 = a[-2] + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 - 3.582633 * u ** 5
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    w = float(np.dot(a, x) ** 2 / np.sum((x - x.mean()) ** 2))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    ln_n = math.log(n)
    if n <= 11:
        gamma = 0.459 * n - 2.273
        y = -math.log(gamma - math.log1p(-w)) if w < 1 else float("inf")
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
    else:
        y = math.log1p(-w) if w < 1 else float("-inf")
        mu = 0.0038915 * ln_n ** 3 - 0.083751 * ln_n ** 2 - 0.31082 * ln_n - 1.5861
        sigma = math.exp(0.0030302 * ln_n ** 2 - 0.082676 * ln_n - 0.4803)
    p = 1 - _STD_NORMAL.cdf((y - mu) / sigma) if math.isfinite(y) else (1.0 if y < 0 else 0.0)
    return w, float(p)
