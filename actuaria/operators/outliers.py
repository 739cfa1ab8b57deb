"""Outlier rules per segment: IQR fences, z-scores, modified z-scores (MAD) and percentile classes.

Each rule aggregates per segment, joins the parameters back and evaluates a flag
expression, so every row keeps its own flag without gathering a segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.operators.params import join_params
from actuaria.operators.ranking import attach_quantiles, quantile_params


def with_iqr_fences(df: DataFrame, value: str, by: Sequence[str], key: Sequence[str], factor: float = 1.5,
                    lo: str = "lim_inf", hi: str = "lim_sup") -> DataFrame:
    """Adds Q1 - f IQR and Q3 + f IQR of ``value`` per group."""
    by = list(by)
    out = attach_quantiles(df, value, {"_q1": 0.25, "_q3": 0.75}, by, key)
    iqr = F.col("_q3") - F.col("_q1")
    return out.withColumns({lo: F.col("_q1") - factor * iqr, hi: F.col("_q3") + factor * iqr}).drop("_q1", "_q3")


def with_zscore(df: DataFrame, value: str, by: Sequence[str], name: str = "z") -> DataFrame:
    """z = (x - mean) / population SD per group; null when the SD is 0."""
    by = list(by)
    stats = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.avg(value).alias("_mu"),
                                                                F.stddev_pop(value).alias("_sd"))
    out = join_params(df, stats, by)
    return out.withColumn(name, F.when(F.col("_sd") > 0, (F.col(value) - F.col("_mu")) / F.col("_sd"))) \
        .drop("_mu", "_sd")


def mad_params(df: DataFrame, value: str, by: Sequence[str], key: Sequence[str]) -> tuple[DataFrame, bool]:
    """Per group: median and median absolute deviation of ``value``."""
    by = list(by)
    src = df.select(*by, value, *key).where(F.col(value).isNotNull())
    med, bounded = quantile_params(src, value, {"_med": 0.5}, by, key)
    dev = join_params(src, med, by, bounded=bounded).withColumn("_dev", F.abs(F.col(value) - F.col("_med")))
    mad, bounded2 = quantile_params(dev, "_dev", {"_mad": 0.5}, by, key)
    return join_params(med, mad, by, bounded=bounded2), bounded and bounded2


def with_mad_score(df: DataFrame, value: str, by: Sequence[str], key: Sequence[str], name: str = "m") -> DataFrame:
    """Modified z-score 0.6745 (x - median) / MAD per group; null when MAD is 0."""
    by = list(by)
    params, bounded = mad_params(df, value, by, key)
    out = join_params(df, params, by, bounded=bounded)
    return out.withColumn(name, F.when(F.col("_mad") > 0, 0.6745 * (F.col(value) - F.col("_med")) / F.col("_mad"))) \
        .drop("_med", "_mad")


def iqr_flag(value: str, lo: str = "lim_inf", hi: str = "lim_sup", side: str = "both"):
    x = F.col(value)
    if side == "upper":
        return F.coalesce(x > F.col(hi), F.lit(False))
    if side == "lower":
        return F.coalesce(x < F.col(lo), F.lit(False))
    return F.coalesce((x < F.col(lo)) | (x > F.col(hi)), F.lit(False))


def threshold_flag(score: str, threshold: float):
    return F.coalesce(F.abs(F.col(score)) > threshold, F.lit(False))
